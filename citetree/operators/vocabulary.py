"""The subject vocabulary: one line per (descriptor, name, tree number).

A descriptor may sit at several nodes; a tree number may be claimed by several
lines. Lines carry ``line_no`` (file order), which decides which name a node
gets: the last line wins. Everything here is bounded by the vocabulary's size.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.functions.paths import (
    ancestor_paths,
    ancestors_with_steps,
    explode_prefixes,
    parent_path,
    path_depth,
)
from citetree.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

# A well-formed descriptor id and tree number, as the vocabulary defines them.
DESCRIPTOR_ID_PATTERN = r"^D[0-9]{6}\z"
TREE_NUMBER_PATTERN = r"^[A-Z][0-9]{2}(\.[0-9]{3})*\z"


def placements(lines: DataFrame) -> DataFrame:
    """Lines that place a descriptor in the tree: descriptor and tree number both present."""
    return lines.where(F.col("descriptor").isNotNull() & F.col("tree_number").isNotNull())


def closure_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (descriptor, tree_number) over every dotted prefix of every placement.

    Trailing dots are stripped; ancestors come from the path string, so they
    need no line of their own.
    """
    return explode_prefixes(placements(lines), "tree_number", ["descriptor"]).distinct()


def descriptor_closure(lines: DataFrame) -> DataFrame:
    """Per descriptor, the sorted set of nodes it sits at plus all their ancestors."""
    return (
        closure_pairs(lines)
        .groupBy("descriptor")
        .agg(F.array_sort(F.collect_list("tree_number")).alias("nodes"))
        .select("descriptor", "nodes", F.size("nodes").alias("node_count"))
    )


def descriptor_index(lines: DataFrame) -> DataFrame:
    """Per descriptor (exact string), its tree numbers in file order, repeats kept."""
    return (
        placements(lines)
        .groupBy("descriptor")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "tree_number"))).alias("ordered"))
        .select(
            "descriptor",
            F.col("ordered.tree_number").alias("tree_numbers"),
            F.size("ordered").alias("line_count"),
        )
    )


def name_index(lines: DataFrame) -> DataFrame:
    """One name per exact tree number: that of its line with the highest line_no
    (null when that line has no name), plus how many distinct descriptors claim it."""
    return (
        lines.where(F.col("tree_number").isNotNull())
        .groupBy("tree_number")
        .agg(
            F.max_by("name", "line_no").alias("name"),
            F.count_distinct("descriptor").cast("int").alias("claims"),
        )
    )


def descriptor_count(lines: DataFrame) -> DataFrame:
    """One row: distinct non-null descriptors among lines that carry a tree
    number, and the number of lines that carry a tree number."""
    in_tree = lines.where(F.col("tree_number").isNotNull())
    return in_tree.agg(
        F.count_distinct("descriptor").alias("descriptors"),
        F.count(F.lit(1)).alias("lines"),
    )


def ancestor_path_rows(lines: DataFrame) -> DataFrame:
    """Every distinct raw tree number with each of its prefixes and their depth."""
    raw = lines.where(F.col("tree_number").isNotNull()).select("tree_number").distinct()
    return explode_prefixes(raw, "tree_number", ["tree_number"], alias="ancestor", depth_alias="depth")


def hierarchy_nodes(lines: DataFrame, placed_only: bool = True) -> DataFrame:
    """Distinct nodes of the hierarchy: every prefix of every tree number.

    With ``placed_only`` only lines that also name a descriptor contribute.
    """
    src = placements(lines) if placed_only else lines.where(F.col("tree_number").isNotNull())
    return explode_prefixes(src, "tree_number", []).distinct()


def tree_edges(lines: DataFrame) -> DataFrame:
    """Parent/child edges derived from the dotted paths; roots have no row."""
    nodes = hierarchy_nodes(lines, placed_only=False)
    raw = lines.where(F.col("tree_number").isNotNull()).select(
        F.col("tree_number").alias("child"), F.lit(True).alias("has_line")
    ).distinct()
    return (
        nodes.where(path_depth("tree_number") >= 2)
        .select(parent_path("tree_number").alias("parent"), F.col("tree_number").alias("child"))
        .join(raw, "child", "left")
        .select("parent", "child", F.coalesce("has_line", F.lit(False)).alias("has_line"))
    )


def nearest_named_ancestor(lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Label each node with its nearest named ancestor, itself included.

    Rather than iterating level by level, every node is expanded once into its
    chain of ancestors with the number of steps, joined with the named nodes,
    and the fewest steps wins: one join, no growing lineage.
    """
    nodes = hierarchy_nodes(lines)
    named = (
        name_index(lines)
        .where(F.col("name").isNotNull())
        .select(F.col("tree_number").alias("ancestor"), "name")
    )
    chains = nodes.select(
        "tree_number", F.explode(ancestors_with_steps("tree_number")).alias("a")
    ).select("tree_number", "a.ancestor", "a.steps")
    best = (
        chains.join(broadcast_if_bounded(named, broadcast_rows), "ancestor")
        .groupBy("tree_number")
        .agg(F.min(F.struct("steps", "ancestor", "name")).alias("b"))
    )
    return nodes.join(best, "tree_number", "left").select(
        "tree_number",
        F.col("b.ancestor").alias("named_ancestor"),
        F.col("b.name").alias("name"),
        F.col("b.steps").cast("int").alias("steps"),
    )


def subtree_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Per node: descriptors whose closure contains it, strict descendant nodes, depth."""
    pairs = closure_pairs(lines)
    descriptors = pairs.groupBy("tree_number").agg(F.count(F.lit(1)).alias("descriptors"))
    nodes = pairs.select("tree_number").distinct()
    # A node's strict descendants are exactly the nodes that list it among their
    # proper prefixes, so one explode plus a count replaces any pairwise test.
    # The nodes are taken as they are: a dot at the end names another node.
    proper = nodes.where(path_depth("tree_number") > 1).select(
        F.explode(
            F.transform(F.sequence(F.lit(1), path_depth("tree_number") - 1), lambda i: F.call_function("substring_index", F.col("tree_number"), F.lit("."), i))
        ).alias("tree_number")
    )
    descendants = proper.groupBy("tree_number").agg(F.count(F.lit(1)).alias("descendants"))
    return (
        descriptors.join(descendants, "tree_number", "left")
        .select(
            "tree_number",
            "descriptors",
            F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
            path_depth("tree_number").alias("depth"),
        )
    )


def tree_number_conflicts(lines: DataFrame) -> DataFrame:
    """Tree numbers claimed by several descriptors or given several names."""
    return (
        lines.where(F.col("tree_number").isNotNull())
        .groupBy("tree_number")
        .agg(
            F.array_sort(F.collect_set("descriptor")).alias("descriptors"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.max_by("name", "line_no").alias("chosen_name"),
        )
        .where((F.size("descriptors") >= 2) | (F.size("names") >= 2))
    )


def validate_vocabulary(lines: DataFrame) -> DataFrame:
    """One row per (line_no, reason) for lines that are short, malformed,
    unnamed, carry an extra field or repeat an earlier line exactly.

    ``lines`` must carry ``extra`` (the optional fourth field).
    """
    d, t = F.col("descriptor"), F.col("tree_number")
    # Repeats: a line equal (nulls equal) to one with a smaller line_no. The
    # first line per content comes from an aggregate, which combines map-side,
    # so a hugely repeated line does not land on one task.
    content = [F.coalesce(F.col(c), F.lit("\u0000null")).alias(f"k_{c}") for c in ("descriptor", "name", "tree_number")]
    keyed = lines.select("*", *content)
    keys = [f"k_{c}" for c in ("descriptor", "name", "tree_number")]
    first = keyed.groupBy(*keys).agg(F.min("line_no").alias("first_line_no"))
    keyed = keyed.join(first, keys)
    reasons = F.array(
        F.when(d.isNull() | t.isNull(), F.lit("short_line")),
        F.when(d.isNotNull() & ~d.rlike(DESCRIPTOR_ID_PATTERN), F.lit("malformed_descriptor")),
        F.when(t.isNotNull() & ~t.rlike(TREE_NUMBER_PATTERN), F.lit("malformed_tree_number")),
        F.when(F.col("name").isNull(), F.lit("null_name")),
        F.when(F.col("extra").isNotNull(), F.lit("extra_field")),
        F.when(F.col("line_no") > F.col("first_line_no"), F.lit("repeated_line")),
    )
    return keyed.select("line_no", F.explode(F.array_compact(reasons)).alias("reason"))


class Vocabulary:
    """The vocabulary lines plus the derived sides the jobs join against.

    ``lines`` has ``line_no, descriptor, name, tree_number``. Every derived
    side (closure pairs, names, known descriptors, any set of descriptors or
    nodes) has at most as many rows as the vocabulary's lines times their
    depths. That bound is computed once, in one pass over the lines, and
    decides whether the sides are broadcast or joined with a shuffle.
    """

    def __init__(
        self,
        lines: DataFrame,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        closure_pairs: DataFrame | None = None,
        names: DataFrame | None = None,
    ):
        self.lines = lines.select("line_no", "descriptor", "name", "tree_number")
        self.broadcast_rows = broadcast_rows
        self._closure_pairs = closure_pairs
        self._names = names

    def save(self, folder: str, mode: str = "error") -> None:
        """Write the lines, the closure pairs and the name index as parquet
        tables, so that later jobs read them instead of deriving them."""
        base = folder.rstrip("/")
        self.lines.write.mode(mode).parquet(f"{base}/lines")
        closure_pairs(self.lines).write.mode(mode).parquet(f"{base}/closure")
        name_index(self.lines).write.mode(mode).parquet(f"{base}/names")

    @classmethod
    def load(cls, spark, folder: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "Vocabulary":
        """A vocabulary whose closure and names come from tables written by ``save``."""
        base = folder.rstrip("/")
        return cls(
            spark.read.parquet(f"{base}/lines"),
            broadcast_rows,
            closure_pairs=spark.read.parquet(f"{base}/closure"),
            names=spark.read.parquet(f"{base}/names").select("tree_number", "name"),
        )

    def _pairs(self) -> DataFrame:
        return self._closure_pairs if self._closure_pairs is not None else closure_pairs(self.lines)

    @cached_property
    def row_bound(self) -> int:
        """Upper bound on the rows of any side derived from the vocabulary."""
        depth = F.coalesce(path_depth(F.regexp_replace("tree_number", r"\.+$", "")), F.lit(0))
        row = self.lines.agg(F.count(F.lit(1)).alias("n"), F.sum(depth).alias("d")).first()
        return max(int(row.n or 0), int(row.d or 0))

    @property
    def broadcastable(self) -> bool:
        return self.row_bound <= self.broadcast_rows

    def side(self, df: DataFrame) -> DataFrame:
        """Mark a vocabulary-derived side for broadcast when the bound allows."""
        return F.broadcast(df) if self.broadcastable else df

    @cached_property
    def closure(self) -> DataFrame:
        return self.side(self._pairs())

    def closure_under(self, root: str) -> DataFrame:
        """Closure restricted to strict descendants of ``root`` (filter before the join)."""
        return self.side(self._pairs().where(F.col("tree_number").startswith(root + ".")))

    @cached_property
    def names(self) -> DataFrame:
        names = self._names if self._names is not None else name_index(self.lines).select("tree_number", "name")
        return self.side(names)

    @cached_property
    def known_descriptors(self) -> DataFrame:
        """Distinct descriptors placed in the tree (exact strings)."""
        return self.side(placements(self.lines).select("descriptor").distinct())


__all__ = [
    "Vocabulary",
    "ancestor_path_rows",
    "closure_pairs",
    "descriptor_closure",
    "descriptor_count",
    "descriptor_index",
    "hierarchy_nodes",
    "name_index",
    "nearest_named_ancestor",
    "placements",
    "subtree_vocabulary_sizes",
    "tree_edges",
    "tree_number_conflicts",
    "validate_vocabulary",
]
