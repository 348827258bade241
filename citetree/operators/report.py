"""Roll annotations up into per-node distinct-citation reports.

Counting distinct pmid per node is planned by Spark as a two-level aggregate:
first on (node, pmid), combined map-side and shuffled on both columns, then on
the node alone. A popular node is therefore spread over all partitions by its
pmid values and never lands whole on one task. Names are attached after the
aggregate, to one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citetree.functions.paths import ancestor_paths, is_strictly_under, path_depth, top_segment
from citetree.operators.annotate import annotate, heading_rows
from citetree.operators.vocabulary import Vocabulary


def filter_subtree(annotations: DataFrame, root: str = "A11") -> DataFrame:
    """Strict descendants of ``root``; the root and look-alikes (``A110``) are out."""
    return annotations.where(is_strictly_under("tree_number", root))


def count_citations(
    annotations: DataFrame, by: tuple[str, ...] = ("tree_number",), alias: str = "citation_count"
) -> DataFrame:
    """Exact number of distinct pmid per group, whatever the flag."""
    return annotations.groupBy(*by).agg(F.count_distinct("pmid").alias(alias))


def node_numbers(vocabulary: Vocabulary) -> DataFrame:
    """Every node that a descriptor reaches (``tree_number``) with a number (``node``)."""
    nodes = vocabulary.closure.select("tree_number").distinct()
    return vocabulary.side(nodes.select("tree_number", F.row_number().over(Window.orderBy("tree_number")).alias("node")))


def numbered_closure(vocabulary: Vocabulary, numbers: DataFrame) -> DataFrame:
    """The pairs of the closure as (descriptor, node), which take less room than tree numbers."""
    return vocabulary.side(vocabulary.closure.join(numbers, "tree_number").select("descriptor", "node"))


def nodes_by_citation(citations: DataFrame, vocabulary: Vocabulary, numbers: DataFrame) -> DataFrame:
    """Per annotated pmid, the distinct ``nodes`` it reaches in the whole tree, as ``numbers`` has them.

    A citation reaches many nodes, so its headings are brought together by pmid,
    each with its nodes, and only one citation's nodes are made distinct at a time."""
    reached = numbered_closure(vocabulary, numbers).groupBy("descriptor").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    headings = heading_rows(citations).select("pmid", "descriptor").join(vocabulary.side(reached), "descriptor")
    return headings.groupBy("pmid").agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))


def count_all_nodes(citations: DataFrame, vocabulary: Vocabulary, alias: str = "citation_count") -> DataFrame:
    """Distinct pmid of every annotated node of the whole tree, counted in each task first."""
    numbers = node_numbers(vocabulary)
    nodes = nodes_by_citation(citations, vocabulary, numbers)
    counts = nodes.select(F.explode("nodes").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias(alias))
    return counts.join(numbers, "node").select("tree_number", alias)


def attach_names(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Left join with the name index: a node without a name keeps a null name."""
    return counts.join(vocabulary.names, "tree_number", "left")


def sort_by_count(report: DataFrame, count_col: str = "citation_count") -> DataFrame:
    """Highest count first; ties by tree number ascending.

    A report has one row per node, so it is bounded by the vocabulary; it is
    sorted inside a single partition, which needs no sampling pass.
    """
    return report.repartition(1).sortWithinPartitions(F.desc(count_col), F.asc("tree_number"))


def report_from_annotations(annotations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Job two: filter the subtree, count, name, order."""
    counts = count_citations(filter_subtree(annotations, root))
    return sort_by_count(
        attach_names(counts, vocabulary).select("tree_number", "name", "citation_count")
    )


def subtree_report(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Both jobs chained: citations to the ordered report of ``root``'s subtree,
    without storing annotations in between. Only closure nodes under the root
    are ever generated."""
    ann = annotate(citations, vocabulary, root=root)
    counts = count_citations(ann)
    return sort_by_count(
        attach_names(counts, vocabulary).select("tree_number", "name", "citation_count")
    )


def major_topic_report(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """The subtree report counting only headings flagged exactly ``Y``."""
    ann = annotate(citations, vocabulary, root=root).where(F.col("major_topic") == "Y")
    counts = count_citations(ann, alias="major_count")
    return sort_by_count(
        attach_names(counts, vocabulary).select("tree_number", "name", "major_count"), "major_count"
    )


def full_tree_report(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Distinct citations for every annotated node, roots included."""
    counts = count_all_nodes(citations, vocabulary)
    return attach_names(counts, vocabulary).select(
        "tree_number", "name", path_depth("tree_number").alias("depth"), "citation_count"
    )


def multi_root_report(citations: DataFrame, vocabulary: Vocabulary, roots: list[str] | None = None) -> DataFrame:
    """Subtree reports for several roots from one scan and one aggregate.

    Distinct counts per node do not depend on the root, so they are computed
    once; each counted node is then tagged with every requested root that is a
    proper prefix of it (a small expansion of the per-node result, not of the
    annotations). By default the roots are the first segments of the
    vocabulary's tree numbers.
    """
    counts = count_all_nodes(citations, vocabulary)
    if roots is None:
        root_df = (
            vocabulary.lines.where(F.col("tree_number").isNotNull())
            .select(top_segment("tree_number").alias("root"))
            .distinct()
        )
    else:
        root_df = citations.sparkSession.createDataFrame([(r,) for r in roots], "root string")
    tagged = counts.select(
        "*",
        F.explode(F.slice(ancestor_paths("tree_number"), 1, path_depth("tree_number") - 1)).alias("root"),
    )
    tagged = tagged.join(vocabulary.side(root_df), "root", "left_semi")
    return attach_names(tagged, vocabulary).select("root", "tree_number", "name", "citation_count")


def top_level_category_counts(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Distinct citations under each root, with the root's name and the number
    of annotation rows at exactly the root."""
    # Every heading under a root has exactly one annotation row at the root itself.
    rows = annotate(citations, vocabulary, only_roots=True)
    agg = rows.groupBy(F.col("tree_number").alias("root")).agg(
        F.count_distinct("pmid").alias("citation_count"), F.count(F.lit(1)).alias("headings")
    )
    names = vocabulary.names.withColumnRenamed("tree_number", "root")
    return agg.join(names, "root", "left").select("root", "name", "citation_count", "headings")


def report_drift(delivered: DataFrame, current: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Per node below ``root``: distinct citations over every delivered record
    and over the current citations only, and how many the updates and
    deletions removed. Nodes present in either report appear."""
    before = count_citations(annotate(delivered, vocabulary, root=root), alias="delivered_count")
    after = count_citations(annotate(current, vocabulary, root=root), alias="current_count")
    both = before.join(after, "tree_number", "full_outer")
    return attach_names(both, vocabulary).select(
        "tree_number",
        "name",
        F.coalesce("delivered_count", F.lit(0)).alias("delivered_count"),
        F.coalesce("current_count", F.lit(0)).alias("current_count"),
        (F.coalesce("delivered_count", F.lit(0)) - F.coalesce("current_count", F.lit(0))).alias("removed"),
    )
