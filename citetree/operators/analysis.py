"""Analyses over annotations: cross-tabs, rankings, shares and co-occurrence.

All distinct counts are exact and planned by Spark as two-level aggregates
(map-side combine on the group plus pmid, then on the group), which spreads a
hot group such as a very common descriptor or journal over all partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citetree.functions.paths import path_depth
from citetree.operators.annotate import annotate, attach_nodes, heading_rows
from citetree.operators.report import attach_names, count_all_nodes, count_citations, node_numbers, nodes_by_citation, numbered_closure, sort_by_count
from citetree.operators.vocabulary import Vocabulary


def known_heading_rows(citations: DataFrame, vocabulary: Vocabulary, carry: tuple[str, ...] = ()) -> DataFrame:
    """Heading rows (non-null pmid) whose descriptor the vocabulary knows."""
    return heading_rows(citations, carry).join(vocabulary.known_descriptors, "descriptor", "left_semi")


def descriptor_roots(vocabulary: Vocabulary) -> DataFrame:
    """Distinct (descriptor, root): the first segments of a descriptor's nodes."""
    pairs = vocabulary.closure.where(path_depth("tree_number") == 1).select(
        "descriptor", F.col("tree_number").alias("root")
    )
    return vocabulary.side(pairs)


def _total_annotated(citations: DataFrame, vocabulary: Vocabulary) -> Column:
    """Distinct pmid with any annotation, as a scalar subquery. A known descriptor
    always has a node, so headings need not be multiplied by their nodes."""
    return known_heading_rows(citations, vocabulary).select(F.count_distinct("pmid")).scalar()


def ranked(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows per partition with a 1-based ``rank`` column.

    Partitions here are bounded by the vocabulary (a year's descriptors, a
    journal's nodes), so each window fits one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)


# --- per-node measures -------------------------------------------------------

def information_content(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per annotated node: distinct citations and ln(annotated citations / that count)."""
    counts = count_all_nodes(citations, vocabulary)
    total = _total_annotated(citations, vocabulary)
    return counts.select("tree_number", "citation_count", F.ln(total / F.col("citation_count")).alias("ic"))


def node_share_of_citations(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Per node below ``root``: distinct citations and their share of all annotated citations."""
    total = _total_annotated(citations, vocabulary)
    counts = count_citations(annotate(citations, vocabulary, root=root))
    return counts.select("tree_number", "citation_count", (F.col("citation_count") / total).alias("share"))


def depth_profile(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Per depth below ``root``: distinct nodes, annotation rows and distinct citations."""
    ann = annotate(citations, vocabulary, root=root)
    return ann.groupBy(path_depth("tree_number").alias("depth")).agg(
        F.count_distinct("tree_number").alias("nodes"),
        F.count(F.lit(1)).alias("annotations"),
        F.count_distinct("pmid").alias("citations"),
    )


def unnamed_nodes(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Annotated nodes without a name: no line has them, or their last line has no name."""
    counts = count_all_nodes(citations, vocabulary, alias="citations")
    names = vocabulary.names.select("tree_number", "name", F.lit(True).alias("has_line"))
    return (
        counts.join(names, "tree_number", "left")
        .where(F.col("name").isNull())
        .select("tree_number", F.coalesce("has_line", F.lit(False)).alias("has_line"), "citations")
    )


def node_year_counts(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Distinct citations per node below ``root`` and publication year."""
    ann = annotate(citations.where(F.col("pub_year").isNotNull()), vocabulary, carry=("pub_year",), root=root)
    return count_citations(ann, by=("tree_number", "pub_year"))


def approx_subtree_report(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11", lg_k: int = 14) -> DataFrame:
    """The subtree report with approximate distinct counts from HyperLogLog
    sketches: each task keeps one mergeable sketch per node (at most 2**lg_k
    registers, relative error about 1.04 / 2**(lg_k/2)) and only sketches are
    shuffled, instead of (node, pmid) pairs. Sketches of small nodes stay in
    their exact list mode, so small counts come out exact or nearly so."""
    ann = annotate(citations, vocabulary, root=root)
    counts = ann.groupBy("tree_number").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pmid", lg_k)).alias("approx_count")
    )
    return sort_by_count(attach_names(counts, vocabulary).select("tree_number", "name", "approx_count"), "approx_count")


def sampled_subtree_report(
    citations: DataFrame, vocabulary: Vocabulary, fraction: float = 0.1, root: str = "A11", seed: int = 17
) -> DataFrame:
    """Estimate the subtree report from a Bernoulli sample of citations.

    A pmid is in the sample when a hash of it falls below ``fraction``: the
    choice ignores content, keeps all records of a pmid together and is the
    same on every executor and rerun.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("pmid")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    sample = citations.where(F.col("pmid").isNotNull() & (u < F.lit(fraction)))
    counts = count_citations(annotate(sample, vocabulary, root=root), alias="sampled")
    return attach_names(counts, vocabulary).select(
        "tree_number", "name", "sampled", (F.col("sampled") / F.lit(fraction)).alias("estimate")
    )


def subtree_citations(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Citations with headings below ``root``: how many distinct descriptors
    reach it, and whether any of them is flagged as a major topic."""
    ann = annotate(citations, vocabulary, root=root)
    return ann.groupBy("pmid").agg(
        F.count_distinct("descriptor").alias("headings"),
        F.max(F.coalesce(F.col("major_topic") == "Y", F.lit(False))).alias("major"),
    )


def citation_node_sets(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per pmid, the sorted distinct nodes its headings reach. The set is
    built with a map-side partial ``collect_set``, so repeated records of a
    pmid collapse before the shuffle."""
    ann = annotate(citations, vocabulary)
    return ann.groupBy("pmid").agg(F.array_sort(F.collect_set("tree_number")).alias("nodes")).select(
        "pmid", "nodes", F.size("nodes").alias("node_count")
    )


def qualifier_subtree_report(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11") -> DataFrame:
    """Distinct citations per node below ``root`` and per qualifier of the
    heading that reached the node (headings without qualifiers do not count).
    Only qualifier ids and descriptor ids are read from the heading list."""
    rows = (
        citations.where(F.col("pmid").isNotNull())
        .select("pmid", F.explode("headings").alias("h"))
        .select(
            "pmid",
            F.col("h.descriptor").alias("descriptor"),
            F.explode("h.qualifiers.qualifier").alias("qualifier"),
        )
        .where(F.col("qualifier").isNotNull())
    )
    ann = rows.join(vocabulary.closure_under(root), "descriptor")
    counts = count_citations(ann, by=("tree_number", "qualifier"))
    return attach_names(counts, vocabulary).select("tree_number", "name", "qualifier", "citation_count")


# --- cross-tabs by record attribute --------------------------------------------

def _root_counts(citations: DataFrame, vocabulary: Vocabulary, attribute: str) -> DataFrame:
    """Distinct pmid per (attribute, root). Only a descriptor's roots are
    joined (not its whole closure), since every node of a descriptor has one of
    those roots."""
    rows = heading_rows(citations, (attribute,)).join(descriptor_roots(vocabulary), "descriptor")
    return rows.groupBy(attribute, "root").agg(F.count_distinct("pmid").alias("citation_count"))


def journal_category_counts(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Distinct citations per journal and root."""
    return _root_counts(citations, vocabulary, "journal")


def status_category_counts(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Distinct citations per record status and root."""
    return _root_counts(citations, vocabulary, "status")


def top_nodes_per_journal(citations: DataFrame, vocabulary: Vocabulary, root: str = "A11", k: int = 5) -> DataFrame:
    """Per journal, the ``k`` nodes below ``root`` with the most of its citations."""
    ann = annotate(citations, vocabulary, carry=("journal",), root=root)
    counts = count_citations(ann, by=("journal", "tree_number"), alias="citations")
    top = ranked(counts, ["journal"], [F.desc("citations"), F.asc("tree_number")], k)
    return top.select("journal", F.col("rank").cast("int"), "tree_number", "citations")


# --- descriptors -----------------------------------------------------------------

def descriptor_citation_counts(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per known descriptor: heading elements, distinct citations, distinct major-topic citations."""
    major = F.coalesce(F.col("major_topic") == "Y", F.lit(False)).cast("long")
    per_citation = known_heading_rows(citations, vocabulary).groupBy("descriptor", "pmid").agg(
        F.count(F.lit(1)).alias("headings"), F.max(major).alias("major")
    )
    return per_citation.groupBy("descriptor").agg(
        F.sum("headings").alias("headings"), F.count(F.lit(1)).alias("citations"), F.sum("major").alias("major_citations")
    )


def top_descriptors_per_year(citations: DataFrame, vocabulary: Vocabulary, k: int = 10) -> DataFrame:
    """Per publication year, the ``k`` descriptors on the most distinct citations."""
    rows = known_heading_rows(citations.where(F.col("pub_year").isNotNull()), vocabulary, ("pub_year",))
    counts = rows.groupBy("pub_year", "descriptor").agg(F.count_distinct("pmid").alias("citations"))
    top = ranked(counts, ["pub_year"], [F.desc("citations"), F.asc("descriptor")], k)
    return top.select("pub_year", F.col("rank").cast("int"), "descriptor", "citations")


def emerging_descriptors(
    citations: DataFrame, vocabulary: Vocabulary, year: int = 2025, min_before: int = 10, k: int = 20
) -> DataFrame:
    """Descriptors whose distinct citations grew most from ``year - 1`` to ``year``."""
    rows = known_heading_rows(
        citations.where(F.col("pub_year").isin(year, year - 1)), vocabulary, ("pub_year",)
    )
    per_year = rows.groupBy("descriptor", "pub_year").agg(F.count_distinct("pmid").alias("n"))
    grown = (
        per_year.groupBy("descriptor")
        .agg(
            F.sum(F.when(F.col("pub_year") == year - 1, F.col("n")).otherwise(0)).alias("before"),
            F.sum(F.when(F.col("pub_year") == year, F.col("n")).otherwise(0)).alias("now"),
        )
        .where(F.col("before") >= min_before)
        .select("descriptor", "before", "now", (F.col("now") / F.col("before")).alias("growth"))
    )
    top = grown.orderBy(F.desc("growth"), F.asc("descriptor")).limit(k)
    w = Window.orderBy(F.desc("growth"), F.asc("descriptor"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "descriptor", "before", "now", "growth")


def pairs_of(sorted_set: Column) -> Column:
    """All (a, b) with a < b from a sorted array without duplicates."""
    n = F.size(sorted_set)
    return F.flatten(
        F.transform(
            sorted_set,
            lambda x, i: F.transform(
                F.slice(sorted_set, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )


def descriptor_sets(citations: DataFrame, vocabulary: Vocabulary, keep: DataFrame | None = None) -> DataFrame:
    """Per pmid, the sorted distinct known descriptors over all its records.

    ``keep`` optionally restricts the descriptors first (a semi-join). The set
    is bounded by the descriptors a citation carries, and repeated records of
    a pmid collapse in the map-side partial ``collect_set``.
    """
    rows = known_heading_rows(citations, vocabulary).select("pmid", "descriptor")
    if keep is not None:
        rows = rows.join(keep, "descriptor", "left_semi")
    return rows.groupBy("pmid").agg(F.array_sort(F.collect_set("descriptor")).alias("ds"))


def descriptor_cooccurrence(citations: DataFrame, vocabulary: Vocabulary, min_citations: int = 20) -> DataFrame:
    """Descriptor pairs indexed together on at least ``min_citations`` citations.

    A pair can be that frequent only if each of its descriptors is, so
    infrequent descriptors are removed before pairs are formed; this is exact.
    Pairs are formed inside each citation's (bounded) set and counted with a
    map-side combined aggregate.
    """
    rows = known_heading_rows(citations, vocabulary)
    frequent = (
        rows.groupBy("descriptor")
        .agg(F.count_distinct("pmid").alias("n"))
        .where(F.col("n") >= min_citations)
        .select("descriptor")
    )
    sets = descriptor_sets(citations, vocabulary, keep=vocabulary.side(frequent))
    pairs = sets.select(F.explode(pairs_of(F.col("ds"))).alias("p"))
    return (
        pairs.groupBy(F.col("p.a").alias("descriptor_a"), F.col("p.b").alias("descriptor_b"))
        .agg(F.count(F.lit(1)).alias("citations"))
        .where(F.col("citations") >= min_citations)
    )


def journal_subject_drift(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How each journal's profile over the roots changes between its publication years.

    A root's share is the part of the journal's annotated citations of a year that
    have an annotation under it. Each year is compared with the journal's latest
    earlier one. One row per journal, year and root with citations in either.

    A year's profile is one map with an entry per root, so that the window over a
    journal holds one small row for each year.
    """
    rows = heading_rows(citations.where(F.col("pub_year").isNotNull()), ("journal", "pub_year"))
    roots = rows.join(descriptor_roots(vocabulary), "descriptor").groupBy("journal", "pub_year", "pmid").agg(F.collect_set("root").alias("roots"))
    # The null root stands for all citations of the year.
    counts = roots.select("journal", "pub_year", F.explode(F.concat("roots", F.array(F.lit(None).cast("string")))).alias("root"))
    counts = counts.groupBy("journal", "pub_year", "root").agg(F.count(F.lit(1)).alias("n"))
    years = counts.groupBy("journal", "pub_year").agg(
        F.max(F.when(F.col("root").isNull(), F.col("n"))).alias("total"),
        F.map_from_entries(F.collect_list(F.when(F.col("root").isNotNull(), F.struct("root", "n")))).alias("by_root"),
    )
    shares = years.select("journal", "pub_year", F.transform_values("by_root", lambda _, n: n / F.col("total")).alias("now"))
    earlier = Window.partitionBy("journal").orderBy("pub_year")
    compared = shares.select("*", F.lag("pub_year").over(earlier).alias("previous_year"), F.lag("now").over(earlier).alias("before"))
    compared = compared.where(F.col("previous_year").isNotNull()).select(
        "*", F.explode(F.array_union(F.map_keys("now"), F.map_keys("before"))).alias("root")
    )
    share, previous = (F.coalesce(F.try_element_at(m, F.col("root")), F.lit(0.0)) for m in (F.col("now"), F.col("before")))
    return compared.select(
        "journal", "pub_year", "root", "previous_year", share.alias("share"), previous.alias("previous_share"), (share - previous).alias("change")
    )


def journal_subject_enrichment(
    citations: DataFrame, vocabulary: Vocabulary, min_score: float = 10.83, min_citations: int = 5
) -> DataFrame:
    """Nodes that a journal's citations reach significantly more often than others do.

    The score is the log-likelihood ratio of the two-by-two table (in the journal or
    not, at the node or not) over all annotated citations; 10.83 is its 0.1 % level.
    A citation is in every journal that any of its records names.
    """
    numbers = node_numbers(vocabulary)
    nodes = nodes_by_citation(citations, vocabulary, numbers)
    named = citations.where(F.col("pmid").isNotNull() & F.col("journal").isNotNull()).select("pmid", "journal").distinct()
    # Whole citations go to their journal's tasks, which then have few nodes to count for each of them.
    journals = nodes.join(named, "pmid").select("journal", "nodes").hint("rebalance", F.col("journal"))
    counts = journals.select("journal", F.explode("nodes").alias("node")).groupBy("journal", "node").agg(F.count(F.lit(1)).alias("citations"))
    both = counts.where(F.col("citations") >= min_citations).join(numbers, "node").drop("node")
    at_node = vocabulary.side(count_all_nodes(citations, vocabulary, alias="at_node"))
    in_journal = named.join(known_heading_rows(citations, vocabulary).select("pmid").distinct(), "pmid", "left_semi").groupBy("journal").agg(F.count(F.lit(1)).alias("in_journal"))
    table = both.join(at_node, "tree_number").join(in_journal, "journal")
    table = table.withColumn("total", _total_annotated(citations, vocabulary))
    k, n, j, total = (F.col(c) for c in ("citations", "at_node", "in_journal", "total"))

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0)

    score = 2 * (cell(k, j, n) + cell(j - k, j, total - n) + cell(n - k, total - j, n) + cell(total - j - n + k, total - j, total - n))
    scored = table.select("journal", "tree_number", "citations", (j * n / total).alias("expected"), score.alias("score"))
    return scored.where((F.col("citations") > F.col("expected")) & (F.col("score") >= min_score))


def rollup_by_version(current: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per citation version and node: the descriptors that reach it, and whether any is a
    major topic. ``current`` holds one record per (pmid, pmid_version).

    If the rows of ``current`` already lie together by version, they stay where they are.
    Nodes are numbers until the end, so that sorting moves little."""
    numbers = node_numbers(vocabulary)
    rows = attach_nodes(heading_rows(current, ("pmid_version",)), numbered_closure(vocabulary, numbers))
    nodes = rows.groupBy("pmid", "pmid_version", "node").agg(
        F.array_sort(F.collect_set("descriptor")).alias("descriptors"),
        F.max(F.coalesce(F.col("major_topic") == "Y", F.lit(False))).alias("major"),
    )
    return nodes.join(numbers, "node").select("pmid", "pmid_version", "tree_number", "descriptors", "major")


def category_pair_counts(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Distinct citations touching both of two roots."""
    roots = (
        heading_rows(citations)
        .join(descriptor_roots(vocabulary), "descriptor")
        .groupBy("pmid")
        .agg(F.array_sort(F.collect_set("root")).alias("rs"))
    )
    pairs = roots.select(F.explode(pairs_of(F.col("rs"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("root_a"), F.col("p.b").alias("root_b")).agg(
        F.count(F.lit(1)).alias("citations")
    )


def descriptor_similarity_topk(citations: DataFrame, vocabulary: Vocabulary, k: int = 5) -> DataFrame:
    """For each descriptor, the ``k`` descriptors with the highest Jaccard
    similarity of their citation sets (ties by the other id ascending).

    The per-citation descriptor sets are built once and kept (memory, then
    disk): set sizes and shared counts both come from them, so the citations
    are scanned once. Shared counts come from pairs formed inside each set;
    sizes are bounded by the vocabulary and joined as a broadcast side. Each
    descriptor's candidates are bounded by the vocabulary, so the ranking
    window fits one task.
    """
    sets = descriptor_sets(citations, vocabulary).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sets.select(F.explode("ds").alias("descriptor")).groupBy("descriptor").agg(
        F.count(F.lit(1)).alias("n")
    )
    shared = (
        sets.select(F.explode(pairs_of(F.col("ds"))).alias("p"))
        .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    # Each counted pair serves both of its descriptors.
    ways = F.array(F.struct(F.col("a").alias("descriptor"), F.col("b").alias("other")), F.struct(F.col("b").alias("descriptor"), F.col("a").alias("other")))
    both = shared.select(F.explode(ways).alias("way"), "shared").select("way.*", "shared")
    sized = vocabulary.side(sizes)
    scored = (
        both.join(sized.select("descriptor", F.col("n").alias("n_d")), "descriptor")
        .join(sized.select(F.col("descriptor").alias("other"), F.col("n").alias("n_o")), "other")
        .select(
            "descriptor",
            "other",
            "shared",
            (F.col("shared") / (F.col("n_d") + F.col("n_o") - F.col("shared"))).alias("similarity"),
        )
    )
    top = ranked(scored, ["descriptor"], [F.desc("similarity"), F.asc("other")], k)
    return top.select("descriptor", F.col("rank").cast("int"), "other", "shared", "similarity")


# --- record-level distributions ------------------------------------------------------

def approx_headings_quantiles(citations: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of heading counts (rank error about 1/accuracy)."""
    values = citations.where(F.col("headings").isNotNull()).select(F.size("headings").alias("n"))
    qs = [float(q) for q in quantiles]
    est = values.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("heading_count"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.heading_count").cast("int").alias("heading_count"))


def top_descriptors(citations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent heading descriptors with their counts.

    One scan with a map-side combined count per descriptor: each task holds at
    most one counter per distinct descriptor it sees (spilling if needed) and
    only those partial counters are shuffled, so memory stays bounded without
    giving up exactness. The final top-k keeps k rows per partition.
    """
    counts = (
        citations.select(F.explode("headings.descriptor").alias("descriptor"))
        .where(F.col("descriptor").isNotNull())
        .groupBy("descriptor")
        .agg(F.count(F.lit(1)).alias("approx_headings"))
    )
    return counts.orderBy(F.desc("approx_headings"), F.asc("descriptor")).limit(k)


def preview_annotations(
    citations: DataFrame, vocabulary: Vocabulary, n: int = 100, root: str | None = None
) -> DataFrame:
    """Up to ``n`` annotation rows, optionally below ``root``, for a quick look."""
    return annotate(citations, vocabulary, root=root).limit(n)
