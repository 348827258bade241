"""Near-duplicate citations by their descriptor sets (Jaccard similarity).

Two candidate generators are available; both verify every candidate with its
exact Jaccard, so no false pair is returned.

Prefix filtering (the default) is exact. Order descriptors globally from the
rarest to the most common; for a threshold t, a set s is represented by its
first |s| - ceil(t |s|) + 2 descriptors in that order. Two sets with Jaccard
at least t always share two of those prefix descriptors, so joining on pairs of
them (plus a size filter) finds every qualifying pair. There are far more pairs
than descriptors, and prefixes hold the rarest ones, so the groups joined are
small even when a few descriptors sit on most citations.

MinHash banding (``method="minhash"``) is the approximate alternative:

Locality-sensitive hashing with MinHash: each distinct descriptor set gets a
signature of ``bands * rows`` minimum hashes, computed inside the row with
higher-order functions (no explode, no shuffle). Sets that agree on all
``rows`` values of any band become candidates; every candidate pair is then
verified with its exact Jaccard, so no false pair is returned. With 20 bands
of 8 rows a pair at Jaccard 0.8 is found with probability
1 - (1 - 0.8**8)**20 ~ 0.97, and higher above it.

Citations with identical sets are collapsed to one set first: they are
similar to each other with Jaccard 1, and hashing work is done once per
distinct set. Pairs between members of the same set, and between members of
two similar sets, are the result itself and are produced by joins on set ids;
a set shared by very many citations is a skewed join key, which adaptive
execution splits across tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citetree.operators.analysis import descriptor_sets, pairs_of
from citetree.operators.vocabulary import Vocabulary


def minhash_signature(items: Column, num_hashes: int) -> Column:
    """Array of ``num_hashes`` minimum 64-bit hashes over the items of an array."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(items, lambda x: F.xxhash64(x, i))),
    )


def band_keys(signature: Column, bands: int, rows: int) -> Column:
    """One hash per band of ``rows`` consecutive signature values, tagged with the band."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(b, F.slice(signature, b * rows + 1, rows)).alias("key")),
    )


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_sets(sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 8) -> DataFrame:
    """Pairs of distinct sets ``(set_a, set_b, jaccard)`` with set_a < set_b and
    exact Jaccard at least ``threshold``. ``sets`` has ``set_id, ds`` (one row
    per distinct sorted array)."""
    # Signatures cost CPU, not bytes: spread the (small in bytes) set table over
    # the configured shuffle partitions so adaptive coalescing does not pack it
    # into a few tasks.
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = sets.repartition(partitions, "set_id")
    sig = sets.select("set_id", "ds", minhash_signature(F.col("ds"), bands * rows).alias("sig"))
    keyed = sig.select("set_id", F.explode(band_keys(F.col("sig"), bands, rows)).alias("k")).select(
        "set_id", "k.band", "k.key"
    )
    left = keyed.select(F.col("set_id").alias("set_a"), "band", "key")
    right = keyed.select(F.col("set_id").alias("set_b"), "band", "key")
    candidates = (
        left.join(right, ["band", "key"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    )
    arrays = sets.select("set_id", "ds")
    verified = (
        candidates.join(arrays.withColumnRenamed("set_id", "set_a").withColumnRenamed("ds", "ds_a"), "set_a")
        .join(arrays.withColumnRenamed("set_id", "set_b").withColumnRenamed("ds", "ds_b"), "set_b")
        .select("set_a", "set_b", jaccard(F.col("ds_a"), F.col("ds_b")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    return verified


def prefix_candidates(ordered: DataFrame, threshold: float) -> DataFrame:
    """Distinct ``set_a < set_b`` that share two prefix items and have fitting sizes.

    ``ordered`` has ``set_id, n`` and ``items``, the set from its rarest to its most
    common item. Where the threshold asks for one shared item only (very small
    sets), every item is a key by itself."""
    # The small tolerance can only lengthen a prefix or widen the size filter,
    # so rounding never loses a pair; verification removes any extra one.
    eps = F.lit(1e-9)
    needed = F.ceil(F.col("n") * F.lit(threshold) - eps).cast("int")
    single = F.transform("items", lambda x: F.struct(x.alias("a"), x.alias("b")))
    keys = pairs_of(F.slice("items", 1, F.col("n") - needed + 2))
    keys = F.when(needed <= 1, F.concat(keys, single)).otherwise(keys)
    keyed = ordered.select("set_id", "n", F.explode(keys).alias("key")).select("set_id", "n", "key.*")
    left = keyed.select(F.col("set_id").alias("set_a"), F.col("n").alias("n_a"), "a", "b")
    right = keyed.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), "a", "b")
    return (
        left.join(right, ["a", "b"])
        .where(
            (F.col("set_a") < F.col("set_b"))
            & (F.col("n_a") >= F.col("n_b") * F.lit(threshold) - eps)
            & (F.col("n_b") >= F.col("n_a") * F.lit(threshold) - eps)
        )
        .select("set_a", "set_b")
        .distinct()
    )


def prefix_filter_pairs(sets: DataFrame, vocabulary: Vocabulary, threshold: float = 0.8) -> DataFrame:
    """Exact pairs of distinct sets ``(set_a, set_b, jaccard)`` with
    set_a < set_b and Jaccard at least ``threshold``, by prefix filtering.
    ``sets`` has ``set_id, ds`` (one row per distinct sorted array)."""
    members = sets.select("set_id", F.size("ds").alias("n"), F.explode("ds").alias("d"))
    # Global order: rarest descriptor first, ties by id. One row per descriptor.
    freq = members.groupBy("d").agg(F.count(F.lit(1)).alias("f"))
    ranked_d = vocabulary.side(
        freq.select("d", F.row_number().over(Window.orderBy("f", "d")).alias("r"))
    )
    ordered = (
        members.join(ranked_d, "d")
        .groupBy("set_id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("r", "d"))).alias("o"))
    )
    candidates = prefix_candidates(ordered.select("set_id", "n", F.col("o.d").alias("items")), threshold)
    arrays = sets.select("set_id", "ds")
    return (
        candidates.join(arrays.withColumnRenamed("set_id", "set_a").withColumnRenamed("ds", "ds_a"), "set_a")
        .join(arrays.withColumnRenamed("set_id", "set_b").withColumnRenamed("ds", "ds_b"), "set_b")
        .select("set_a", "set_b", jaccard(F.col("ds_a"), F.col("ds_b")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )


def similar_citations(
    citations: DataFrame,
    vocabulary: Vocabulary,
    threshold: float = 0.8,
    min_set_size: int = 5,
    method: str = "prefix",
    bands: int = 20,
    rows: int = 8,
) -> DataFrame:
    """Pairs ``pmid_a < pmid_b`` whose known-descriptor sets (at least
    ``min_set_size`` each) have exact Jaccard at least ``threshold``.

    ``method="prefix"`` returns every such pair; ``method="minhash"`` returns
    most of them (about 97 % at the threshold with the default bands)."""
    # Members feed the distinct sets and both sides of the pair expansion, so
    # they are kept (memory, then disk) instead of being rebuilt from the scan.
    members = (
        descriptor_sets(citations, vocabulary)
        .where(F.size("ds") >= min_set_size)
        .select("pmid", "ds", F.sha2(F.array_join("ds", "\u0001"), 256).alias("set_id"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sets = members.select("set_id", "ds").dropDuplicates(["set_id"])
    if method == "prefix":
        pairs = prefix_filter_pairs(sets, vocabulary, threshold)
    elif method == "minhash":
        pairs = similar_sets(sets, threshold, bands, rows)
    else:
        raise ValueError(f"unknown method {method!r}")
    ids = members.select("set_id", "pmid")
    across = (
        pairs.join(ids.withColumnRenamed("set_id", "set_a").withColumnRenamed("pmid", "p"), "set_a")
        .join(ids.withColumnRenamed("set_id", "set_b").withColumnRenamed("pmid", "q"), "set_b")
        .select(F.least("p", "q").alias("pmid_a"), F.greatest("p", "q").alias("pmid_b"), "jaccard")
    )
    same = (
        ids.withColumnRenamed("pmid", "pmid_a")
        .join(ids.withColumnRenamed("pmid", "pmid_b"), "set_id")
        .where(F.col("pmid_a") < F.col("pmid_b"))
        .select("pmid_a", "pmid_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same)
