"""Size checks before broadcasting, and spreading of under-split scans.

The vocabulary and everything derived from it (closures, names) is bounded by
the size of the vocabulary, not by the number of citations. It is still
counted before being broadcast: a side over the limit is joined with a
shuffle instead, so a bigger vocabulary degrades speed, never correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a vocabulary-derived side that may be broadcast. A closure row is a
# descriptor id plus a path (well under 100 bytes), so the limit keeps a
# broadcast side below roughly 200 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Exact row count if it is at most ``limit``, else None (scans at most limit+1 rows)."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_bounded(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows; otherwise
    return it unmarked so Spark plans a shuffle join (AQE may still convert it)."""
    return F.broadcast(df) if row_count_at_most(df, limit) is not None else df


def spread_partitions(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin repartition a scan that yields fewer partitions than the
    cluster can run at once (one unsplittable gzip file, a single parquet row
    group). A scan of many files already has enough partitions and is
    returned unchanged, so large inputs pay no extra shuffle."""
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
