"""Exactly-once outputs without overwriting: every attempt at writing a batch
goes to its own folder, and a commit log records attempts that finished.

Layout under a base folder: ``batch=<n>/attempt=<id>/`` data folders and the
log ``_commits`` (parquet; names starting with ``_`` are invisible to scans of
the base). A reader keeps one logged attempt per batch, so an attempt that
stopped before it was logged is ignored, and a batch replayed after a stop is
counted once even if two of its attempts were logged (both hold the same rows).
Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.sources.tables import exists

LOG = "_commits"
LOG_DDL = "batch BIGINT, attempt STRING, committed_at TIMESTAMP, source STRING"


def new_attempt() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def attempt_path(base: str, batch: int, attempt: str) -> str:
    return f"{base.rstrip('/')}/batch={batch}/attempt={attempt}"


def log_commit(spark: SparkSession, base: str, batch: int, attempt: str, source: str | None = None) -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(batch, attempt, now, source)], LOG_DDL).coalesce(1).write.mode("append").parquet(
        f"{base.rstrip('/')}/{LOG}"
    )


def read_log(spark: SparkSession, base: str) -> DataFrame | None:
    """Every logged attempt, or None if nothing was ever logged."""
    path = f"{base.rstrip('/')}/{LOG}"
    return spark.read.schema(LOG_DDL).parquet(path) if exists(spark, path) else None


def chosen_attempts(spark: SparkSession, base: str) -> DataFrame | None:
    """One logged attempt per batch (the smallest id), or None if nothing is logged."""
    log = read_log(spark, base)
    return None if log is None else log.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def next_batch(spark: SparkSession, base: str) -> int:
    """A number above all committed batches, for outputs whose order is that of writing.

    A stream's own batch ids start again with every new checkpoint, so they can't
    order the batches of an output that outlives it."""
    chosen = chosen_attempts(spark, base)
    last = None if chosen is None else chosen.agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def batch_of_source(spark: SparkSession, base: str, source: str) -> int:
    """The number under which ``source`` was written before, else the next free one.

    So a batch that is replayed after a stop keeps its place and counts once."""
    log = read_log(spark, base)
    row = None if log is None else log.where(F.col("source") == source).agg(F.min("batch")).first()
    return next_batch(spark, base) if row is None or row[0] is None else row[0]


def write_batch(
    df: DataFrame, base: str, batch: int, fmt: str = "parquet", options: dict | None = None, source: str | None = None
) -> str:
    """Write one batch's rows to a fresh attempt folder, then log it, with the ``source`` they came from."""
    attempt = new_attempt()
    df.write.mode("error").format(fmt).options(**(options or {})).save(attempt_path(base, batch, attempt))
    log_commit(df.sparkSession, base, batch, attempt, source)
    return attempt


def read_batches(
    spark: SparkSession, base: str, fmt: str = "parquet", schema: str | None = None, options: dict | None = None
) -> DataFrame:
    """Rows of every batch, one logged attempt each."""
    chosen = chosen_attempts(spark, base)
    if chosen is None:
        raise FileNotFoundError(f"no committed batch in {base}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema + ", batch BIGINT, attempt STRING")
    rows = reader.load(base.rstrip("/"))
    # The log has one row per committed batch: bounded by the number of batches.
    return rows.join(F.broadcast(chosen), ["batch", "attempt"], "left_semi")


def latest_batch_path(spark: SparkSession, base: str) -> str:
    """Folder of the newest committed batch (one logged attempt)."""
    chosen = chosen_attempts(spark, base)
    row = None if chosen is None else chosen.orderBy(F.desc("batch")).first()
    if row is None:
        raise FileNotFoundError(f"no committed batch in {base}")
    return attempt_path(base, row.batch, row.attempt)
