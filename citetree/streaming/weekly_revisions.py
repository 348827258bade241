"""Citation revisions per revision week (weeks start on Monday) while files
stream in, with late records dropped.

The event time is ``date_revised``. The watermark before a file is the
greatest date seen in all files that landed earlier minus the allowed lateness; a
record dated earlier than that is late. Spark's built-in watermark filters late
rows with the watermark of the batch before, so this job applies the rule itself,
file by file, however many files a batch holds: each batch writes the maximum date
and late count of its files, and its kept rows reduced to (week, pmid, records), as committed batches
(``citetree.sources.commit_log``). Batches are numbered in the order of writing
and keep the id of the stream they came from. So a replayed batch counts once
and sees the same watermark, and another stream can continue the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citetree.sources.commit_log import batch_of_source, read_batches, write_batch
from citetree.streaming.sources import FILES_PER_BATCH, arrival, citation_table_stream, stream_id, trigger_options


def _earlier_max_date(spark: SparkSession, state: str, batch_id: int) -> dt.date | None:
    try:
        maxima = read_batches(spark, f"{state}/max_date")
    except FileNotFoundError:
        return None
    row = maxima.where(F.col("batch") < batch_id).agg(F.max("max_date").alias("m")).first()
    return None if row is None else row.m


def start_weekly_revisions(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    lateness_days: int = 30,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    records = citation_table_stream(spark, landing, files_per_batch).select("pmid", "date_revised", *arrival())

    def process(batch: DataFrame, batch_id: int) -> None:
        source = f"{stream_id(spark, checkpoint)}/{batch_id}"
        number = batch_of_source(spark, f"{state}/max_date", source)
        seen = _earlier_max_date(spark, state, number)
        # One row per file of the batch: bounded by files_per_batch.
        files = batch.groupBy("landed_at", "file").agg(F.max("date_revised").alias("max_date"))
        landed_earlier = Window.orderBy("landed_at", "file").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.greatest(F.lit(seen).cast("date"), F.max("max_date").over(landed_earlier))
        watermarks = files.select("file", F.date_sub(earlier, lateness_days).alias("watermark"))
        is_late = F.coalesce(F.col("date_revised") < F.col("watermark"), F.lit(False))
        marked = batch.join(F.broadcast(watermarks), "file").select("file", "pmid", "date_revised", is_late.alias("late"))
        summary = marked.groupBy("file").agg(
            F.max("date_revised").alias("max_date"), F.count(F.when(F.col("late"), 1)).alias("late_records")
        )
        write_batch(summary, f"{state}/max_date", number, source=source)
        kept = (
            marked.where(F.col("date_revised").isNotNull() & ~F.col("late"))
            .groupBy(F.to_date(F.date_trunc("week", "date_revised")).alias("week_start"), "pmid")
            .agg(F.count(F.lit(1)).alias("records"))
        )
        write_batch(kept, f"{state}/weeks", number, source=source)

    return (
        records.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_weekly_revisions(spark: SparkSession, state: str) -> DataFrame:
    weeks = read_batches(spark, f"{state}/weeks")
    return weeks.groupBy("week_start").agg(
        F.sum("records").cast("bigint").alias("records"), F.count_distinct("pmid").alias("citations")
    )


def read_late_records(spark: SparkSession, state: str) -> DataFrame:
    """Late records dropped, per file."""
    files = read_batches(spark, f"{state}/max_date", schema="file STRING, max_date DATE, late_records BIGINT")
    return files.select("batch", "file", "late_records")
