"""Keep the subtree report current while citation files stream in.

A citation counts once per node, with the first file that brings it there. Each
batch therefore looks up which descriptors its citations had in earlier batches,
and writes how many citations each of its files adds to each node. Their sum is the
report, which every batch publishes whole (one ordered CSV file, with names) as a new
committed batch of the report folder; ``read_current_report`` returns the newest one
and ``read_report_updates`` what each file added. Nothing is overwritten.

What was counted is kept as committed batches (``citetree.sources.commit_log``)
next to the stream's progress in the checkpoint folder: one row per citation and
descriptor below the root, on disk rather than in the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citetree.operators.annotate import attach_nodes, heading_rows
from citetree.operators.report import attach_names
from citetree.operators.vocabulary import Vocabulary
from citetree.sources.commit_log import attempt_path, latest_batch_path, log_commit, new_attempt, next_batch, read_batches, write_batch
from citetree.sources.report_csv import read_report, write_report
from citetree.sources.tables import exists
from citetree.streaming.sources import FILES_PER_BATCH, arrival, citation_table_stream, trigger_options

_HEADINGS, _ADDED = "counted/headings", "counted/added"


def start_subtree_count_stream(
    spark: SparkSession,
    landing: str,
    vocabulary: Vocabulary,
    report_folder: str,
    checkpoint: str,
    root: str = "A11",
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    checkpoint = checkpoint.rstrip("/")
    if exists(spark, f"{checkpoint}/state"):
        raise ValueError(f"{checkpoint} keeps its counts in a state store, which this stream can't continue: start a new checkpoint")
    # The closure is small and reused by every micro-batch: keep it cached.
    closure = vocabulary.closure_under(root).persist()
    below = vocabulary.side(closure.select("descriptor").distinct())
    records = citation_table_stream(spark, landing, files_per_batch).select("pmid", "headings", F.struct(*arrival()).alias("arrival"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        headings = heading_rows(batch, carry=["arrival"]).join(below, "descriptor", "left_semi")
        brought = headings.groupBy("pmid", "descriptor").agg(F.min("arrival").alias("arrival")).persist()
        try:
            write_batch(brought.select("pmid", "descriptor"), f"{checkpoint}/{_HEADINGS}", batch_id)
            # Earlier headings of the same citations have no arrival; a node they reach is counted already.
            earlier = read_batches(spark, f"{checkpoint}/{_HEADINGS}").where(F.col("batch") < batch_id)
            known = earlier.join(brought.select("pmid").distinct(), "pmid", "left_semi").select("pmid", "descriptor", F.lit(None).alias("arrival"))
            reached = attach_nodes(brought.unionByName(known), vocabulary.side(closure)).groupBy("tree_number", "pmid")
            first = reached.agg(F.min("arrival").alias("arrival"), F.max(F.col("arrival").isNull()).alias("counted"))
            added = first.where(~F.col("counted")).groupBy("arrival.landed_at", "arrival.file", "tree_number").agg(F.count("*").alias("added"))
            write_batch(added, f"{checkpoint}/{_ADDED}", batch_id)
        finally:
            brought.unpersist()
        counts = read_report_updates(spark, checkpoint).groupBy("tree_number").agg(F.sum("added").alias("citation_count"))
        report = attach_names(counts, vocabulary).select("tree_number", "name", "citation_count")
        number, attempt = next_batch(spark, report_folder), new_attempt()
        write_report(report, attempt_path(report_folder, number, attempt), mode="error")
        log_commit(spark, report_folder, number, attempt)

    return (
        records.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_report_updates(spark: SparkSession, checkpoint: str) -> DataFrame:
    """How many citations each file added to each node: ``batch, landed_at, file, tree_number, added``.

    The sum over all files up to one is the report as it was after that file."""
    return read_batches(spark, f"{checkpoint.rstrip('/')}/{_ADDED}").select("batch", "landed_at", "file", "tree_number", "added")


def read_current_report(spark: SparkSession, report_folder: str) -> DataFrame:
    """The newest committed report of the folder."""
    return read_report(spark, latest_batch_path(spark, report_folder))
