"""Per arrival day (UTC calendar day of ``loaded_at``), distinct citations
delivered under each node below a root.

Files may land in any order of days, so nothing is dropped as late. Each batch
writes its distinct (day, node, pmid) rows as a committed batch of the output
folder (``citetree.sources.commit_log``); readers count distinct pmids over all
batches, which a replayed batch doesn't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citetree.operators.annotate import annotate
from citetree.operators.vocabulary import Vocabulary
from citetree.sources.commit_log import next_batch, read_batches, write_batch
from citetree.streaming.sources import FILES_PER_BATCH, citation_table_stream, trigger_options


def start_daily_node_counts(
    spark: SparkSession,
    landing: str,
    vocabulary: Vocabulary,
    output: str,
    checkpoint: str,
    root: str = "A11",
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    # The closure is small and reused by every micro-batch: keep it cached.
    vocabulary.closure_under(root).persist()
    records = citation_table_stream(spark, landing, files_per_batch).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    )
    ann = annotate(records, vocabulary, carry=("day",), root=root)
    delivered = ann.select("day", "tree_number", "pmid")

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), output, next_batch(spark, output))

    return (
        delivered.writeStream
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_daily_node_counts(spark: SparkSession, output: str) -> DataFrame:
    delivered = read_batches(spark, output).select("day", "tree_number", "pmid").distinct()
    return delivered.groupBy("day", "tree_number").agg(F.count("*").alias("citation_count"))
