"""Maintain the current citation table as files land.

Records and deletion notices land in two folders (a delivered file's records
in one, its notices in the other) and are read as two streams of replay
events. Because the merge keeps the greatest event per key and tombstones
stay in the state, it does not matter which micro-batch a file's records or
notices fall into: the final table is the same. Each batch adds an increment of
its own size; merging a replayed batch once more changes no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citetree.operators.history import replay_events
from citetree.plans.current_table import merge_events
from citetree.schemas import CITATION_DELETES
from citetree.streaming.sources import ANY_AGE, FILES_PER_BATCH, citation_table_stream, trigger_options


def start_current_table_stream(
    spark: SparkSession,
    landing: str,
    notices: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    records = citation_table_stream(spark, landing, files_per_batch)
    notes = spark.readStream.schema(CITATION_DELETES).options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE).parquet(notices)
    events = replay_events(records, notes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_events(spark, table, batch)

    return (
        events.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
