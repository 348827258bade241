"""Annotate citation XML files continuously as they land.

Each micro-batch (the files that have landed since the last) is parsed once, its records without a
pmid go to the quarantine folder and its annotations become one run of the
annotation folder, recorded in the folder's run log like a batch run. A batch
replayed after a stop skips files the log already lists, so every file's rows
appear exactly once and nothing is overwritten. The annotation folder stays
readable by ``read_annotations``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citetree.operators.annotate import annotate
from citetree.operators.vocabulary import Vocabulary
from citetree.sources.annotation_csv import new_run_id, uncommitted_files, write_annotation_run
from citetree.sources.citation_xml import canonical_path
from citetree.streaming.sources import FILES_PER_BATCH, citation_xml_stream, trigger_options


def start_annotation_stream(
    spark: SparkSession,
    landing: str,
    vocabulary: Vocabulary,
    output: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    # The closure is small and reused by every micro-batch: keep it cached.
    vocabulary.closure.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The files of one micro-batch: bounded by files_per_batch.
            paths = {r.source_path for r in batch.select("source_path").distinct().collect()}
            pending = uncommitted_files(spark, output, sorted(paths))
            if not pending:
                return
            rows = batch.where(F.col("source_path").isin(pending))
            run = new_run_id()
            if quarantine is not None:
                rows.where(F.col("pmid").isNull()).write.mode("error").parquet(f"{quarantine}/run={run}")
            usable = rows.where(F.col("pmid").isNotNull())
            files = [canonical_path(p) for p in pending]
            write_annotation_run(annotate(usable, vocabulary), output, files, run=run)
        finally:
            batch.unpersist()

    return (
        citation_xml_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
