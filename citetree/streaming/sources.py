"""Streaming readers of landing folders."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.schemas import CITATION_XML_HEADINGS, CITATIONS
from citetree.sources.citation_xml import ROW_TAG, xml_records

# Spark skips files that are much older than the newest one seen. A landed file
# must never be skipped, whatever its modification time.
ANY_AGE = "36500d"
# Landed files that one micro-batch takes at most. A batch costs seconds however
# small it is, so a backlog is worked off in large ones, on all cores; a stream
# that has caught up gets its files one by one, as they land.
FILES_PER_BATCH = 200


def citation_xml_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Citation XML files as they land, oldest first, at most ``files_per_batch`` per batch."""
    raw = (
        spark.readStream.format("xml")
        .schema(CITATION_XML_HEADINGS)
        .option("rowTag", ROW_TAG)
        .option("mode", "FAILFAST")
        .option("ignoreSurroundingSpaces", "false")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(landing)
    )
    return xml_records(raw.select("*", F.col("_metadata.file_path").alias("source_path")))


def citation_table_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Citation record files (parquet, the ``citations`` schema) as they land."""
    return spark.readStream.schema(CITATIONS).options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE).parquet(landing)


def arrival() -> list[Column]:
    """When a record's file landed and its path: the order in which a stream takes files."""
    return [F.col("_metadata.file_modification_time").alias("landed_at"), F.col("_metadata.file_path").alias("file")]


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Identity of the stream that a checkpoint belongs to; a new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def trigger_options(available_now: bool, interval: str | None) -> dict:
    """``availableNow`` drains what has landed and stops; otherwise run every ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}
