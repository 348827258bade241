"""Shared scratch storage for operators that cut lineage or read a result more than once."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def buckets(spark: SparkSession, per_partition: int = 4) -> int:
    """How many hash buckets to deal packed rows to: a multiple of the shuffle
    partitions, which are set in proportion to the data."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as a table to the shared folder in ``spark.checkpoint.dir`` and read back.

    A table, unlike ``DataFrame.checkpoint``, also forgets what the optimiser
    knows of the plan, which in loops grows from round to round. Only a session
    without that setting (a single machine, as in tests) gets a folder of its
    own. The tables stay until the folder is cleaned."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-")
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
