"""Parquet tables of citations, deletion notices and vocabulary lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.schemas import VOCABULARY
from citetree.sizing import spread_partitions


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whichever file system the path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_citations_table(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """The citations table. ``spread`` deals a scan with too few partitions to all cores, at the price of a shuffle."""
    df = read_table(spark, folder, "citations")
    return spread_partitions(df) if spread else df


def read_deletes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion notices: pmid, version, the file that carried them and when it landed."""
    return read_table(spark, folder, "citation_deletes")


def read_vocabulary_table(spark: SparkSession, folder: str, with_extra: bool = False) -> DataFrame:
    """Vocabulary lines with their line numbers (and the optional fourth field)."""
    cols = VOCABULARY.fieldNames() + (["extra"] if with_extra else [])
    return read_table(spark, folder, "descriptor_tree").select(*[F.col(c) for c in cols])
