"""Report files: headerless CSV, one file per run, rows in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.schemas import REPORT

REPORT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT.fields)
_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report(report: DataFrame, folder: str, mode: str = "append", count_col: str = "citation_count") -> None:
    """Append the report as exactly one headerless CSV file, highest count
    first, ties by tree number. The report has one row per node, so it is
    bounded by the vocabulary; gathering it into one task is safe."""
    (
        report.repartition(1)
        .sortWithinPartitions(F.desc(count_col), F.asc("tree_number"))
        .write.mode(mode)
        .options(**_CSV)
        .csv(folder)
    )


def write_reports_per_root(report: DataFrame, folder: str, mode: str = "append") -> None:
    """One report file per root: ``folder/root=<root>/part-*.csv``, each in
    report order. Rows of a root go to one task (bounded by the vocabulary)."""
    (
        report.repartition("root")
        .sortWithinPartitions("root", F.desc("citation_count"), F.asc("tree_number"))
        .write.mode(mode)
        .partitionBy("root")
        .options(**_CSV)
        .csv(folder)
    )


def read_report(spark, folder: str, ddl: str = REPORT_DDL) -> DataFrame:
    return spark.read.schema(ddl).options(**_CSV).csv(folder)


def read_reports_per_root(spark, folder: str) -> DataFrame:
    """Reports of all roots as written by ``write_reports_per_root``, with their ``root``."""
    rows = spark.read.schema(f"{REPORT_DDL}, root STRING").options(**_CSV).csv(folder)
    return rows.select("root", *REPORT.fieldNames())
