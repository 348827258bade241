"""The vocabulary tree file: gzipped, headerless CSV of descriptor, name,
tree number and an optional fourth field.

Standard CSV rules apply: a field is quoted when it contains a comma, and a
doubled quote inside a quoted field is one literal quote. Surrounding spaces
are kept. Line numbers are file positions, computed without funnelling the
file through one task or the driver (see ``number_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citetree.schemas import VOCABULARY_FIELDS

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def number_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every physical line of text files with its 1-based position (``line_no``).

    Within a scan partition, ``monotonically_increasing_id`` is consecutive and
    follows file order, and each file split is identified by its path and byte
    offset. Positions come from per-split counts turned into running offsets
    over the small table of splits. Several files are numbered one after the
    other in path order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_before")
    )
    return raw.join(F.broadcast(splits), ["_file", "_block"]).select(
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), "value"
    )


def read_vocabulary_csv(
    spark: SparkSession, path: str | list[str], keep_blank: bool = False, with_extra: bool = False
) -> DataFrame:
    """Typed vocabulary lines ``line_no, descriptor, name, tree_number`` (+ ``extra``).

    A line whose three fields are all empty is blank and skipped unless
    ``keep_blank``; it still occupies its line number.
    """
    parsed = number_lines(spark, path).select(
        "line_no", F.from_csv("value", VOCABULARY_FIELDS.simpleString(), CSV_OPTIONS).alias("f")
    )
    lines = parsed.select("line_no", "f.descriptor", "f.name", "f.tree_number", "f.extra")
    if not keep_blank:
        lines = lines.where(
            F.col("descriptor").isNotNull() | F.col("name").isNotNull() | F.col("tree_number").isNotNull()
        )
    return lines if with_extra else lines.drop("extra")
