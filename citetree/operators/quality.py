"""Record-level checks: what makes a citation record unfit for annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.operators.history import distinct_positions
from citetree.operators.vocabulary import DESCRIPTOR_ID_PATTERN, Vocabulary

# Record problems, in the order they are reported.
REASONS = ("null_pmid", "null_descriptor", "malformed_descriptor", "bad_major_topic")


def record_problems() -> F.Column:
    """Problems of a record as an array of ``reason, bad_headings``, empty for a clean one.

    Headings are checked inside each record's array, so none is exploded or shuffled."""
    h = F.coalesce(F.col("headings"), F.array())

    def count_where(pred) -> F.Column:
        return F.size(F.filter(h, pred))

    reasons = F.array(
        F.when(F.col("pmid").isNull(), F.struct(F.lit("null_pmid").alias("reason"), F.lit(0).alias("bad_headings"))),
        *[
            F.when(n > 0, F.struct(F.lit(name).alias("reason"), n.alias("bad_headings")))
            for name, n in (
                ("null_descriptor", count_where(lambda x: x["descriptor"].isNull())),
                (
                    "malformed_descriptor",
                    count_where(lambda x: x["descriptor"].isNotNull() & ~x["descriptor"].rlike(DESCRIPTOR_ID_PATTERN)),
                ),
                (
                    "bad_major_topic",
                    count_where(lambda x: x["major_topic"].isNull() | ~x["major_topic"].isin("Y", "N")),
                ),
            )
        ],
    )
    return F.array_compact(reasons)


def explode_problems(records: DataFrame, reasons: str | F.Column = "reasons") -> DataFrame:
    """One row per (record, reason): ``source_file, file_pos, pmid, reason, bad_headings``."""
    rows = records.select("source_file", "file_pos", "pmid", F.explode(reasons).alias("r"))
    return rows.select("source_file", "file_pos", "pmid", "r.reason", F.col("r.bad_headings").cast("int").alias("bad_headings"))


def citation_problems(citations: DataFrame) -> DataFrame:
    """Problems of every record. Copies of a position count as one record; they are
    removed from the few rows with problems, not from all records."""
    return explode_problems(citations, record_problems()).dropDuplicates(["source_file", "file_pos", "reason"])


def split_clean_and_rejected(citations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean records (no problem) and rejected records with their reasons."""
    checked = citations.withColumn("reasons", record_problems())
    clean = distinct_positions(checked.where(F.size("reasons") == 0).drop("reasons"))
    return clean, distinct_positions(checked.where(F.size("reasons") > 0))


def write_validated(citations: DataFrame, clean_path: str, quarantine_path: str, mode: str = "error") -> None:
    """Write clean records to one table and rejected ones, with reasons, to a quarantine table."""
    clean, rejected = split_clean_and_rejected(citations)
    clean.write.mode(mode).parquet(clean_path)
    rejected.write.mode(mode).parquet(quarantine_path)


def heading_counts(citations: DataFrame) -> F.Column:
    """Number of heading elements, 0 for an empty list, null for a null list."""
    return F.when(F.col("headings").isNotNull(), F.size("headings"))


def headings_histogram(citations: DataFrame) -> DataFrame:
    return citations.groupBy(heading_counts(citations).cast("int").alias("heading_count")).agg(
        F.count(F.lit(1)).alias("records")
    )


def repeated_headings(citations: DataFrame) -> DataFrame:
    """Per record and descriptor named by more than one of its headings.

    Only records that name one twice leave the scan."""
    known = F.filter("headings.descriptor", lambda d: d.isNotNull())
    recs = citations.select("source_file", "file_pos", "pmid", known.alias("ds")).where(F.size("ds") > F.size(F.array_distinct("ds")))
    named = distinct_positions(recs).select("*", F.explode(F.array_distinct("ds")).alias("descriptor"))
    times = F.size(F.filter("ds", lambda d: d == F.col("descriptor")))
    return named.select("source_file", "file_pos", "pmid", "descriptor", times.alias("occurrences")).where(F.col("occurrences") > 1)


def unknown_descriptors(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Heading descriptor values the vocabulary does not know (null as one
    group), how often they occur, and whether trimming and upper-casing would
    make them known."""
    values = citations.select("pmid", F.explode("headings.descriptor").alias("descriptor"))
    known = vocabulary.known_descriptors
    unknown = values.join(known, "descriptor", "left_anti")
    agg = unknown.groupBy("descriptor").agg(
        F.count(F.lit(1)).alias("headings"), F.count_distinct("pmid").alias("citations")
    )
    repaired = F.upper(F.regexp_replace("descriptor", r"^\s+|\s+$", ""))
    fix = known.select(F.col("descriptor").alias("fixed"), F.lit(True).alias("fixable"))
    return agg.join(fix, repaired == F.col("fixed"), "left").select(
        "descriptor", "headings", "citations", F.coalesce("fixable", F.lit(False)).alias("fixable")
    )


def file_run_summary(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per delivered file: records, records without headings, records without
    pmid, headings, unusable headings, annotations produced and citations.

    Annotations are counted as the closure size of each usable heading, so the
    annotation rows themselves are never generated.
    """
    rec = citations.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.coalesce(F.size("headings"), F.lit(0)) <= 0, 1)).alias("records_without_headings"),
        F.count(F.when(F.col("pmid").isNull(), 1)).alias("null_pmid_records"),
        F.sum(F.coalesce(F.when(F.col("headings").isNotNull(), F.size("headings")), F.lit(0))).alias("headings"),
        F.count_distinct("pmid").alias("citations"),
    )
    sizes = vocabulary.closure.groupBy("descriptor").agg(F.count(F.lit(1)).alias("nodes"))
    heads = citations.select("source_file", "pmid", F.explode("headings.descriptor").alias("descriptor"))
    per_file = (
        heads.join(vocabulary.side(sizes), "descriptor", "left")
        .groupBy("source_file")
        .agg(
            F.count(F.when(F.col("nodes").isNull(), 1)).alias("unknown_headings"),
            F.sum(F.when(F.col("pmid").isNotNull(), F.col("nodes"))).alias("annotations"),
        )
    )
    return rec.join(per_file, "source_file", "left").select(
        "source_file",
        "loaded_at",
        "records",
        "records_without_headings",
        "null_pmid_records",
        F.col("headings").cast("bigint").alias("headings"),
        F.coalesce("unknown_headings", F.lit(0)).cast("bigint").alias("unknown_headings"),
        F.coalesce("annotations", F.lit(0)).cast("bigint").alias("annotations"),
        "citations",
    )
