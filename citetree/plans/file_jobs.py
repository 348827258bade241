"""Jobs over delivered files: citation XML in, annotation and report CSV out.

Job one (``annotate_files``) reads citation XML and the vocabulary CSV and
appends annotations to an annotation folder; ``annotate_pending_files`` is its
restartable form. Job two (``report_from_folder``) reads an annotation folder
back and writes one ordered report file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.operators import report as rep
from citetree.operators import vocabulary as voc
from citetree.operators.annotate import annotate, heading_rows
from citetree.operators.vocabulary import Vocabulary
from citetree.sources.annotation_csv import read_annotations, uncommitted_files, write_annotation_run
from citetree.sources.citation_xml import list_input_files, read_citations
from citetree.sources.report_csv import write_report, write_reports_per_root
from citetree.sources.vocabulary_csv import read_vocabulary_csv


def load_vocabulary(spark: SparkSession, vocabulary_path: str) -> Vocabulary:
    """The vocabulary from its CSV file, or from a folder written by
    ``Vocabulary.save`` (closure and names precomputed).

    A CSV file is parsed and numbered once and its lines are kept cached:
    every derived side (bound, closure, names) reads them again. The lines are
    bounded by the vocabulary; a lost cache block is rebuilt from the file. A
    folder that lacks one of its tables is an error."""
    path = spark._jvm.org.apache.hadoop.fs.Path(vocabulary_path)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return Vocabulary(read_vocabulary_csv(spark, vocabulary_path).persist(StorageLevel.MEMORY_AND_DISK))
    return Vocabulary.load(spark, vocabulary_path)


def quarantine_null_pmid(records: DataFrame, quarantine: str | None) -> DataFrame:
    """Append records without a pmid to ``quarantine`` (parquet) and return the others."""
    if quarantine is not None:
        records.where(F.col("pmid").isNull()).write.mode("append").parquet(quarantine)
    return records.where(F.col("pmid").isNotNull())


def citation_headings(spark: SparkSession, citations_path: str | list[str], quarantine: str | None = None) -> DataFrame:
    """Citation XML flattened to ``pmid, descriptor, major_topic``, one row per
    heading element of every record with a pmid."""
    records = quarantine_null_pmid(read_citations(spark, citations_path), quarantine)
    return heading_rows(records)


def annotate_files(
    spark: SparkSession,
    citations_path: str | list[str],
    vocabulary: Vocabulary,
    output: str,
    quarantine: str | None = None,
    input_files: list[str] | None = None,
) -> str:
    """Job one: annotate citation XML files and append the rows as one run of
    the annotation folder. Returns the run id.

    With a quarantine folder the parsed records are kept (memory, then disk)
    so the XML is parsed once for both outputs.
    """
    records = read_citations(spark, citations_path)
    files = input_files if input_files is not None else list_input_files(spark, citations_path)
    if quarantine is not None:
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = quarantine_null_pmid(records, quarantine)
        return write_annotation_run(annotate(usable, vocabulary), output, files)
    finally:
        if quarantine is not None:
            records.unpersist()


def _chunks(items: list[str], size: int | None) -> Iterable[list[str]]:
    if not size:
        yield items
        return
    for i in range(0, len(items), size):
        yield items[i : i + size]


def annotate_pending_files(
    spark: SparkSession,
    citations_path: str | list[str],
    vocabulary: Vocabulary,
    output: str,
    quarantine: str | None = None,
    files_per_run: int | None = 200,
    max_runs: int | None = None,
) -> list[str]:
    """Restartable job one: annotate only input files the folder's run log
    does not list yet, ``files_per_run`` files per committed run (None: all
    pending files in one run). A failure loses at most one run's work.

    A file is complete once its run is logged; output of a run that stopped
    earlier is not in the log, so readers ignore it and this call redoes those
    files. Files added to the input since the last call are picked up.
    ``max_runs`` stops after that many runs (for bounded catch-up windows).
    Returns the ids of the runs it committed.
    """
    pending = uncommitted_files(spark, output, list_input_files(spark, citations_path))
    runs: list[str] = []
    for chunk in _chunks(pending, files_per_run):
        if not chunk or (max_runs is not None and len(runs) >= max_runs):
            break
        runs.append(annotate_files(spark, chunk, vocabulary, output, quarantine, input_files=chunk))
    return runs


def report_from_folder(
    spark: SparkSession,
    annotations_folder: str,
    vocabulary: Vocabulary,
    report_folder: str | None = None,
    root: str = "A11",
) -> DataFrame:
    """Job two: read the annotation folder, build the subtree report of
    ``root`` and, when a folder is given, append it as one CSV file."""
    report = rep.report_from_annotations(read_annotations(spark, annotations_folder), vocabulary, root)
    if report_folder is not None:
        write_report(report, report_folder)
    return report


def write_multi_root_reports(
    spark: SparkSession,
    citations: DataFrame,
    vocabulary: Vocabulary,
    report_folder: str,
    roots: list[str] | None = None,
) -> DataFrame:
    """Reports for several roots from one aggregate, one file per root."""
    report = rep.multi_root_report(citations, vocabulary, roots)
    write_reports_per_root(report, report_folder)
    return report


def validate_vocabulary_file(
    spark: SparkSession, vocabulary_path: str, accepted_table: str | None = None, mode: str = "error"
) -> DataFrame:
    """Check every line of the vocabulary file; optionally write the lines
    with no problem to ``accepted_table`` (parquet). Returns the problems."""
    lines = read_vocabulary_csv(spark, vocabulary_path, keep_blank=True, with_extra=True)
    problems = voc.validate_vocabulary(lines)
    if accepted_table is not None:
        accepted = lines.join(problems.select("line_no").distinct(), "line_no", "left_anti")
        accepted.drop("extra").write.mode(mode).parquet(accepted_table)
    return problems
