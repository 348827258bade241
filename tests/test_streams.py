"""Streaming jobs fed file by file, stopped and restarted part way, end with
exactly the batch jobs' answers."""

import os
import shutil

from pyspark.sql import functions as F

from citetree.operators.annotate import annotate
from citetree.operators.history import current_citations
from citetree.operators.report import subtree_report
from citetree.operators.vocabulary import Vocabulary
from citetree.plans.current_table import read_current
from citetree.streaming.subtree_counts import read_current_report
from citetree.streaming.daily_counts import read_daily_node_counts, start_daily_node_counts
from citetree.streaming.merge_stream import start_current_table_stream
from citetree.streaming.subtree_counts import start_subtree_count_stream
from tests.helpers import rows_of_spark


def _per_file(df, out):
    """One parquet file per source_file, returned in delivery order."""
    df.select("*", F.col("source_file").alias("delivery")).repartition("delivery").write.partitionBy("delivery").parquet(out)
    files = {}
    for name in os.listdir(out):
        if name.startswith("delivery="):
            part = [p for p in os.listdir(os.path.join(out, name)) if p.endswith(".parquet")][0]
            files[name.split("=", 1)[1]] = os.path.join(out, name, part)
    return files


def _land(files, order, landing, lo, hi):
    os.makedirs(landing, exist_ok=True)
    for i in range(lo, hi):
        if order[i] in files:
            target = os.path.join(landing, order[i] + ".parquet")
            shutil.copyfile(files[order[i]], target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _order(cit):
    rows = cit.groupBy("source_file").agg(F.max("loaded_at").alias("t")).orderBy("t", "source_file").collect()
    return [r.source_file for r in rows]


def test_report_and_daily_streams_match_batch(spark, odd, scratch):
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    vocab = Vocabulary(spark.read.parquet(f"{odd}/descriptor_tree.parquet"))
    files, order = _per_file(cit, os.path.join(scratch, "files")), _order(cit)
    landing = os.path.join(scratch, "landing")
    report_dir, daily_dir = os.path.join(scratch, "report"), os.path.join(scratch, "daily")
    half = len(order) // 2
    for lo, hi in ((0, half), (half, len(order))):
        _land(files, order, landing, lo, hi)
        start_subtree_count_stream(spark, landing, vocab, report_dir, os.path.join(scratch, "ck1")).awaitTermination()
        start_daily_node_counts(spark, landing, vocab, daily_dir, os.path.join(scratch, "ck2")).awaitTermination()
    assert rows_of_spark(read_current_report(spark, report_dir)) == rows_of_spark(subtree_report(cit, vocab))
    ann = annotate(cit, vocab, carry=("loaded_at",), root="A11")
    daily = ann.groupBy(F.to_date("loaded_at").alias("day"), "tree_number").agg(F.count_distinct("pmid").alias("citation_count"))
    assert rows_of_spark(read_daily_node_counts(spark, daily_dir)) == rows_of_spark(daily)


def test_merge_stream_matches_full_replay(spark, odd, scratch):
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    dels = spark.read.parquet(f"{odd}/citation_deletes.parquet")
    files, notes, order = _per_file(cit, os.path.join(scratch, "f")), _per_file(dels, os.path.join(scratch, "n")), _order(cit)
    landing, notices, table = (os.path.join(scratch, n) for n in ("landing", "notices", "table"))
    os.makedirs(notices, exist_ok=True)
    half = len(order) // 2
    for lo, hi in ((0, half), (half, len(order))):
        _land(files, order, landing, lo, hi)
        _land(notes, order, notices, lo, hi)
        start_current_table_stream(spark, landing, notices, table, os.path.join(scratch, "ck")).awaitTermination()
    assert rows_of_spark(read_current(spark, table)) == rows_of_spark(current_citations(cit, dels))


def test_annotation_stream_skips_files_already_logged(spark, scratch):
    from citetree.plans import file_jobs
    from citetree.sources.annotation_csv import read_annotations
    from citetree.streaming.annotate_stream import start_annotation_stream
    from tests.files import write_gz
    from tests.test_golden import CITATIONS, VOCABULARY

    landing = os.path.join(scratch, "landing")
    xml = write_gz(landing, "set.xml.gz", CITATIONS)
    vocab = file_jobs.load_vocabulary(spark, write_gz(os.path.join(scratch, "v"), "tree.csv.gz", VOCABULARY))
    out = os.path.join(scratch, "ann")
    file_jobs.annotate_pending_files(spark, xml, vocab, out)
    assert read_annotations(spark, out).count() == 24
    # A stream over the same landed file (as after losing its checkpoint) finds it logged.
    start_annotation_stream(spark, landing, vocab, out, os.path.join(scratch, "ck")).awaitTermination()
    assert read_annotations(spark, out).count() == 24
