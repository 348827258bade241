"""A backlog of landed files is worked off in one batch, with every file's own result."""

import datetime as dt
import os

from citetree.operators.vocabulary import Vocabulary
from tests.test_quality_and_streams import _land

ROW = "pmid long, pmid_version int, source_file string, file_pos int, loaded_at timestamp, headings array<struct<descriptor: string, major_topic: string>>"
TREE = [(1, "D000001", "Cells", "A11.1"), (2, "D000002", "Neurons", "A11.1.2")]


def _vocabulary(spark):
    return Vocabulary(spark.createDataFrame(TREE, "line_no long, descriptor string, name string, tree_number string"))


def _backlog(spark, folder, files):
    """Files of (pmid, descriptor) records, landed one second after another."""
    os.makedirs(folder)
    for i, records in enumerate(files):
        rows = [(p, 1, f"f{i}", n, dt.datetime(2026, 1, 1 + i), [(d, "N")]) for n, (p, d) in enumerate(records)]
        spark.createDataFrame(rows, ROW).coalesce(1).write.parquet(f"{folder}-{i}")
        part = next(p for p in os.listdir(f"{folder}-{i}") if p.endswith(".parquet"))
        os.link(f"{folder}-{i}/{part}", f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_000_000 + i, 1_000_000 + i))


def _batches(checkpoint):
    return len([n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()])


def test_annotations(spark, scratch):
    from citetree.sources.annotation_csv import read_annotations, read_run_log
    from citetree.streaming.annotate_stream import start_annotation_stream
    from tests.files import write_gz
    from tests.test_golden import CITATIONS, VOCABULARY
    from citetree.plans import file_jobs

    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    for i in range(3):
        write_gz(landing, f"{i}.xml.gz", CITATIONS)
    vocabulary = file_jobs.load_vocabulary(spark, write_gz(os.path.join(scratch, "v"), "tree.csv.gz", VOCABULARY))
    start_annotation_stream(spark, landing, vocabulary, out, checkpoint).awaitTermination()
    assert _batches(checkpoint) == 1
    assert read_annotations(spark, out).count() == 3 * 24
    assert read_run_log(spark, out).select("input_file").distinct().count() == 3


def test_daily_counts(spark, scratch):
    from citetree.streaming.daily_counts import read_daily_node_counts, start_daily_node_counts

    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    _backlog(spark, landing, [[(1, "D000001"), (2, "D000001")], [(1, "D000002")]])
    start_daily_node_counts(spark, landing, _vocabulary(spark), out, checkpoint).awaitTermination()
    assert _batches(checkpoint) == 1
    got = {(r.day.day, r.tree_number, r.citation_count) for r in read_daily_node_counts(spark, out).collect()}
    assert got == {(1, "A11.1", 2), (2, "A11.1", 1), (2, "A11.1.2", 1)}


def test_weekly_revisions_have_a_watermark_for_each_file(spark, scratch):
    from citetree.streaming.weekly_revisions import read_late_records, read_weekly_revisions, start_weekly_revisions

    landing, state, checkpoint = (os.path.join(scratch, n) for n in ("landing", "state", "checkpoint"))
    _land(spark, landing, "b1", 1, [(1, dt.date(2026, 3, 2)), (2, None)])
    _land(spark, landing, "a2", 2, [(3, dt.date(2026, 1, 1)), (4, dt.date(2026, 5, 1))])
    _land(spark, landing, "a3", 3, [(5, dt.date(2026, 3, 31)), (6, dt.date(2026, 4, 1))])
    start_weekly_revisions(spark, landing, state, checkpoint).awaitTermination()
    assert _batches(checkpoint) == 1
    assert {r.week_start for r in read_weekly_revisions(spark, state).collect()} == {dt.date(2026, 3, 2), dt.date(2026, 4, 27), dt.date(2026, 3, 30)}
    late = {os.path.basename(r.file): r.late_records for r in read_late_records(spark, state).collect()}
    assert late == {"b1.parquet": 0, "a2.parquet": 1, "a3.parquet": 1}


def test_report_is_updated_by_each_file(spark, scratch):
    from citetree.streaming.subtree_counts import read_current_report, read_report_updates, start_subtree_count_stream

    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    _backlog(spark, landing, [[(1, "D000001"), (2, "D000001")], [(1, "D000002"), (3, "D000002")]])
    start_subtree_count_stream(spark, landing, _vocabulary(spark), out, checkpoint).awaitTermination()
    assert _batches(checkpoint) == 1
    updates = {(os.path.basename(r.file), r.tree_number, r.added) for r in read_report_updates(spark, checkpoint).collect()}
    assert updates == {("0.parquet", "A11.1", 2), ("1.parquet", "A11.1", 1), ("1.parquet", "A11.1.2", 2)}
    assert {tuple(r) for r in read_current_report(spark, out).collect()} == {("A11.1", "Cells", 3), ("A11.1.2", "Neurons", 2)}


def test_current_table(spark, scratch):
    from citetree.plans.current_table import open_increments, read_current
    from citetree.schemas import CITATION_DELETES
    from citetree.streaming.merge_stream import start_current_table_stream

    landing, notices, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "notices", "table", "checkpoint"))
    _backlog(spark, landing, [[(1, "D000001"), (2, "D000001")], [(1, "D000002")]])
    spark.createDataFrame([], CITATION_DELETES).write.parquet(notices)
    start_current_table_stream(spark, landing, notices, table, checkpoint).awaitTermination()
    assert len(open_increments(spark, table)) == 1
    assert {(r.pmid, r.source_file) for r in read_current(spark, table).collect()} == {(1, "f1"), (2, "f0")}
