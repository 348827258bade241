"""Records, names and files that are easily lost on the way all arrive."""

import datetime
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from citetree.operators.annotate import annotate
from citetree.operators.history import current_citations
from citetree.operators.vocabulary import Vocabulary, subtree_vocabulary_sizes, validate_vocabulary
from citetree.plans import file_jobs
from citetree.plans.current_table import merge_batch, read_current
from citetree.sources.report_csv import read_report, write_report
from citetree.streaming.daily_counts import read_daily_node_counts, start_daily_node_counts
from citetree.streaming.merge_stream import start_current_table_stream
from citetree.streaming.subtree_counts import read_current_report, start_subtree_count_stream
from citetree.streaming.weekly_revisions import read_weekly_revisions, start_weekly_revisions
from tests.helpers import rows_of_spark
from tests.test_streams import _order, _per_file


def test_streams_keep_old_files_and_any_order_of_days(spark, odd, scratch):
    """Files land latest day first, the first of them years before the others, and
    each half is read with a new checkpoint into the same output."""
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    deletes = spark.read.parquet(f"{odd}/citation_deletes.parquet")
    vocab = Vocabulary(spark.read.parquet(f"{odd}/descriptor_tree.parquet"))
    files, order = _per_file(cit, os.path.join(scratch, "files")), _order(cit)[::-1][:8]
    part = cit.where(F.col("source_file").isin(order))
    landing, notices, table = (os.path.join(scratch, x) for x in ("landing", "notices", "table"))
    os.makedirs(landing)
    for i, name in enumerate(order):
        shutil.copyfile(files[name], os.path.join(landing, f"{i}.parquet"))
        os.utime(os.path.join(landing, f"{i}.parquet"), (1_000_000 * (1 + i), 1_000_000 * (1 + i)))
    deletes.where("false").write.parquet(notices)
    merge_batch(spark, table, cit.where(~F.col("source_file").isin(order)), deletes.where("false"))
    for checkpoint in ("first", "second"):
        where = os.path.join(scratch, checkpoint)
        start_daily_node_counts(spark, landing, vocab, os.path.join(scratch, "daily"), where + "-daily", files_per_batch=3).awaitTermination()
        start_subtree_count_stream(spark, landing, vocab, os.path.join(scratch, "report"), where + "-report", files_per_batch=3).awaitTermination()
    start_current_table_stream(spark, landing, notices, table, os.path.join(scratch, "merge"), files_per_batch=4).awaitTermination()
    daily = annotate(part, vocab, carry=("loaded_at",), root="A11").groupBy(F.to_date("loaded_at").alias("day"), "tree_number")
    assert rows_of_spark(read_daily_node_counts(spark, os.path.join(scratch, "daily"))) == rows_of_spark(daily.agg(F.count_distinct("pmid").alias("citation_count")))
    counted = read_current_report(spark, os.path.join(scratch, "report")).select("tree_number", "citation_count")
    wanted = annotate(part, vocab, root="A11").groupBy("tree_number").agg(F.count_distinct("pmid").alias("citation_count"))
    assert rows_of_spark(counted) == rows_of_spark(wanted)
    assert read_current(spark, table).count() == current_citations(cit, deletes.where("false")).count()


def test_weekly_revisions_outlive_their_checkpoint(spark, scratch):
    """A second stream continues the first one's output; batches of both count, a replayed one once."""
    state = os.path.join(scratch, "state")
    for i in range(2):
        landing, checkpoint = os.path.join(scratch, f"landing{i}"), os.path.join(scratch, f"checkpoint{i}")
        rows = [(10 * i + j, datetime.date(2024, 1, 1 + 7 * i)) for j in range(5)]
        spark.createDataFrame(rows, "pmid long, date_revised date").coalesce(1).write.parquet(landing)
        start_weekly_revisions(spark, landing, state, checkpoint).awaitTermination()
        for file in ("0", ".0.crc"):  # as if the stream had stopped before it noted its batch
            os.remove(os.path.join(checkpoint, "commits", file))
        start_weekly_revisions(spark, landing, state, checkpoint).awaitTermination()
    got = [tuple(r) for r in read_weekly_revisions(spark, state).orderBy("week_start").collect()]
    assert got == [(datetime.date(2024, 1, 1), 5, 5), (datetime.date(2024, 1, 8), 5, 5)]


def test_report_files_keep_spaces(spark, scratch):
    report = spark.createDataFrame([("A11.1", " padded name ", 3)], "tree_number string, name string, citation_count long")
    write_report(report, os.path.join(scratch, "report"))
    assert read_report(spark, os.path.join(scratch, "report")).first()["name"] == " padded name "


def test_half_saved_vocabulary_is_an_error(spark, odd, scratch):
    folder = os.path.join(scratch, "vocabulary")
    Vocabulary(spark.read.parquet(f"{odd}/descriptor_tree.parquet")).save(folder)
    assert file_jobs.load_vocabulary(spark, folder).closure.count() > 0
    half = os.path.join(scratch, "half")
    shutil.copytree(folder, half, ignore=shutil.ignore_patterns(sorted(os.listdir(folder))[-1]))
    with pytest.raises(AnalysisException):
        file_jobs.load_vocabulary(spark, half).names.count()


def test_line_ends_and_repeated_dots(spark):
    lines = spark.createDataFrame([(1, "D000001\n", "n", "A01", None), (2, "D000002", "n", "A...b", None)], "line_no long, descriptor string, name string, tree_number string, extra string")
    assert validate_vocabulary(lines).where("line_no = 1").count() == 1
    assert {r.tree_number: r.descendants for r in subtree_vocabulary_sizes(lines).collect()}["A."] == 2
