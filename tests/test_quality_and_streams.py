import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from citetree.operators.quality import citation_problems, write_validated
from citetree.streaming.weekly_revisions import read_late_records, read_weekly_revisions, start_weekly_revisions


def test_clean_and_quarantine_tables_partition_the_records(spark, odd, scratch):
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    clean_path, bad_path = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    write_validated(cit, clean_path, bad_path)
    clean, bad = spark.read.parquet(clean_path), spark.read.parquet(bad_path)
    keys = ["source_file", "file_pos"]
    positions = cit.select(*keys).distinct()
    assert clean.count() + bad.count() == positions.count()
    assert clean.join(bad, keys).count() == 0
    problems = citation_problems(cit)
    assert bad.select(*keys).distinct().count() == problems.select(*keys).distinct().count()
    reasons = {r.reason for r in bad.select(F.explode("reasons.reason").alias("reason")).collect()}
    assert reasons <= {"null_pmid", "null_descriptor", "malformed_descriptor", "bad_major_topic"}


def _land(spark, landing, name, order, rows):
    stage = os.path.join(os.path.dirname(landing), "stage-" + name)
    spark.createDataFrame(rows, "pmid bigint, date_revised date").withColumn("source_file", F.lit(name)).coalesce(1).write.parquet(stage)
    part = [p for p in os.listdir(stage) if p.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, name + ".parquet")
    shutil.copyfile(os.path.join(stage, part), target)
    os.utime(target, (1_000_000 + order, 1_000_000 + order))


def test_weekly_revisions_watermark_and_restart(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    d = dt.date
    _land(spark, landing, "b1", 1, [(1, d(2026, 3, 2)), (2, d(2026, 3, 4)), (2, d(2026, 3, 4)), (None, d(2026, 3, 3))])
    start_weekly_revisions(spark, landing, state, ckpt).awaitTermination()
    # Second file: max so far is 2026-03-04, so the watermark is 2026-02-02.
    _land(spark, landing, "b2", 2, [(3, d(2026, 2, 1)), (4, d(2026, 2, 2)), (5, d(2026, 5, 1)), (6, None)])
    # Third file: watermark is 2026-05-01 - 30 days = 2026-04-01.
    _land(spark, landing, "b3", 3, [(7, d(2026, 3, 31)), (8, d(2026, 4, 1))])
    start_weekly_revisions(spark, landing, state, ckpt).awaitTermination()
    got = {r.week_start: (r.records, r.citations) for r in read_weekly_revisions(spark, state).collect()}
    # Kept: b1 (no watermark yet), 2026-02-02 and 2026-05-01 of b2, 2026-04-01 of b3.
    # Late: 2026-02-01 (before 2026-02-02) and 2026-03-31 (before 2026-04-01).
    assert set(got) == {d(2026, 3, 2), d(2026, 2, 2), d(2026, 4, 27), d(2026, 3, 30)}
    assert got[d(2026, 3, 2)] == (4, 2)
    assert got[d(2026, 2, 2)] == (1, 1)
    assert got[d(2026, 4, 27)] == (1, 1)
    assert got[d(2026, 3, 30)] == (1, 1)
    assert d(2026, 1, 26) not in got
    assert sum(r.late_records for r in read_late_records(spark, state).collect()) == 2
