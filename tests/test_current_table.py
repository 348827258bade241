"""Merging files batch by batch gives the same current table as one merge,
and merging the same files again changes nothing."""

import os

from pyspark.sql import functions as F

from citetree.operators.history import current_citations
from citetree.plans.current_table import compact_table, merge_batch, open_increments, read_current
from tests.helpers import rows_of_spark


def test_incremental_merge_matches_full_replay(spark, odd, scratch):
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    dels = spark.read.parquet(f"{odd}/citation_deletes.parquet")
    files = [r.source_file for r in cit.select("source_file").distinct().orderBy("source_file").collect()]
    table = os.path.join(scratch, "current")
    # Deliberately merge in an order other than delivery order: the result must not depend on it.
    for f in reversed(files):
        merge_batch(spark, table, cit.where(F.col("source_file") == f), dels.where(F.col("source_file") == f))
    expected = rows_of_spark(current_citations(cit, dels))
    assert rows_of_spark(read_current(spark, table)) == expected
    merge_batch(spark, table, cit, dels)
    assert rows_of_spark(read_current(spark, table)) == expected


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_merges_write_their_batch_and_compaction_keeps_the_rows(spark, odd, scratch):
    cit, dels = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("citations", "citation_deletes"))
    files = [r.source_file for r in cit.select("source_file").distinct().orderBy("source_file").collect()]
    early, late = F.col("source_file").isin(files[:-1]), F.col("source_file") == files[-1]
    table = os.path.join(scratch, "current")
    assert compact_table(spark, table) is None
    merge_batch(spark, table, cit.where(early), dels.where(early))
    first = _bytes(table)
    merge_batch(spark, table, cit.where(late), dels.where(late))
    assert _bytes(table) - first < first / 2
    expected = rows_of_spark(current_citations(cit.where(early | late), dels.where(early | late)))
    assert rows_of_spark(read_current(spark, table)) == expected
    assert compact_table(spark, table) == 0 and open_increments(spark, table) == []
    assert rows_of_spark(read_current(spark, table)) == expected
    merge_batch(spark, table, cit.where("false"), dels)  # notices only; older ones change nothing
    assert len(open_increments(spark, table)) == 1
    expected = rows_of_spark(current_citations(cit.where(early | late), dels))
    assert rows_of_spark(read_current(spark, table)) == expected
    assert compact_table(spark, table) == 1 and compact_table(spark, table) is None
    assert rows_of_spark(read_current(spark, table)) == expected
