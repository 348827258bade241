"""Laws the reports must obey, checked on the odd tables."""

from pyspark.sql import functions as F

from citetree.functions.paths import parent_path
from citetree.operators import analysis as ana
from citetree.operators import report as rep
from citetree.operators.annotate import annotate
from citetree.operators.vocabulary import Vocabulary
from citetree.plans import table_jobs
from tests.helpers import rows_of_spark


def _inputs(spark, folder):
    cit = spark.read.parquet(f"{folder}/citations.parquet")
    vocab = Vocabulary(spark.read.parquet(f"{folder}/descriptor_tree.parquet"))
    return cit, vocab


def test_duplicating_or_repartitioning_citations_changes_no_report(spark, odd):
    cit, vocab = _inputs(spark, odd)
    base = rows_of_spark(rep.subtree_report(cit, vocab))
    assert rows_of_spark(rep.subtree_report(cit.unionByName(cit), vocab)) == base
    assert rows_of_spark(rep.subtree_report(cit.repartition(7, "journal"), vocab)) == base


def test_child_never_exceeds_parent(spark, odd):
    full = table_jobs.full_tree_report(spark, odd)
    kids = full.where(F.col("depth") > 1).select(
        parent_path("tree_number").alias("parent"), F.col("citation_count").alias("child_count")
    )
    parents = full.select(F.col("tree_number").alias("parent"), F.col("citation_count").alias("parent_count"))
    joined = kids.join(parents, "parent", "left")
    assert joined.where(F.col("parent_count").isNull()).count() == 0
    assert joined.where(F.col("child_count") > F.col("parent_count")).count() == 0


def test_major_and_current_counts_never_exceed_delivered(spark, odd):
    full = {r.tree_number: r.citation_count for r in table_jobs.annotate_and_report(spark, odd).collect()}
    for r in table_jobs.major_topic_subtree_report(spark, odd).collect():
        assert r.major_count <= full[r.tree_number]
    for r in table_jobs.current_subtree_report(spark, odd).collect():
        assert r.citation_count <= full[r.tree_number]
    assert table_jobs.report_drift(spark, odd).where(F.col("removed") < 0).count() == 0


def test_information_content_grows_downward(spark, odd):
    cit, vocab = _inputs(spark, odd)
    ic = ana.information_content(cit, vocab)
    child = ic.select(parent_path("tree_number").alias("parent"), F.col("ic").alias("child_ic")).where(
        F.col("parent").isNotNull()
    )
    parent = ic.select(F.col("tree_number").alias("parent"), F.col("ic").alias("parent_ic"))
    assert child.join(parent, "parent").where(F.col("child_ic") < F.col("parent_ic") - 1e-12).count() == 0


def test_per_file_annotation_adds_up_to_the_whole(spark, odd):
    cit, vocab = _inputs(spark, odd)
    files = [r.source_file for r in cit.select("source_file").distinct().collect()]
    parts = None
    for f in files:
        one = annotate(cit.where(F.col("source_file") == f), vocab)
        parts = one if parts is None else parts.unionByName(one)
    assert rows_of_spark(parts) == rows_of_spark(annotate(cit, vocab))
