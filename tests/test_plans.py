"""Plan shape: annotation never hash-shuffles the citations, vocabulary sides
are broadcast, scans read only the needed columns, and nothing runs in Python."""

from citetree.operators.annotate import annotate
from citetree.operators.vocabulary import Vocabulary
from citetree.plans import table_jobs
from citetree.sources.tables import read_citations_table, read_vocabulary_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _subtrees(plan: str, marker: str):
    """Text of every subtree whose root line contains ``marker``."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if marker in line:
            j = i + 1
            while j < len(lines) and depth[j] > depth[i]:
                j += 1
            yield "\n".join(lines[i:j])


def test_annotation_never_hash_shuffles_citations(spark, small):
    vocab = Vocabulary(read_vocabulary_table(spark, small))
    for spread in (True, False):
        plan = _plan(annotate(read_citations_table(spark, small, spread=spread), vocab))
        assert "BroadcastHashJoin" in plan
        for sub in _subtrees(plan, "Exchange hashpartitioning"):
            assert "FileScan parquet [pmid" not in sub
        if not spread:
            assert "RoundRobinPartitioning" not in plan


def test_report_reads_only_needed_columns(spark, small):
    plan = _plan(table_jobs.annotate_and_report(spark, small))
    assert "title" not in plan and "abstract" not in plan
    assert "ReadSchema: struct<pmid:bigint,headings:array<struct<descriptor:string>>>" in plan
    assert "PushedFilters: [IsNotNull(pmid)]" in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_no_python_nor_cartesian_in_table_jobs(spark, small):
    for name in (
        "annotate_and_report",
        "full_tree_report",
        "descriptor_cooccurrence",
        "descriptor_similarity_topk",
        "merge_citation_updates",
        "similar_citations",
        "late_revisions",
        "heading_revisions",
    ):
        plan = _plan(getattr(table_jobs, name)(spark, small))
        for bad in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_shuffle_join_fallback_gives_the_same_report(spark, odd):
    from citetree.operators.report import subtree_report
    from tests.helpers import rows_of_spark

    cit = spark.read.parquet(f"{odd}/citations.parquet")
    lines = spark.read.parquet(f"{odd}/descriptor_tree.parquet")
    expected = rows_of_spark(subtree_report(cit, Vocabulary(lines)))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small_limit = Vocabulary(lines, broadcast_rows=10)
        assert not small_limit.broadcastable
        df = subtree_report(cit, small_limit)
        plan = _plan(df)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert rows_of_spark(df) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
