"""Every table job that has expected-result SQL returns exactly the SQL's rows,
on the small tables and on the odd copy (nulls, repeats, repeated keys)."""

import pytest

from citetree.plans import sql as expected_sql
from citetree.plans import table_jobs
from tests.helpers import assert_same_rows, duckdb_rows, rows_of_spark

JOBS = {name: getattr(table_jobs, name) for name in expected_sql.names() if hasattr(table_jobs, name)}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    actual = rows_of_spark(JOBS[name](spark, folder))
    expected = duckdb_rows(folder, expected_sql.load(name))
    assert_same_rows(actual, expected)


def test_every_sql_has_a_job():
    missing = [n for n in expected_sql.names() if n not in JOBS]
    assert not missing or all(n in EXTERNAL_SQL for n in missing), missing


# Expected-result SQL for jobs that read delivered files rather than the tables;
# their tests live with the file-based jobs.
EXTERNAL_SQL = {
    "annotate_citations",
    "annotate_one_file",
    "annotate_resume_after_stop",
    "read_citation_headings",
    "read_vocabulary",
    "subtree_report",
    "validate_vocabulary",
    "merge_citation_updates",
    "stream_annotate_updates",
    "stream_subtree_counts",
    "stream_daily_node_counts",
    "stream_weekly_revisions",
    "stream_merge_current_citations",
    "validate_citations",
}
