"""Jobs that write several tables or files lose and invent nothing."""

from citetree.operators.quality import citation_problems, explode_problems, write_validated
from citetree.operators.report import multi_root_report
from citetree.operators.vocabulary import Vocabulary
from citetree.plans.file_jobs import write_multi_root_reports
from citetree.sources.report_csv import read_reports_per_root
from citetree.sources.tables import read_citations_table, read_vocabulary_table
from tests.helpers import rows_of_spark


def test_every_record_is_either_clean_or_in_quarantine(spark, odd, scratch):
    citations = read_citations_table(spark, odd)
    write_validated(citations, f"{scratch}/clean", f"{scratch}/quarantine")
    clean, rejected = spark.read.parquet(f"{scratch}/clean"), spark.read.parquet(f"{scratch}/quarantine")
    position = ("source_file", "file_pos")
    kept = clean.select(*position).unionByName(rejected.select(*position))
    assert rows_of_spark(kept) == rows_of_spark(citations.select(*position).distinct())
    assert citation_problems(clean).isEmpty() and not rejected.isEmpty()
    assert rows_of_spark(explode_problems(rejected)) == rows_of_spark(citation_problems(citations))


def test_one_report_file_per_root(spark, small, scratch):
    citations, vocabulary = read_citations_table(spark, small), Vocabulary(read_vocabulary_table(spark, small))
    write_multi_root_reports(spark, citations, vocabulary, f"{scratch}/reports")
    back = read_reports_per_root(spark, f"{scratch}/reports")
    assert rows_of_spark(back) == rows_of_spark(multi_root_report(citations, vocabulary))
    assert back.select("root").distinct().count() > 1


def test_problem_search_shuffles_no_heading_list(spark, odd):
    plan = citation_problems(read_citations_table(spark, odd))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("headings" in line.replace("bad_headings", "") for line in exchanges)
