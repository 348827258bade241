"""Counts over the whole tree bring a citation's headings together, not its nodes."""

import re

import pytest

from citetree.operators import analysis, history, report, upgrade
from citetree.operators.vocabulary import Vocabulary

COUNTS = {
    "information_content": (analysis.information_content, "citation_count"),
    "multi_root_report": (report.multi_root_report, "citation_count"),
    "unnamed_nodes": (analysis.unnamed_nodes, "citations"),
    "full_tree_report": (report.full_tree_report, "citation_count"),
}


@pytest.mark.parametrize("name", COUNTS)
def test_nodes_are_counted_per_citation(spark, name):
    count, column = COUNTS[name]
    lines = [(1, "D1", None, "A01.100"), (2, "D2", None, "A01.100.200"), (3, "D2", None, "B01.5"), (4, "D3", None, "A01.300")]
    vocabulary = Vocabulary(spark.createDataFrame(lines, "line_no long, descriptor string, name string, tree_number string"))
    records = [(1, ["D1", "D2", "D1"]), (1, ["D2"]), (1, ["D3"]), (2, ["D3", "D9", None]), (2, ["D3", "D9", None]), (3, None), (None, ["D1"])]
    rows = [(pmid, None if ds is None else [(d, "N") for d in ds]) for pmid, ds in records]
    found = count(spark.createDataFrame(rows, "pmid long, headings array<struct<descriptor: string, major_topic: string>>"), vocabulary)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"tree_number#\d+, pmid#\d+", plan)  # no row for each node of each citation is kept
    expected = {"A01": 2, "A01.100": 1, "A01.100.200": 1, "A01.300": 2, "B01": 1, "B01.5": 1}
    if name == "multi_root_report":
        expected = {node: n for node, n in expected.items() if "." in node}
    assert {r.tree_number: r[column] for r in found.collect()} == expected


LINES = "line_no long, descriptor string, name string, tree_number string"
HEADINGS = "headings array<struct<descriptor: string, major_topic: string>>"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_journals_are_counted_per_citation(spark):
    vocabulary = Vocabulary(spark.createDataFrame([(1, "D1", None, "A01.100"), (2, "D2", None, "B01")], LINES))
    rows = [(i, "J1" if i < 20 else "J2", [("D1" if i < 20 else "D2", "N"), ("D9", "N")]) for i in range(60)]
    rows += [(0, "J1", [("D1", "N")]), (1, None, None), (None, "J1", [("D2", "N")]), (99, "J1", [("D9", "N")])]
    found = analysis.journal_subject_enrichment(spark.createDataFrame(rows, f"pmid long, journal string, {HEADINGS}"), vocabulary)
    assert not re.search(r"keys=\[pmid#\d+L, tree_number#", plan_of(found))
    assert {(r.journal, r.tree_number, r.citations) for r in found.collect()} == {("J1", "A01", 20), ("J1", "A01.100", 20), ("J2", "B01", 40)}


def test_versions_stay_where_their_records_are(spark):
    vocabulary = Vocabulary(spark.createDataFrame([(1, "D1", None, "A01.100"), (2, "D2", None, "A01.200")], LINES))
    records = spark.createDataFrame([(1, None, "f1", 1, "2025-01-01", [("D1", "N"), ("D2", "Y"), ("D2", "N")])], f"pmid long, pmid_version int, source_file string, file_pos int, loaded_at string, {HEADINGS}")
    notices = spark.createDataFrame([], "pmid long, pmid_version int, source_file string, loaded_at string")
    found = analysis.rollup_by_version(history.current_citations(records, notices, columns=["headings"]), vocabulary)
    assert not re.search(r"hashpartitioning\(pmid#\d+L, pmid_version#", plan_of(found))
    assert {tuple(map(str, r)) for r in found.collect()} == {
        ("1", "1", "A01", "['D1', 'D2']", "True"),
        ("1", "1", "A01.100", "['D1']", "False"),
        ("1", "1", "A01.200", "['D2']", "True"),
    }


def test_changes_are_found_per_citation(spark):
    old, new = (Vocabulary(spark.createDataFrame(lines, LINES)) for lines in ([(1, "D1", None, "A01.1"), (2, "D2", None, "A01.2")], [(1, "D1", None, "B01.1"), (2, "D2", None, "A01.2")]))
    rows = [(1, [("D1", "N"), ("D1", "N")]), (2, [("D1", "N")]), (2, [("D2", "N"), (None, "N")]), (3, [("D2", "N")]), (None, [("D1", "N")])]
    found = upgrade.changed_annotations(spark.createDataFrame(rows, f"pmid long, {HEADINGS}"), old, new)
    assert not re.search(r"keys=\[pmid#\d+L, tree_number#", plan_of(found))
    moved = {("A01.1", "removed"), ("B01", "added"), ("B01.1", "added")}
    assert sorted(map(tuple, found.collect())) == sorted([(1, "A01", "removed"), *((p, *m) for p in (1, 2) for m in moved)])
