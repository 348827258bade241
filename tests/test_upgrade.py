"""A new vocabulary release: listed changes, and an annotation folder brought up to date."""

import pytest
from pyspark.sql import functions as F

from citetree.operators.annotate import annotate
from citetree.operators.upgrade import changed_annotations
from citetree.operators.vocabulary import Vocabulary
from citetree.plans.upgrade_job import upgrade_annotations
from citetree.sources.annotation_csv import read_annotations, write_annotation_run
from citetree.sources.tables import read_citations_table, read_vocabulary_table

OLD = [("D1", "A01.100"), ("D1", "B01.200"), ("D2", "A01.100.300"), ("D3", "C01"), ("D4", "E01.100."), ("D6", "F01"), (None, "A01")]
NEW = [("D1", "A01.100"), ("D1", "B02.200"), ("D2", "A01.100.300"), ("D2", "A01.100.300"), ("D4", "E01.100"), ("D5", "C01.500"), ("D6", "G01"), ("D7", None)]
RECORDS = [(1, ["D1", "D1", "D2"]), (1, ["D1"]), (2, ["D3", "D5"]), (3, ["D3", None, "d5"]), (4, ["D4", "D6"]), (5, None), (6, []), (None, ["D1"]), (7, ["D1", "D3"]), (7, ["D1", "D3"])]


def vocabulary(spark, lines):
    return Vocabulary(spark.createDataFrame([(i, d, f"name {i}", t) for i, (d, t) in enumerate(lines)], "line_no long, descriptor string, name string, tree_number string"))


@pytest.fixture(scope="module")
def citations(spark):
    rows = [(pmid, None if ds is None else [(d, "NY"[i % 2]) for i, d in enumerate(ds)]) for pmid, ds in RECORDS]
    return spark.createDataFrame(rows, "pmid long, headings array<struct<descriptor: string, major_topic: string>>")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def differences(citations, old, new):
    """Compare complete annotations under both releases."""
    sets = [{(r.pmid, r.tree_number) for r in annotate(citations, v).collect()} for v in (old, new)]
    return sorted([(*x, "removed") for x in sets[0] - sets[1]] + [(*x, "added") for x in sets[1] - sets[0]], key=str)


def test_changes(spark, citations):
    old, new = vocabulary(spark, OLD), vocabulary(spark, NEW)
    got = rows(changed_annotations(citations, old, new))
    assert got == differences(citations, old, new)
    assert (2, "C01.500", "added") in got and (2, "C01", "removed") not in got  # another heading reaches the node
    swapped = {"added": "removed", "removed": "added"}
    assert rows(changed_annotations(citations, new, old)) == sorted([(p, t, swapped[c]) for p, t, c in got], key=str)
    assert rows(changed_annotations(citations.union(citations), old, new)) == got
    assert rows(changed_annotations(citations, old, vocabulary(spark, OLD[::-1]))) == rows(changed_annotations(citations, old, old)) == []


def test_folder_equals_a_fresh_run(spark, citations, scratch):
    """Also after several upgrades, of which one goes back, and with runs in between."""
    old, new = vocabulary(spark, OLD), vocabulary(spark, NEW)
    write_annotation_run(annotate(citations, old), scratch, ["first"])
    assert upgrade_annotations(scratch, citations, old, vocabulary(spark, OLD[::-1])) is None
    seen = citations
    for before, after in ((old, new), (new, old), (old, new)):
        upgrade_annotations(scratch, seen, before, after)
        assert rows(read_annotations(spark, scratch)) == rows(annotate(seen, after))
        write_annotation_run(annotate(citations, after), scratch, ["more"])
        seen = seen.union(citations)
        assert rows(read_annotations(spark, scratch)) == rows(annotate(seen, after))


def test_tables(spark, small, scratch):
    """A release without some descriptors and with a moved subtree; few rows are written."""
    citations, lines = read_citations_table(spark, small), read_vocabulary_table(spark, small)
    later = lines.where("descriptor not like '%7' or descriptor is null").withColumn("tree_number", F.regexp_replace("tree_number", "^A11[.]", "A98."))
    old, new = Vocabulary(lines), Vocabulary(later)
    write_annotation_run(annotate(citations, old), scratch, ["all"])
    run = upgrade_annotations(scratch, citations, old, new)
    assert rows(read_annotations(spark, scratch)) == rows(annotate(citations, new))
    assert 0 < spark.read.csv(f"{scratch}/run={run}").count() < 0.5 * annotate(citations, new).count()
    assert rows(changed_annotations(citations, old, new)) == differences(citations, old, new)
