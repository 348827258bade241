import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from citetree.plans import file_jobs
from citetree.sources.vocabulary_csv import number_lines, read_vocabulary_csv
from tests.files import article, citation_xml, write_gz


def test_malformed_record_fails_instead_of_dropping(spark, scratch):
    bad = citation_xml([article(1, [("D1", "Y")]), "<PubmedArticle><MedlineCitation><PMID>2</PMID>", article(3, [("D1", "N")])])
    path = write_gz(scratch, "bad.xml.gz", bad)
    with pytest.raises((PySparkException, Py4JJavaError)):
        file_jobs.citation_headings(spark, path).collect()


def test_headings_keep_values_exactly_and_quarantine_missing_ids(spark, scratch):
    xml = citation_xml(
        [
            article(1, [(" D000001 ", None), ("d000002", "y"), (None, "N")]),
            article(None, [("D000003", "Y")]),
            article(2, []),
            article(3, None),
            article(4, [("D000004", "Y")]),  # only heading: must still be a list, not a struct
        ]
    )
    path = write_gz(scratch, "one.xml.gz", xml)
    quarantine = os.path.join(scratch, "quarantine")
    rows = file_jobs.citation_headings(spark, path, quarantine=quarantine).collect()
    got = sorted([(r.pmid, r.descriptor, r.major_topic) for r in rows], key=repr)
    assert got == sorted(
        [(1, " D000001 ", None), (1, "d000002", "y"), (1, None, "N"), (4, "D000004", "Y")], key=repr
    )
    assert spark.read.parquet(quarantine).count() == 1


def test_vocabulary_csv_rules(spark, scratch):
    # Invented lines: quoted comma, doubled quote, a fourth field, a blank line,
    # a short line and a padded descriptor id.
    text = 'D000001,"a, ""b""",A11.001\n\nD000002,plain,A11.002,obsolete\nD000003,short\nD000004 ,,A11.\n'
    path = write_gz(scratch, "v.csv.gz", text)
    rows = read_vocabulary_csv(spark, path, with_extra=True).orderBy("line_no").collect()
    assert [(r.line_no, r.descriptor, r.name, r.tree_number, r.extra) for r in rows] == [
        (1, "D000001", 'a, "b"', "A11.001", None),
        (3, "D000002", "plain", "A11.002", "obsolete"),
        (4, "D000003", "short", None, None),
        (5, "D000004 ", None, "A11.", None),
    ]
    kept = read_vocabulary_csv(spark, path, keep_blank=True).orderBy("line_no").collect()
    assert [r.line_no for r in kept] == [1, 2, 3, 4, 5]


def test_line_numbers_across_many_splits(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    with open(path, "w") as f:
        for i in range(1, 20001):
            f.write(f"line-{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = number_lines(spark, path)
        assert got.rdd.getNumPartitions() > 4
        bad = got.where(got.value != F.concat(F.lit("line-"), got.line_no.cast("string"))).count()
        assert bad == 0 and got.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
