import glob
import os

from citetree.__main__ import main
from tests.test_golden import CITATIONS, EXPECTED_REPORT, VOCABULARY
from tests.files import write_gz


def test_annotate_then_report_from_the_command_line(spark, scratch):
    xml = write_gz(os.path.join(scratch, "in"), "set.xml.gz", CITATIONS)
    vocab = write_gz(os.path.join(scratch, "v"), "tree.csv.gz", VOCABULARY)
    ann, rep = os.path.join(scratch, "ann"), os.path.join(scratch, "rep")
    assert main(["annotate", "--citations", xml, "--vocabulary", vocab, "--output", ann]) == 0
    assert main(["annotate", "--citations", xml, "--vocabulary", vocab, "--output", ann]) == 0
    assert main(["report", "--annotations", ann, "--vocabulary", vocab, "--output", rep]) == 0
    files = glob.glob(os.path.join(rep, "part-*.csv"))
    assert len(files) == 1 and open(files[0], encoding="utf-8").read() == EXPECTED_REPORT


def test_multi_root_files_and_merge(spark, small, scratch):
    out = os.path.join(scratch, "reports")
    assert main(["reports", "--tables", small, "--output", out, "--roots", "A11,B01"]) == 0
    roots = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "root=*")))
    assert roots and set(roots) <= {"root=A11", "root=B01"}
    for folder in glob.glob(os.path.join(out, "root=*")):
        assert len(glob.glob(os.path.join(folder, "part-*.csv"))) == 1
    table = os.path.join(scratch, "current")
    assert main(["merge", "--tables", small, "--table", table]) == 0
    assert main(["merge", "--tables", small, "--table", table]) == 0


def test_stream_annotate_from_the_command_line(spark, scratch):
    from citetree.sources.annotation_csv import read_annotations

    landing = os.path.join(scratch, "landing")
    write_gz(landing, "set.xml.gz", CITATIONS)
    vocab = write_gz(os.path.join(scratch, "v"), "tree.csv.gz", VOCABULARY)
    out, ck = os.path.join(scratch, "ann"), os.path.join(scratch, "ck")
    args = ["stream-annotate", "--landing", landing, "--vocabulary", vocab, "--output", out, "--checkpoint", ck]
    assert main(args) == 0
    assert main(args) == 0  # restart: nothing new, nothing doubled
    assert read_annotations(spark, out).count() == 24


def test_saved_vocabulary_gives_the_same_report(spark, scratch):
    xml = write_gz(os.path.join(scratch, "in"), "set.xml.gz", CITATIONS)
    vocab = write_gz(os.path.join(scratch, "v"), "tree.csv.gz", VOCABULARY)
    saved, ann, rep = (os.path.join(scratch, n) for n in ("vocab", "ann", "rep"))
    assert main(["vocabulary", "--vocabulary", vocab, "--output", saved]) == 0
    assert main(["annotate", "--citations", xml, "--vocabulary", saved, "--output", ann]) == 0
    assert main(["report", "--annotations", ann, "--vocabulary", saved, "--output", rep]) == 0
    files = glob.glob(os.path.join(rep, "part-*.csv"))
    assert len(files) == 1 and open(files[0], encoding="utf-8").read() == EXPECTED_REPORT


def test_stream_report_and_weekly_from_the_command_line(spark, small, scratch):
    from citetree.plans import table_jobs
    from citetree.streaming.subtree_counts import read_current_report
    from tests.helpers import rows_of_spark

    landing = os.path.join(scratch, "landing")
    spark.read.parquet(f"{small}/citations.parquet").coalesce(1).write.parquet(landing)
    vocab = os.path.join(scratch, "vocab")
    table_jobs._vocabulary(spark, small).save(vocab)
    out = os.path.join(scratch, "report")
    args = ["stream-report", "--landing", landing, "--vocabulary", vocab, "--output", out, "--checkpoint", os.path.join(scratch, "ck")]
    assert main(args) == 0
    assert rows_of_spark(read_current_report(spark, out)) == rows_of_spark(table_jobs.annotate_and_report(spark, small))
    weekly = ["stream-weekly", "--landing", landing, "--state", os.path.join(scratch, "w"), "--checkpoint", os.path.join(scratch, "ck2")]
    assert main(weekly) == 0


def test_per_root_files_hold_their_rows_in_report_order(spark, small, scratch):
    import csv

    from citetree.plans import table_jobs

    out = os.path.join(scratch, "reports")
    assert main(["reports", "--tables", small, "--output", out]) == 0
    expected = {}
    for r in table_jobs.multi_root_report(spark, small).collect():
        expected.setdefault(r.root, []).append((r.tree_number, r.name or "", r.citation_count))
    assert expected
    for root, rows in expected.items():
        files = glob.glob(os.path.join(out, f"root={root}", "part-*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8", newline="") as f:
            got = [(t, n, int(c)) for t, n, c in csv.reader(f)]
        assert got == sorted(rows, key=lambda x: (-x[2], x[0]))
