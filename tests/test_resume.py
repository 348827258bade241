"""The restartable annotation job finishes a folder exactly once per file,
ignoring output of an attempt that stopped before it was recorded."""

import os

from pyspark.sql import functions as F

from citetree.operators.vocabulary import Vocabulary
from citetree.plans import file_jobs
from citetree.sources.annotation_csv import CSV_OPTIONS, read_annotations
from tests.files import article, citation_xml, write_gz
from tests.helpers import rows_of_spark


def test_resume_after_stop(spark, scratch):
    vocab = Vocabulary(
        spark.createDataFrame(
            [(1, "D000001", "a", "A11.001"), (2, "D000002", "b", "A11.001.002"), (3, "D000002", "b", "B01")],
            "line_no long, descriptor string, name string, tree_number string",
        )
    )
    inbox = os.path.join(scratch, "in")
    files = [
        write_gz(inbox, f"f{i}.xml.gz", citation_xml([article(10 * i + k, [("D000001", "Y"), ("D000002", "N")]) for k in range(3)]))
        for i in range(4)
    ]
    out = os.path.join(scratch, "annotations")
    # First run stops after one committed run of two files.
    file_jobs.annotate_pending_files(spark, files[:3], vocab, out, files_per_run=2, max_runs=1)
    # A stopped attempt left part files without being recorded.
    spark.createDataFrame([(999, "D000001", "Y", "A11")], "pmid long, descriptor string, major_topic string, tree_number string").write.options(
        **CSV_OPTIONS
    ).csv(os.path.join(out, "run=stopped"))
    # Restart with one more file landed; then once more with nothing to do.
    file_jobs.annotate_pending_files(spark, files, vocab, out, files_per_run=2)
    assert file_jobs.annotate_pending_files(spark, files, vocab, out, files_per_run=2) == []
    got = read_annotations(spark, out)
    assert got.where(F.col("pmid") == 999).count() == 0
    once = file_jobs.annotate_files(spark, files, vocab, os.path.join(scratch, "once"))
    assert once
    assert rows_of_spark(got) == rows_of_spark(read_annotations(spark, os.path.join(scratch, "once")))
    assert got.count() == 4 * 3 * (2 + 4)
