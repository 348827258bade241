"""Seven invented citations and seven vocabulary lines exercising every rule
of annotation and reporting, from gzipped files to the report file's bytes."""

import glob
import gzip
import os

from citetree.plans import file_jobs
from citetree.sources.annotation_csv import read_annotations
from tests.files import write_gz

VOCABULARY = """D0,Cells,A11
D1,"Cells, Cultured",A11.251
D2,Cell Line,A11.251.210
D2,Cell Line,A11.436.100
D3,Old Name,A11.500
D4,Elsewhere,A110.1
D5,New Name,A11.500
"""

# Invented records: a DOCTYPE, mixed content, a nested PMID that is not the
# record's, a second version, a record without headings, an unknown
# descriptor, a renamed node and a deletion notice that annotation ignores.
CITATIONS = """<?xml version="1.0" encoding="utf-8"?>
<!DOCTYPE PubmedArticleSet PUBLIC "-//EXAMPLE//DTD Fixture//EN" "http://example.invalid/fixture.dtd">
<PubmedArticleSet>
<PubmedArticle><MedlineCitation><PMID Version="1">1</PMID>
  <Article><ArticleTitle>On <i>mixed</i> content &amp; entities</ArticleTitle></Article>
  <MeshHeadingList>
  <MeshHeading><DescriptorName UI="D1" MajorTopicYN="Y">Cells, Cultured</DescriptorName></MeshHeading>
  <MeshHeading><DescriptorName UI="D2" MajorTopicYN="N">Cell Line</DescriptorName></MeshHeading>
</MeshHeadingList></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="1">2</PMID>
  <CommentsCorrectionsList><CommentsCorrections><PMID Version="1">99</PMID></CommentsCorrections></CommentsCorrectionsList>
  <MeshHeadingList>
  <MeshHeading><DescriptorName UI="D2" MajorTopicYN="N">Cell Line</DescriptorName>
    <QualifierName UI="Q1" MajorTopicYN="Y">growth</QualifierName></MeshHeading>
</MeshHeadingList></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="2">2</PMID><MeshHeadingList>
  <MeshHeading><DescriptorName UI="D2" MajorTopicYN="N">Cell Line</DescriptorName></MeshHeading>
</MeshHeadingList></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="1">3</PMID></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="1">4</PMID><MeshHeadingList>
  <MeshHeading><DescriptorName UI="D9" MajorTopicYN="Y">Unknown</DescriptorName></MeshHeading>
  <MeshHeading><DescriptorName UI="D4" MajorTopicYN="N">Elsewhere</DescriptorName></MeshHeading>
</MeshHeadingList></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="1">5</PMID><MeshHeadingList>
  <MeshHeading><DescriptorName UI="D3" MajorTopicYN="Y">Old Name</DescriptorName></MeshHeading>
</MeshHeadingList></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID Version="1">6</PMID><MeshHeadingList>
  <MeshHeading><DescriptorName UI="D1" MajorTopicYN="N">Cells, Cultured</DescriptorName></MeshHeading>
  <MeshHeading><DescriptorName UI="D0" MajorTopicYN="Y">Cells</DescriptorName></MeshHeading>
</MeshHeadingList></MedlineCitation></PubmedArticle>
<DeleteCitation><PMID Version="1">1</PMID></DeleteCitation>
</PubmedArticleSet>
"""

EXPECTED_REPORT = """A11.251,"Cells, Cultured",3
A11.251.210,Cell Line,2
A11.436,,2
A11.436.100,Cell Line,2
A11.500,New Name,1
"""


def _inputs(scratch):
    xml = write_gz(os.path.join(scratch, "in"), "set0001.xml.gz", CITATIONS)
    vocab = write_gz(os.path.join(scratch, "vocab"), "tree.csv.gz", VOCABULARY)
    return xml, vocab


def _report_files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*.csv")))


def test_annotations_and_report_bytes(spark, scratch):
    xml, vocab_path = _inputs(scratch)
    vocab = file_jobs.load_vocabulary(spark, vocab_path)
    out = os.path.join(scratch, "annotations")
    file_jobs.annotate_files(spark, xml, vocab, out)
    ann = read_annotations(spark, out)
    rows = ann.collect()
    assert len(rows) == 24
    assert sum(1 for r in rows if r.tree_number.startswith("A11.")) == 15
    assert {(r.pmid, r.tree_number) for r in rows if r.descriptor == "D4"} == {(4, "A110"), (4, "A110.1")}
    # Nodes are deduplicated per heading, not per citation: pmid 1 reaches A11 twice.
    assert sum(1 for r in rows if r.pmid == 1 and r.tree_number == "A11") == 2
    assert not any(r.pmid in (3, 99) for r in rows)

    report_dir = os.path.join(scratch, "report")
    file_jobs.report_from_folder(spark, out, vocab, report_dir)
    files = _report_files(report_dir)
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").read() == EXPECTED_REPORT


def test_rerun_appends_without_changing_counts(spark, scratch):
    xml, vocab_path = _inputs(scratch)
    vocab = file_jobs.load_vocabulary(spark, vocab_path)
    out = os.path.join(scratch, "annotations")
    file_jobs.annotate_files(spark, xml, vocab, out)
    file_jobs.annotate_files(spark, xml, vocab, out)
    assert read_annotations(spark, out).count() == 48
    report_dir = os.path.join(scratch, "report")
    file_jobs.report_from_folder(spark, out, vocab, report_dir)
    file_jobs.report_from_folder(spark, out, vocab, report_dir)
    files = _report_files(report_dir)
    assert len(files) == 2
    assert all(open(f, encoding="utf-8").read() == EXPECTED_REPORT for f in files)


def test_no_node_under_root_gives_empty_report(spark, scratch):
    xml, vocab_path = _inputs(scratch)
    vocab = file_jobs.load_vocabulary(spark, vocab_path)
    out = os.path.join(scratch, "annotations")
    file_jobs.annotate_files(spark, xml, vocab, out)
    assert file_jobs.report_from_folder(spark, out, vocab, None, root="Z99").count() == 0


def test_vocabulary_read_keeps_order_and_quotes(spark, scratch):
    _, vocab_path = _inputs(scratch)
    lines = file_jobs.read_vocabulary_csv(spark, vocab_path).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, 8))
    assert lines[1].name == "Cells, Cultured"
    assert gzip.open(vocab_path, "rt").read() == VOCABULARY
