"""Jobs over a folder holding the ``citations``, ``citation_deletes`` and
``descriptor_tree`` parquet tables.

Each function takes ``(spark, folder, **parameters)`` and returns a DataFrame;
nothing is collected. They are the entry points a scheduler calls, and they
compose the operators of ``citetree.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.operators import analysis as ana
from citetree.operators import discover as dis
from citetree.operators import history as his
from citetree.operators import quality as qua
from citetree.operators import report as rep
from citetree.operators import similarity as sim
from citetree.operators import suggest as sug
from citetree.operators import vocabulary as voc
from citetree.operators.annotate import annotate
from citetree.operators.vocabulary import Vocabulary
from citetree.sources.tables import read_citations_table, read_deletes_table, read_table, read_vocabulary_table


def _vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    return Vocabulary(read_vocabulary_table(spark, folder))


# --- the two jobs, chained -------------------------------------------------

def annotate_and_report(spark: SparkSession, folder: str, root: str = "A11") -> DataFrame:
    """Citations to the ordered distinct-citation report of ``root``'s subtree."""
    return rep.subtree_report(read_citations_table(spark, folder), _vocabulary(spark, folder), root)


def annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Every annotation row of every citation record."""
    return annotate(read_citations_table(spark, folder), _vocabulary(spark, folder))


# --- vocabulary ------------------------------------------------------------

def descriptor_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per descriptor, its tree numbers in file order, repeats kept."""
    return voc.descriptor_index(read_vocabulary_table(spark, folder))


def name_index(spark: SparkSession, folder: str) -> DataFrame:
    """One name per exact tree number (last line wins) and how many descriptors claim it."""
    return voc.name_index(read_vocabulary_table(spark, folder))


def descriptor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct descriptors among lines with a tree number, and the number of such lines."""
    return voc.descriptor_count(read_vocabulary_table(spark, folder))


def descriptor_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Per descriptor, the sorted set of its nodes and all their ancestors."""
    return voc.descriptor_closure(read_vocabulary_table(spark, folder))


def ancestor_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every tree number with each of its dotted prefixes and their depth."""
    return voc.ancestor_path_rows(read_vocabulary_table(spark, folder))


def tree_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parent and child edges derived from the dotted paths."""
    return voc.tree_edges(read_vocabulary_table(spark, folder))


def nearest_named_ancestor(spark: SparkSession, folder: str) -> DataFrame:
    """Each node labelled with its nearest named ancestor, itself included."""
    return voc.nearest_named_ancestor(read_vocabulary_table(spark, folder))


def subtree_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per node, the descriptors whose closure contains it and its descendant nodes."""
    return voc.subtree_vocabulary_sizes(read_vocabulary_table(spark, folder))


def tree_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tree numbers claimed by several descriptors or names, with the name reports use."""
    return voc.tree_number_conflicts(read_vocabulary_table(spark, folder))


def validate_vocabulary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of each vocabulary line: short, malformed, unnamed, extra field, repeated."""
    return voc.validate_vocabulary(read_vocabulary_table(spark, folder, with_extra=True))


# --- reports -----------------------------------------------------------------

def full_tree_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct citations for every annotated node, roots included, with names and depth."""
    return rep.full_tree_report(read_citations_table(spark, folder), _vocabulary(spark, folder))


def multi_root_report(spark: SparkSession, folder: str, roots: list[str] | None = None) -> DataFrame:
    """Subtree reports for several roots (default: every root of the vocabulary) at once."""
    return rep.multi_root_report(read_citations_table(spark, folder), _vocabulary(spark, folder), roots)


def major_topic_subtree_report(spark: SparkSession, folder: str, root: str = "A11") -> DataFrame:
    """The subtree report counting only headings flagged as a major topic."""
    return rep.major_topic_report(read_citations_table(spark, folder), _vocabulary(spark, folder), root)


def top_level_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct citations under each root, with its name and the rows at the root itself."""
    return rep.top_level_category_counts(read_citations_table(spark, folder), _vocabulary(spark, folder))


def subtree_report(spark: SparkSession, folder: str, root: str = "A11") -> DataFrame:
    """Job two over annotations derived from the tables (no intermediate files)."""
    vocab = _vocabulary(spark, folder)
    return rep.report_from_annotations(annotate(read_citations_table(spark, folder), vocab), vocab, root)


# --- analyses over annotations ----------------------------------------------------

def _with_vocab(fn):
    def job(spark: SparkSession, folder: str, **params) -> DataFrame:
        return fn(read_citations_table(spark, folder), _vocabulary(spark, folder), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


information_content = _with_vocab(ana.information_content)
node_share_of_citations = _with_vocab(ana.node_share_of_citations)
depth_profile = _with_vocab(ana.depth_profile)
unnamed_nodes = _with_vocab(ana.unnamed_nodes)
node_year_counts = _with_vocab(ana.node_year_counts)
qualifier_subtree_report = _with_vocab(ana.qualifier_subtree_report)
approx_subtree_report = _with_vocab(ana.approx_subtree_report)
sampled_subtree_report = _with_vocab(ana.sampled_subtree_report)
subtree_citations = _with_vocab(ana.subtree_citations)
citation_node_sets = _with_vocab(ana.citation_node_sets)
journal_category_counts = _with_vocab(ana.journal_category_counts)
status_category_counts = _with_vocab(ana.status_category_counts)
top_nodes_per_journal = _with_vocab(ana.top_nodes_per_journal)
descriptor_citation_counts = _with_vocab(ana.descriptor_citation_counts)
top_descriptors_per_year = _with_vocab(ana.top_descriptors_per_year)
emerging_descriptors = _with_vocab(ana.emerging_descriptors)
descriptor_cooccurrence = _with_vocab(ana.descriptor_cooccurrence)
category_pair_counts = _with_vocab(ana.category_pair_counts)
descriptor_similarity_topk = _with_vocab(ana.descriptor_similarity_topk)
preview_annotations = _with_vocab(ana.preview_annotations)
journal_subject_drift = _with_vocab(ana.journal_subject_drift)
journal_subject_enrichment = _with_vocab(ana.journal_subject_enrichment)
hidden_descriptor_links = _with_vocab(dis.hidden_descriptor_links)
unknown_descriptors = _with_vocab(qua.unknown_descriptors)
similar_citations = _with_vocab(sim.similar_citations)
suggest_headings_from_text = _with_vocab(sug.suggest_headings)
file_run_summary = _with_vocab(qua.file_run_summary)


def approx_top_descriptors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The most frequently indexed descriptors with their heading counts."""
    return ana.top_descriptors(read_citations_table(spark, folder), k)


def approx_headings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the number of headings per record."""
    return ana.approx_headings_quantiles(read_citations_table(spark, folder))


# --- record quality and history ---------------------------------------------------

def validate_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of each record that make it unfit for annotation."""
    return qua.citation_problems(read_citations_table(spark, folder))


def headings_per_citation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Records per number of headings (null for a missing list)."""
    return qua.headings_histogram(read_citations_table(spark, folder))


def repeated_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Records naming the same descriptor in several headings."""
    return qua.repeated_headings(read_citations_table(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """File positions read more than once."""
    return his.duplicate_records(read_citations_table(spark, folder))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Records stating an older revision date than an earlier record of the same pmid."""
    return his.late_revisions(read_citations_table(spark, folder))


def pmid_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per pmid: deliveries, files, versions, first and last load, deletion notices."""
    return his.pmid_version_history(read_citations_table(spark, folder), read_deletes_table(spark, folder))


def evaluate_heading_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptors suggested from publishers' texts, measured on citations held out of learning."""
    return sug.evaluate_suggestions(read_citations_table(spark, folder), read_table(spark, folder, "publisher_texts"), _vocabulary(spark, folder))


def vocabulary_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptors that the titles and abstracts of each citation mention by name."""
    return dis.vocabulary_mentions(read_citations_table(spark, folder), read_table(spark, folder, "publisher_texts"), _vocabulary(spark, folder))


def deletion_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per deletion notice: did it remove a delivered citation, and did it come back."""
    return his.deletion_outcomes(read_citations_table(spark, folder), read_deletes_table(spark, folder))


def merge_citation_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The current citation table after replaying every file and notice."""
    return his.current_citations(read_citations_table(spark, folder), read_deletes_table(spark, folder))


def _current_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Current citations carrying only what annotation needs: of each heading, id and flag."""
    needed = F.arrays_zip("headings.descriptor", "headings.major_topic").cast("array<struct<descriptor: string, major_topic: string>>")
    citations = read_citations_table(spark, folder).withColumn("headings", needed)
    return his.current_citations(citations, read_deletes_table(spark, folder), columns=["headings"])


def annotate_current_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations of the current state of each citation version only."""
    return annotate(_current_headings(spark, folder), _vocabulary(spark, folder))


def current_subtree_report(spark: SparkSession, folder: str, root: str = "A11") -> DataFrame:
    """The subtree report over current citations only."""
    return rep.subtree_report(_current_headings(spark, folder), _vocabulary(spark, folder), root)


def descriptor_rollup_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per current citation version and node, the descriptors that reach it."""
    return ana.rollup_by_version(_current_headings(spark, folder), _vocabulary(spark, folder))


def citation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each citation version has had, with the time it was valid."""
    return his.citation_history(read_citations_table(spark, folder), read_deletes_table(spark, folder))


def heading_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptors each re-delivery of a citation version adds or removes."""
    return his.heading_revisions(read_citations_table(spark, folder))


def report_drift(spark: SparkSession, folder: str, root: str = "A11") -> DataFrame:
    """Delivered versus current distinct citations per node below ``root``."""
    return rep.report_drift(
        read_citations_table(spark, folder), _current_headings(spark, folder), _vocabulary(spark, folder), root
    )
