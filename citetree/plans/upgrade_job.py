"""Bring an annotation folder to a new release of the vocabulary without annotating everything again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.operators.annotate import attach_nodes, heading_rows
from citetree.operators.upgrade import compared_closures
from citetree.operators.vocabulary import Vocabulary
from citetree.sources.annotation_csv import read_annotations, write_annotation_run


def upgrade_annotations(folder: str, citations: DataFrame, old: Vocabulary, new: Vocabulary) -> str | None:
    """Make ``folder``, annotated under ``old``, hold what annotating under ``new`` gives.

    Only the difference is written, as one run: rows for the nodes that a
    descriptor gained, and a list of the (descriptor, node) pairs that it lost,
    whose rows in earlier runs no longer count. Returns the run's id, or None if
    no descriptor reaches other nodes than before.

    A stored heading has one row for each node of its descriptor, so rows for new
    nodes are made from those at one old node. ``citations``, the records behind
    the folder, are only read for descriptors that ``old`` didn't know. Runs that
    annotate under ``old`` must end before this starts."""
    changed = compared_closures(old, new).where("in_old != in_new")
    if changed.isEmpty():
        return None
    gained = changed.where("in_new").select("descriptor", F.col("tree_number").alias("gained"))
    anchors = old.closure.groupBy("descriptor").agg(F.min("tree_number").alias("tree_number"))
    known = new.side(gained.join(anchors, "descriptor"))
    unknown = new.side(gained.join(anchors, "descriptor", "left_anti").withColumnRenamed("gained", "tree_number"))
    columns = ["pmid", "descriptor", "major_topic"]
    moved = read_annotations(citations.sparkSession, folder).join(known, ["descriptor", "tree_number"]).select(*columns, F.col("gained").alias("tree_number"))
    found = attach_nodes(heading_rows(citations), unknown).select(*columns, "tree_number")
    return write_annotation_run(moved.union(found), folder, [], retired=changed.where("in_old").select("descriptor", "tree_number"))
