"""What a new release of the vocabulary changes.

Releases differ in which nodes a descriptor reaches. That difference is small and
bounded by the vocabulary, so it is computed first; of the citations, only
headings that it touches are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citetree.operators.annotate import attach_nodes, heading_rows
from citetree.operators.vocabulary import Vocabulary


def compared_closures(old: Vocabulary, new: Vocabulary) -> DataFrame:
    """Every (descriptor, tree_number) pair with the releases that have it: ``in_old``, ``in_new``."""
    pairs = [v.closure.select("descriptor", "tree_number", F.lit(v is old).alias("in_old"), F.lit(v is new).alias("in_new")) for v in (old, new)]
    return pairs[0].union(pairs[1]).groupBy("descriptor", "tree_number").agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))


def changed_annotations(citations: DataFrame, old: Vocabulary, new: Vocabulary) -> DataFrame:
    """``pmid, tree_number, change`` for each node that a citation reaches under one release only.

    ``change`` is ``added`` or ``removed``. A node that another heading, record or
    position still reaches hasn't changed. One pass over the headings and one
    shuffle, of those that reach a node with a changed descriptor. They are brought
    together by pmid, each with its nodes, and compared one citation at a time."""
    if old is new:
        return heading_rows(citations).select("pmid", F.lit("").alias("tree_number"), F.lit("").alias("change")).where("false")
    compared = compared_closures(old, new)
    touched = compared.where("in_old != in_new").select("tree_number").distinct()
    nodes = [F.collect_set(F.when(F.col(side), F.col("tree_number"))).alias(side) for side in ("in_old", "in_new")]
    reached = compared.join(touched, "tree_number", "left_semi").groupBy("descriptor").agg(*nodes)
    if old.broadcastable and new.broadcastable:
        reached = F.broadcast(reached)
    by_citation = attach_nodes(heading_rows(citations), reached).groupBy("pmid").agg(*[F.flatten(F.collect_set(side)).alias(side) for side in ("in_old", "in_new")])

    def changes(has: str, lacks: str, change: str) -> Column:
        return F.transform(F.array_except(has, lacks), lambda node: F.struct(node.alias("tree_number"), F.lit(change).alias("change")))

    return by_citation.select("pmid", F.inline(F.concat(changes("in_new", "in_old", "added"), changes("in_old", "in_new", "removed"))))
