"""From citation records to annotations.

An annotation is one row per (record, heading, node): each heading whose
descriptor the vocabulary knows (exact, case-sensitive match) yields every node
of that descriptor's closure. Annotations have no key; a descriptor repeated in
one record yields its rows twice, and every delivered record counts.

Plan shape: the heading list is exploded, joined against the broadcast closure
and projected, all inside one pipelined stage with no shuffle of the citations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.functions.paths import path_depth
from citetree.operators.vocabulary import Vocabulary


def heading_rows(citations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per heading element of every record with a pmid.

    Records with a null or empty heading list give no rows. ``carry`` names
    record columns (journal, pub_year, ...) to keep on every row.
    """
    carry = list(carry)
    return (
        citations.where(F.col("pmid").isNotNull())
        .select("pmid", *carry, F.explode("headings").alias("h"))
        .select(
            "pmid",
            F.col("h.descriptor").alias("descriptor"),
            F.col("h.major_topic").alias("major_topic"),
            *carry,
        )
    )


def attach_nodes(headings: DataFrame, closure: DataFrame) -> DataFrame:
    """Inner equi-join of headings with closure pairs: unknown and null
    descriptors drop out, each known heading fans out to its nodes."""
    return headings.join(closure, "descriptor", "inner")


def annotate(
    citations: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    root: str | None = None,
    only_roots: bool = False,
) -> DataFrame:
    """Annotations ``pmid, descriptor, major_topic, tree_number`` (+ ``carry``).

    With ``root``, only nodes strictly below it are produced, with ``only_roots``
    only top-level nodes; the filter is applied to the closure before the join, so
    no other rows are generated.
    """
    closure = vocabulary.closure if root is None else vocabulary.closure_under(root)
    if only_roots:
        closure = vocabulary.side(closure.where(path_depth("tree_number") == 1))
    rows = attach_nodes(heading_rows(citations, carry), closure)
    return rows.select("pmid", "descriptor", "major_topic", "tree_number", *carry)


def annotate_headings(headings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Annotations from already flattened ``pmid, descriptor, major_topic`` rows."""
    return attach_nodes(headings, vocabulary.closure).select(
        "pmid", "descriptor", "major_topic", "tree_number"
    )
