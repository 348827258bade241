"""Suggest subject descriptors for records without headings, from their text.

A multinomial-style naive Bayes scorer learned from indexed citations, built
from Spark aggregates and joins:

* documents are citations (by pmid); their tokens are the distinct lower-cased
  words of title and abstract (leftover markup removed), their labels the
  distinct known descriptors;
* a token's weight for descriptor d is its smoothed lift log(P(d | t) / P(d)),
  with P(d | t) = (n_td + m P(d)) / (n_t + m), if that is positive;
* the weight counts as far as the two are likely to belong together at all. Of
  all descriptors, few do; so the log-likelihood ratio of the joint count against
  chance has to outweigh the number of descriptors. No token, descriptor or pair
  is left out, however rare or frequent;
* a document's score for descriptor d is log P(d) plus the weights of its tokens.
  Without evidence it falls back to the prior, so the most frequent descriptors
  are always candidates.

Nearly every frequent token has some weight for nearly every descriptor, so these
pairs are never rows. The descriptors are dealt into blocks; a task counts and sums
one block's weights as a matrix (see ``citetree.operators.evidence``) and returns
only the descriptors that can be among a document's best.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citetree.operators import evidence
from citetree.operators.analysis import descriptor_sets
from citetree.operators.vocabulary import Vocabulary

_CELLS = 8 << 20  # pairs of a frequent token and a descriptor that a task keeps


def document_tokens(citations: DataFrame) -> DataFrame:
    """``words``, the hashes of the distinct tokens over all records of each pmid."""
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("abstract")))
    text = F.regexp_replace(text, r"<[^>]*>", " ")
    tokens = F.array_remove(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+")), "")
    return (
        citations.where(F.col("pmid").isNotNull())
        .select("pmid", F.transform(tokens, lambda t: F.xxhash64(t)).alias("words"))
        .groupBy("pmid")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("words")))).alias("words"))
    )


def document_labels(citations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return descriptor_sets(citations, vocabulary).select("pmid", F.explode("ds").alias("descriptor"))


def unindexed_pmids(citations: DataFrame) -> DataFrame:
    """pmids none of whose records carries a heading."""
    flagged = citations.where(F.col("pmid").isNotNull()).groupBy("pmid").agg(
        F.max(F.coalesce(F.size("headings"), F.lit(0))).alias("most")
    )
    return flagged.where(F.col("most") <= 0).select("pmid")


def most_frequent(doc_labels: DataFrame, k: int) -> list[tuple[str, int]]:
    """The ``k`` descriptors that most documents have, and how many have them."""
    counts = doc_labels.groupBy("descriptor").agg(F.count(F.lit(1)).alias("n"))
    return [(r.descriptor, r.n) for r in counts.orderBy(F.desc("n"), "descriptor").limit(k).collect()]


def suggestions(
    doc_tokens: DataFrame, doc_labels: DataFrame, wanted: DataFrame, vocabulary: Vocabulary, k: int = 5, smoothing: float = 5.0
) -> DataFrame:
    """Top ``k`` descriptors of each document of ``wanted`` (``pmid``): ``pmid, rank, descriptor, score``,
    learned from the documents of ``doc_labels``."""
    doc_tokens = doc_tokens.persist(StorageLevel.MEMORY_AND_DISK)
    numbers = vocabulary.known_descriptors.select("descriptor", (F.row_number().over(Window.orderBy("descriptor")) - 1).alias("id"))
    numbers = vocabulary.side(numbers)
    words = F.coalesce("words", F.array().cast("array<long>")).alias("words")
    ids = doc_labels.join(numbers, "descriptor").groupBy("pmid").agg(F.collect_list("id").alias("ids"))
    indexed = ids.join(doc_tokens, "pmid", "left").select(words, "ids").persist(StorageLevel.MEMORY_AND_DISK)
    wanted = wanted.join(doc_tokens, "pmid", "left").select("pmid", words).persist(StorageLevel.MEMORY_AND_DISK)

    found = indexed.select(F.explode("words").alias("word"), F.lit(1).alias("n")).union(wanted.select(F.explode("words"), F.lit(0)))
    # A word that only one side has can't change a score.
    counts = found.groupBy("word").agg(F.sum("n").alias("n"), F.min("n").alias("least")).where("n > 0 and least = 0").select("word", "n").persist(StorageLevel.MEMORY_AND_DISK)
    n_documents, n_known = max(indexed.count(), 1), numbers.count()
    cells = counts.where(F.col("n") >= evidence.FREQUENT).count() * n_known
    doc_tokens.unpersist()
    n_descriptors = doc_labels.select("descriptor").distinct().count()
    frequent = most_frequent(doc_labels, k)
    least = math.log((frequent[-1][1] if len(frequent) == k else 0.5) / n_documents)

    cores = doc_tokens.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, min(n_known, cores * math.ceil(max(cells, 1) / _CELLS / cores)))
    everywhere = counts.mapInArrow(evidence.packed_counts, evidence.PACKED).union(wanted.mapInArrow(evidence.packed_wanted, evidence.PACKED))
    everywhere = everywhere.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    packed = everywhere.union(indexed.mapInArrow(evidence.packed_indexed(n_blocks), evidence.PACKED))
    best = evidence.best_descriptors(n_blocks, n_known, n_documents, n_descriptors, smoothing, least, k)
    scored = packed.repartitionById(n_blocks, "block").sortWithinPartitions("block", "kind").mapInArrow(best, "pmid long, id int, score double")
    w = Window.partitionBy("pmid").orderBy(F.desc("score"), F.asc("id"))
    top = scored.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return top.join(numbers, "id").select("pmid", F.col("rank").cast("int"), "descriptor", "score")


def suggest_headings(citations: DataFrame, vocabulary: Vocabulary, k: int = 5) -> DataFrame:
    """Suggestions for every pmid whose records carry no headings, learned
    from every pmid that has at least one known descriptor."""
    return suggestions(document_tokens(citations), document_labels(citations, vocabulary), unindexed_pmids(citations), vocabulary, k)


def held_out_precision(
    citations: DataFrame, vocabulary: Vocabulary, k: int = 5, holdout: float = 0.2, seed: int = 11
) -> tuple[float, float, int]:
    """Precision at ``k`` on indexed pmids held out of training (chosen by a
    hash of the pmid), and that of always suggesting the ``k`` most frequent
    descriptors: ``(model, baseline, held-out documents)``."""
    labels = document_labels(citations, vocabulary).persist(StorageLevel.MEMORY_AND_DISK)
    held_out = F.pmod(F.xxhash64(F.lit(seed), F.col("pmid")), F.lit(1000)) / F.lit(1000.0) < holdout
    learning, test_labels = labels.where(~held_out), labels.where(held_out)
    test_ids = test_labels.select("pmid").distinct()
    found = suggestions(document_tokens(citations), learning, test_ids, vocabulary, k)
    hits = found.join(test_labels, ["pmid", "descriptor"], "left_semi").count()
    base_hits = test_labels.where(F.col("descriptor").isin([d for d, _ in most_frequent(learning, k)])).count()
    n_test = test_ids.count()
    labels.unpersist()
    denom = float(max(n_test * k, 1))
    return hits / denom, base_hits / denom, n_test


def evaluate_suggestions(citations: DataFrame, texts: DataFrame, vocabulary: Vocabulary, k: int = 10, part: int = 5) -> DataFrame:
    """Suggestions from ``texts`` (pmid, title, abstract) for citations whose indexing is known.

    Learns from indexed citations whose pmid ``part`` doesn't divide, and returns a
    row for each other one that has a text: ``pmid``, the ``k`` descriptors
    ``suggested`` (best first), how many it has (``indexed``), how many of those are
    suggested (``hits``), and how many are among the ``k`` most frequent in learning
    (``baseline_hits``)."""
    texts = texts.where("title is not null or abstract is not null")
    labels = document_labels(citations, vocabulary).join(texts.select("pmid").distinct(), "pmid", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    held_out = F.col("pmid") % part == 0
    learning = labels.where(~held_out)
    frequent = [d for d, _ in most_frequent(learning, k)]
    indexed = labels.where(held_out).groupBy("pmid").agg(F.collect_list("descriptor").alias("own"))
    found = suggestions(document_tokens(texts), learning, indexed.select("pmid"), vocabulary, k)
    ranked = found.groupBy("pmid").agg(F.array_sort(F.collect_list(F.struct("rank", "descriptor"))).alias("ranked"))
    common = F.array(*[F.lit(d) for d in frequent]).cast("array<string>")
    return indexed.join(ranked, "pmid").select(
        "pmid",
        F.col("ranked.descriptor").alias("suggested"),
        F.size("own").alias("indexed"),
        F.size(F.array_intersect("own", "ranked.descriptor")).alias("hits"),
        F.size(F.array_intersect("own", common)).alias("baseline_hits"),
    )
