"""Find what the headings don't say: descriptors that only others link, and
descriptors that a citation's texts mention."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citetree.operators.analysis import descriptor_sets, pairs_of
from citetree.operators.annotate import heading_rows
from citetree.operators.evidence import joined_ranges
from citetree.operators.vocabulary import Vocabulary, placements

_ROWS = 100_000  # descriptors in between that a task returns at a time


def hidden_pairs(names: list[str], n_blocks: int, min_links: int) -> Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From the rows (id, together, linked) of two blocks, the pairs between them that only others link."""

    texts = pa.array(names, pa.string())

    def batch_of(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b, links, through = (np.concatenate(x) for x in zip(*rows))
        offsets = pa.array(np.append(0, np.cumsum(links)), pa.int32())
        through = pa.ListArray.from_arrays(offsets, texts.take(pa.array(through)))
        return pa.record_batch([texts.take(pa.array(a)), texts.take(pa.array(b)), pa.array(links, pa.int32()), through], names=["descriptor_a", "descriptor_b", "links", "through"])

    def found(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        width = -(-len(names) // n_blocks)
        together = np.zeros((width, width), dtype=bool)
        links: dict[int, np.ndarray] = {}
        for batch in batches:
            for x, others, linked in zip(*(batch.column(c) for c in ("id", "together", "linked"))):
                x, others = x.as_py(), others.values.to_numpy() // n_blocks
                links[x] = np.sort(linked.values.to_numpy())
                if x % n_blocks == low:
                    together[x // n_blocks, others] = True
                if x % n_blocks == high:
                    together[others, x // n_blocks] = True
        # For each descriptor in between, those of the high block that it is linked to.
        ends = [x for x in links if x % n_blocks == high]
        middles = np.concatenate([links[x] for x in ends] or [np.zeros(0, dtype=np.int32)])
        order = np.argsort(middles, kind="stable")
        reached = np.repeat(np.array(ends, dtype=np.int64), [len(links[x]) for x in ends])[order]
        first = np.searchsorted(middles[order], np.arange(len(names) + 1))
        rows, n_rows = [], 0
        for x in (x for x in links if x % n_blocks == low):
            n = first[links[x] + 1] - first[links[x]]
            end = reached[joined_ranges(first[links[x]], n)] // n_blocks
            count = np.bincount(end, minlength=width)
            hidden = (count >= min_links) & ~together[x // n_blocks]
            if low == high:
                hidden[: x // n_blocks + 1] = False
            kept = hidden[end]
            through = np.repeat(links[x], n)[kept][np.argsort(end[kept], kind="stable")]
            y = np.flatnonzero(hidden) * n_blocks + high
            rows.append((np.minimum(x, y), np.maximum(x, y), count[hidden], through))
            n_rows += len(through)
            if n_rows >= _ROWS:
                yield batch_of(rows)
                rows, n_rows = [], 0
        if rows:
            yield batch_of(rows)

    return found


def hidden_descriptor_links(
    citations: DataFrame, vocabulary: Vocabulary, min_citations: int = 3, min_lift: float = 2, min_links: int = 2, block: int = 2048
) -> DataFrame:
    """Pairs of descriptors that no citation has together although ``min_links`` or more others link them.

    Two descriptors are linked if ``min_citations`` or more citations have both, and
    these are at least ``min_lift`` times as many as chance would give. Each pair may
    be worth a study: what ``through`` names is known to go with either.

    Pairs are counted within each citation's set and reduced before the shuffle. The
    ways from one descriptor over another to a third are far more than the links, so
    they are never rows: descriptors are dealt into blocks of up to ``block``, and a
    task follows the links between two blocks. What it gets is bounded by the
    vocabulary, not by the citations.
    """
    sets = descriptor_sets(citations, vocabulary).where(F.size("ds") > 0)
    names = [r.descriptor for r in vocabulary.known_descriptors.orderBy("descriptor").collect()]
    n_blocks = max(1, -(-len(names) // block))
    numbers = citations.sparkSession.createDataFrame(list(enumerate(names)), "id int, descriptor string")
    sizes = sets.select(F.explode("ds").alias("descriptor")).groupBy("descriptor").agg(F.count(F.lit(1)).alias("n"))
    sizes = vocabulary.side(sizes.join(vocabulary.side(numbers), "descriptor"))
    together = sets.select(F.explode(pairs_of(F.col("ds"))).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n_both"))
    linked = (F.col("n_both") >= min_citations) & (F.col("n_both") * sets.select(F.count(F.lit(1))).scalar() >= min_lift * F.col("n_a") * F.col("n_b"))
    pairs = (
        together.join(sizes.select(F.col("descriptor").alias("a"), F.col("n").alias("n_a"), F.col("id").alias("x")), "a")
        .join(sizes.select(F.col("descriptor").alias("b"), F.col("n").alias("n_b"), F.col("id").alias("y")), "b")
        .select("x", "y", linked.alias("linked"))
    )
    ways = F.array(F.struct(F.col("x").alias("id"), F.col("y").alias("other")), F.struct(F.col("y").alias("id"), F.col("x").alias("other")))
    # Each pair is known to its first descriptor, and a link to both.
    known = pairs.select("linked", F.inline(F.when(F.col("linked"), ways).otherwise(F.slice(ways, 1, 1))))
    known = known.groupBy("id").agg(F.collect_list("other").alias("together"), F.collect_list(F.when(F.col("linked"), F.col("other"))).alias("linked"))
    own, other = F.col("id") % n_blocks, F.col("block")
    dealt = known.where(F.size("linked") > 0).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    dealt = dealt.select(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "id", F.filter("together", lambda y: y % n_blocks == other).alias("together"), "linked"
    )
    schema = "descriptor_a string, descriptor_b string, links int, through array<string>"
    return dealt.groupBy("low", "high").applyInArrow(hidden_pairs(names, n_blocks, min_links), schema)


def spaced_words(text: Column) -> Column:
    """Runs of letters, marks and digits, in lower case, with one space between them."""
    return F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}]+", " ")))


def name_words(lines: DataFrame) -> DataFrame:
    """(descriptor, name): the words of each placed name. A name with one comma, such
    as ``Neoplasms, Bone``, is also there as it would stand in a sentence."""
    parts = F.split("name", ",")
    turned = F.when(F.size(parts) == 2, F.concat_ws(" ", parts[1], parts[0]))
    names = placements(lines).where("name is not null").select("descriptor", F.explode(F.array("name", turned)).alias("name"))
    return names.select("descriptor", spaced_words(F.col("name")).alias("name")).where("name <> ''").distinct()


def find_names(names: dict[str, list[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows (pmid, in_title, text), a row for each descriptor whose name the text has outside longer names."""
    lengths: dict[str, list[int]] = {}  # of the names that begin with a word, longest first
    for first, n in sorted({(name.split(" ")[0], name.count(" ") + 1) for name in names}, reverse=True):
        lengths.setdefault(first, []).append(n)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, descriptors = [], []
            for row, text in enumerate(batch.column("text")):
                words, reached, own = text.as_py().split(" "), 0, set()
                for start in [i for i, word in enumerate(words) if word in lengths]:
                    for n in lengths[words[start]]:
                        # What ends no later than an earlier mention lies inside it.
                        if start + n <= reached:
                            break
                        if start + n <= len(words) and (name := " ".join(words[start : start + n])) in names:
                            reached = start + n
                            own.update(names[name])
                            break
                rows += [row] * len(own)
                descriptors += own
            at = pa.array(rows, pa.int64())
            columns = [batch.column("pmid").take(at), batch.column("in_title").take(at), pa.array(descriptors, pa.string())]
            yield pa.record_batch(columns, names=["pmid", "in_title", "descriptor"])

    return found


def vocabulary_mentions(citations: DataFrame, texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Descriptors whose names occur in a citation's titles or abstracts.

    ``texts`` holds further titles and abstracts by pmid. ``in_title`` tells whether
    a title mentions the descriptor, ``indexed`` whether a record has it as a
    heading. A mention inside a longer one doesn't count: ``bone`` in ``bone marrow``.

    Texts are searched where they are read, and only what they mention is shuffled.
    Every task holds the vocabulary's names.
    """
    fields = F.array(*[F.struct(F.lit(c == "title").alias("in_title"), F.col(c).alias("text")) for c in ("title", "abstract")])
    every = citations.select("pmid", F.inline(fields)).unionAll(texts.select("pmid", F.inline(fields)))
    every = every.where("pmid is not null and text is not null").select("pmid", "in_title", spaced_words(F.col("text")).alias("text"))
    names = name_words(vocabulary.lines).groupBy("name").agg(F.collect_list("descriptor").alias("descriptors"))
    found = every.mapInArrow(find_names({r.name: r.descriptors for r in names.toLocalIterator()}), "pmid long, in_title boolean, descriptor string")
    mentions = found.groupBy("pmid", "descriptor").agg(F.max("in_title").alias("in_title"))
    headings = heading_rows(citations).select("pmid", "descriptor", F.lit(True).alias("has_heading")).distinct()
    return mentions.join(headings, ["pmid", "descriptor"], "left").select("pmid", "descriptor", "in_title", F.coalesce("has_heading", F.lit(False)).alias("indexed"))
