"""Mix text sources in given proportions by repeating or leaving out documents.

A source that shall give 1.4 times its words needs 1.4 copies of each document.
Everyone gets one copy; who gets the other is settled by pivotal rounding. Two
documents with open fractions meet, and one hands words to the other until one
fraction reaches 0 or 1; chance picks the direction so that every document keeps
its expected number of copies. The source's expected words never change, so its
total misses the target by less than one document.

Documents meet in small blocks. Each block leaves one open document, and these
meet again in the next round: a reduction tree over all tasks, in which a source
with most of the rows is no harder than many small ones. Only DataFrame
operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citetree.llm.scratch import checkpointed

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_BLOCK = 32
_UNIT = "struct<id: bigint, size: bigint, part: double>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Words that each source (source, source_size) shall give.

    The sources, in order of their names with null last, take the ``weights`` in
    turn and share the total by them. None gives more than ``most`` times its
    size; the excess goes to the others by weight. The windows run over one row
    per source."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    # From the source that reaches its limit first: what a unit of weight gets if all before are at their limits.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shares = weighted.withColumn("rate", left / F.sum("weight").over(after)).withColumn("limit", most * F.col("source_size"))
    free = F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.col("rate"))
    shares = shares.withColumn("free_rate", F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.when(free.isNull() & (F.col("rate") * F.col("weight") >= F.col("limit")), F.col("limit")).otherwise(F.col("free_rate") * F.col("weight"))
    # Behind the first free source, all are free.
    target = F.when(F.col("free_rate").isNotNull(), F.least(F.col("free_rate") * F.col("weight"), F.col("limit"))).otherwise(target)
    return shares.select("source", "source_size", target.cast("double").alias("target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _meet(state: Column, unit: Column, seed: int) -> Column:
    """One step of the fold: the open document of ``state`` meets the next."""

    def settled(m: Column) -> Column:
        a, b = m["a"], m["b"]
        gain = m["chance"] * (m["up"] + m["down"]) < m["down"]  # the first gains words, or loses them
        moved = F.when(gain, m["up"]).otherwise(-m["down"])
        first_done = F.when(gain, (1 - a["part"]) * a["size"] <= m["up"]).otherwise(a["part"] * a["size"] <= m["down"])
        done = F.when(first_done, a["id"]).otherwise(b["id"])
        copies = F.when(first_done == gain, 1).otherwise(0)
        rest = F.when(first_done, b["part"] - moved / b["size"]).otherwise(a["part"] + moved / a["size"])
        rest = F.least(F.greatest(rest, F.lit(0.0)), F.lit(1.0))
        open_unit = F.struct(F.when(first_done, b["id"]).otherwise(a["id"]).alias("id"), F.when(first_done, b["size"]).otherwise(a["size"]).alias("size"), rest.alias("part"))
        return F.struct(open_unit.alias("open"), F.array_append(state["done"], F.struct(done.alias("id"), copies.alias("extra"))).alias("done"))

    a, b = state["open"], unit
    meeting = F.struct(
        a.alias("a"), b.alias("b"),
        F.least((1 - a["part"]) * a["size"], b["part"] * b["size"]).alias("up"),
        F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"]).alias("down"),
        (F.pmod(F.xxhash64(a["id"], b["id"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)).alias("chance"),
    )
    return _let(meeting, settled)


def pivotal_rounding(units: DataFrame, seed: int = 0) -> DataFrame:
    """Round the open fraction ``part`` of each document (source, id, size, part) to ``extra``, 0 or 1."""
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    done, left, level = [], units, 0
    while largest > 1:
        count = -(-largest // _BLOCK)
        block = F.pmod(F.xxhash64("id", F.lit(seed), F.lit(level)), F.lit(count))
        # Long documents come first, so that short ones are open at the end.
        members = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "id", "size", "part")))
        grouped = left.groupBy("source", block.alias("block")).agg(members.alias("members"))
        unit = lambda m: F.struct(m["id"].alias("id"), m["size"].alias("size"), m["part"].alias("part")).cast(_UNIT)
        start = F.struct(unit(F.col("members")[0]).alias("open"), F.expr("cast(array() as array<struct<id: bigint, extra: int>>)").alias("done"))
        rest = F.slice("members", 2, F.greatest(F.size("members") - 1, F.lit(0)))
        folded = F.aggregate(F.transform(rest, unit), start, lambda s, u: _meet(s, u, seed + level))
        settled = checkpointed(grouped.select("source", folded.alias("s")))
        done.append(settled.select("source", F.explode("s.done").alias("d")).select("source", "d.id", "d.extra"))
        left = settled.select("source", "s.open.id", "s.open.size", "s.open.part")
        largest = count
        level += 1
    done.append(left.select("source", "id", (F.col("part") >= 0.5).cast("int").alias("extra")))
    return reduce(DataFrame.unionByName, done)


def _content() -> Column:
    """Tells documents apart, also those that share a ``doc_id`` or have none."""
    return F.xxhash64("doc_id", "text")


def _mixed(docs: DataFrame, weights: tuple[float, ...], most: int, seed: int) -> DataFrame:
    """``mix_sources`` with each document's ``content``; equal source and content have equal ``copies``."""
    sized = checkpointed(docs.select("doc_id", "source", _content().alias("content"), word_count(F.col("text")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = checkpointed(source_targets(totals, weights, most).withColumn("everyone", F.floor(ratio + 1e-12)).withColumn("part", ratio - F.col("everyone")))
    mixed = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    units = mixed.where("part > 1e-12 and size > 0").groupBy("source", F.col("content").alias("id")).agg(F.sum("size").alias("size"), F.first("part").alias("part"))
    extra = pivotal_rounding(units, seed).select(F.col("source").alias("_source"), F.col("id").alias("_id"), "extra")
    joined = mixed.join(extra, F.col("source").eqNullSafe(F.col("_source")) & (F.col("content") == F.col("_id")), "left")
    return joined.select("doc_id", "source", "content", "size", "source_size", "target", (F.col("everyone") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``size``, ``source_size``, ``target`` and ``copies`` of each document (doc_id, source, text).

    ``copies`` says how often the mix takes a document, so that each source gives
    about its target number of words (see ``source_targets``). A document without
    words has size 0 and as many copies as its source gives everyone. A null
    source is a source of its own. Rows that share source, ``doc_id`` (or have
    none) and text get the same number of copies. The same rows give the same result.
    """
    return _mixed(docs, weights, most, seed).drop("content")


def repeat_by_source(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Each row of ``docs`` as often as ``mix_sources`` says, with all its columns."""
    copies = _mixed(docs, weights, most, seed).where("copies > 0")
    copies = copies.select(F.col("source").alias("_source"), F.col("content").alias("_content"), F.col("copies").alias("_copies")).distinct()
    joined = docs.join(copies.hint("shuffle_hash"), F.col("source").eqNullSafe(F.col("_source")) & (_content() == F.col("_content")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mixed_sources(spark, folder: str) -> DataFrame:
    """Per document of ``folder``: its source's target, and the words that the mix takes from it."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
