import random

import pytest
from pyspark.sql import functions as F

from citetree.llm.mixing import mix_sources, mixed_sources, pivotal_rounding, source_targets
from tests.llm.helpers import words


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rate = (total - sum(most * sizes[s] for s in capped)) / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if rate * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else rate * weight[s] for s in names}
        capped |= over


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(5)
    for n in (1, 2, 7, 40):
        sizes = {None if i == 0 and n > 2 else f"s{i}é": rng.choice([0, 1, 10, 100, 5000]) for i in range(n)}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        assert got == pytest.approx(shares(sizes))


def test_rounding_keeps_totals_and_expectations(spark):
    rng = random.Random(2)
    rows = [("a" if i % 5 else "b", i, rng.randint(1, 50), 0.3 if i % 5 else 0.8) for i in range(3000)]
    units = spark.createDataFrame(rows, "source string, id long, size long, part double")
    got = {r.id: r.extra for r in pivotal_rounding(units).collect()}
    assert set(got) == {r[1] for r in rows} and set(got.values()) == {0, 1}
    for source, part in (("a", 0.3), ("b", 0.8)):
        size = sum(r[2] for r in rows if r[0] == source)
        taken = sum(r[2] * got[r[1]] for r in rows if r[0] == source)
        assert abs(taken - part * size) <= 50
        chosen = [got[r[1]] for r in rows if r[0] == source]
        assert sum(chosen) / len(chosen) == pytest.approx(part, abs=0.06)


def test_tables(spark, small):
    texts = {r.doc_id: (r.source, len(words(r.text))) for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = mixed_sources(spark, small).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == sorted((k, n) for k, (_, n) in texts.items())
    sizes = {}
    for source, n in texts.values():
        sizes[source] = sizes.get(source, 0) + n
    want = shares(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        source = texts[r.doc_id][0]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - want[source]) <= max(n for s, n in texts.values() if s == source)
    assert sorted(rows) == sorted(mixed_sources(spark, small).collect())


def test_odd_rows(spark):
    rows = [(1, None, "a b"), (1, None, "a b"), (None, "x", None), (2, "x", ""), (3, "x", "w " * 90), (4, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("own"))
    got = mix_sources(docs).collect()
    assert len(got) == 6 and sorted(r["size"] for r in got) == [0, 0, 0, 2, 2, 90]
    assert len({r.copies for r in got if r.source is None}) == 1
    assert mix_sources(docs.where("false")).count() == 0
