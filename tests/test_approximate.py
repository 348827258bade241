"""Approximate and sampled jobs checked against exact answers."""

import math

from pyspark.sql import functions as F

from citetree.plans import table_jobs


def _exact_report(spark, folder):
    return {r.tree_number: (r.name, r.citation_count) for r in table_jobs.annotate_and_report(spark, folder).collect()}


def test_approx_subtree_report_error_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = _exact_report(spark, folder)
    approx = {r.tree_number: (r.name, r.approx_count) for r in table_jobs.approx_subtree_report(spark, folder).collect()}
    assert set(approx) == set(exact)
    within5 = 0
    for node, (name, n) in exact.items():
        name_a, a = approx[node]
        assert name_a == name
        assert abs(a - n) <= 0.15 * n
        if n < 100:
            assert abs(a - n) <= 2
        within5 += abs(a - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_sampled_report_is_unbiased_sample(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = _exact_report(spark, folder)
    fraction = 0.1
    rows = table_jobs.sampled_subtree_report(spark, folder, fraction=fraction).collect()
    assert rows
    for r in rows:
        name, n = exact[r.tree_number]
        assert r.name == name and r.sampled <= n
        assert r.estimate == r.sampled / fraction
        if n >= 1000:
            assert abs(r.estimate - n) <= 4 * math.sqrt(n * (1 - fraction) / fraction)


def test_top_descriptors_contains_every_frequent_one(spark, small):
    cit = spark.read.parquet(f"{small}/citations.parquet")
    exact = (
        cit.select(F.explode("headings.descriptor").alias("d")).where(F.col("d").isNotNull()).groupBy("d").count()
    )
    total = exact.agg(F.sum("count")).first()[0]
    top = {r.descriptor: r.approx_headings for r in table_jobs.approx_top_descriptors(spark, small).collect()}
    assert len(top) <= 100
    for r in exact.collect():
        if r["count"] > 0.01 * total:
            assert r.d in top
        if r.d in top:
            assert abs(top[r.d] - r["count"]) <= 0.0001 * total


def test_heading_quantiles_rank_bounds(spark, odd):
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    values = sorted(r.n for r in cit.where(F.col("headings").isNotNull()).select(F.size("headings").alias("n")).collect())
    n = len(values)
    for r in table_jobs.approx_headings_quantiles(spark, odd).collect():
        lo = sum(1 for v in values if v < r.heading_count)
        hi = sum(1 for v in values if v <= r.heading_count)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_preview_returns_real_rows(spark, small):
    full = table_jobs.annotations(spark, small)
    below = full.where(F.col("tree_number").startswith("A11."))
    for root, base in ((None, full), ("A11", below)):
        got = table_jobs.preview_annotations(spark, small, n=100, root=root).collect()
        assert len(got) == min(100, base.count())
        counts = {}
        for r in got:
            counts[tuple(r)] = counts.get(tuple(r), 0) + 1
        have = {tuple(r)[:-1]: r["c"] for r in base.groupBy(*base.columns).agg(F.count("*").alias("c")).collect()}
        assert all(have.get(k, 0) >= c for k, c in counts.items())
