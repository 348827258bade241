import numpy as np
from pyspark.sql import functions as F

from citetree.llm.nearest import fit_curves, hilbert_keys, nearest_embeddings, nearest_neighbours


def brute_force(vectors, queries, k=20):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], dtype=np.float64)
    out = {}
    for q in queries:
        s = (x * np.array(vectors[q], dtype=np.float64)).sum(axis=1)
        order = [i for i in np.lexsort((ids, -s)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), s[i]) for i in order]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
    got = by_query(nearest_embeddings(spark, folder).collect())
    want = brute_force(vectors, [v for v in vectors if v % 20 == 0])
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_small_windows_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16)) * 3
    vectors = {i: (centres[i % 30] + rng.normal(size=16)).tolist() for i in range(3000)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = by_query(nearest_neighbours(rows, F.col("vec_id") % 30 == 7, window=100).collect())
    want = brute_force(vectors, list(got))
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_reach_is_set_by_other_vectors():
    x = np.random.default_rng(3).normal(size=(4000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    model = fit_curves(x, total=40_000, norm=1.0, curves=6, dims=6, window=400, recall=0.96)
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :2]
    distance = np.abs(model.windows(x, True)[:, :, None] - model.windows(x, False)[:, best]).min(axis=0)
    assert (distance <= model.reach).mean() > 0.945


def test_a_query_never_visits_more_than_all_vectors():
    x = np.random.default_rng(4).normal(size=(5000, 32))  # no direction is more frequent than another
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    model = fit_curves(x, total=100_000, norm=1.0, curves=8, dims=6, window=1000, recall=0.96)
    last = np.array([[len(b)] for b in model.bounds])
    home = model.windows(x[:200], True)
    visited = np.minimum(last, home + model.reach) - np.maximum(0, home - model.reach) + 1
    assert (visited / (last + 1)).sum(axis=0).max() <= 1


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, None), (20, [0.0, 0.0]), (40, [1.0, nan]), (60, [inf, 1.0]), (80, [1.0, None]), (100, []), (120, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    plain = [(i, [1.0, 1.0]) for i in range(200, 260)] + [(400, [2.0, 0.5]), (401, [-1.0, 0.0])]
    rows = spark.createDataFrame([(*r, 1) for r in odd + plain], "vec_id long, embedding array<float>, rank int")
    got = by_query(nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect())
    assert got == brute_force(dict(plain), [200, 220, 240, 400])
    assert nearest_neighbours(rows.where("false"), F.lit(True)).count() == 0
    alone = nearest_neighbours(rows.where("vec_id >= 400"), F.lit(True)).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(alone)] == [(400, 401), (401, 400)]
