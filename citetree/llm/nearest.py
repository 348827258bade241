"""Nearest neighbours by inner product along shifted Hilbert curves.

Each curve projects the vectors to a few dimensions, shifts them and sorts them
along a Hilbert curve, on which near points mostly lie near each other. Sampled
curve keys cut every curve into windows of about equal size, which Spark spreads
over its tasks. A query visits its own window and the neighbouring ones on every
curve; there it is compared with all vectors, by its exact inner product, and the
best of all windows are merged.

How many curves are searched, how large their windows are and how many of them a
query visits is set by measured recall: of all choices that find the wanted share
of a bounded sample's true neighbours, the cheapest is taken. Where vectors lie in
groups, that is a few small windows on several curves. Where they point in all
directions alike, no curve keeps neighbours together, and one curve visited
(almost) whole costs least; it never costs more than comparing everything once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
_BITS = 8
_VISIT = 2000  # sending a query to a window costs about as much as so many comparisons there
_SPREAD = 32  # windows are joined only as long as so many are left for the tasks


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below 2**bits.

    Gray-code form of the curve: going from the highest bit down, each coordinate
    either flips the lower bits of the first or swaps them with it."""
    x = points.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            high = (x[i] >> b) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b) & 1
    return key


@dataclass
class Curves:
    """Projections, scales and window bounds, fitted on a sample."""

    norm: float  # largest norm of all vectors
    axes: np.ndarray  # curve x dimension x projected dimension
    grid: np.ndarray  # curve x projected dimension x grid line
    bounds: list[np.ndarray]
    reach: int = 1

    def keys(self, x: np.ndarray, queries: bool) -> np.ndarray:
        """Key of each vector on each curve. An added coordinate makes all vectors
        equally long, so that the largest inner product is the nearest point."""
        length = np.linalg.norm(x, axis=1, keepdims=True)
        added = np.zeros_like(length) if queries else np.sqrt(np.maximum(self.norm**2 - length**2, 0))
        x = np.hstack([x * self.norm / length if queries else x, added])
        return np.array([hilbert_keys(np.column_stack([np.searchsorted(g, p) for g, p in zip(grid, (x @ axes).T)])) for axes, grid in zip(self.axes, self.grid)])

    def windows(self, x: np.ndarray, queries: bool) -> np.ndarray:
        return np.array([np.searchsorted(b, k, side="right") for b, k in zip(self.bounds, self.keys(x, queries))])


def fit_curves(sample: np.ndarray, total: int, norm: float, curves: int, dims: int, window: int, recall: float, seed: int = 0) -> Curves:
    """Curves over ``total`` vectors, of which ``sample`` is a random part."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    axes = np.array([np.linalg.qr(rng.normal(size=(width, min(dims, width))))[0] for _ in range(curves)])
    model = Curves(norm, axes, np.zeros(0), [])
    full = np.hstack([sample, np.sqrt(np.maximum(norm**2 - (sample**2).sum(axis=1, keepdims=True), 0))])
    lines = 1 << (_BITS - 1)  # half of the grid, so that a random shift moves the points on it
    shift = rng.integers(0, lines, size=(curves, axes.shape[2]))
    grid = np.quantile(full @ axes, np.arange(1, lines) / lines, axis=1).transpose(1, 2, 0)
    model.grid = np.array([[np.append(np.full(s, -np.inf), g) for s, g in zip(shifts, g2)] for shifts, g2 in zip(shift, grid)], dtype=object)
    keys = np.sort(model.keys(sample, queries=False), axis=1)
    n = max(1, round(total / window))
    model.bounds = [np.unique(k[(np.arange(1, n) * len(k)) // n]) for k in keys]

    if len(sample) < 2:
        return model
    own = rng.permutation(len(sample))[:300]
    queries = sample[own]
    scores = queries @ sample.T
    scores[np.arange(len(own)), own] = -np.inf  # a query is no neighbour of itself
    k = min(len(sample) - 1, max(2, round(NEIGHBOURS * len(sample) / total)))
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    homes, places = model.windows(queries, True), model.windows(sample, False)
    cheapest = np.inf
    joined = 1
    while joined == 1 or n // joined >= _SPREAD:
        home, last = homes // joined, np.array([len(b) // joined for b in model.bounds])
        distance = np.minimum.accumulate(np.abs(home[:, :, None] - (places // joined)[:, best]), axis=0)
        for used, nearest in enumerate(distance, 1):
            reach = max(1, int(np.quantile(nearest, recall, method="higher")))
            visits = np.minimum(last[:used, None], home[:used] + reach) - np.maximum(0, home[:used] - reach) + 1
            cost = visits.sum(axis=0).mean() * (joined * total / n + _VISIT)
            if cost < cheapest:
                cheapest, choice = cost, (used, joined, reach)
        joined *= 2
    used, joined, model.reach = choice
    model.axes, model.grid = model.axes[:used], model.grid[:used]
    model.bounds = [b[joined - 1 :: joined] for b in model.bounds[:used]]
    return model


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


_FOUND = pa.list_(pa.struct([("order", pa.float64()), ("vec_id", pa.int64())]))


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` vectors of one window for each query that visits it."""
    found = []
    if vectors.num_rows and queries.num_rows:
        x, q, ids = _matrix(vectors.column("vector")), _matrix(queries.column("vector")), vectors.column("vec_id").to_numpy()
        for at in range(0, len(q), 256):
            part = q[at : at + 256]
            scores = part @ x.T
            kth = np.partition(scores, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
            slack = 1e-9 * (np.abs(scores).max(axis=1) + 1e-300)  # a product's last digits depend on the block's shape
            row, near = np.nonzero(scores >= (kth - slack)[:, None])
            exact = (x[near] * part[row]).sum(axis=1)
            best = np.lexsort((ids[near], -exact, row))
            starts = np.searchsorted(row, np.arange(len(part)))
            best = best[np.arange(len(row)) - starts[row] < k]
            ends = np.cumsum(np.bincount(row[best], minlength=len(part)))
            pairs = pa.StructArray.from_arrays([-exact[best], ids[near[best]]], fields=list(_FOUND.value_type))
            found.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pairs, type=_FOUND))
    return pa.table({"query": queries.column("vec_id") if found else pa.array([], pa.int64()), "found": pa.chunked_array(found, type=_FOUND)})


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, curves: int = 10, dims: int = 6, window: int = 2048, recall: float = 0.96, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors (query_id, rank, vec_id, score) of each query among ``vectors`` (vec_id, embedding).

    ``is_query`` marks the queries; a query is no candidate for itself. The score
    is the inner product in double precision. Ties go to the smaller ``vec_id``.
    Vectors that are null, zero or not finite take no part, nor do those whose
    length isn't the most frequent one. Curves are fitted on at most ``sample``
    vectors; all vectors are searched. Of equal vectors, a window holds the
    ``k + 1`` with the smallest ids, as no query can return others.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"), is_query.alias("is_query")
    )
    # One row for each length of vectors.
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("norm")).orderBy(F.desc("n"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == sizes["size"])
    drawn = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()["vector"]
    model = fit_curves(np.stack(drawn.to_list()), sizes["n"], sizes["norm"], curves, dims, window, recall)

    def places(reach: int, queries: bool):
        def of(x: pa.Array) -> pa.Array:
            home = model.windows(_matrix(x), queries).T
            last = [len(b) for b in model.bounds]
            return pa.array([[c << 32 | w for c, h in enumerate(row) for w in range(max(0, h - reach), min(last[c], h + reach) + 1)] for row in home.tolist()], type=pa.list_(pa.int64()))

        return F.explode(F.arrow_udf(of, "array<long>")("vector")).alias("window")

    # Equal vectors are searched for once, and queries pick their answer by vector.
    by_vector = rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.max("is_query").alias("is_query"))
    smallest = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    candidates = smallest.select("vec_id", "vector").select("vec_id", "vector", places(0, False))
    asked = by_vector.where("is_query").select(F.col("first_id").alias("vec_id"), "vector").select("vec_id", "vector", places(model.reach, True))
    found = candidates.groupBy("window").cogroup(asked.groupBy("window")).applyInArrow(lambda a, b: _search(a, b, k + 1), "query long, found array<struct<order: double, vec_id: long>>")
    merged = found.groupBy("query").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"))
    answers = by_vector.where("is_query").join(merged, F.col("first_id") == F.col("query")).select("vector", "found")
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(answers, "vector")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    ranked = queries.select("query_id", F.posexplode(others).alias("rank", "f"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "f.vec_id", (-F.col("f.order")).alias("score"))


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector of ``folder``."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
