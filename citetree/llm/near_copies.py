"""Groups of documents linked by a Jaccard similarity of their shingles of 0.75 or more.

A document's set of shingles becomes a parity sketch: each shingle goes to one of
some blocks and is combined into it by exclusive or. A shingle that only one of
two documents has changes one block, so the number of blocks that differ is never
above the number of shingles that differ. Similar documents of about one size
therefore agree in at least one block. Each block, with its band of sizes, is a
key on which candidates meet.

A document may leave out as many keys as it has blocks beyond that bound; it
leaves out the most frequent. That loses no pair, since two similar documents
rank their common keys alike, and it frees all documents that merely share a
common passage. What remains are clusters of likely copies. There the shingles
themselves are compared: one document of a cluster with all others at a time,
until every pair is compared or joined through others. A task takes whole
clusters; a cluster too large for that is compared in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citetree.llm.components import connected_components
from citetree.llm.fingerprints import shingles
from citetree.llm.scratch import buckets, checkpointed
from citetree.llm.words import gathered, mix, text_bytes

_BATCH_BYTES = 3 << 20
_PIECE_BYTES = 1 << 19  # text whose shingles are sorted at a time
_SMALL = 32  # sets up to this size have a block for each shingle
_BLOCKS = 1.35 / 3  # blocks for each shingle of the largest set of a band
_CLUSTER_BYTES = 16 << 20  # shingles of a cluster that one task takes
_PIVOTS = 512
_KEYS = "bucket int, nodes binary, bands binary, spare binary, counts binary, keys binary"


def _pieces(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``limit`` bytes, one text at least."""
    at = 0
    while at < len(offsets) - 1:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, stop
        at = stop


def _sorted_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of some texts, in order of text and hash, and how many each text has."""
    hashes, owner = shingles(data, offsets)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(offsets) - 1)


def _sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in order of text and hash, and where each text's begin.

    Hashing and sorting take many times the memory of the text, so they go piece by piece."""
    found = [_sorted_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in _pieces(offsets, _PIECE_BYTES)]
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    hashes, sizes = (np.concatenate(x) for x in zip(*found))
    return hashes, np.append(0, np.cumsum(sizes))


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Equal for equal sets; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes, seed=21)))
    sizes = np.diff(first).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[first[1:]] - sums[first[:-1]] + sizes) | np.uint64(1), np.uint64(0))


def _described(texts: pa.Array) -> pa.Array:
    """Set id and size of each text."""
    ids, sizes = [], []
    data, offsets = text_bytes(texts)
    for a, b in _pieces(offsets, _BATCH_BYTES):
        hashes, first = _sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        ids.append(_set_ids(hashes, first).view(np.int64))
        sizes.append(np.diff(first))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes))], names=["node", "n_shingles"]) if ids else pa.array([], type=pa.struct([("node", pa.int64()), ("n_shingles", pa.int64())]))


def _packed_set(texts: pa.Array, nodes: pa.Array) -> pa.Array:
    """Shingles of each text; null if its set isn't the node wanted."""
    packed = []
    for i, node in enumerate(nodes.to_pylist()):
        hashes, first = _sets(*text_bytes(texts.slice(i, 1)))
        packed.append(hashes.tobytes() if _set_ids(hashes, first).view(np.int64)[0] == node else None)
    return pa.array(packed, type=pa.binary())


def _sketch(hashes: np.ndarray, first: np.ndarray, band: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of the filled blocks of each set: (set, band, keys it can spare, key).

    ``differ`` bounds the shingles that a similar set of the same band may not share."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    blocks = np.where(2 << band > _SMALL, np.ceil((2 << band) * _BLOCKS), 0).astype(np.int64)
    out = []
    whole = blocks == 0
    sketched = ~whole[owner]
    if sketched.any():
        base = np.append(0, np.cumsum(blocks))
        at = base[owner[sketched]] + (mix(hashes[sketched], seed=31) % blocks[owner[sketched]].astype(np.uint64)).astype(np.int64)
        table = np.zeros(base[-1], dtype=np.uint64)
        np.bitwise_xor.at(table, at, mix(hashes[sketched], seed=32))
        filled = np.flatnonzero(table)
        mine = np.searchsorted(base, filled, side="right") - 1
        spare = np.bincount(mine, minlength=len(sizes)) - differ - 1
        place = (filled - base[mine]).astype(np.uint64)
        out.append((mine, band[mine], spare[mine], mix(table[filled] + place, seed=33) ^ mix(band[mine].astype(np.uint64))))
        whole |= spare < 0  # too few filled blocks to promise a common one
    alone = whole[owner]
    mine = owner[alone]
    out.append((mine, band[mine] + 64, (sizes - differ - 1)[mine], mix(hashes[alone], seed=34) ^ mix(band[mine].astype(np.uint64))))
    return tuple(np.concatenate(x) for x in zip(*out))


def _packed_keys(texts: pa.Array, n_buckets: int) -> pa.RecordBatch:
    """Keys of some texts, packed into one row per bucket."""
    hashes, first = _sets(*text_bytes(texts))
    nodes = _set_ids(hashes, first)
    _, once = np.unique(nodes, return_index=True)  # of equal sets, one
    keep = np.zeros(len(nodes), dtype=bool)
    keep[once] = nodes[once] != 0
    sizes = np.diff(first)
    hashes, nodes, sizes = hashes[np.repeat(keep, sizes)], nodes[keep], sizes[keep]
    first = np.append(0, np.cumsum(sizes))
    band = np.frexp(sizes.astype(float))[1] - 1  # sizes from 2**band, which the smaller of two sets has
    parts = [_sketch(hashes, first, band, sizes // 3)]
    lower = np.flatnonzero((3 * sizes <= 4 * ((1 << band) - 1)) & (band > 0))  # may be the larger of two
    if len(lower):
        own = np.repeat(np.isin(np.arange(len(sizes)), lower), sizes)
        mine, *rest = _sketch(hashes[own], np.append(0, np.cumsum(sizes[lower])), band[lower] - 1, 2 * sizes[lower] // 7)
        parts.append((lower[mine], *rest))
    mine, band, spare, key = (np.concatenate(x) for x in zip(*parts))
    del hashes, parts
    bucket = (key % np.uint64(n_buckets)).astype(np.int64)
    order = np.lexsort((band, mine, bucket))
    mine, band, spare, key, bucket = (x[order] for x in (mine, band, spare, key, bucket))
    change = np.ones(len(order), dtype=bool)
    change[1:] = (mine[1:] != mine[:-1]) | (band[1:] != band[:-1]) | (bucket[1:] != bucket[:-1])
    run = np.flatnonzero(change)
    counts = np.diff(np.append(run, len(order)))
    low = np.searchsorted(bucket, np.arange(n_buckets + 1))
    low_run = np.searchsorted(run, low)
    columns = (nodes[mine[run]], band[run].astype(np.int8), spare[run].astype(np.int32), counts.astype(np.int32))
    key = (key >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(low))
    rows = [[x[low_run[b] : low_run[b + 1]].tobytes() for b in full] for x in columns] + [[key[low[b] : low[b + 1]].tobytes() for b in full]]
    return pa.record_batch([pa.array(full.astype(np.int32)), *[pa.array(r, type=pa.binary()) for r in rows]], names=["bucket", "nodes", "bands", "spare", "counts", "keys"])


def _keys(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys of each batch of documents. Only what is returned outlives a batch."""
    for batch in gathered(batches, "text", _BATCH_BYTES):
        yield _packed_keys(batch.column("text"), n_buckets)


def _repeated(rows: pa.Table) -> pa.Table:
    """Keys of a bucket that several sets have."""
    kinds = {"nodes": np.int64, "bands": np.int8, "spare": np.int32, "counts": np.int32, "keys": np.uint32}
    nodes, bands, spare, counts, keys = (np.frombuffer(b"".join(rows.column(k).to_pylist()), dtype=v) for k, v in kinds.items())
    run = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    again = np.zeros(len(order) + 1, dtype=bool)
    again[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    order = order[again[1:] | again[:-1]]
    keys, nodes, run = keys[order], nodes[run[order]], run[order]
    order = np.lexsort((nodes, keys))  # equal sets of several batches count once
    keys, nodes, run = keys[order], nodes[order], run[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes, run = keys[new], nodes[new], run[new]
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    size = size[group] if len(group) else size
    found = size > 1
    bucket = rows.column("bucket")[0].as_py()
    key = (keys[found].astype(np.int64) << 24) + bucket
    columns = [nodes[found], bands[run[found]].astype(np.int32), spare[run[found]], key, size[found].astype(np.int32)]
    return pa.table(dict(zip(("node", "band", "spare", "key", "n"), map(pa.array, columns))))


class _Sets:
    """Shingle sets that can be compared one with all."""

    def __init__(self, packed: list[bytes]):
        self.sizes = np.array([len(x) // 8 for x in packed])
        _, self.element = np.unique(np.frombuffer(b"".join(packed), dtype=np.uint64), return_inverse=True)
        self.first = np.append(0, np.cumsum(self.sizes))
        self.marked = np.zeros(len(self.element), dtype=bool)

    def linked(self, i: int) -> np.ndarray:
        """Which sets are linked with set ``i``."""
        own = self.element[self.first[i] : self.first[i + 1]]
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.element], self.first[:-1], dtype=np.int64)
        self.marked[own] = False
        return 100 * common >= 75 * (self.sizes + self.sizes[i] - common)


def _join_labels(label: np.ndarray, linked: np.ndarray) -> None:
    joined = np.unique(label[linked])
    if len(joined) > 1:
        label[np.isin(label, joined)] = joined[0]


def _groups(packed: list[bytes]) -> np.ndarray:
    """Component of each set of a cluster, as the place of one of its sets.

    Two sets are settled once they share a component or one was compared with all.
    So the component with most sets yet to compare may rest, and the others' are
    compared in turn, until all that are left lie in one component."""
    sets = _Sets(packed)
    label = np.arange(len(packed))
    untried = np.ones(len(packed), dtype=bool)
    while True:
        resting = np.bincount(label[untried], minlength=1).argmax()
        waiting = np.flatnonzero(untried & (label != resting))
        if not len(waiting):
            return label
        _join_labels(label, sets.linked(waiting[0]))
        untried[waiting[0]] = False


def _solve(rows: pa.Table) -> pa.Table:
    """Component of each node in some clusters."""
    cluster, nodes = (rows.column(k).to_numpy() for k in ("cluster", "node"))
    packed = rows.column("shingles").to_pylist()
    order = np.lexsort((nodes, cluster))
    out = np.zeros(len(order), dtype=np.int64)
    edges = np.flatnonzero(np.append(True, np.diff(cluster[order]) != 0)).tolist() + [len(order)]
    for a, b in zip(edges, edges[1:]):
        mine = order[a:b]
        out[mine] = nodes[mine][_groups([packed[i] for i in mine])]
    return pa.table({"node": pa.array(nodes), "label": pa.array(out)})


def _compare(rows: pa.Table) -> pa.Table:
    """Links between the labels of part of a cluster, from comparing its sets with the pivots."""
    pivot = rows.column("pivot").to_numpy(zero_copy_only=False)
    sets, names = _Sets(rows.column("shingles").to_pylist()), rows.column("label").to_numpy()
    _, label = np.unique(names, return_inverse=True)
    before = label.copy()
    for p in np.flatnonzero(pivot):
        _join_labels(label, sets.linked(p))
    changed = np.flatnonzero(label != before)
    at = np.zeros(len(names) + 1, dtype=np.int64)
    at[before] = np.arange(len(names))
    return pa.table({"a": pa.array(names[changed]), "b": pa.array(names[at[label[changed]]])})


def _solve_small(sets: DataFrame, n_buckets: int) -> DataFrame:
    """Component of each node, from whole clusters of sets (cluster, node, shingles)."""
    bucket = F.pmod(F.xxhash64("cluster"), F.lit(n_buckets)).alias("bucket")
    return sets.select(bucket, "cluster", "node", "shingles").groupBy("bucket").applyInArrow(_solve, "node long, label long")


def _solve_large(sets: DataFrame, weights: DataFrame) -> DataFrame:
    """As ``_solve`` for clusters too large for one task, from sets (cluster, node, shingles).

    Each round compares some pivots of a cluster with all its sets, in parts of
    limited size. Labels are kept from round to round; only new links extend them."""
    state = checkpointed(sets.select("cluster", "node", F.length("shingles").alias("bytes"), F.col("node").alias("label"), F.lit(True).alias("untried"), F.lit(True).alias("waits")))
    turn = Window.partitionBy("cluster").orderBy(F.xxhash64("node"), "node")
    parts = F.ceil(F.col("weight") / _CLUSTER_BYTES).cast("int")
    while not state.where("waits").isEmpty():
        chosen = state.where("waits").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= _PIVOTS)
        chosen = chosen.withColumn("sum", F.sum("bytes").over(turn)).where((F.col("turn") == 1) | (F.col("sum") <= _CLUSTER_BYTES))
        chosen = checkpointed(chosen.select("cluster", "node"))
        open_sets = sets.join(state.select("node", "label"), "node").join(chosen.select("cluster").distinct(), "cluster").join(weights, "cluster")
        spread = open_sets.select("cluster", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), "label", "shingles", F.lit(False).alias("pivot"))
        pivots = open_sets.join(chosen.select("node"), "node").select("cluster", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "label", "shingles", F.lit(True).alias("pivot"))
        links = checkpointed(spread.union(pivots).groupBy("cluster", "part").applyInArrow(_compare, "a long, b long"))
        moved = connected_components(links).where("node != component").select(F.col("node").alias("label"), "component")
        state = state.drop("waits").join(moved, "label", "left").withColumn("label", F.coalesce("component", "label")).drop("component")
        state = state.join(chosen.select("node", F.lit(True).alias("now")), "node", "left").withColumn("untried", F.col("untried") & F.col("now").isNull()).drop("now")
        state = checkpointed(state)
        resting = state.where("untried").groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("resting"))
        state = checkpointed(state.join(resting, "cluster", "left").withColumn("waits", F.col("untried") & (F.col("label") != F.col("resting"))).drop("resting"))
    return state.select("node", "label")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document (doc_id, text).

    Shingles are five consecutive words with A-Z in lower case; a shorter text is
    one shingle. Documents are linked if they share at least 75 of 100 shingles
    that either has. ``component_id`` is the smallest ``doc_id`` reachable by
    links, a document's own if there is none. Null texts and texts without words
    have no shingles and no links. Rows without ``doc_id`` are left out. Rows that
    share a ``doc_id`` are documents of their own, each with the id's smallest link.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    described = F.arrow_udf(_described, "struct<node: long, n_shingles: long>")("text")
    info = checkpointed(docs.select("doc_id", described.alias("d")).select("doc_id", "d.node", "d.n_shingles"))

    n = buckets(docs.sparkSession, per_partition=2)
    repeated = docs.where("text is not null").mapInArrow(lambda b: _keys(b, n), _KEYS).groupBy("bucket").applyInArrow(_repeated, "node long, band int, spare int, key long, n int")
    rarest_last = Window.partitionBy("node", "band").orderBy(F.desc("n"), "key")
    kept = checkpointed(repeated.withColumn("turn", F.row_number().over(rarest_last)).where("turn > spare").select("node", "key"))
    pairs = kept.join(checkpointed(kept.groupBy("key").agg(F.min("node").alias("other"))), "key").where("node != other")
    clusters = connected_components(pairs.select(F.col("node").alias("a"), F.col("other").alias("b")))

    examples = info.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    examples = checkpointed(clusters.join(examples, "node").select("doc_id", "node", F.col("component").alias("cluster"), "size"))
    weights = checkpointed(examples.groupBy("cluster").agg(F.sum(8 * F.col("size")).alias("weight")))
    packed_set = F.arrow_udf(_packed_set, "binary").asNondeterministic()  # or the filter below would compute all sets once more
    sets = docs.join(examples.hint("shuffle_hash"), "doc_id").select("cluster", "node", packed_set("text", "node").alias("shingles"))
    sets = sets.where("shingles is not null").dropDuplicates(["node"])  # an id may have several texts
    large = weights.where(F.col("weight") > _CLUSTER_BYTES)
    if large.isEmpty():
        linked = _solve_small(sets, n)
    else:
        sets = checkpointed(sets)
        linked = _solve_small(sets.join(large, "cluster", "left_anti"), n).union(_solve_large(checkpointed(sets.join(large.select("cluster"), "cluster")), large))

    named = checkpointed(info.join(linked, "node", "left").withColumn("group", F.coalesce("label", "node")))
    smallest = checkpointed(named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest")))
    return named.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def near_copies(spark, folder: str) -> DataFrame:
    """The group of near copies of every document of ``folder``."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
