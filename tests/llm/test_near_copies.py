import os
import random

import pytest

import citetree.llm.near_copies as near_copies_module
from citetree.llm.components import connected_components
from citetree.llm.near_copies import near_copies, near_copy_groups
from tests.llm.helpers import lower, words


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute_force(texts):
    sets = {}
    for doc_id, text in texts.items():
        w = words(lower(text))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    by_shingle, common = {}, {}
    for doc_id in sorted(sets):
        for s in sets[doc_id]:
            for other in by_shingle.setdefault(s, []):
                common[other, doc_id] = common.get((other, doc_id), 0) + 1
            by_shingle[s].append(doc_id)
    links = [p for p, n in common.items() if 100 * n >= 75 * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    groups = smallest_reachable(sets, links)
    return {d: (len(s), groups[d]) for d, s in sets.items()}


def found(rows):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()}


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 130)] + [(1, i) for i in range(2, 40)] + [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(180)] + [(7000, 7000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_reachable({n for link in links for n in link}, links)


def test_edited_families_match_brute_force(spark):
    """Made-up texts of all sizes with about as many edits as the limit allows."""
    rng = random.Random(6)
    shared = " ".join(f"c{i}" for i in range(25))
    texts = {}
    for n in [1, 2, 4, 5, 6, 7, 8, 9, 12, 20, 33, 36, 40, 64, 90, 130, 400, 1500] * 2:
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for _ in range(8):
            w = list(base)
            for _ in range(rng.randint(0, max(1, n // 25))):
                at = rng.randrange(len(w))
                w[at : at + rng.randint(0, 2)] = [f"e{rng.randrange(10**6)}"] * rng.randint(1, 2)
            texts[len(texts) * 3 + 1] = " ".join(w) + (" " + shared if rng.random() < 0.3 else "")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    want = brute_force(texts)
    assert len({g for _, g in want.values()}) < len(texts) - 50
    assert found(near_copy_groups(docs)) == want


def test_large_family_of_near_copies(spark):
    """More near copies than pivots, of which many pairs are below the limit."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = {i: " ".join(f"e{rng.random()}" if rng.random() < 0.035 else w for w in base) for i in range(500)}
    assert found(near_copy_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == brute_force(texts)


def test_chains_of_versions(spark):
    """Made-up texts in chains where only neighbouring versions are near copies."""
    chains = [[f"c{c}w{i}" for i in range(322)] for c in range(40)]
    texts = {i * 40 + c: " ".join(chain[2 * i : 2 * i + 24]) for c, chain in enumerate(chains) for i in range(150)}
    want = brute_force(texts)
    assert {g for _, g in want.values()} == set(range(40))
    assert found(near_copy_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == want


def test_clusters_larger_than_a_task(spark, monkeypatch):
    """The same groups if clusters are compared in many parts and rounds."""
    monkeypatch.setattr(near_copies_module, "_CLUSTER_BYTES", 3000)
    monkeypatch.setattr(near_copies_module, "_PIVOTS", 40)
    rng = random.Random(10)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(f"e{rng.random()}" if rng.random() < 0.03 else w for w in base) for i in range(60)}
    order = rng.sample(range(100, 170), 70)
    texts |= {order[i]: " ".join(f"v{j}" for j in range(2 * i, 2 * i + 24)) for i in range(70)}
    want = brute_force(texts)
    assert len({want[i] for i in order}) == 1
    assert found(near_copy_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == want


def test_one_id_with_two_texts(spark):
    """Each text belongs to its own group, in whichever order the rows come."""
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(5, one), (5, two), (7, one + " x"), (3, two + " y"), (9, "z")]
    for docs in (rows, rows[::-1]):
        got = near_copy_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 5), (7, 5), (9, 9)]


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \t", 4: "A b", 5: "a  B", 6: "é", 7: "x " * 300_000, 8: "x " * 7, 9: "a b c"}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()] + [(None, "a b", 1)], "doc_id long, text string, node int")
    assert found(near_copy_groups(docs)) == brute_force(texts)
    assert near_copy_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    assert found(near_copies(spark, path)) == brute_force({r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()})
