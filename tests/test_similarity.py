"""Near-duplicate citations by LSH against a brute-force all-pairs answer on
rows built here: identical sets, sets one descriptor apart, and noise."""

import itertools
import random

from citetree.operators.similarity import prefix_candidates, similar_citations
from citetree.operators.vocabulary import Vocabulary


def _build(spark):
    rnd = random.Random(7)
    vocab_rows = [(i + 1, f"D{i:06d}", f"name {i}", f"A{10 + i % 5}.{i:03d}") for i in range(300)]
    ids = [d for _, d, _, _ in vocab_rows]
    sets = {}
    pmid = 1
    for _ in range(40):  # families of near-identical sets
        base = rnd.sample(ids, rnd.randint(6, 14))
        for _ in range(rnd.randint(1, 4)):
            s = list(base)
            if rnd.random() < 0.6:
                s[rnd.randrange(len(s))] = rnd.choice(ids)
            if rnd.random() < 0.3:
                s.append(rnd.choice(ids))
            sets[pmid] = s
            pmid += 1
    for _ in range(200):  # unrelated sets, some small
        sets[pmid] = rnd.sample(ids, rnd.randint(2, 12))
        pmid += 1
    rows = []
    for p, s in sets.items():
        heads = [(d, None, "N", None) for d in s] + [("D999999", None, "N", None)]  # one unknown id
        rows.append((p, heads))
        if p % 9 == 0:
            rows.append((p, heads))  # a repeated record
    schema = "pmid bigint, headings array<struct<descriptor:string,descriptor_name:string,major_topic:string,qualifiers:array<struct<qualifier:string,qualifier_name:string,major_topic:string>>>>"
    cit = spark.createDataFrame(rows, schema)
    vocab = Vocabulary(spark.createDataFrame(vocab_rows, "line_no long, descriptor string, name string, tree_number string"))
    return cit, vocab, {p: set(s) for p, s in sets.items()}


def _truth(sets):
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if len(sa) >= 5 and len(sb) >= 5:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                truth[(a, b)] = j
    return truth


def test_prefix_filtering_finds_exactly_the_pairs(spark):
    cit, vocab, sets = _build(spark)
    truth = _truth(sets)
    assert truth, "the built rows must contain similar pairs"
    got = {(r.pmid_a, r.pmid_b): r.jaccard for r in similar_citations(cit, vocab).collect()}
    assert set(got) == set(truth)
    assert all(abs(truth[p] - j) < 1e-12 for p, j in got.items())


def test_minhash_pairs_are_exact_and_nearly_complete(spark):
    cit, vocab, sets = _build(spark)
    truth = _truth(sets)
    got = {(r.pmid_a, r.pmid_b): r.jaccard for r in similar_citations(cit, vocab, method="minhash").collect()}
    for pair, j in got.items():
        assert pair in truth and abs(truth[pair] - j) < 1e-12
    assert len(got) >= 0.9 * len(truth)


def test_sets_that_share_one_rare_item_are_no_candidates(spark):
    sets = [(f"s{i:02}", 8, ["rare", *[f"own{i}-{j}" for j in range(7)]]) for i in range(60)]
    sets += [("near1", 8, ["rare", *"abcdefg"]), ("near2", 9, ["rare", *"abcdefgh"]), ("one", 1, ["a"]), ("two", 2, ["a", "b"])]
    ordered = spark.createDataFrame(sets, "set_id string, n int, items array<string>")
    assert [tuple(r) for r in prefix_candidates(ordered, 0.8).collect()] == [("near1", "near2")]
    assert ("one", "two") in [tuple(r) for r in prefix_candidates(ordered, 0.5).collect()]
