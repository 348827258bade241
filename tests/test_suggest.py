"""Heading suggestions: held-out precision beats the frequency baseline when
the text carries signal, and never falls far below it when it does not."""

import math
import random
from collections import Counter

import pytest

from citetree.operators import suggest
from citetree.operators.suggest import held_out_precision, suggest_headings
from citetree.operators.vocabulary import Vocabulary
from citetree.plans.table_jobs import evaluate_heading_suggestions
from citetree.sources.tables import read_citations_table, read_table, read_vocabulary_table

SCHEMA = (
    "pmid bigint, title string, abstract string, headings array<struct<descriptor:string,"
    "descriptor_name:string,major_topic:string,qualifiers:array<struct<qualifier:string,"
    "qualifier_name:string,major_topic:string>>>>"
)


def _planted(spark):
    # Made-up records: descriptor Dnnnnnn is usually indexed on texts that
    # mention the word "topicnnn"; two descriptors are common everywhere.
    rnd = random.Random(3)
    vocab = Vocabulary(
        spark.createDataFrame(
            [(i + 1, f"D{i:06d}", f"n{i}", f"A11.{i:03d}") for i in range(40)],
            "line_no long, descriptor string, name string, tree_number string",
        )
    )
    rows = []
    for p in range(1, 1601):
        topics = rnd.sample(range(2, 40), 2)
        words = [f"topic{t:03d}" for t in topics] + [f"filler{rnd.randrange(300)}" for _ in range(12)]
        rnd.shuffle(words)
        heads = [(f"D{t:06d}", None, "N", None) for t in topics] + [("D000000", None, "N", None)]
        if rnd.random() < 0.5:
            heads.append(("D000001", None, "N", None))
        if p > 1500:
            heads = None  # records waiting for indexing
        rows.append((p, " ".join(words[:5]), " ".join(words[5:]), heads))
    return spark.createDataFrame(rows, SCHEMA), vocab


def test_signal_is_learned(spark):
    cit, vocab = _planted(spark)
    model, baseline, n = held_out_precision(cit, vocab, k=3)
    assert n > 100
    assert model > baseline + 0.2
    got = suggest_headings(cit, vocab, k=3).collect()
    assert {r.pmid for r in got} == set(range(1501, 1601))
    assert all(1 <= r.rank <= 3 for r in got)


def test_no_signal_falls_back_to_prior(spark, small):
    model, baseline, _ = held_out_precision(read_citations_table(spark, small), Vocabulary(read_vocabulary_table(spark, small)))
    assert model >= baseline - 0.05


def test_rare_descriptors_can_be_suggested(spark):
    """A descriptor with two indexed citations is found again by a word they share."""
    cit, vocab = _planted(spark)
    rare = spark.createDataFrame([(p, "unheard", None, [("D000039", None, "N", None)] if p < 5003 else None) for p in (5001, 5002, 5003)], SCHEMA)
    cit = cit.where("pmid < 1000 and not exists(headings, h -> h.descriptor = 'D000039')").union(rare)
    assert "D000039" in {r.descriptor for r in suggest_headings(cit, vocab, k=3).where("pmid = 5003").collect()}


def test_evaluation_on_publisher_texts(spark, data_root):
    """Held-out citations match plain counts, and suggestions beat the most frequent descriptors."""
    folder = f"{data_root}/sf0.01"
    rows = evaluate_heading_suggestions(spark, folder).collect()
    known = {r[0] for r in read_vocabulary_table(spark, folder).where("tree_number is not null").select("descriptor").collect()}
    own = {}
    for r in read_citations_table(spark, folder).where("pmid is not null and headings is not null").select("pmid", "headings.descriptor").collect():
        own.setdefault(r.pmid, set()).update(known & set(r.descriptor))
    texts = {r.pmid for r in read_table(spark, folder, "publisher_texts").where("title is not null or abstract is not null").collect()}
    used = {p: d for p, d in own.items() if d and p in texts}
    counts = Counter(d for p, ds in used.items() if p % 5 for d in ds)
    frequent = set(sorted(counts, key=lambda d: (-counts[d], d))[:10])
    assert {r.pmid for r in rows} == {p for p in used if p % 5 == 0}
    for r in rows:
        ds = used[r.pmid]
        assert len(set(r.suggested)) == 10 and set(r.suggested) <= known
        assert (r.indexed, r.hits, r.baseline_hits) == (len(ds), len(ds & set(r.suggested)), len(ds & frequent))
    assert sum(r.hits for r in rows) > 1.5 * sum(r.baseline_hits for r in rows)


def test_weights_are_summed_in_blocks(spark, monkeypatch):
    """Scores are those of the formula, and no plan has a row for each word and descriptor of a text."""
    monkeypatch.setattr(suggest, "_CELLS", 64)
    cit, vocab = _planted(spark)
    got = suggest_headings(cit, vocab, k=3)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "token" not in plan and "evidence" not in plan
    docs = [(r.pmid, set(f"{r.title} {r.abstract}".lower().split()), {h.descriptor for h in r.headings or []}) for r in cit.collect()]
    indexed = [(w, d) for _, w, d in docs if d]
    has, n_word = Counter(x for _, d in indexed for x in d), Counter(x for w, _ in indexed for x in w)
    both = Counter((x, y) for w, d in indexed for x in w for y in d)

    def weight(word, descriptor):
        n, p = both[word, descriptor], has[descriptor] / len(indexed)
        if not n:
            return 0.0
        chance = n_word[word] * p
        lift = math.log((n + 5 * p) / ((n_word[word] + 5) * p))
        return max(lift, 0.0) / (1 + len(has) * math.exp(n - chance - n * math.log(n / chance)))

    found = {(r.pmid, r.rank): (r.descriptor, r.score) for r in got.collect()}
    for pmid, words, own in docs:
        if not own:
            scores = {d: math.log(has[d] / len(indexed)) + sum(weight(w, d) for w in words) for d in has}
            for rank, best in enumerate(sorted(scores.values(), reverse=True)[:3], 1):
                descriptor, score = found[pmid, rank]
                assert score == pytest.approx(best, abs=1e-9) and scores[descriptor] == pytest.approx(best, abs=1e-9)
