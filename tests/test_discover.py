"""Hidden links and mentions of vocabulary names equal those that a plain search finds."""

from collections import Counter
from itertools import combinations

import pytest
import regex

from citetree.operators.discover import hidden_descriptor_links, vocabulary_mentions
from citetree.operators.vocabulary import Vocabulary
from citetree.plans import table_jobs


def words(text):
    return tuple(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text))


def searched(citations, texts, lines):
    names = {}
    for r in lines:
        if r.descriptor is not None and r.name is not None and r.tree_number is not None:
            variants = [r.name]
            if r.name.count(",") == 1:
                variants.append(" ".join(reversed(r.name.split(","))))
            for v in variants:
                if words(v):
                    names.setdefault(words(v), set()).add(r.descriptor)
    longest = max(map(len, names))
    headings = {(r.pmid, h.descriptor) for r in citations for h in r.headings or [] if h is not None}
    found = {}
    for r in [*citations, *texts]:
        for text, in_title in ((r.title, True), (r.abstract, False)):
            if r.pmid is None or text is None:
                continue
            w = words(text)
            spans = [(i, i + n) for i in range(len(w)) for n in range(1, min(longest, len(w) - i) + 1) if w[i : i + n] in names]
            for i, j in spans:
                if not any(a <= i and j <= b and b - a > j - i for a, b in spans):
                    for d in names[w[i:j]]:
                        found[r.pmid, d] = found.get((r.pmid, d), False) or in_title
    return {(p, d, t, (p, d) in headings) for (p, d), t in found.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_mentions_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = [spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("citations", "publisher_texts", "descriptor_tree")]
    got = [tuple(r) for r in table_jobs.vocabulary_mentions(spark, folder).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == searched(*tables)


def test_longer_and_turned_names(spark):
    lines = spark.createDataFrame(
        [(1, "D1", "Bone", "A01"), (2, "D2", "Bone Marrow", "A01.1"), (3, "D3", "Marrow Cells", "A01.2"), (4, "D4", "Neoplasms, Bone", "A02"), (5, "D5", "--", "A03")],
        "line_no long, descriptor string, name string, tree_number string",
    )
    heading = "headings array<struct<descriptor: string, major_topic: string>>"
    citations = spark.createDataFrame([(1, "BONE-marrow cells", None, [("D2", "N")]), (2, None, "bone neoplasms; the bone", None)], f"pmid long, title string, abstract string, {heading}")
    texts = spark.createDataFrame([(2, "", "Marrow"), (None, "Bone", None)], "pmid long, title string, abstract string")
    got = {tuple(r) for r in vocabulary_mentions(citations, texts, Vocabulary(lines)).collect()}
    assert got == {(1, "D2", True, True), (1, "D3", True, False), (2, "D4", False, False), (2, "D1", False, False)}


def test_texts_are_searched_where_they_are_read(spark, small):
    """A row for each word, with the text it stands in, takes time that grows with the square of a text's length."""
    plan = table_jobs.vocabulary_mentions(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "posexplode" not in plan


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hidden_links_between_blocks(spark, request, which):
    folder = request.getfixturevalue(which)
    citations, lines = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("citations", "descriptor_tree"))
    known = {r.descriptor for r in lines.collect() if r.descriptor is not None and r.tree_number is not None}
    sets = {}
    for r in citations.collect():
        own = {h.descriptor for h in r.headings or [] if h is not None} & known
        if r.pmid is not None and own:
            sets.setdefault(r.pmid, set()).update(own)
    n = Counter(d for s in sets.values() for d in s)
    both = Counter(p for s in sets.values() for p in combinations(sorted(s), 2))
    links = {}
    for (a, b), k in both.items():
        if k >= 2 and k * len(sets) >= n[a] * n[b]:
            links.setdefault(a, set()).add(b)
            links.setdefault(b, set()).add(a)
    pairs = {(a, b): sorted(links[a] & links[b]) for a, b in combinations(sorted(links), 2) if (a, b) not in both}
    expected = {(*p, len(t), tuple(t)) for p, t in pairs.items() if t}
    found = hidden_descriptor_links(citations, Vocabulary(lines), min_citations=2, min_lift=1, min_links=1, block=100)
    got = [(r.descriptor_a, r.descriptor_b, r.links, tuple(r.through)) for r in found.collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == expected
