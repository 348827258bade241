import re

from citetree.llm.urls import RULES, UNWANTED, WANTED, _ngrams, judge_urls, judged_pages, train


def by_hand(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x=/en/", "x://É.com/fr/#a", "a://b://org/", "http://example.org", "http://example.org/en/12\n/3", "http://notorg/", "http://org?/", "http://m.free-casino.example.net/en/1"]
    rows = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    got = judge_urls(rows).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = by_hand(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r
        assert r.verdict == (verdict or ("block" if r.unwanted >= 0.5 else "allow"))
    assert got[-1].verdict == "block"
    assert judge_urls(rows.where("false")).count() == 0


def test_hosts_that_the_table_does_not_know():
    """Each tenth of the labelled addresses is judged by what the others teach."""
    labelled = [(u, True) for u in UNWANTED] + [(u, False) for u in WANTED]
    right = []
    for fold in range(10):
        rest = [x for i, x in enumerate(labelled) if i % 10 != fold]
        weights = train([u for u, bad in rest if bad], [u for u, bad in rest if not bad])
        for url, bad in labelled[fold::10]:
            host, slash, path = url.partition("/")
            right.append((weights[_ngrams(host, slash + path)].sum() + weights[-1] >= 0) == bad)
    assert sum(right) >= 0.8 * len(right)


def test_table_shares_no_host_with_the_pages(spark, data_root):
    rows = judged_pages(spark, f"{data_root}/sf0.1").collect()
    names = {re.sub(r"^(www|m|blog|en)[.]|[.][a-z]+$", "", r.host) for r in rows}
    assert not names & {re.sub(r"^(www|m|blog|en)[.]|[.]test.*$", "", u) for u in [*UNWANTED, *WANTED]}
    assert sum(r.verdict == "allow" for r in rows if r.rule is None) > len(rows) / 2
