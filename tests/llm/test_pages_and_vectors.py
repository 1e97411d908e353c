"""Web pages and vectors made up for the tests: exact round trips, brute force and held-out accuracy."""
import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from roomgrid.llm import neighbours, url_filter, web_archive


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    html = lambda k: None if k % 11 == 0 else "" if k % 13 == 0 else "<p>same</p>" if k % 5 == 0 else f"<p>é {k}\r\n\r\n</p>" * (k + 1)
    url = lambda k: None if k % 17 == 0 else "no address" if k % 19 == 0 else f"https://Www.Example{k % 3}.org/a b?{k % 4}"
    rows = [(k, url(k), html(k), "x") for k in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    got = {r.page_id: r for r in web_archive.archived(pages).collect()}
    first = {}
    for k, _, h, _ in rows:
        first.setdefault(h or "", k)
    assert len(got) == 90
    for k, _, h, _ in rows:
        payload, origin = (h or "").encode(), first[h or ""]
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if origin == k else ("revisit", origin))
        assert got[k].payload == (bytearray(payload) if origin == k else None)
    assert web_archive.archived(pages.limit(0)).count() == 0


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:130] = vectors[100]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    bad = [(5000, None, 0), (5020, [0.0] * 24, 0), (5040, [float("nan")] * 24, 0), (5060, [None] * 24, 0)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        got = sorted(got)
        assert [r for r, _, _ in got] == list(range(1, 21)) and all(abs(scores[v] - s) < 1e-9 for _, v, s in got)
        assert [(v) for _, v, _ in got] == [v for _, v in sorted((-round(s, 9), v) for _, v, s in got)]
        hits += len({v for _, v, _ in got} & set(best.tolist()))
    assert hits / (20 * len(found)) >= 0.9
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>, rank int")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") % 20 == 0).count() == 4
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_rules_come_first_and_trees_judge_the_rest(spark):
    bad = lambda k: f"http://cheap-pills-{k}-{k * 7}.example.net/buy/{k}/{k}?a=1&b=2&c={k}"
    good = lambda k: f"https://news.example.com/story/{'abcdefgh'[k % 8]}"
    labelled = spark.createDataFrame([(f(k), b) for k in range(150) for f, b in ((bad, 1), (good, 0))], "url string, blocked int")
    asked = [(None, "", "", None), ("plain", "", "", None), ("https://A.ORG/x?y", "a.org", "/x", "org/"),
             ("https://m.example.org/es/1", "m.example.org", "/es/1", "example.org/es/"), ("http://org", "org", "", None),
             ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/"), ("x://b.com/de/#f", "b.com", "/de/", "com/de/")]
    rows = [(k, u, "x") for k, (u, *_) in enumerate(asked)] + [(1000 + k, bad(k), "x") for k in range(200, 240)] + [
        (2000 + k, good(k), "x") for k in range(200, 240)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judged_urls(pages, labelled).collect()}
    for k, (_, host, path, rule) in enumerate(asked):
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
    assert (got[2].verdict, got[3].verdict, got[6].verdict) == ("allow", "block", "block")
    right = sum(r.verdict == ("block" if k < 2000 else "allow") for k, r in got.items() if k >= 1000)
    assert right >= 76
    assert url_filter.judged_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_trees_judge_hosts_they_never_saw(spark):
    """Made-up addresses on distinct hosts; one in twenty is made to look like the other kind."""
    def address(k):
        bad = k % 2 == 1
        looks_bad = bad != (k % 20 < 1 or k % 20 == 7)
        return (f"http://win-{k}-{k * 7}.host{k}.net/buy/{k}/{k}?a=1&b=2&c={k}" if looks_bad else f"https://paper{k}.org.uk/story/{'abcdefgh'[k % 8]}"), bad
    labelled = spark.createDataFrame([(u, int(b)) for u, b in map(address, range(1000))], "url string, blocked int")
    asked = [(k, address(k)[0]) for k in range(1000, 2000) if k % 20 not in (0, 7)]
    got = url_filter.judged_urls(spark.createDataFrame(asked, "page_id long, url string"), labelled, rules=()).collect()
    assert sum((r.verdict == "block") == address(r.page_id)[1] for r in got) >= 0.9 * len(got)
