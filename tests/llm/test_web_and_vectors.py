"""Web archives, address rules and vector search against plain Python."""

from __future__ import annotations

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadfacts.llm import url_blocking, vector_search, warc

DATE = "2024-01-01T00:00:00Z"


def test_archives_return_what_was_written(spark, tmp_path):
    texts = ["<p>a</p>", "<p>a</p>", None, "", "é" * 200_000, "\r\n\r\n", "<p>a</p>"]
    rows = [(i, f"http://x.org/ {i}\r\n" if i else None, t, "x") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/archives", DATE)
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert archives.agg(F.sum("records")).first()[0] == len(got) == len(texts)
    for i, text in enumerate(texts):
        last = max(k for k, t in enumerate(texts) if (t or "") == (text or ""))
        payload = (text or "").encode()
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == warc.payload_digest(payload)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
        assert got[i]["payload"] == ((text or "") if i == last else None)
    none = warc.write_archives(pages.limit(0), f"file://{tmp_path}/none", DATE)
    assert warc.read_archives(none).count() == 0


def test_damaged_archives_are_refused():
    """The archive is damaged on purpose."""
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:page:1>"}
    good = warc.packed_record(fields, b"one") + warc.packed_record(fields, b"two")
    assert [r.block for r in warc.read_records(io.BytesIO(good))] == [b"one", b"two"]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(good[:-5])))


RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/de/", "block"), ("ok.com", "/de/1", "allow")]


def test_rules_and_aliases(spark):
    cases = {
        "http://BAD.org/x/1": ("bad.org/x/", "block"),
        "http://notbad.org/x/1": ("org/", "allow"),
        "http://a.bad.org/y?x": ("org/", "allow"),
        "http://org": (None, "allow"),
        "https://www.q.com/de/5/?a#b": ("com/de/", "block"),
        "http://ok.com/de/12": ("ok.com/de/1", "allow"),
        "http://mirror.net/a": (None, "block"),
        "https://m.mirror.net/a.html": (None, "block"),
        "http://twice.net/": (None, "allow"),
        "nothing": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(i, url, "block", "x") for i, url in enumerate([*cases, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, entry string")
    links = [("http://mirror.net/a", "http://q.com/de/5"), ("http://twice.net", "http://s.com/de/"), ("http://twice.net", "http://ok.com/de/12")]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    targets = spark.createDataFrame(links, "source string, target string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_blocking.judge(pages, rules, targets).collect()}
    assert got == dict(enumerate([*cases.values(), (None, "allow")]))


def test_links_declared_in_markup(spark):
    html = """<link rel="canonical" href="https://a.org/1"><link rel=stylesheet href="https://a.org/css">
    <META http-equiv="Refresh" content="0; url=http://b.org/2"><a href="http://c.org">canonical</a>"""
    pages = spark.createDataFrame([("http://x.org", html), ("http://y.org", None)], "url string, html string")
    found = {tuple(r) for r in url_blocking.declared_links(pages).collect()}
    assert found == {("http://x.org", "https://a.org/1"), ("http://x.org", "http://b.org/2")}


def test_relative_links_are_completed(spark):
    """Made-up pages; a style sheet that is named like a redirect is no alias."""
    cases = {
        "/en/1": "https://x.org/en/1",
        "//y.org/2?a": "https://y.org/2?a",
        "3.html": "https://x.org/a/b/3.html",
        "../4/./5/..": "https://x.org/a/4/",
        "?page=2": "https://x.org/a/b/c?page=2",
        "http://z.org/../6": "http://z.org/../6",
        "mailto:someone": None,
    }
    rows = [("https://x.org/a/b/c?q=/d/e", f'<link href="{target}" rel="canonical">') for target in cases]
    rows += [
        ("http://x.org", '<meta http-equiv=refresh content="0; url=/en/7"><link rel=stylesheet href=/refresh.css>'),
        ("http://x.org", '<base href="/deep/"><link rel=canonical href=8>'),
        ("nowhere", '<link rel=canonical href="/9">'),
    ]
    found = url_blocking.declared_links(spark.createDataFrame(rows, "url string, html string")).collect()
    wanted = [t for t in cases.values() if t] + ["http://x.org/en/7", "http://x.org/deep/8"]
    assert sorted(r["target"] for r in found) == sorted(wanted)


def test_vector_search_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16)) * 3
    vectors = [(centres[i % 12] + rng.normal(size=16)).tolist() for i in range(3000)]
    vectors[100:400] = [vectors[100]] * 300  # one very common vector
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf long")
    got: dict = {}
    for r in vector_search.nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    own, hits = np.array(vectors), 0
    assert sorted(got) == list(range(0, 3000, 100))
    for query, found in got.items():
        distances = np.sqrt(((own - own[query]) ** 2).sum(axis=1))
        wanted = sorted((d, i) for i, d in enumerate(distances.tolist()) if i != query)[:10]
        assert found == sorted(found) and len(found) == 10
        assert all(score == pytest.approx(distances[i]) for score, i in found)
        hits += len({i for _, i in found} & {i for _, i in wanted})
    assert hits >= 0.9 * 10 * len(got)


def test_both_sides_of_a_search_are_bounded(spark, monkeypatch):
    """All vectors lie in one leaf and all ask, yet every query meets every vector once, in small groups."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    index = spark.range(1000).select("id", F.array(F.lit(1.0)).alias("vector"), F.lit(0).cast("long").alias("leaf"))
    routed = index.select("id", "vector", F.array("leaf").alias("leaves"))
    asked, held = vector_search.dealt(routed, index, {0: 1000})
    group = ["leaf", "block", "part"]
    for side in (asked, held):
        assert side.groupBy(group).count().agg(F.max("count")).first()[0] < 200
    met = asked.select(F.col("id").alias("query"), *group).join(held.select("id", *group), group)
    assert met.count() == met.select("query", "id").distinct().count() == 1000 * 1000


def test_vector_search_with_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = vector_search.nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["rank"]) for r in rows] == [(2, 1), (1, 2)]
    assert vector_search.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
