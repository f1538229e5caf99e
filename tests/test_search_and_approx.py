"""Search analytics and approximate aggregates against plain-Python versions.

The Python versions read the sf0.01 tables with pyarrow and follow the job
descriptions literally (``urllib.parse.parse_qs`` for query strings).
"""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import parse_qs

import pyarrow.parquet as pq
import pytest

from learnview import jobs

DIGITS = re.compile(r"^[0-9]+$")


def _table(root, name):
    return pq.read_table(Path(root) / f"{name}.parquet").to_pylist()


def _url(r):
    return r["page_path"] if r["page_query"] is None else r["page_path"] + "?" + r["page_query"]


def _params(url):
    query = url.split("?", 1)[1].split("#", 1)[0] if "?" in url else ""
    return parse_qs(query)


def _browse_urls(rows):
    visits = Counter(_url(r) for r in rows)
    kept = {}
    for url, n in visits.items():
        low = url.lower()
        if "browse" in low and "localhost" not in low and "?" in url and "amp;" not in url and not re.search(r"[?&]_x_", url):
            kept[url] = n
    return kept


def _term(text):
    t = " ".join(text.lower().split())
    return t or None


@pytest.fixture(scope="module")
def views(sf001):
    return _table(sf001, "page_views")


@pytest.fixture(scope="module")
def topic_names(sf001):
    return {bytes(r["_id"]).hex(): r["name"] for r in _table(sf001, "topics")}


def test_top_search_terms(spark, sf001, views):
    totals = Counter()
    for url, n in _browse_urls(views).items():
        for term in {_term(t) for t in _params(url).get("text", [])} - {None}:
            totals[term] += n
    expected = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["term"], r["visits"]) for r in jobs.top_search_terms(spark, sf001).orderBy("rank").collect()]
    assert got == expected


def _words(text):
    """Runs of letters and decimal digits, lower-cased."""
    kept = (c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in (text or "").lower())
    return set("".join(kept).split())


def _covered(term, versions):
    wanted = _words(term)
    return len({cuid for cuid, held in versions if wanted and wanted <= held})


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_search_term_coverage(spark, request, tables):
    root = request.getfixturevalue(tables)
    visits = Counter()
    for url, n in _browse_urls(_table(root, "page_views")).items():
        for term in {_term(t) for t in _params(url).get("text", [])} - {None}:
            visits[term] += n
    versions = [
        (o["cuid"], _words(o["name"]) | _words(o["description"]))
        for o in _table(root, "objects")
        if o["status"] == "released" and o["cuid"] is not None
    ]
    want = {term: (n, _covered(term, versions)) for term, n in visits.items()}
    rows = jobs.search_term_coverage(spark, root).collect()
    assert len(rows) == len(want)
    assert {r["term"]: (r["visits"], r["objects"]) for r in rows} == want
    assert any(r["objects"] for r in rows)


def test_search_paging_depth(spark, sf001, views):
    totals = Counter()
    for url, n in _browse_urls(views).items():
        pages = set(_params(url).get("currPage", [])) or {None}
        for p in pages:
            totals[int(p) if p is not None and DIGITS.match(p) else None] += n
    got = {r["page"]: r["visits"] for r in jobs.search_paging_depth(spark, sf001).collect()}
    assert got == dict(totals)


def test_search_terms_by_topic(spark, sf001, views, topic_names):
    totals = Counter()
    for url, n in _browse_urls(views).items():
        q = _params(url)
        terms = {_term(t) for t in q.get("text", [])} - {None}
        ids = q.get("topics", [])
        if not terms or not ids:
            continue
        names = {topic_names[i] if i in topic_names else f"Unknown Topic ({i})" for i in ids}
        for topic in names:
            for term in terms:
                totals[(topic, term)] += n
    got = {(r["topic"], r["term"]): r["visits"] for r in jobs.search_terms_by_topic(spark, sf001).collect()}
    assert got == dict(totals)


def test_explode_search_params(spark, sf001, views):
    expected = Counter()
    for url, n in _browse_urls(views).items():
        q = _params(url)
        for text in q.get("text", [None]):
            for page in q.get("currPage", [None]):
                expected[(url, text, page, n)] += 1
    got = Counter((r["url"], r["text"], r["currPage"], r["visits"]) for r in jobs.explode_search_params(spark, sf001).collect())
    assert got == expected


def test_expand_query_params(spark, sf001, views):
    urls = {_url(r) for r in views if r["page_query"] is not None}
    got = {r["url"]: r["params"] for r in jobs.expand_query_params(spark, sf001).collect()}
    assert set(got) == urls
    bad = [u for u in urls if got[u] != _params(u) and "%" not in u]
    assert not bad


def test_browse_search_report_rows(spark, sf001, views, topic_names):
    tag_names = {bytes(r["_id"]).hex(): r["name"] for r in _table(sf001, "tags")}
    expected = Counter()
    for url, n in _browse_urls(views).items():
        q = _params(url)
        topics = tuple(topic_names[i] if i in topic_names else f"Unknown Topic ({i})" for i in q["topics"]) if "topics" in q else None
        tags = tuple(tag_names[i] if i in tag_names else f"Unknown Tag ({i})" for i in q["tags"]) if "tags" in q else None
        params = tuple(sorted((k, tuple(v)) for k, v in q.items() if k not in ("text", "currPage", "topics", "tags")))
        for text in q.get("text", [None]):
            for page in q.get("currPage", [None]):
                expected[(text, page, topics, tags, params, n)] += 1
    got = Counter(
        (
            r["text"], r["currPage"],
            tuple(r["topics"]) if r["topics"] is not None else None,
            tuple(r["tags"]) if r["tags"] is not None else None,
            tuple(sorted((k, tuple(v)) for k, v in r["params"].items())),
            r["visits"],
        )
        for r in jobs.browse_search_report(spark, sf001).collect()
    )
    assert got == expected


def test_browse_report_wide_has_a_column_per_key(spark, sf001, views):
    keys = set()
    for url in _browse_urls(views):
        keys |= set(_params(url))
    df = jobs.browse_search_report_wide(spark, sf001)
    lowered = {c.lower() for c in df.columns}
    assert len(lowered) == len(df.columns)
    assert {"text", "currpage", "visits"} <= lowered
    assert len(df.columns) == len(keys | {"text", "currPage"}) + 1
    assert df.count() == jobs.browse_search_report(spark, sf001).count()


def test_approx_distinct_urls_daily(spark, sf001, views):
    exact = defaultdict(set)
    for r in views:
        exact[r["ts"].astimezone(dt.timezone.utc).date()].add(_url(r))
    got = {r["view_date"]: r["distinct_urls"] for r in jobs.approx_distinct_urls_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, urls in exact.items():
        assert abs(got[day] - len(urls)) <= 0.05 * len(urls)


def test_approx_object_view_quantiles(spark, sf001):
    totals = sorted(r["views"] for r in jobs.released_views_by_cuid(spark, sf001).collect())
    n = len(totals)
    row = jobs.approx_object_view_quantiles(spark, sf001).first()
    assert row["objects"] == n
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == row[col]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_pages(spark, sf001, views):
    counts = Counter(r["page_path"] for r in views)
    n = len(views)
    c100 = sorted(counts.values(), reverse=True)[99]
    got = {r["page_path"]: r["views"] for r in jobs.approx_top_pages(spark, sf001).collect()}
    assert len(got) <= 100
    for path, v in got.items():
        assert abs(v - counts[path]) <= 0.001 * n
    for path, c in counts.items():
        if c > c100 + 0.002 * n:
            assert path in got
        if c < c100 - 0.002 * n:
            assert path not in got
