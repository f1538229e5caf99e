"""Components, SimHash groups, vector search and page rules against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from learnview.llm.components import connected_components
from learnview.llm.nearest_vectors import nearest_axes, nearest_vectors
from learnview.llm.simhash import _links, fingerprint_hex, near_duplicates, simhash
from learnview.llm.url_rules import judge_pages, parse_rule


def components_of(nodes, pairs) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(2)
    path = [(i, i + 1) for i in range(100, 160)]
    pairs = [*path, *((rng.randrange(60), rng.randrange(60)) for _ in range(40)), (500, 501), (500, 501), (501, 500), (7, 7)]
    edges = spark.createDataFrame([*pairs, (None, 3), (4, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert got == components_of(linked, [p for p in pairs if p[0] != p[1]])
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def plain_simhash(text, size=3) -> int:
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts() -> list:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \n", "one", "One two", "É x y z", "a b c", "A  b\tc"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(8):
            edited = list(base)
            edited[rng.randrange(len(edited))] = "edit"
            texts.append(" ".join(edited))
    return texts


def test_near_duplicates_equal_all_pairs_comparison(spark):
    texts = near_texts()
    prints = [plain_simhash(t) for t in texts]
    assert [simhash(t) & (1 << 64) - 1 for t in texts] == prints
    ids = [3 * i + 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, fp int")
    for bits in (2, 3):
        pairs = [(ids[i], ids[j]) for i in range(len(ids)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits]
        got = near_duplicates(docs, 3, bits).withColumn("fingerprint", fingerprint_hex(F.col("fp"))).collect()
        assert {r.doc_id: r.component_id for r in got} == components_of(ids, pairs)
        assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in zip(ids, prints)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_inside_a_posting_list():
    rng = random.Random(9)
    members = [(0xAB00 | v, v) for v in rng.sample(range(256), 60)]
    for bits in (1, 2):
        found = _links(members, 0b1, bits)
        want = [(a, b) for x, a in members for y, b in members if (x ^ y).bit_count() <= bits]
        assert components_of([n for _, n in members], found) == components_of([n for _, n in members], want)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 24))
    v = (centres[rng.integers(0, 6, 1500)] + 0.7 * rng.normal(size=(1500, 24))).astype(np.float32)
    v[100:160] = v[100]  # many equal vectors, more than can rank
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)]
    odd = [(9001, None, "x"), (9002, [0.0] * 24, "x"), (9003, [float("nan")] * 24, "x"), (9004, [None] * 24, "x"), (9005, [], "x"), (9006, [1.0, 2.0], "x"), (None, v[0].tolist(), "x")]
    table = spark.createDataFrame([*rows, *rows[:3], *odd], "vec_id long, embedding array<float>, rank string").repartition(4)
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    exact = v.astype(np.float64)
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    assert set(by_query) == set(range(0, 1500, 20))
    for q, found in by_query.items():
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        found.sort()
        assert [r for r, *_ in found] == list(range(1, 11))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in found)
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        hits += len({i for _, i, _ in found} & set(best))
    assert hits / (10 * len(by_query)) >= 0.95
    assert [(1, 101), (2, 102)] == [(r, i) for r, i, _ in by_query[100][:2]]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_queries_get_all_rows_if_there_are_no_more_than_asked_for(spark):
    v = np.random.default_rng(2).normal(size=(18, 64))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.lit(True)).collect()}
    assert found == {(a, b) for a in range(18) for b in range(18) if a != b}


def test_query_far_from_all_clusters_gets_as_many_rows_as_asked_for(spark):
    rng = np.random.default_rng(3)
    v = np.eye(64)[0] + 0.001 * rng.normal(size=(300, 64))
    v[0] = -np.eye(64)[0]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") < 2).orderBy("query_id", "rank").collect()
    scores = v @ v[0]
    assert [r.vec_id for r in found if r.query_id == 0] == np.argsort(-scores)[1:21].tolist()  # the first is the query
    assert sum(r.query_id == 1 for r in found) == 20


def test_nearest_axis_is_the_largest_rotated_component():
    x = np.eye(8)
    axes = nearest_axes(x, 3)
    assert axes.shape == (8, 3, 16)
    assert all(sorted(row[0]) == list(range(16)) for row in axes)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_on_given_embeddings(spark, sf001, tables):
    rows = spark.read.parquet(f"{Path(sf001).parent}/{tables}/embeddings.parquet")
    there = rows.select("vec_id", "embedding").toPandas()
    v, ids = np.stack(there["embedding"]).astype(np.float64), there["vec_id"].to_numpy()
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(rows, F.col("vec_id") % 20 == 0, 20).collect()}
    best = {(q, i) for q, x in zip(ids, v) if q % 20 == 0 for i in [i for i in ids[np.lexsort((ids, -(v @ x)))[:21]] if i != q][:20]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_page_rules(spark):
    rules = [parse_rule(r) for r in ("allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/")]
    # Addresses and links made up for the test.
    cases = {
        "http://Example.ORG/es/x?q": ("example.org", "/es/x", "example.org/es/", "block"),
        "https://a.example.org/en/12#t": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://alias.net/1#top": ("alias.net", "/1", None, "block"),
        "http://alias.net/2": ("alias.net", "/2", None, "block"),
        "http://both.net/": ("both.net", "/", None, "allow"),
        "x.com/de/": ("", "", None, "allow"),
        "http://u:p@h.net?a=://b/de/": ("u:p@h.net", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    html = {
        "http://alias.net/1#top": "<LINK href='//x.com/de/' rel=canonical>",
        "http://alias.net/2": '<meta http-equiv="refresh" content="0; url=/1">',
        "http://both.net/": '<link rel="canonical" href="http://x.com/fr/1"><meta http-equiv=refresh content="1;URL=http://y.com/de/">',
    }
    rows = [(i, u, html.get(u), "other") for i, u in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, verdict string")
    got = judge_pages(pages, rules).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: tuple(r)[1:] for r in got} == dict(enumerate(cases.values()))
    assert judge_pages(pages.limit(0), rules).count() == 0
