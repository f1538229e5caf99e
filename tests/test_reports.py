"""Lookups and the three reports on small built rows, plus plan shape checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from learnview.operators.lookups import map_id_scalar, map_organizations, map_tags, map_topics, ORGANIZATION
from learnview.operators.traffic import released_page_paths, released_views_by_cuid
from learnview.plans.reports import browse_search_report, collection_views_report, detail_views_report
from learnview.sources import schemas

UTC = dt.timezone.utc
TS = dt.datetime(2024, 1, 10, 12, 0, tzinfo=UTC)


def _oid(n: int) -> bytes:
    return bytes.fromhex(f"{1500000000 + n:08x}" + f"{n:016x}")


@pytest.fixture(scope="module")
def lookup(spark):
    # ids a, b, n with names A, B and a null name
    return spark.createDataFrame([("a", "A"), ("b", "B"), ("n", None)], "id string, name string")


@pytest.fixture(scope="module")
def lists(spark):
    rows = [(1, ["b", "a", "b"]), (2, ["z"]), (3, []), (4, None), (5, [None]), (6, ["n"])]
    return spark.createDataFrame(rows, "k int, ids array<string>")


def _mapped(df):
    return {r["k"]: r["ids"] for r in df.collect()}


def test_topic_mapping_edge_cases(lists, lookup):
    got = _mapped(map_topics(lists, lookup, ["k"], "ids"))
    assert got == {
        1: ["B", "A", "B"],
        2: ["Unknown Topic (z)"],
        3: ["No Topic"],
        4: None,
        5: ["Unknown Topic (None)"],
        6: [None],
    }


def test_tag_and_organization_mapping_edge_cases(lists, lookup):
    tags = _mapped(map_tags(lists, lookup, ["k"], "ids"))
    orgs = _mapped(map_organizations(lists, lookup, ["k"], "ids"))
    assert tags[3] == [] and orgs[3] == []
    assert tags[2] == ["Unknown Tag (z)"] and orgs[2] == ["Unknown Organization (z)"]
    assert tags[5] == ["Unknown Tag (None)"] and orgs[5] == ["Unknown Organization (None)"]
    assert tags[4] is None and orgs[1] == ["B", "A", "B"]


def test_scalar_organization_mapping(spark, lookup):
    df = spark.createDataFrame([(1, "a"), (2, "z"), (3, None), (4, "n")], "k int, org string")
    got = {r["k"]: r["org"] for r in map_id_scalar(df, "org", lookup, ORGANIZATION).collect()}
    assert got == {1: "A", 2: "Unknown Organization (z)", 3: None, 4: None}


def _views(spark, paths):
    rows = [(TS, p, q) for p, q, n in paths for _ in range(n)]
    return spark.createDataFrame(rows, schemas.PAGE_VIEWS)


def _index(spark, rows):
    data = [
        (_oid(i), cuid, status, (user,) if user is not None else None, topics, tags, None)
        for i, (cuid, user, status, topics, tags) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.OBJECTS_INDEX)


def test_detail_report_fixture(spark):
    index = _index(spark, [("c1", "alice", "released", ["t1"], []), ("c11", "alice", "unreleased", None, None)])
    objects = spark.createDataFrame(
        [
            (_oid(10), "c1", 1, "one", "released", None, None, None, None, [], ["g1"]),
            (_oid(11), "c1", 2, "one v2", "released", None, None, None, None, None, []),
            (_oid(12), "c11", 1, "eleven", "unreleased", None, None, None, None, ["t9"], None),
        ],
        schemas.OBJECTS,
    )
    topics = spark.createDataFrame([], schemas.TOPICS)
    tags = spark.createDataFrame([], schemas.TAGS)
    pv = _views(
        spark,
        [
            ("/details/alice/c1", None, 10),
            ("/details/alice/c1/2", None, 5),
            ("/DETAILS/ALICE/c1", None, 1),
            ("/details/alice/C1", None, 2),
            ("/details/alice/c1/unauthorized", None, 7),
            ("/details/bob/c1", None, 3),
            ("/details/alice/c11", None, 4),
            ("/x/details/alice/c1", None, 6),
        ],
    )
    got = sorted((r["lo_cuid"], r["views"], r["version"], r["topics"], r["tags"]) for r in detail_views_report(pv, index, objects, topics, tags).collect())
    assert got == [
        ("c1", 16, 1, ["No Topic"], ["Unknown Tag (g1)"]),
        ("c1", 16, 2, None, []),
        ("c11", 4, 1, ["Unknown Topic (t9)"], None),
    ]


def test_collection_report_fixture(spark):
    collections = spark.createDataFrame([(_oid(1), "net", "Net", None), (_oid(2), None, "x", None)], schemas.COLLECTIONS)
    pv = _views(
        spark,
        [("/c/net", None, 4), ("/collections/net", None, 6), ("/c/NET", None, 1), ("/c/net/", None, 1),
         ("/c/net/about", None, 1), ("/c/other", None, 1), ("/about", None, 9)],
    )
    got = sorted((r["collection"], r["views"]) for r in collection_views_report(pv, collections).collect())
    assert got == [("net", 4), ("net", 6)]


def test_collection_names_are_literals(spark):
    collections = spark.createDataFrame([(_oid(1), "ics.ot", "x", None), (_oid(2), "c++lab", "y", None)], schemas.COLLECTIONS)
    pv = _views(spark, [("/c/ics.ot", None, 2), ("/c/icsXot", None, 3), ("/collections/c++lab", None, 1), ("/c/cclab", None, 1)])
    got = sorted((r["collection"], r["views"]) for r in collection_views_report(pv, collections).collect())
    assert got == [("c++lab", 1), ("ics.ot", 2)]


def test_browse_report_fixture(spark):
    topics = spark.createDataFrame([(bytes.fromhex("aa" * 12), "Crypto", None)], schemas.TOPICS)
    tags = spark.createDataFrame([(bytes.fromhex("bb" * 12), None, None)], schemas.TAGS)
    pv = _views(
        spark,
        [
            ("/browse", "text=a+b&currPage=1", 1),
            ("/browse", "text=a&text=b&currPage=1&currPage=2", 3),
            ("/browse", "text=&currPage=2", 1),
            ("/browse", "text=100%", 1),
            ("/browse", "text=a=b&flag", 1),
            ("/browse", "text=x#frag", 1),
            ("/browse", "", 1),
            ("/BROWSE", "text=x", 1),
            ("/home", "next=browse", 1),
            ("/browse", None, 1),
            ("/browse", "text=x&amp;y=1", 1),
            ("/browse", "_x_tr_sl=en", 1),
            ("/browse", "text=localhost", 1),
            ("/browse", "topics=" + "aa" * 12 + "&topics=zz&tags=" + "bb" * 12 + "&length=unit", 2),
        ],
    )
    rows = browse_search_report(pv, topics, tags).collect()
    got = sorted(
        ((r["text"], r["currPage"], r["visits"], tuple(r["topics"] or ()), tuple(r["tags"] or ()), tuple(sorted((k, tuple(v)) for k, v in r["params"].items())))
         for r in rows),
        key=repr,
    )
    expected = sorted(
        [
            ("a b", "1", 1, (), (), ()),
            ("a", "1", 3, (), (), ()), ("a", "2", 3, (), (), ()), ("b", "1", 3, (), (), ()), ("b", "2", 3, (), (), ()),
            (None, "2", 1, (), (), ()),
            ("100%", None, 1, (), (), ()),
            ("a=b", None, 1, (), (), ()),
            ("x", None, 1, (), (), ()),
            (None, None, 1, (), (), ()),
            ("x", None, 1, (), (), ()),
            (None, None, 1, (), (), (("next", ("browse",)),)),
            (None, None, 2, ("Crypto", "Unknown Topic (zz)"), (None,), (("length", ("unit",)),)),
        ],
        key=repr,
    )
    assert got == expected


def test_released_paths_match_brute_force(spark):
    rng = random.Random(7)
    users = ["alice", "Bob", "c.d", "eve"]
    cuids = ["c1", "c11", "c2x", "abc", "Abd", "c1q"]
    released = [(c, u) for u in users for c in cuids if rng.random() < 0.4]
    index = _index(spark, [(c, u, "released", None, None) for c, u in released] + [("zz", "alice", "review", None, None)])
    pieces = ["details", "DETAILS", "x", "alice", "ALICE", "bob", "c.d", "eve", "c1", "C11", "c2x", "abc", "abd", "c1q", "2", "", "zz"]
    paths = {"/" + "/".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(600)}
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(sorted(paths))], "page_path string, views long")
    got = {r["page_path"] for r in released_page_paths(rows, index).collect()}
    targets = {f"/details/{u}/{c}".lower() for c, u in released}
    expected = {p for p in paths if any(t in p.lower() for t in targets)}
    assert got == expected
    assert expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_nested_loops_or_python(spark, sf001):
    from learnview import jobs

    for name in ("released_views_by_cuid", "detail_views_report", "collection_views_report", "browse_search_report"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "NestedLoop" not in plan and "Cartesian" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_date_filter_reaches_the_scan(spark, sf001):
    from learnview import jobs

    text = jobs.detail_views_report(spark, sf001, "2024-01-01", "2024-01-31")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts)" in text and "GreaterThanOrEqual(ts" in text


def test_released_views_by_cuid_range(spark):
    index = _index(spark, [("c1", "u", "released", None, None)])
    rows = [
        (dt.datetime(2024, 1, 1, tzinfo=UTC), "/details/u/c1", None),
        (dt.datetime(2024, 2, 1, tzinfo=UTC), "/details/u/c1", None),
    ]
    pv = spark.createDataFrame(rows, schemas.PAGE_VIEWS)
    got = released_views_by_cuid(pv, index, "2024-01-01", "2024-01-31").collect()
    assert [(r["lo_cuid"], r["views"]) for r in got] == [("c1", 1)]


WRITING_JOBS = {
    "page_views_ingest",
    "detail_report_csv_export",
    "collection_views_stream",
    "detail_views_stream",
    "daily_page_views_stream",
    "download_counts_stream",
    "daily_object_views_upsert",
}


def test_collection_filter_reaches_the_scan(spark, sf001):
    from learnview import jobs

    df = jobs.collection_views_report(spark, sf001)
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "Or(StringStartsWith(page_path,/c/),StringStartsWith(page_path,/collections/))" in text
