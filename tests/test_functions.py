"""Column functions: ids, dates, URLs and search terms, on small built rows."""

from __future__ import annotations

import datetime as dt
from urllib.parse import parse_qs, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnview.functions.dates import date_range_filter, iso_date, resolve_date_bound, utc_date
from learnview.functions.ids import object_id_created_at, object_id_hex
from learnview.functions.urls import full_url, last_path_piece, path_piece, query_params

UTC = dt.timezone.utc


def test_object_id_hex_and_created_at(spark):
    rows = [
        (bytes.fromhex("5AA0013ECBA9A264DCD8030B"),),
        (bytes.fromhex("FFFFFFFF0000000000000000"),),
        (None,),
        (bytes.fromhex("00112233"),),
    ]
    df = spark.createDataFrame(rows, "b binary")
    got = df.select(object_id_hex("b").alias("h"), object_id_created_at("b").alias("t")).collect()
    assert got[0]["h"] == "5aa0013ecba9a264dcd8030b"
    assert got[0]["t"] == dt.datetime(2018, 3, 7, 15, 11, 58)
    assert got[1]["h"] == "ffffffff0000000000000000"
    assert got[1]["t"] == dt.datetime(2106, 2, 7, 6, 28, 15)
    assert got[2]["h"] is None and got[2]["t"] is None
    assert got[3]["h"] is None


def test_object_id_hex_strict_fails_on_wrong_length(spark):
    df = spark.createDataFrame([(bytes(4),)], "b binary")
    with pytest.raises(Exception):
        df.select(object_id_hex("b", strict=True)).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(min_size=12, max_size=12), min_size=1, max_size=20))
def test_object_id_matches_python(spark, ids):
    df = spark.createDataFrame([(b,) for b in ids], "b binary")
    got = df.select(object_id_hex("b").alias("h"), object_id_created_at("b").alias("t")).collect()
    for b, row in zip(ids, got):
        assert row["h"] == b.hex()
        seconds = int.from_bytes(b[:4], "big")
        assert row["t"] == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2018-03-13T17:13:12.000000+00:00Z", dt.date(2018, 3, 13)),
        ("2018-09-14T11:53:41.812000Z", dt.date(2018, 9, 14)),
        ("2018-03-13T23:30:00-05:00", dt.date(2018, 3, 13)),
        ("2018-03-13", dt.date(2018, 3, 13)),
        ("20180313", dt.date(2018, 3, 13)),
        ("2018-072", dt.date(2018, 3, 13)),
        ("2018-W11-2", dt.date(2018, 3, 13)),
        ("2018-03-13T17:13:12-05:00Z", None),
        ("2018-02-30", None),
        ("2023-02-31", None),
        ("2018-03-13Tgarbage", None),
        (None, None),
    ],
)
def test_iso_date_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(iso_date("s").alias("d")).first()["d"] == expected


def test_iso_date_strict_fails_on_invalid(spark):
    df = spark.createDataFrame([("2018-02-30",)], "s string")
    with pytest.raises(Exception):
        df.select(iso_date("s", strict=True)).collect()


def test_resolve_date_bound():
    today = dt.date(2024, 1, 30)
    assert resolve_date_bound("today", today) == today
    assert resolve_date_bound("yesterday", today) == dt.date(2024, 1, 29)
    assert resolve_date_bound("7daysAgo", today) == dt.date(2024, 1, 23)
    assert resolve_date_bound("2024-01-02", today) == dt.date(2024, 1, 2)
    for bad in ("7days", "2024-13-01", "tomorrow", ""):
        with pytest.raises(ValueError):
            resolve_date_bound(bad, today)


def test_date_range_filter_is_inclusive_by_utc_day(spark):
    rows = [
        (dt.datetime(2024, 1, 29, 23, 59, 59, 999999, tzinfo=UTC), "/a", None),
        (dt.datetime(2024, 1, 30, 0, 0, 0, tzinfo=UTC), "/b", None),
        (dt.datetime(2024, 1, 23, 0, 0, 0, tzinfo=UTC), "/c", None),
        (dt.datetime(2024, 1, 22, 23, 59, 59, tzinfo=UTC), "/d", None),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, page_path string, page_query string")
    kept = date_range_filter(df, "7daysAgo", "yesterday", today="2024-01-30")
    assert sorted(r["page_path"] for r in kept.collect()) == ["/a", "/c"]
    days = df.select(utc_date("ts").alias("d")).collect()
    assert days[0]["d"] == dt.date(2024, 1, 29)


def test_full_url_and_path_pieces(spark):
    rows = [("/details/u/c/2", None), ("/browse", ""), ("/c/x/", "a=1")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = df.select(
        full_url("p", "q").alias("u"), path_piece("p", 3).alias("c"), last_path_piece("p").alias("l")
    ).collect()
    assert [r["u"] for r in got] == ["/details/u/c/2", "/browse?", "/c/x/?a=1"]
    assert [r["c"] for r in got] == ["c", None, ""]
    assert [r["l"] for r in got] == ["2", "browse", ""]


def _python_params(url: str) -> dict[str, list[str]]:
    query = url.split("?", 1)[1].split("#", 1)[0] if "?" in url else ""
    return parse_qs(query, keep_blank_values=False)


AWKWARD_URLS = [
    "/browse?text=a+b&currPage=1",
    "/browse?text=a&text=b&currPage=1&currPage=2",
    "/browse?text=&currPage=2",
    "/browse?text=100%",
    "/browse?text=a=b&flag",
    "/browse?text=x#frag",
    "/browse?",
    "/browse?text=c%2B%2B&tags=abc",
    "/browse?text=caf%C3%A9+s%C3%A9curit%C3%A9",
    "/browse?Text=UP&text=down",
    "/browse?a%20b=1&a+b=2",
    "/browse?=x&y=",
    "/browse?text=%zz%4",
]


def test_query_params_agree_with_python(spark):
    df = spark.createDataFrame([(u,) for u in AWKWARD_URLS], "url string")
    got = {r["url"]: r["m"] for r in df.select("url", query_params("url").alias("m")).collect()}
    for url in AWKWARD_URLS:
        assert got[url] == _python_params(url), url
    assert urlsplit(AWKWARD_URLS[0]).query


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(alphabet="abcT_ =+%2Bé", min_size=0, max_size=4),
            st.text(alphabet="xyz +%20C3A9=&", min_size=0, max_size=6),
        ),
        max_size=5,
    )
)
def test_query_params_property(spark, pairs):
    url = "/browse?" + "&".join(f"{k}={v}" for k, v in pairs)
    got = spark.createDataFrame([(url,)], "url string").select(query_params("url").alias("m")).first()["m"]
    assert got == _python_params(url)


def test_string_filter_match_types(spark):
    from learnview.functions import urls

    df = spark.createDataFrame([("/c/Net",), ("/c/net/about",), ("/browse?x=1",), ("\n/c/net",)], "p string")

    def kept(cond):
        return sorted(r["p"] for r in df.where(cond).collect())

    assert kept(urls.string_filter("p", "/c/net")) == ["/c/Net"]
    assert kept(urls.string_filter("p", "/c/net", urls.EXACT, case_sensitive=True)) == []
    assert kept(urls.string_filter("p", "/C/", urls.BEGINS_WITH)) == ["/c/Net", "/c/net/about"]
    assert kept(urls.string_filter("p", "ABOUT", urls.ENDS_WITH)) == ["/c/net/about"]
    assert kept(urls.string_filter("p", "BROWSE", urls.CONTAINS)) == ["/browse?x=1"]
    assert kept(urls.string_filter("p", "/c/(net|other)", urls.FULL_REGEXP, case_sensitive=True)) == []
    assert kept(urls.string_filter("p", "/c/(net|other)", urls.FULL_REGEXP)) == ["/c/Net"]
    assert kept(urls.string_filter("p", "net", urls.PARTIAL_REGEXP, case_sensitive=True)) == ["\n/c/net", "/c/net/about"]
    both = urls.string_filter("p", "net", urls.CONTAINS) & ~urls.string_filter("p", "about", urls.CONTAINS)
    assert kept(both) == ["\n/c/net", "/c/Net"]


def test_project_fields(spark):
    from learnview.sources.tables import project_fields

    df = spark.createDataFrame([(b"x" * 12, ("c1",), "2024")], "_id binary, learningObject struct<cuid:string>, ts string")
    out = project_fields(df, {"cuid": "learningObject.cuid", "When": "ts", "missing": "nothere"})
    assert out.columns == ["_id", "cuid", "When", "missing"]
    assert tuple(out.first())[1:] == ("c1", "2024", None)
    assert project_fields(df, {"cuid": "learningObject.cuid"}, keep_id=False).columns == ["cuid"]
