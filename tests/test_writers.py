"""Jobs that write: streams with restarts, date-range merges, ingest, exports, sources."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnview.plans.audits import SourcesNotReady, check_source_readiness, source_readiness
from learnview.plans.engagement import daily_object_views
from learnview.sources import schemas
from learnview.sources.export import csv_ready, export_table, read_csv_export
from learnview.sources.ingest import page_views_ingest
from learnview.sources.tables import collection_scan, read_table
from learnview.streaming import streams
from learnview.streaming.daily_upsert import merge_daily_object_views, read_daily_object_views

UTC = dt.timezone.utc


def _views_rows():
    base = dt.datetime(2024, 3, 1, 10, tzinfo=UTC)
    rows = []
    for i in range(60):
        day = base + dt.timedelta(days=i % 5, minutes=i)
        path = ["/c/net", "/collections/net", "/details/u/c1", "/details/u/c1/2", "/home", "/c/other"][i % 6]
        rows.append((day, path, None))
    rows.append((base, "/c/net", None))  # an exact repeat of the first row
    rows.append((base - dt.timedelta(days=30), "/c/net", None))  # a row arriving long after its day
    return rows


def test_streams_resume_after_restart_without_double_counting(spark, tmp_path):
    rows = _views_rows()
    source = tmp_path / "views"
    parts = [rows[:20], rows[20:45], rows[45:]]
    spark.createDataFrame(parts[0], schemas.PAGE_VIEWS).write.parquet(str(source / "part0"))
    collections = spark.createDataFrame([(bytes(12), "net", "Net", None)], schemas.COLLECTIONS)
    out = str(tmp_path / "collection_stream")
    daily_out = str(tmp_path / "daily_stream")
    glob = "*.parquet"

    def run():
        q1 = streams.start_collection_views(spark, str(source / "*"), collections, out, glob=glob)
        streams.run_until_caught_up(q1)
        q2 = streams.start_daily_page_views(spark, str(source / "*"), daily_out, glob=glob)
        streams.run_until_caught_up(q2)

    run()
    for i, part in enumerate(parts[1:], start=1):
        spark.createDataFrame(part, schemas.PAGE_VIEWS).write.parquet(str(source / f"part{i}"))
        run()
    run()
    per_path = Counter(r[1] for r in rows)
    got = {r["page_path"]: (r["collection"], r["views"]) for r in streams.collection_views_table(spark, out).collect()}
    assert got == {"/c/net": ("net", per_path["/c/net"]), "/collections/net": ("net", per_path["/collections/net"])}
    daily = Counter((r[0].astimezone(UTC).date(), r[1]) for r in rows)
    got_daily = {(r["view_date"], r["page_path"]): r["views"] for r in streams.daily_page_views_table(spark, daily_out).collect()}
    assert got_daily == dict(daily)


def test_download_counts_stream(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (bytes([i]) * 12, t0 + dt.timedelta(hours=i), ("c1",) if i % 3 else ("c2",), None) for i in range(9)
    ] + [(b"x" * 12, None, ("c3",), None), (b"y" * 12, t0, None, None), (b"z" * 12, t0, (None,), None)]
    source = tmp_path / "downloads"
    spark.createDataFrame(rows, schemas.DOWNLOADS).write.parquet(str(source / "part0"))
    out = str(tmp_path / "dl")
    streams.run_until_caught_up(streams.start_download_counts(spark, str(source / "*"), out, glob="*.parquet"))
    got = {r["cuid"]: (r["downloads"], r["last_download"]) for r in streams.download_counts_table(spark, out).collect()}
    assert got["c1"][0] == 6 and got["c2"][0] == 3
    assert got["c3"] == (1, None)
    assert set(got) == {"c1", "c2", "c3"}


def test_detail_views_stream_matches_batch(spark, sf001):
    from learnview import jobs

    batch = {r["lo_cuid"]: r["views"] for r in jobs.released_views_by_cuid(spark, sf001).collect()}
    stream = {r["lo_cuid"]: r["views"] for r in jobs.detail_views_stream(spark, sf001).collect()}
    assert stream == batch


def test_daily_merge_replaces_days_and_is_idempotent(spark, sf001, tmp_path):
    pv = read_table(spark, sf001, "page_views")
    index = read_table(spark, sf001, "objects_index")
    target = str(tmp_path / "daily")
    ranges = [("2024-07-01", "2024-12-31"), ("2023-01-01", "2023-12-31"), ("2023-06-01", "2024-08-31"), ("2024-07-01", "2024-12-31")]
    for start, end in ranges:
        merge_daily_object_views(pv, index, target, start, end)
    first = sorted(tuple(r) for r in read_daily_object_views(spark, target).collect())
    expected = sorted(tuple(r) for r in daily_object_views(pv, index).select("view_date", "lo_cuid", "views").collect())
    assert first == expected
    merge_daily_object_views(pv, index, target, "2024-02-01", "2024-02-29")
    assert sorted(tuple(r) for r in read_daily_object_views(spark, target).collect()) == expected


def test_page_views_ingest_quarantines_and_reruns_cleanly(spark, tmp_path):
    t = dt.datetime(2024, 5, 5, 23, 59, 59, tzinfo=UTC)
    rows = [(t, "/a", None), (t, "/a", None), (t, "/b", ""), (None, "/c", None), (t, "no-slash", "x=1"), (t, "/d", "q=1")]
    src = str(tmp_path / "pv.parquet")
    spark.createDataFrame(rows, schemas.PAGE_VIEWS).write.parquet(src)
    out = str(tmp_path / "ingest")
    for _ in range(2):
        views, quarantine = page_views_ingest(spark, src, out)
        got = sorted((r["page_path"], r["url"], r["view_date"]) for r in views.collect())
        assert got == [("/a", "/a", t.date()), ("/a", "/a", t.date()), ("/b", "/b?", t.date()), ("/d", "/d?q=1", t.date())]
        assert quarantine.count() == 2


def test_csv_export_round_trips_awkward_values(spark, tmp_path):
    # made-up values chosen to break naive CSV writers
    rows = [
        ("plain", ["a", "b"], 1, bytes.fromhex("0a" * 12)),
        ('quote " and, comma', [], 2, None),
        ("line\nbreak", None, None, None),
        ("", ["x,y", 'q"'], 3, None),
        ("  padded  ", [None], 4, None),
        (None, ["No Topic"], 5, None),
    ]
    df = spark.createDataFrame(rows, "s string, l array<string>, n int, b binary")
    path = export_table(df, str(tmp_path / "csv"), "csv")
    back = read_csv_export(spark, path, df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, csv_ready(df).collect()), key=repr)
    assert csv_ready(df).where("n = 5").first()["l"] == '["No Topic"]'


def test_collection_scan_reads_extended_json(spark, tmp_path):
    lines = [
        {"_id": {"$oid": "5aa0013ecba9a264dcd8030b"}, "name": "x", "extra": 1},
        {"_id": {"$oid": "ffffffff0000000000000000"}, "name": None},
    ]
    path = tmp_path / "c.json"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    schema = T.StructType(schemas.FILES.fields + [T.StructField("name", T.StringType())])
    df = collection_scan(spark, str(path), "json", schema)
    got = sorted((bytes(r["_id"]).hex(), r["name"]) for r in df.collect())
    assert got == [("5aa0013ecba9a264dcd8030b", "x"), ("ffffffff0000000000000000", None)]


def test_parquet_round_trip_keeps_unknown_columns(spark, sf001, tmp_path):
    df = read_table(spark, sf001, "collections").withColumn("extra", F.lit(1))
    out = export_table(df, str(tmp_path / "pq"), "parquet")
    again = collection_scan(spark, out, "parquet", schemas.COLLECTIONS)
    assert again.columns == ["_id", "abvName", "name", "description", "extra"]
    assert again.count() == df.count()


def test_source_readiness_names_every_empty_or_missing_table(spark, sf001, tmp_path):
    root = tmp_path / "tables"
    for name in ("objects_index", "downloads", "ratings", "organizations", "collections", "card_users"):
        read_table(spark, sf001, name).write.parquet(str(root / f"{name}.parquet"))
    spark.createDataFrame([], schemas.TOPICS).write.parquet(str(root / "topics.parquet"))
    with pytest.raises(SourcesNotReady) as err:
        check_source_readiness(spark, str(root))
    assert "topics" in str(err.value) and "tags" in str(err.value)
    report = {r["source"]: (r["n_rows"], r["is_empty"]) for r in source_readiness({"a": spark.range(3), "b": spark.range(0)}).collect()}
    assert report == {"a": (3, False), "b": (0, True)}
