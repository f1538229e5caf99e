"""Inputs that differ from tidy tables: folders, restarts, odd ids, late columns, bad JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from learnview import jobs
from learnview.functions.dates import iso_date
from learnview.functions.urls import query_params
from learnview.operators.traffic import released_objects_without_views, released_page_paths
from learnview.plans import reports
from learnview.sources import schemas
from learnview.sources.responses import report_ingest
from learnview.sources.tables import collection_scan, conform

UTC = dt.timezone.utc
STREAMS = {
    "collection_views_stream": "collection_pages",
    "detail_views_stream": "released_views_by_cuid",
    "daily_page_views_stream": None,
    "download_counts_stream": None,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables with page views and downloads as folders of part files."""
    import os
    import shutil

    small, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path_factory.mktemp("folders")
    for name in ("page_views", "downloads"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(str(root / f"{name}.parquet"))
    for name in ("collections", "objects_index"):
        shutil.copy(f"{small}/{name}.parquet", root / f"{name}.parquet")
    return small, str(root)


def rows(df):
    return sorted(map(str, (r.asDict() for r in df.select(*sorted(df.columns)).collect())))


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_table_folders_and_resume(spark, folders, tmp_path, name):
    file, folder = folders
    job = getattr(jobs, name)
    out = str(tmp_path / "out")
    first = rows(job(spark, folder, out_dir=out))
    assert first and first == rows(job(spark, file))
    assert rows(job(spark, folder, out_dir=out)) == first
    if STREAMS[name]:
        assert first == rows(getattr(jobs, STREAMS[name])(spark, folder))


@pytest.mark.parametrize("name", ["page_views_ingest", "daily_object_views_upsert"])
def test_writing_jobs_can_be_called_again(spark, folders, tmp_path, name):
    job = getattr(jobs, name)
    first = rows(job(spark, folders[1], out_dir=str(tmp_path / "out")))
    assert first and rows(job(spark, folders[1], out_dir=str(tmp_path / "out"))) == first


def views(spark, *paths, day=dt.datetime(2024, 1, 1, tzinfo=UTC), query=None):
    return spark.createDataFrame([(day, p, query) for p in paths], schemas.PAGE_VIEWS)


def index(spark, *pairs):
    return spark.createDataFrame(
        [(bytes([i] * 12), cuid, "released", (author,), None, None, None) for i, (author, cuid) in enumerate(pairs)], schemas.OBJECTS_INDEX
    )


def test_released_pages_with_slashes_and_without_a_leading_one(spark):
    released = index(spark, ("u", "c1"), ("A/b", "c/2"), ("u", "LONGER"), ("x", "details/x/y"))
    paths = [
        "/details/u/c1", "details/u/c1", "details/u/c1/details/q/z", "/x/details/U/C11/3", "/details/a/B/c/2/more", "/details/a/b",
        "/details/u/longe", "/details/x/details/x/y", "/details/u", "/details//c1", "/detailsu/c1", "/details/details/u/c1",
    ]
    keys = [f"/details/{a}/{c}".lower() for a, c in (("u", "c1"), ("A/b", "c/2"), ("u", "LONGER"), ("x", "details/x/y"))]
    found = released_page_paths(views(spark, *paths).select("page_path"), released)
    assert {r.page_path for r in found.collect()} == {p for p in paths if any(k in p.lower() for k in keys)}
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    unseen = released_objects_without_views(released, views(spark, *paths))
    assert {tuple(r) for r in unseen.collect()} == {("LONGER", "u")}
    assert "NestedLoop" not in unseen._jdf.queryExecution().toString()


def test_views_of_any_date_count_unless_bounds_are_given(spark, tmp_path):
    released = index(spark, ("u", "c1"))
    old, new = (views(spark, "/details/u/c1", day=dt.datetime(y, 1, 1, tzinfo=UTC)) for y in (1999, 2090))
    old.unionByName(new).write.parquet(str(tmp_path / "page_views.parquet"))
    released.write.parquet(str(tmp_path / "objects_index.parquet"))
    assert [tuple(r) for r in jobs.views_by_author(spark, str(tmp_path)).collect()] == [("u", 2, 1)]


def test_query_parameters_of_any_number(spark):
    query = "&".join(f"k{i}={i}" for i in range(1001))
    page_views = views(spark, "/browse", query=query + "&text=a")
    topics, tags = (spark.createDataFrame([], s) for s in (schemas.TOPICS, schemas.TAGS))
    wide = reports.browse_search_report_wide(page_views, topics, tags)
    assert len(wide.columns) == 1001 + 3
    named = reports.browse_search_report(page_views, topics, tags, keys=["k7", "absent"]).collect()
    assert [(r.text, r.k7, r.absent, len(r.params), r.visits) for r in named] == [("a", ["7"], None, 1000, 1)]
    with pytest.raises(ValueError):
        reports.browse_search_report(page_views, topics, tags, keys=["Visits"])
    parsed = page_views.select(query_params(F.concat(F.lit("?"), "page_query")).alias("q")).first()["q"]
    assert len(parsed) == 1002


def test_response_bodies_are_valid_or_set_apart(spark):
    row = {"dimensionValues": [{"value": "/a"}], "metricValues": [{"value": "7"}]}
    good = json.dumps({"rows": [row]})
    bodies = {
        1: good, 2: good + " x", 3: good[:-3], 4: "{}", 5: '{"a":1,"a":2,"rows":[]}', 6: good.replace('"7"', '"7\\n"'), 7: "", 8: "1,2",
        9: json.dumps({"padding": "p" * 20_000_000, "rows": [row]}),
    }
    data = [(i, "browse", None, None, None, None, b) for i, b in bodies.items()]
    found, quarantine = report_ingest(spark.createDataFrame(data, schemas.REPORT_RESPONSES))
    assert sorted((r.response_id, r.views) for r in found.collect()) == [(1, 7), (6, None), (9, 7)]
    assert sorted(r.response_id for r in quarantine.collect()) == [2, 3, 7, 8]


def test_nested_fields_are_matched_by_name(spark):
    wanted = schemas.OBJECTS_INDEX
    other = spark.createDataFrame([("c", ("Ann", "ann1")), ("d", None)], "cuid string, author struct<name:string,username:string>")
    got = conform(other, wanted).select("cuid", "author.username", "author.name").collect()
    assert [tuple(r) for r in got] == [("c", "ann1", "Ann"), ("d", None, None)]
    missing = spark.createDataFrame([("c", ("Ann",))], "cuid string, author struct<name:string>")
    assert conform(missing, wanted).select("author.username").first()[0] is None


def test_json_collections_keep_undeclared_columns(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"_id":{"$oid":"0102030405060708090a0b0c"},"name":"n","more":{"x":1}}\n')
    row = collection_scan(spark, str(tmp_path), "json", schemas.TOPICS).first()
    assert (bytes(row["_id"]).hex(), row["name"], row["more"]["x"]) == ("0102030405060708090a0b0c", "n", 1)


def test_date_texts(spark):
    day = dt.date(2023, 5, 6)
    cases = {
        "2023-05-06": day, "20230506": day, "2023-05-06T23:30:00.123000Z": day, "2023-05-06T01:00:00+00:00Z": day,
        "2023-05-06T01:00:00-05:00": day, "2023-05-06T01:00:00+0500": None, "2023-05-06\n": None, "2023-02-31": None, "2023-05-06Tgarbage": None,
    }
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", iso_date("t").alias("d")).collect()
    assert {r.t: r.d for r in got} == cases
