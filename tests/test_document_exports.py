"""Exports in extended JSON, and sources that are damaged or hold unexpected values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from learnview.plans.audits import SourcesNotReady, check_source_readiness, source_readiness
from learnview.plans.catalog import files_table, latest_object_versions, users_table
from learnview.sources import schemas
from learnview.sources.responses import report_ingest
from learnview.sources.tables import collection_scan, read_table

OID = "5aa0013ecba9a264dcd8030b"
AT = dt.datetime(2024, 3, 1, 10, 0, 0, 250000)


def _load(spark, tmp_path, documents, schema=None):
    path = tmp_path / "export.json"
    path.write_text("\n".join(json.dumps(d) for d in documents))
    return collection_scan(spark, str(path), "json", schema)


def test_typed_values_and_undeclared_fields_survive(spark, tmp_path):
    canonical = {
        "_id": {"$oid": OID},
        "timestamp": {"$date": {"$numberLong": "1709287200250"}},
        "learningObject": {"cuid": "c1", "size": {"$numberInt": "5"}, "parts": [{"bytes": {"$numberLong": "9000000000"}}]},
        "downloadedBy": {"$binary": {"base64": "AAEC", "subType": "00"}},
        "score": {"$numberDouble": "0.5"},
    }
    relaxed = {
        "_id": {"$oid": OID[::-1]},
        "timestamp": {"$date": "2024-03-01T10:00:00.250Z"},
        "learningObject": {"cuid": "c1", "size": 5, "parts": [{"bytes": 9000000000}]},
        "score": 0.5,
    }
    for i, document in enumerate((canonical, relaxed)):
        (tmp_path / str(i)).mkdir()
        row = _load(spark, tmp_path / str(i), [document, {"_id": {"$oid": OID}, "learningObject": {}}], schemas.DOWNLOADS)
        full, empty = sorted(row.collect(), key=lambda r: r["timestamp"] is None)
        assert (full["timestamp"], full["score"]) == (AT, 0.5)
        assert full["learningObject"].asDict(recursive=True) == {"cuid": "c1", "size": 5, "parts": [{"bytes": 9000000000}]}
        assert full["downloadedBy"] == (b"\x00\x01\x02" if i == 0 else None)
        assert empty["learningObject"] is not None and empty["learningObject"]["cuid"] is None


def test_mixed_forms_of_one_field(spark, tmp_path):
    dates = [{"$date": "2024-03-01T10:00:00.250Z"}, {"$date": {"$numberLong": "1709287200250"}}, None]
    got = _load(spark, tmp_path, [{"_id": OID, "date": d, "value": v} for d, v in zip(dates, [{"$numberInt": "4"}, 4, "x"])], schemas.RATINGS)
    assert [(bytes(r["_id"]).hex(), r["date"], r["value"]) for r in got.collect()] == [(OID, AT, 4), (OID, AT, 4), (OID, None, None)]
    undeclared = _load(spark, tmp_path, [{"n": {"$numberInt": "1"}}, {"n": {"$numberLong": "5000000000"}}])
    assert [r["n"] for r in undeclared.collect()] == [1, 5000000000]


def test_empty_objects_only(spark, tmp_path):
    got = _load(spark, tmp_path, [{"_id": {"$oid": OID}, "learningObject": {}}], schemas.DOWNLOADS).first()
    assert got["learningObject"] is not None and got["timestamp"] is None


def test_cut_off_export_fails(spark, tmp_path):
    path = tmp_path / "cut.json"
    path.write_text('{"name": "a"}\n{"name": "b')
    with pytest.raises(Exception):
        collection_scan(spark, str(path), "json", schemas.TAGS).collect()


BODY = '{"rows":[{"dimensionValues":[{"value":"/a"}],"metricValues":[{"value":"3"}]}]}'


@pytest.mark.parametrize("tail", ["]", "] trailing text", "],[1", ",1", " {}", "[", "x"])
def test_text_after_a_body_is_quarantined(spark, tail):
    responses = spark.createDataFrame(
        [(1, "detail", "pagePath", None, None, None, BODY + tail), (2, "detail", "pagePath", None, None, None, BODY + " \n")],
        schemas.REPORT_RESPONSES,
    )
    rows, quarantine = report_ingest(responses)
    assert [r["response_id"] for r in rows.collect()] == [2]
    assert [r["response_id"] for r in quarantine.collect()] == [1]


def test_damaged_file_does_not_hide_empty_sources(spark, sf001, tmp_path):
    for name in ("objects_index", "downloads", "ratings", "organizations", "collections", "card_users", "topics"):
        rows = read_table(spark, sf001, name)
        (rows.limit(0) if name == "topics" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    # A made-up damaged part file beside good ones.
    (tmp_path / "ratings.parquet" / "part-99999.parquet").write_bytes(b"not parquet")
    with pytest.raises(SourcesNotReady, match="topics, tags, ratings"):
        check_source_readiness(spark, str(tmp_path))
    report = source_readiness({"ratings": read_table(spark, str(tmp_path), "ratings"), "two": spark.range(2)})
    assert [tuple(r) for r in report.collect()] == [("ratings", None, None), ("two", 2, False)]


def test_ids_of_any_length(spark):
    users = spark.createDataFrame([(b"\x0a\xff", "ann", "Ann")], schemas.USERS)
    files = spark.createDataFrame([(b"", "pdf"), (bytes(16), None)], schemas.FILES)
    assert users_table(users).first()["_id"] == "0aff"
    assert [r["_id"] for r in files_table(files).collect()] == ["", "00" * 16]


def test_newest_version_keeps_map_columns(spark):
    rows = [(bytes([i]) * 12, "c", v) for i, v in enumerate((1, 3, 3, None))]
    objects = spark.createDataFrame(rows, "_id binary, cuid string, version int")
    extra = objects.withColumn("notes", F.create_map(F.lit("v"), F.hex("_id")))
    assert latest_object_versions(extra).first()["notes"] == {"v": "02" * 12}
