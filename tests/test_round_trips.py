"""Reports agree whether fed raw page views or saved report responses; exports read back."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnview.functions.urls import full_url
from learnview.plans import reports
from learnview.sources import schemas
from learnview.sources.export import export_table
from learnview.sources.tables import read_table


def _responses(spark, page_views, report: str, dimension, response_id: int):
    """One saved response per report: the counts of ``dimension`` serialised as a response body."""
    counts = page_views.groupBy(dimension.alias("d")).agg(F.count(F.lit(1)).alias("n"))
    row = F.struct(
        F.array(F.struct(F.col("d").alias("value"))).alias("dimensionValues"),
        F.array(F.struct(F.col("n").cast("string").alias("value"))).alias("metricValues"),
    )
    body = counts.agg(F.to_json(F.struct(F.collect_list(row).alias("rows"), F.lit(1).alias("rowCount"))).alias("body"))
    return body.select(
        F.lit(response_id).cast("long").alias("response_id"),
        F.lit(report).alias("report"),
        F.lit("pagePath").alias("dimension"),
        F.lit("2015-08-14").alias("start_date"),
        F.lit("today").alias("end_date"),
        F.current_timestamp().alias("fetched_at"),
        "body",
    )


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ("page_views", "objects_index", "objects", "topics", "tags", "collections")
    return {n: read_table(spark, sf001, n) for n in names}


def _rows(df, drop=("response_id",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(repr(tuple(r)) for r in df.select(*cols).collect())


def test_collection_report_agrees_with_saved_responses(spark, tables):
    pv = tables["page_views"]
    saved = _responses(spark, pv, "collection", F.col("page_path"), 1)
    direct = reports.collection_views_report(pv, tables["collections"])
    via = reports.collection_report_from_responses(saved, tables["collections"])
    assert _rows(via) == _rows(direct)


def test_detail_report_agrees_with_saved_responses(spark, tables):
    pv = tables["page_views"]
    saved = _responses(spark, pv, "detail", F.col("page_path"), 2)
    args = (tables["objects_index"], tables["objects"], tables["topics"], tables["tags"])
    direct = reports.detail_views_report(pv, *args)
    via = reports.detail_report_from_responses(saved, *args)
    assert _rows(via) == _rows(direct)
    assert direct.count() > 0


def test_browse_report_agrees_with_saved_responses(spark, tables):
    pv = tables["page_views"]
    saved = _responses(spark, pv, "browse", full_url(), 3)
    direct = reports.browse_search_report(pv, tables["topics"], tables["tags"])
    via = reports.browse_report_from_responses(saved, tables["topics"], tables["tags"])
    assert _rows(via) == _rows(direct)


def test_json_export_round_trip(spark, tables, tmp_path):
    df = tables["collections"].select(F.lower(F.hex("_id")).alias("_id"), "abvName", "name", "description")
    path = export_table(df, str(tmp_path / "json"), "json")
    back = spark.read.schema(df.schema).json(path)
    assert _rows(back, ()) == _rows(df, ())
    assert schemas.COLLECTIONS.fieldNames()[1] == "abvName"
