"""Maintain daily views per released learning object by merging date-range runs.

Each merge computes its range of days and is published as one run, which appears
whole or not at all.  Every day of the range is in it, with a marker row when it
has no views.  Readers take each day from the newest run that covers it, so a
rerun or backfill replaces a day rather than adding to it, and days outside the
range stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnview.functions.dates import date_range_filter, resolve_date_bound
from learnview.plans.engagement import daily_object_views
from learnview.sources.runs import RUN, publish, runs

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("lo_cuid", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
        T.StructField("view_date", T.DateType(), True),
    ]
)


def merge_daily_object_views(
    page_views: DataFrame,
    objects_index: DataFrame,
    target: str,
    start: str | dt.date,
    end: str | dt.date,
    today: dt.date | str | None = None,
) -> None:
    """Recompute [start, end] and replace those days in ``target``."""
    lo = resolve_date_bound(start, today)
    hi = resolve_date_bound(end, today)
    spark = page_views.sparkSession
    rows = daily_object_views(date_range_filter(page_views, lo, hi), objects_index)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("view_date")
    )
    markers = days.select(F.lit(None).cast("string").alias("lo_cuid"), F.lit(0).cast("long").alias("views"), "view_date")
    publish(rows.select("lo_cuid", "views", "view_date").unionByName(markers), target)


def read_daily_object_views(spark: SparkSession, target: str) -> DataFrame:
    """``(view_date, lo_cuid, views)`` currently in ``target`` (marker rows removed)."""
    if not runs(spark, target):
        return spark.createDataFrame([], TABLE_SCHEMA).select("view_date", "lo_cuid", "views")
    table = spark.read.schema(T.StructType(TABLE_SCHEMA.fields + [T.StructField(RUN, T.LongType(), True)])).parquet(target)
    newest = table.groupBy("view_date").agg(F.max(RUN).alias(RUN))
    current = table.join(newest, ["view_date", RUN]).where(F.col("lo_cuid").isNotNull())
    return current.select("view_date", "lo_cuid", "views")
