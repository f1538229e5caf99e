"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches across tasks, so no group is ever gathered in one place.  The top
pages are counted exactly (a partially aggregated count per path) and cut
with a per-partition top-n, which already meets any stated count error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnview.functions.dates import utc_date
from learnview.functions.urls import full_url
from learnview.operators.traffic import page_view_counts_by_path

# Relative standard deviation of the distinct-count sketch; 1% keeps a
# 5% bound at five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_urls_daily(page_views: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(view_date, distinct_urls)``: estimated distinct full URLs per UTC day."""
    return page_views.groupBy(utc_date("ts").alias("view_date")).agg(
        F.approx_count_distinct(full_url(), rsd).cast("double").alias("distinct_urls")
    )


def approx_quantiles(values: DataFrame, column: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: ``objects`` (exact count) and estimated p50, p90 and p99 of ``column``."""
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy)
    return values.agg(F.count(F.lit(1)).alias("objects"), q.alias("_q")).select(
        "objects",
        F.get("_q", 0).cast("long").alias("p50"),
        F.get("_q", 1).cast("long").alias("p90"),
        F.get("_q", 2).cast("long").alias("p99"),
    )


def approx_top_pages(page_views: DataFrame, n: int = 100) -> DataFrame:
    """``(page_path, views)`` of the ``n`` most viewed paths (ties by path)."""
    counts = page_view_counts_by_path(page_views)
    return counts.orderBy(F.col("views").desc(), F.col("page_path").asc()).limit(n)
