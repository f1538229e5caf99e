"""Ingest raw page views into a validated, date-partitioned table.

Rows are read with the declared schema, validated (a timestamp and a path
starting with ``/``) and written partitioned by their UTC ``view_date`` with
the full URL precomputed.  Rows failing validation are set apart.  Each ingest is
published as a whole run and readers take the newest, so a rerun or a restart
after a stop leaves every input row in the table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnview.functions.dates import utc_date
from learnview.functions.urls import full_url
from learnview.sources.runs import RUN, publish
from learnview.sources.schemas import PAGE_VIEWS

VIEWS_SCHEMA = T.StructType(
    PAGE_VIEWS.fields + [T.StructField("url", T.StringType(), True), T.StructField("view_date", T.DateType(), True)]
)


def valid_view(df: DataFrame):
    return F.col("ts").isNotNull() & F.coalesce(F.col("page_path").startswith("/"), F.lit(False))


def page_views_ingest(spark: SparkSession, source: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``source`` (a Parquet path) into a new run under ``out_dir``.

    Returns the newest run's views (``ts, page_path, page_query, view_date,
    url``) and quarantined rows, both read back from storage.  One scan writes
    both, partitioned by validity and day.  The rows are rebalanced first:
    adaptive execution splits a very busy day over several tasks and merges
    quiet days, keeping files near the target size.
    """
    raw = spark.read.schema(PAGE_VIEWS).parquet(source)
    rows = raw.withColumns({"url": full_url(), "valid": valid_view(raw), "view_date": utc_date("ts")})
    number = publish(rows.hint("rebalance", "valid", "view_date"), out_dir, partition_by=["valid", "view_date"])
    schema = T.StructType(VIEWS_SCHEMA.fields + [T.StructField("valid", T.BooleanType(), True)])
    written = spark.read.schema(schema).parquet(f"{out_dir}/{RUN}={number}")
    views = written.where("valid").select("ts", "page_path", "page_query", "view_date", "url")
    return views, written.where("not valid").select("ts", "page_path", "page_query")
