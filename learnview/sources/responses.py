"""Saved page-view report responses.

A report service returns JSON bodies shaped like
``{"rows": [{"dimensionValues": [{"value": ...}], "metricValues": [{"value": "<int>"}]}]}``
with other keys around.  Saved responses are flattened into one row per
reported dimension value, so the reports can run on the service's own counts
instead of raw page views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnview.sources.schemas import REPORT_BODY

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _valid_json(body):
    """Whether the whole text is one JSON value, of any size.

    It must make an array of one element, and still be one element when another
    follows; text that closes the array early passes the first test only.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def report_ingest(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten saved responses; return ``(rows, quarantine)``.

    ``rows``: ``response_id, report, row_index, dimension_value, views`` with
    one row per element of the body's top-level ``rows`` (``row_index`` from
    0).  ``views`` is the first metric read as a 64-bit integer, null when it
    is not integer text.  A body without ``rows`` gives nothing.
    ``quarantine``: ``response_id, report`` of bodies that are not valid JSON.
    """
    checked = responses.select(
        "response_id", "report", "body", _valid_json(F.col("body")).alias("_valid")
    )
    parsed = checked.where("_valid").select(
        "response_id", "report", F.from_json("body", REPORT_BODY)["rows"].alias("_rows")
    )
    rows = parsed.select("response_id", "report", F.posexplode("_rows").alias("row_index", "_r")).select(
        "response_id",
        "report",
        F.col("row_index").cast("int").alias("row_index"),
        F.get(F.col("_r.dimensionValues"), 0)["value"].alias("dimension_value"),
        _metric(F.get(F.col("_r.metricValues"), 0)["value"]).alias("views"),
    )
    quarantine = checked.where(~F.col("_valid")).select("response_id", "report")
    return rows, quarantine


def _metric(text):
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def report_rows(responses: DataFrame, report: str) -> DataFrame:
    """``(response_id, dimension_value, views)`` of one report kind, rows with views only."""
    rows, _ = report_ingest(responses.where(F.col("report") == report))
    return rows.where(F.col("views").isNotNull()).select("response_id", "row_index", "dimension_value", "views")
