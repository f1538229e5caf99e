"""Every job that has reference SQL returns exactly what the SQL returns.

The SQL states each result literally (substring containment, window
ranking, nested subqueries) and runs on DuckDB over the same tables, so it
checks the Spark rewrites independently.  Both the sf0.01 tables and the
odd-rows copy (nulls, repeats, repeated keys) are compared.
"""

from __future__ import annotations

import pytest

from compare import duck, rows_of_spark, rows_of_sql
from learnview import jobs
from learnview.reference_sql import reference_sql_files

NAMES = sorted(reference_sql_files())


def _check(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    got = rows_of_spark(df)
    want, names = rows_of_sql(duck(root), reference_sql_files()[name].read_text(), df.columns)
    assert sorted(names) == sorted(df.columns), (names, df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


ZONE_SENSITIVE = [
    "date_range_filter",
    "relative_date_range_filter",
    "download_daily_counts",
    "daily_traffic_summary",
    "monthly_collection_views",
    "daily_object_views",
    "object_id_created_at",
    "page_views_ingest",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    _check(other, sf001, name)


def test_dates_parse_the_same_in_any_session_time_zone(spark, sf001):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    here = sorted(tuple(r) for r in jobs.normalize_dates(spark, sf001).collect())
    there = sorted(tuple(r) for r in jobs.normalize_dates(other, sf001).collect())
    assert here == there
