"""Small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from learnview import jobs
from learnview.sources.schemas import TABLES

UTC = dt.timezone.utc


def at(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def key(n: int) -> bytes:
    return bytes([0xA0 + n] * 12)


ANN, BOB = key(1), key(2)
ROWS = {
    "page_views": [
        (at(1, 1), "/details/u/c1", None), (at(1, 1), "/details/u/c1", None), (at(1, 2, 23), "/Details/U/c1/2", ""),
        (at(2, 1), "/details/u/c1/unauthorized", None), (at(2, 1), "/details/v/c2", None), (at(2, 1), "/details/v/gone", None),
        (at(2, 3), "/c/net", None), (at(2, 4), "/collections/net", None), (at(2, 4), "/c/NET", None), (at(2, 4), "/browse", "text=a"),
        (at(2, 4), "/browse", "from=localhost"),
    ],
    "collections": [(key(1), "net", "Net", None), (key(2), "quiet", None, None), (key(3), None, "nameless", None)],
    "topics": [(key(1), "Maths", None), (key(2), None, None)],
    "organizations": [(key(1), "Org ", "uni"), (key(2), None, None)],
    "objects_index": [
        (key(1), "c1", "released", ("u",), [key(1).hex(), "ff"], None, "net"), (key(2), "c1", "released", ("w",), [], None, "Net"),
        (key(3), "c2", "released", ("v",), None, None, "net"), (key(4), "c3", "Released", ("v",), None, None, "net"), (key(5), None, None, None, None, None, None),
    ],
    "objects": [
        (key(1), "c1", 1, "old", "released", None, None, None, None, None, None), (key(2), "c1", 2, "tie", None, None, None, None, None, None, None),
        (key(3), "c1", 2, "new", None, None, None, None, None, None, None), (key(4), "c2", None, "only", None, None, None, None, None, None, None),
    ],
    "downloads": [
        (key(1), at(1, 31), ("c1",), ANN), (key(2), at(1, 31), ("c1",), ANN), (key(3), at(3, 1), ("c2",), ANN), (key(4), at(3, 1), ("c2",), BOB),
        (key(5), None, ("c1",), BOB), (key(6), at(3, 1), None, bytes(16)), (key(7), at(3, 2), (None,), None),
    ],
    "ratings": [
        (key(1), 5, "good", ANN.hex(), key(1).hex(), at(1, 5)), (key(2), 0, "\t ", ANN.hex().upper(), key(1).hex(), None),
        (key(3), 2, None, "nobody", key(1).hex(), at(1, 5)), (key(4), None, None, None, key(4).hex().upper(), at(1, 6)), (key(5), 3, None, None, None, None),
    ],
    "card_users": [
        (key(1), None, None, key(1).hex(), ["a", "a", "b"]), (key(2), None, None, "ff", ["A", None]), (key(3), None, None, None, []),
        (key(4), None, None, key(1).hex(), None), (key(5), None, None, key(2).hex(), ["b"]),
    ],
    "users": [(ANN, "u", "Ann"), (BOB, None, "Bob"), (key(9), "u", None)],
    "submissions": [
        (key(1), key(1).hex(), "net", at(1, 1)), (key(2), key(1).hex(), "net", at(1, 2)), (key(3), key(1).hex().upper(), "net", None), (key(4), None, "net", at(1, 1)),
    ],
}
JAN31, MAR1, MAR2 = dt.date(2024, 1, 31), dt.date(2024, 3, 1), dt.date(2024, 3, 2)
T = dt.datetime
EXPECTED = {
    "daily_traffic_summary": [
        (dt.date(2024, 1, 1), 2, 2, 0, 0), (dt.date(2024, 1, 2), 1, 1, 0, 0), (dt.date(2024, 2, 1), 3, 3, 0, 0), (dt.date(2024, 2, 3), 1, 0, 0, 1),
        (dt.date(2024, 2, 4), 4, 0, 1, 1),
    ],
    "monthly_collection_views": [(dt.date(2024, 2, 1), "net", 2)],
    "collection_summary": [(key(1).hex(), "net", "Net", 2, 2), (key(2).hex(), "quiet", None, 0, 0)],
    "views_by_author": [("u", 3, 1), ("w", 3, 1), ("v", 1, 1)],
    "views_by_topic": [("Maths", 3, 1), ("Unknown Topic (ff)", 3, 1), ("No Topic", 3, 1)],
    "object_engagement_summary": [("c1", 3, 3, 3), ("c2", 1, 2, 0)],
    "released_objects_without_views": [("c1", "w")],
    "download_daily_counts": [(JAN31, 2, 1, 1), (MAR1, 3, 2, 1), (MAR2, 1, 0, 0)],
    "object_download_counts": [("c1", 3, 2, T(2024, 1, 31, 12), T(2024, 1, 31, 12)), ("c2", 2, 2, T(2024, 3, 1, 12), T(2024, 3, 1, 12))],
    "user_download_activity": [(ANN.hex(), 3, 2, T(2024, 1, 31, 12), T(2024, 3, 1, 12)), (BOB.hex(), 2, 2, T(2024, 3, 1, 12), T(2024, 3, 1, 12))],
    "object_rating_summary": [(key(1).hex(), "c1", 3, 2, 3.5, 1), (key(4).hex().upper(), None, 1, 0, None, 0)],
    "access_group_counts": [("a", 1), ("b", 2), ("A", 1)],
    "organization_user_counts": [(key(1).hex(), "Org ", 2), (key(2).hex(), None, 1), ("ff", "Unknown Organization (ff)", 1), (None, None, 1)],
    "orphan_detail_views": [("gone", 1)],
    "duplicate_view_audit": [(T(2024, 1, 1, 12), "/details/u/c1", None, 2)],
    "catalogue_status_summary": [("released", 3, 2, 3), ("Released", 1, 1, 1), (None, 1, 0, 0)],
    "account_activity": [
        (ANN.hex(), "u", "Ann", 1, 3, 2, T(2024, 1, 5, 12), T(2024, 3, 1, 12)), (BOB.hex(), None, "Bob", 0, 2, 0, T(2024, 3, 1, 12), T(2024, 3, 1, 12)),
        (key(9).hex(), "u", None, 1, 0, 0, None, None),
    ],
    "submission_review_status": [("net", "released", 1, 2, T(2024, 1, 1, 12), T(2024, 1, 2, 12)), ("net", None, 1, 1, None, None)],
    "download_retention_cohorts": [(dt.date(2024, 1, 1), 0, 1, 1), (dt.date(2024, 1, 1), 2, 1, 1), (MAR1, 0, 1, 1)],
    "collection_impact_monthly": [
        ("net", dt.date(2024, 1, 1), 3, 3, 2, 1, 2, 3.5), ("net", dt.date(2024, 2, 1), 0, 1, 0, 0, 0, None), ("net", MAR1, 0, 0, 2, 2, 0, None),
    ],
    "traffic_reports_run": [("browse", 1, 1), ("detail", 4, 10), ("collection", 2, 2)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, schema in TABLES.items():
        if name in ROWS or name == "tags":
            data = ROWS.get(name, [(key(1), "tag", None)])
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_gives_the_expected_rows(spark, tables, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_latest_versions(spark, tables):
    got = jobs.latest_object_versions(spark, tables).select("cuid", "name").collect()
    assert sorted(tuple(r) for r in got) == [("c1", "new"), ("c2", "only")]
