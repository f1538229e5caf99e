"""Catalogue tables and stored-date parsing against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from learnview import jobs
from learnview.plans.catalog import files_table, submissions_table, users_table
from learnview.sources import schemas

TIME = r"(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?)?"


def python_iso_date(text: str | None) -> dt.date | None:
    """The calendar date an ISO-8601 text names, or None when it is not one."""
    if text is None:
        return None
    text = re.sub(r"(\+\d{2}:\d{2})Z$", r"\1", text)
    forms = [
        (r"(\d{4})-(\d{2})-(\d{2})", lambda y, m, d: dt.date(int(y), int(m), int(d))),
        (r"(\d{4})(\d{2})(\d{2})", lambda y, m, d: dt.date(int(y), int(m), int(d))),
        (r"(\d{4})-(\d{3})", lambda y, n: dt.date(int(y), 1, 1) + dt.timedelta(days=int(n) - 1)
         if 1 <= int(n) <= (366 if (int(y) % 4 == 0 and int(y) % 100 != 0) or int(y) % 400 == 0 else 365) else None),
        (r"(\d{4})-W(\d{2})-([1-7])", lambda y, w, d: dt.date.fromisocalendar(int(y), int(w), int(d))),
    ]
    for pattern, build in forms:
        m = re.fullmatch(pattern + TIME, text)
        if m:
            try:
                return build(*m.groups()[: pattern.count("(")])
            except ValueError:
                return None
    return None


def test_normalize_dates_match_python(spark, sf001):
    objects = pq.read_table(Path(sf001) / "objects.parquet").to_pylist()
    expected = {bytes(r["_id"]).hex(): python_iso_date(r["date"]) for r in objects}
    got = {r["_id"]: r["parsed_date"] for r in jobs.normalize_dates(spark, sf001).collect()}
    assert got == expected
    assert any(v is None for k, v in expected.items()) and any(v is not None for v in expected.values())


def test_object_version_history_matches_python(spark, sf001):
    objects = pq.read_table(Path(sf001) / "objects.parquet").to_pylist()
    groups = defaultdict(list)
    for r in objects:
        if r["cuid"] is not None:
            groups[r["cuid"]].append(r)
    expected = {}
    for cuid, rows in groups.items():
        dates = [python_iso_date(r["date"]) for r in rows]
        parsed = [d for d in dates if d is not None]
        versions = [r["version"] for r in rows if r["version"] is not None]
        expected[cuid] = (
            len(rows),
            max(versions) if versions else None,
            min(parsed) if parsed else None,
            max(parsed) if parsed else None,
            sum(1 for r, d in zip(rows, dates) if r["date"] is not None and d is None),
        )
    got = {
        r["cuid"]: (r["versions"], r["max_version"], r["first_date"], r["last_date"], r["bad_dates"])
        for r in jobs.object_version_history(spark, sf001).collect()
    }
    assert got == expected


def test_getters_without_source_tables(spark):
    oid = bytes.fromhex("5aa0013ecba9a264dcd8030b")
    users = spark.createDataFrame([(oid, "ann", "Ann")], schemas.USERS)
    files = spark.createDataFrame([(oid, "pdf"), (oid[::-1], None)], schemas.FILES)
    subs = spark.createDataFrame([(oid, "5aa0013ecba9a264dcd8030c", "netsec", None)], schemas.SUBMISSIONS)
    assert users_table(users).first()["_id"] == "5aa0013ecba9a264dcd8030b"
    assert sorted(r["extension"] or "" for r in files_table(files).collect()) == ["", "pdf"]
    assert submissions_table(subs).columns == ["lo_id", "collection", "timestamp"]
