"""The dated history of a collection against comparing its exports in memory."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from learnview.plans.history import as_of, read_history, take_export

SCHEMA = "_id binary, status string, author struct<username: string>, tags array<string>"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=2 * n)


def test_history_of_changing_exports(spark, tmp_path):
    rng, table = random.Random(4), str(tmp_path / "history")
    # Made-up documents that come, go, change and return.
    exports = [
        {i: (rng.choice([None, "released", "review"]), rng.choice([None, (None,), ("ann",)]), rng.choice([None, [], ["a", None], [None, "a"]]))
         for i in range(60) if rng.random() < 0.8}
        for _ in range(5)
    ]
    exports.insert(2, exports[1])
    exports.insert(4, {})
    for n, documents in enumerate(exports):
        df = spark.createDataFrame([(bytes([i]), *d) for i, d in documents.items()], SCHEMA)
        take_export(df, _day(n), table)
        take_export(df.limit(1), _day(n), table)  # taken already
    expected = set()
    for i in range(60):
        start = None
        for n in range(len(exports) + 1):
            now = exports[n].get(i) if n < len(exports) else "end"
            if start is not None and now != exports[start].get(i):
                expected.add((i, repr(exports[start][i]), _day(start), _day(n) if n < len(exports) else None))
                start = None
            if start is None and n < len(exports) and now is not None:
                start = n
    history = read_history(spark, table)
    rows = [(r["_id"][0], (r["status"], r["author"] and tuple(r["author"]), r["tags"]), r["valid_from"], r["valid_to"]) for r in history.collect()]
    got = {(i, repr(d), *period) for i, d, *period in rows}
    assert len(rows) == len(got) and got == expected
    assert {r["_id"][0] for r in as_of(history, _day(3) + dt.timedelta(days=1)).collect()} == set(exports[3])
    with pytest.raises(ValueError):
        take_export(spark.createDataFrame([], SCHEMA), _day(0) - dt.timedelta(days=1), table)


def test_column_that_only_later_exports_have(spark, tmp_path):
    table = str(tmp_path / "history")
    take_export(spark.createDataFrame([(1, "a"), (2, "b")], "_id int, name string"), _day(0), table)
    take_export(spark.createDataFrame([(1, "a", None), (2, "b", "x")], "_id int, name string, note string"), _day(1), table)
    got = {tuple(r) for r in read_history(spark, table).select("_id", "name", "note", "valid_from", "valid_to").collect()}
    assert got == {(1, "a", None, _day(0), None), (2, "b", None, _day(0), _day(1)), (2, "b", "x", _day(1), None)}
