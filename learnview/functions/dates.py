"""Dates: UTC calendar days of timestamps, report date bounds, ISO-8601 text.

Report ranges are given as ``YYYY-MM-DD``, ``today``, ``yesterday`` or
``NdaysAgo`` and are resolved once, against an explicit ``today``, into
literal instants so that the range filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_START = "2015-08-14"
DEFAULT_END = "today"

_MICROS_PER_DAY = 86_400_000_000
_DAYS_AGO = re.compile(r"^([0-9]+)daysAgo\Z")
_ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def resolve_date_bound(bound: str | dt.date, today: dt.date | str | None = None) -> dt.date:
    """Resolve one report bound to a calendar date.

    ``today`` defaults to the current UTC date.  A malformed bound raises
    ``ValueError`` rather than silently selecting nothing.
    """
    if isinstance(bound, dt.datetime):
        return bound.date()
    if isinstance(bound, dt.date):
        return bound
    if today is None:
        today = utc_today()
    elif isinstance(today, str):
        today = dt.date.fromisoformat(today)
    if not isinstance(bound, str):
        raise ValueError(f"date bound must be text or a date, got {bound!r}")
    if bound == "today":
        return today
    if bound == "yesterday":
        return today - dt.timedelta(days=1)
    m = _DAYS_AGO.match(bound)
    if m:
        return today - dt.timedelta(days=int(m.group(1)))
    if _ISO_DAY.match(bound):
        return dt.date.fromisoformat(bound)
    raise ValueError(f"malformed date bound {bound!r}; use YYYY-MM-DD, today, yesterday or NdaysAgo")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(c)
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _instant(day: dt.date, ntz: bool) -> Column:
    if ntz:
        return F.to_timestamp_ntz(F.lit(day.isoformat()))
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def date_range_condition(
    df: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    today: dt.date | str | None = None,
    ts_col: str = "ts",
) -> Column:
    """Predicate keeping rows whose UTC date of ``ts_col`` lies in [start_date, end_date].

    Both bounds become literal instants (``ts >= start 00:00`` and
    ``ts < end+1 00:00``), which Parquet can use for row-group skipping.
    A bound that is None excludes nothing, rows without a timestamp included when
    both are.  A timezone-less timestamp column is taken as already in UTC.
    """
    ntz = isinstance(df.schema[ts_col].dataType, T.TimestampNTZType)
    ts = F.col(ts_col)
    kept = F.lit(True)
    if start_date is not None:
        kept = kept & (ts >= _instant(resolve_date_bound(start_date, today), ntz))
    if end_date is not None:
        kept = kept & (ts < _instant(resolve_date_bound(end_date, today) + dt.timedelta(days=1), ntz))
    return kept


def date_range_filter(
    df: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    today: dt.date | str | None = None,
    ts_col: str = "ts",
) -> DataFrame:
    """Rows of ``df`` whose UTC date lies in the closed range; columns unchanged."""
    return df.where(date_range_condition(df, start_date, end_date, today, ts_col))


# ISO-8601 text as found in stored learning-object versions.
_PLUS_OFFSET_Z = r"(\+[0-9]{2}:[0-9]{2})Z\z"
_TIME = r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
_CALENDAR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME
_BASIC = r"^[0-9]{8}" + _TIME
_ORDINAL = r"^[0-9]{4}-[0-9]{3}" + _TIME
_WEEK = r"^[0-9]{4}-W[0-9]{2}-[1-7]" + _TIME


def _parse_day(text: Column, pattern: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(pattern))


def _week_date(text: Column) -> Column:
    year = F.substring(text, 1, 4).cast("int")
    week = F.substring(text, 7, 2).cast("int")
    day = F.substring(text, 10, 1).cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday_week1 = F.date_sub(jan4, F.weekday(jan4))
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    return F.when(
        (year >= 1) & (week >= 1) & (week <= weeks_in_year),
        F.date_add(monday_week1, (week - 1) * 7 + (day - 1)),
    )


def iso_date(c: Column | str, strict: bool = False) -> Column:
    """Calendar date written in ISO-8601 text, not shifted to UTC.

    A ``Z`` straight after a trailing ``+HH:MM`` offset is dropped first.
    Accepted dates are ``YYYY-MM-DD``, ``YYYYMMDD``, ``YYYY-DDD`` and
    ``YYYY-Www-D``, optionally followed by ``T``, a valid time with optional
    fraction, and an optional ``Z`` or ``+-HH:MM`` offset.  Invalid text and
    impossible dates give null, or fail the query when ``strict`` is true.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(c, _PLUS_OFFSET_Z, "$1")
    day = F.substring_index(s, "T", 1)
    parsed = (
        F.when(s.rlike(_CALENDAR), _parse_day(day, "yyyy-MM-dd"))
        .when(s.rlike(_BASIC), _parse_day(day, "yyyyMMdd"))
        .when(s.rlike(_ORDINAL), _parse_day(day, "yyyy-DDD"))
        .when(s.rlike(_WEEK), _week_date(day))
    )
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not an ISO-8601 date: "), c)).cast("date"),
    ).otherwise(parsed)
