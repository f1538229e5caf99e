"""Page-view reports: counting, path filters and the catalogue joins.

Raw page views ``(ts, page_path, page_query)`` are counted per page path or
per full URL.  Row-level filters run before the aggregation (they depend only
on the dimension, so the result is the same and less data is shuffled), and
aggregation runs before any join with the catalogue.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnview.functions.dates import date_range_filter
from learnview.functions.urls import (
    bound_once,
    browse_url_condition,
    clean_query_condition,
    full_url,
    path_piece,
)

PATH = "pagePath"
PATH_AND_QUERY = "pagePathPlusQueryString"
DETAIL_PIECE = "details"
ERROR_PAGE = "/unauthorized"


def page_view_report(
    page_views: DataFrame,
    dimension: str = PATH,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    today: dt.date | str | None = None,
    predicate: Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """Views per page path (``pagePath``) or per full URL (``pagePathPlusQueryString``).

    Views whose UTC date lies in [start_date, end_date] count, repeats included.
    ``predicate`` filters on the dimension column, named ``out`` (default
    ``page_path`` or ``url``); it is applied before aggregating.
    """
    if dimension == PATH:
        out = out or "page_path"
        dim = F.col("page_path")
    elif dimension == PATH_AND_QUERY:
        out = out or "url"
        dim = full_url("page_path", "page_query")
    else:
        raise ValueError(f"unknown report dimension {dimension!r}")
    rows = date_range_filter(page_views, start_date, end_date, today).select(dim.alias(out))
    if predicate is not None:
        rows = rows.where(predicate)
    return rows.groupBy(out).agg(F.count(F.lit(1)).alias("views"))


def page_view_counts_by_path(page_views: DataFrame) -> DataFrame:
    """``(page_path, views)`` over all rows."""
    return page_views.groupBy("page_path").agg(F.count(F.lit(1)).alias("views"))


def page_view_counts_by_url(page_views: DataFrame) -> DataFrame:
    """``(url, views)`` over all rows; an empty query still adds ``?``."""
    return page_views.select(full_url().alias("url")).groupBy("url").agg(F.count(F.lit(1)).alias("views"))


def drop_error_pages(report: DataFrame, path_col: str = "page_path") -> DataFrame:
    """Drop paths containing ``/unauthorized`` (case-sensitive)."""
    return report.where(~F.col(path_col).contains(ERROR_PAGE))


def clean_browse_urls(page_views: DataFrame) -> DataFrame:
    """``(url, visits)`` for URLs with a usable query string, over all rows."""
    url = full_url()
    return (
        page_views.select(url.alias("url"))
        .where(clean_query_condition("url"))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def browse_urls(
    page_views: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    today: dt.date | str | None = None,
) -> DataFrame:
    """``(url, visits)`` of in-range browse-page URLs kept by the browse and query rules."""
    cond = browse_url_condition(F.col("url")) & clean_query_condition(F.col("url"))
    return page_view_report(page_views, PATH_AND_QUERY, start_date, end_date, today, cond).withColumnRenamed(
        "views", "visits"
    )


# --- released learning objects and their detail pages ---------------------------------


def released_authors(objects_index: DataFrame) -> DataFrame:
    """``(cuid, username)`` of index rows whose status is exactly ``released``; repeats kept."""
    return objects_index.where(F.col("status") == "released").select(
        "cuid", F.col("author.username").alias("username")
    )


def detail_paths(objects_index: DataFrame) -> DataFrame:
    """``(cuid, username, path)`` with path ``/details/<username>/<cuid>``; null if either part is."""
    rel = released_authors(objects_index)
    return rel.select("cuid", "username", F.concat(F.lit("/details/"), "username", F.lit("/"), "cuid").alias("path"))


class ReleasedKeys(NamedTuple):
    """What follows ``/details/`` on the pages of released entries, ready to be looked up."""

    keys: DataFrame
    """Distinct lower-cased ``author/cuid`` in column ``_key``."""
    cuid_lengths: list[int]
    """Lengths of the cuids of keys whose only ``/`` is the one between their parts."""
    key_lengths: list[int]
    """Lengths of the other keys."""


def released_keys(objects_index: DataFrame) -> ReleasedKeys:
    """Keys of released entries with both parts present, and their few distinct lengths.

    The lengths come from one small aggregate over the catalogue.
    """
    rel = released_authors(objects_index).where(F.col("cuid").isNotNull() & F.col("username").isNotNull())
    author, cuid = F.lower("username"), F.lower("cuid")
    keys = rel.select(F.concat(author, F.lit("/"), cuid).alias("_key"), author.alias("_a"), cuid.alias("_c")).distinct()
    plain = ~F.col("_a").contains("/") & ~F.col("_c").contains("/")
    length = F.when(plain, F.length("_c")).otherwise(F.length("_key"))
    shapes = keys.select(plain.alias("plain"), length.alias("n")).distinct().collect()
    return ReleasedKeys(
        keys.select("_key").distinct(),
        sorted(r["n"] for r in shapes if r["plain"]),
        sorted(r["n"] for r in shapes if not r["plain"]),
    )


def _candidate_keys(path: Column, released: ReleasedKeys) -> Column:
    """``array<string>`` of every key that the detail path of ``path`` could have.

    A detail path can only sit where a whole ``/``-piece after the first is
    ``details``.  What follows there begins with the key, so its beginnings of
    the lengths that keys have are all there is to look up.
    """

    def beginnings(rest: Column) -> Column:
        author = F.length(F.substring_index(rest, "/", 1))
        lengths = [author + F.lit(1 + n) for n in released.cuid_lengths] + [F.lit(n) for n in released.key_lengths]
        return F.transform(F.array(*lengths), lambda n: F.substr(rest, F.lit(1), n))

    def candidates(pieces: Column) -> Column:
        last = F.size(pieces) - 1
        places = F.filter(F.sequence(F.lit(0), last), lambda i: (i > 0) & (i < last) & (F.get(pieces, i) == DETAIL_PIECE))
        rests = F.transform(places, lambda i: F.array_join(F.slice(pieces, i + 2, last), "/"))
        return F.array_distinct(F.flatten(F.transform(rests, beginnings)))

    return bound_once(F.split(F.lower(path), "/"), candidates)


def released_page_paths(
    rows: DataFrame, objects_index: DataFrame | ReleasedKeys, path_col: str = "page_path"
) -> DataFrame:
    """Rows whose path, lower-cased, contains the lower-cased detail path of a released entry.

    The containment test runs as an exact equi-join: each row emits its
    candidate keys (:func:`_candidate_keys`), a semi-join keeps those that are
    released, and the matching rows are de-duplicated, so a row matching several
    entries appears once.  ``rows`` must not hold identical rows (give them a
    key column, such as a count or a position).  Containment admits more than
    the page itself: ``/details/u/c1`` also admits ``/details/u/c11`` and
    ``/x/details/U/c1/2``.
    """
    released = objects_index if isinstance(objects_index, ReleasedKeys) else released_keys(objects_index)
    if not released.cuid_lengths and not released.key_lengths:
        return rows.where(F.lit(False))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    detail = rows.where(F.lower(F.col(path_col)).contains("/" + DETAIL_PIECE + "/"))
    candidates = detail.select(*columns, F.explode(_candidate_keys(F.col(path_col), released)).alias("_key"))
    return candidates.join(released.keys, "_key", "left_semi").select(*columns).distinct()


def released_objects_without_views(objects_index: DataFrame, page_views: DataFrame) -> DataFrame:
    """Distinct released ``(cuid, username)`` whose detail path no viewed path contains (ignoring case)."""
    pairs = (
        released_authors(objects_index)
        .where(F.col("cuid").isNotNull() & F.col("username").isNotNull())
        .distinct()
    )
    released = released_keys(objects_index)
    if not released.cuid_lengths and not released.key_lengths:
        return pairs
    paths = page_views.select("page_path").where(F.lower("page_path").contains("/" + DETAIL_PIECE + "/")).distinct()
    seen = paths.select(F.explode(_candidate_keys(F.col("page_path"), released)).alias("_key")).distinct()
    key = F.lower(F.concat("username", F.lit("/"), "cuid"))
    return pairs.join(seen, key == F.col("_key"), "left_anti").select("cuid", "username")


def released_views_by_cuid(
    page_views: DataFrame,
    objects_index: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    today: dt.date | str | None = None,
) -> DataFrame:
    """``(lo_cuid, views)``: in-range views of released detail pages per cuid.

    Paths admitted by :func:`released_page_paths`, minus ``/unauthorized``
    pages, keyed by their fourth ``/``-piece (all versions and sub-pages add up).
    """
    pv = date_range_filter(page_views, start_date, end_date, today)
    counts = (
        pv.select("page_path")
        .where(F.lower("page_path").contains("/" + DETAIL_PIECE + "/") & ~F.col("page_path").contains(ERROR_PAGE))
        .groupBy("page_path")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return views_by_object(released_page_paths(counts, objects_index))


def views_by_object(report: DataFrame, path_col: str = "page_path", views_col: str = "views") -> DataFrame:
    """Sum views per cuid, the fourth ``/``-piece of the path; shorter paths are dropped."""
    return (
        report.select(path_piece(F.col(path_col), 3).alias("lo_cuid"), F.col(views_col))
        .where(F.col("lo_cuid").isNotNull())
        .groupBy("lo_cuid")
        .agg(F.sum(views_col).cast("long").alias("views"))
    )


def views_with_objects(views: DataFrame, objects: DataFrame) -> DataFrame:
    """Inner join of ``(lo_cuid, views)`` with every stored version; ``cuid`` is dropped."""
    other = [F.col(f"o.`{c}`") for c in objects.columns if c != "cuid"]
    return (
        views.alias("v")
        .join(objects.alias("o"), F.col("v.lo_cuid") == F.col("o.cuid"), "inner")
        .select(F.col("v.lo_cuid"), F.col("v.views"), *other)
    )


# --- catalogue collections --------------------------------------------------------------


def collection_paths(collections: DataFrame) -> DataFrame:
    """``(page_path, collection)``: both landing-page paths of every named collection."""
    name = F.col("abvName")
    forms = F.array(F.concat(F.lit("/c/"), name), F.concat(F.lit("/collections/"), name))
    return (
        collections.where(name.isNotNull())
        .select(F.explode(forms).alias("page_path"), name.alias("collection"))
        .distinct()
    )


def collection_page_condition(path: Column) -> Column:
    """Cheap necessary condition for a collection page, usable before aggregation."""
    return path.startswith("/c/") | path.startswith("/collections/")


def collection_pages(
    page_views: DataFrame,
    collections: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    today: dt.date | str | None = None,
) -> DataFrame:
    """``(page_path, collection, views)`` for paths exactly equal to a landing page."""
    counts = page_view_report(
        page_views, PATH, start_date, end_date, today, collection_page_condition(F.col("page_path"))
    )
    return counts.join(collection_paths(collections), "page_path").select("page_path", "collection", "views")


def report_limit(report: DataFrame, n: int, metric: str = "views", dim: str = "page_path") -> DataFrame:
    """The first ``n`` rows by ``metric`` descending, then ``dim`` ascending, with a 1-based rank.

    Planned as a per-partition top-n merged once (no global sort); the rank
    is numbered over the at most ``n`` kept rows.
    """
    order = [F.col(metric).desc(), F.col(dim).asc()]
    top = report.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
