"""The three traffic reports: browse searches, detail pages and collection pages.

Each report takes raw page views (aggregated here) or saved report-service
responses (aggregated by the service), resolves catalogue references, and
returns a DataFrame with a fixed schema, empty when nothing matches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.functions.dates import DEFAULT_END, DEFAULT_START
from learnview.functions.ids import hex_id_column
from learnview.functions.urls import browse_url_condition, clean_query_condition, path_piece, query_params
from learnview.operators.lookups import ListMapping, TAG, TOPIC, NO_TOPIC, lookup_table, map_lists, map_topics_and_tags
from learnview.operators.traffic import (
    ERROR_PAGE,
    browse_urls,
    collection_pages,
    collection_paths,
    released_page_paths,
    released_views_by_cuid,
    views_with_objects,
)
from learnview.session import checkpoint_root
from learnview.sources.responses import report_rows

SEARCH_KEYS = ("text", "currPage", "topics", "tags")


def _param(params: Column, key: str) -> Column:
    return F.try_element_at(params, F.lit(key))


def search_rows(
    urls: DataFrame,
    topics: DataFrame,
    tags: DataFrame,
    keep: tuple[str, ...] = (),
    key: tuple[str, ...] = ("url",),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Split search URLs into report rows.

    ``urls`` holds ``url`` and ``visits`` (plus ``keep`` columns); ``key``
    identifies a row (the URL itself after counting views per URL).  Each URL
    gives one row per pair of its ``text`` values and ``currPage`` values (a
    missing key gives one null), each carrying the URL's visits.  ``topics``
    and ``tags`` values are resolved to names (null when absent) and all other
    parameters go to ``params``, except those named in ``keys``: each has a
    column of its own with its list of values, null when absent.  Lists are
    resolved before exploding.
    """
    own = [k for k in dict.fromkeys(keys) if k not in SEARCH_KEYS]
    if clash := {k.lower() for k in own} & {c.lower() for c in (*SEARCH_KEYS, *keep, "params", "visits")}:
        raise ValueError(f"parameters that would clash with other columns: {sorted(clash)}")
    named_columns = [F.col(f"_own{i}").alias(k) for i, k in enumerate(own)]
    q = F.col("_q")
    carried = tuple(dict.fromkeys((*key, *keep)))
    parsed = urls.select(*carried, "visits", query_params("url").alias("_q")).select(
        *carried,
        _param(q, "text").alias("_text"),
        _param(q, "currPage").alias("_page"),
        _param(q, "topics").alias("topics"),
        _param(q, "tags").alias("tags"),
        F.map_filter(q, lambda k, v: ~k.isin(*SEARCH_KEYS, *own)).alias("params"),
        *[_param(q, k).alias(f"_own{i}") for i, k in enumerate(own)],
        "visits",
    )
    named = map_topics_and_tags(parsed, lookup_table(topics), lookup_table(tags), list(key))
    by_text = named.select(*keep, F.explode_outer("_text").alias("text"), "_page", "topics", "tags", "params", "visits", *[f"_own{i}" for i in range(len(own))])
    return by_text.select(
        *keep, "text", F.explode_outer("_page").alias("currPage"), "topics", "tags", *named_columns, "params", "visits"
    )


def browse_search_report(
    page_views: DataFrame,
    topics: DataFrame,
    tags: DataFrame,
    start_date: str | dt.date = DEFAULT_START,
    end_date: str | dt.date = DEFAULT_END,
    today: dt.date | str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """What visitors searched for: ``text, currPage, topics, tags, params, visits``.

    Query parameters named in ``keys`` become columns before ``params``.

    Views in [start_date, end_date] are counted per full URL; URLs mentioning ``browse``
    and not ``localhost`` (ignoring case) with a usable query are parsed.
    URLs with equal parameters stay separate rows; there is no url column.
    """
    return search_rows(browse_urls(page_views, start_date, end_date, today), topics, tags, keys=keys)


def browse_search_report_wide(
    page_views: DataFrame,
    topics: DataFrame,
    tags: DataFrame,
    start_date: str | dt.date = DEFAULT_START,
    end_date: str | dt.date = DEFAULT_END,
    today: dt.date | str | None = None,
) -> DataFrame:
    """The browse report with one column per query-parameter name found in the data.

    ``text`` and ``currPage`` are exploded scalars, ``topics`` and ``tags``
    resolved lists, every other key a list column.  Parameter names are
    discovered with a distributed distinct over the per-URL table, which is
    checkpointed first so the page views are scanned once.  The names become the
    schema, so they reach the driver; visitors can invent many, and ``keys`` of
    :func:`browse_search_report` gives columns of the caller's choice instead.
    Names that clash, ignoring case, with an earlier name or with ``visits`` get a numeric suffix.
    """
    urls = browse_urls(page_views, start_date, end_date, today)
    checkpoint_root(page_views.sparkSession)
    # Parameter names decide the output columns, so the parsed URLs are read
    # twice; a checkpoint keeps that to one scan of the page views.
    parsed = urls.select("url", "visits", query_params("url").alias("_q")).checkpoint(eager=True)
    found = parsed.select(F.explode(F.map_keys("_q")).alias("k")).distinct().collect()
    names = sorted({r["k"] for r in found} | {"text", "currPage"})
    used = {"visits", "_q"}
    columns: list[tuple[str, str]] = []
    for key in names:
        name, i = key, 1
        while name.lower() in used:
            i += 1
            name = f"{key}_{i}"
        used.add(name.lower())
        columns.append((key, name))
    wide = parsed.select(
        "url", *[_param(F.col("_q"), key).alias(f"_k{i}") for i, (key, _) in enumerate(columns)], "visits"
    )
    lists = [
        ListMapping(f"_k{i}", lookup_table(topics), TOPIC, (NO_TOPIC,)) if key == "topics"
        else ListMapping(f"_k{i}", lookup_table(tags), TAG, None)
        for i, (key, _) in enumerate(columns)
        if key in ("topics", "tags")
    ]
    if lists:
        wide = map_lists(wide, ["url"], lists)
    for i, (key, name) in enumerate(columns):
        if key in ("text", "currPage"):
            rest = [c for c in wide.columns if c != f"_k{i}"]
            wide = wide.select(*rest, F.explode_outer(f"_k{i}").alias(f"_k{i}"))
    return wide.select(*[F.col(f"_k{i}").alias(name) for i, (_, name) in enumerate(columns)], "visits")


def _objects_out(objects: DataFrame) -> DataFrame:
    return objects.withColumn("_id", hex_id_column(objects, "_id"))


def _resolve_object_lists(df: DataFrame, topics: DataFrame, tags: DataFrame, key: list[str]) -> DataFrame:
    return map_topics_and_tags(df, lookup_table(topics), lookup_table(tags), key)


def detail_views_report(
    page_views: DataFrame,
    objects_index: DataFrame,
    objects: DataFrame,
    topics: DataFrame,
    tags: DataFrame,
    start_date: str | dt.date = DEFAULT_START,
    end_date: str | dt.date = DEFAULT_END,
    today: dt.date | str | None = None,
) -> DataFrame:
    """Views per released learning object joined to every stored version.

    ``lo_cuid, views`` then every ``objects`` column except ``cuid``, with
    ``_id`` as hex and topic and tag ids resolved to names.  Every version of
    a cuid carries the cuid's full total, so summing ``views`` over rows
    over-counts objects with several versions.
    """
    views = released_views_by_cuid(page_views, objects_index, start_date, end_date, today)
    joined = views_with_objects(views, _objects_out(objects))
    return _resolve_object_lists(joined, topics, tags, ["_id"])


def collection_views_report(
    page_views: DataFrame,
    collections: DataFrame,
    start_date: str | dt.date = DEFAULT_START,
    end_date: str | dt.date = DEFAULT_END,
    today: dt.date | str | None = None,
) -> DataFrame:
    """``collection, views``: one row per viewed landing-page path form (``/c/`` and ``/collections/``)."""
    return collection_pages(page_views, collections, start_date, end_date, today).select("collection", "views")


# --- the same reports over saved report-service responses --------------------------------


def browse_report_from_responses(responses: DataFrame, topics: DataFrame, tags: DataFrame) -> DataFrame:
    """The browse report per saved ``browse`` response, each response on its own."""
    rows = report_rows(responses, "browse").select(
        "response_id", "row_index", F.col("dimension_value").alias("url"), F.col("views").alias("visits")
    )
    urls = rows.where(browse_url_condition(F.col("url")) & clean_query_condition(F.col("url")))
    return search_rows(urls, topics, tags, keep=("response_id",), key=("response_id", "row_index"))


def detail_report_from_responses(
    responses: DataFrame, objects_index: DataFrame, objects: DataFrame, topics: DataFrame, tags: DataFrame
) -> DataFrame:
    """The detail report per saved ``detail`` response: views per released cuid joined to versions."""
    rows = report_rows(responses, "detail").select(
        "response_id", "row_index", F.col("dimension_value").alias("page_path"), "views"
    )
    kept = released_page_paths(rows.where(~F.col("page_path").contains(ERROR_PAGE)), objects_index)
    views = (
        kept.select("response_id", path_piece("page_path", 3).alias("lo_cuid"), "views")
        .where(F.col("lo_cuid").isNotNull())
        .groupBy("response_id", "lo_cuid")
        .agg(F.sum("views").cast("long").alias("views"))
    )
    objs = _objects_out(objects)
    other = [F.col(f"o.`{c}`") for c in objs.columns if c != "cuid"]
    joined = (
        views.alias("v")
        .join(objs.alias("o"), F.col("v.lo_cuid") == F.col("o.cuid"), "inner")
        .select("v.response_id", "v.lo_cuid", "v.views", *other)
    )
    return _resolve_object_lists(joined, topics, tags, ["response_id", "_id"])


def collection_report_from_responses(responses: DataFrame, collections: DataFrame) -> DataFrame:
    """``response_id, collection, views`` for each saved ``collection`` row on a landing page."""
    rows = report_rows(responses, "collection").select(
        "response_id", F.col("dimension_value").alias("page_path"), "views"
    )
    return rows.join(collection_paths(collections), "page_path").select("response_id", "collection", "views")
