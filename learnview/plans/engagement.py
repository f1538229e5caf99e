"""Engagement views over released detail pages, collections and site traffic.

All of these start from page views aggregated per page path (and day or
month where needed) before any catalogue join, so the joins see one row per
distinct path instead of one per view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.functions.dates import utc_date
from learnview.functions.ids import ID_BYTES, hex_id_column
from learnview.functions.urls import browse_url_condition, full_url, path_piece
from learnview.operators.lookups import lookup_table, map_topics
from learnview.operators.traffic import (
    DETAIL_PIECE,
    ERROR_PAGE,
    collection_page_condition,
    collection_paths,
    released_authors,
    released_page_paths,
    released_views_by_cuid,
)


def daily_object_views(page_views: DataFrame, objects_index: DataFrame) -> DataFrame:
    """``(view_date, lo_cuid, views)``: released detail-page views per UTC day and cuid."""
    counts = (
        page_views.where(
            F.lower("page_path").contains("/" + DETAIL_PIECE + "/") & ~F.col("page_path").contains(ERROR_PAGE)
        )
        .groupBy("page_path", utc_date("ts").alias("view_date"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    admitted = released_page_paths(counts, objects_index)
    return (
        admitted.select("view_date", path_piece("page_path", 3).alias("lo_cuid"), "views")
        .where(F.col("lo_cuid").isNotNull())
        .groupBy("view_date", "lo_cuid")
        .agg(F.sum("views").cast("long").alias("views"))
    )


def monthly_collection_views(page_views: DataFrame, collections: DataFrame) -> DataFrame:
    """``(month, collection, views)``: both landing-page forms added per UTC calendar month."""
    counts = (
        page_views.where(collection_page_condition(F.col("page_path")))
        .groupBy("page_path", F.trunc(utc_date("ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return (
        counts.join(collection_paths(collections), "page_path")
        .groupBy("month", "collection")
        .agg(F.sum("views").cast("long").alias("views"))
    )


def daily_traffic_summary(page_views: DataFrame, collections: DataFrame) -> DataFrame:
    """Per UTC day: all views and the detail, browse and collection page views among them."""
    per_path = page_views.groupBy(
        utc_date("ts").alias("view_date"),
        "page_path",
        browse_url_condition(full_url()).alias("_browse"),
    ).agg(F.count(F.lit(1)).alias("n"))
    paths = collection_paths(collections).select("page_path", F.lit(True).alias("_coll")).distinct()
    flagged = per_path.join(paths, "page_path", "left")
    detail = F.lower(path_piece("page_path", 1)) == DETAIL_PIECE
    return flagged.groupBy("view_date").agg(
        F.sum("n").cast("long").alias("views"),
        F.coalesce(F.sum(F.when(detail, F.col("n"))), F.lit(0)).cast("long").alias("detail_views"),
        F.coalesce(F.sum(F.when(F.col("_browse"), F.col("n"))), F.lit(0)).cast("long").alias("browse_views"),
        F.coalesce(F.sum(F.when(F.col("_coll"), F.col("n"))), F.lit(0)).cast("long").alias("collection_views"),
    )


def views_by_author(page_views: DataFrame, objects_index: DataFrame) -> DataFrame:
    """``(username, views, objects)``: each cuid's views go to every distinct released author of it."""
    views = released_views_by_cuid(page_views, objects_index)
    authors = (
        released_authors(objects_index)
        .where(F.col("cuid").isNotNull() & F.col("username").isNotNull())
        .distinct()
    )
    joined = views.join(authors, views["lo_cuid"] == authors["cuid"], "inner")
    return joined.groupBy("username").agg(
        F.sum("views").cast("long").alias("views"), F.countDistinct("lo_cuid").alias("objects")
    )


def views_by_topic(page_views: DataFrame, objects_index: DataFrame, topics: DataFrame) -> DataFrame:
    """``(topic, views, objects)``: each cuid adds its views once to each of its distinct topic names."""
    views = released_views_by_cuid(page_views, objects_index)
    index = objects_index.where(F.col("cuid").isNotNull() & F.col("topics").isNotNull()).select("_id", "cuid", "topics")
    named = map_topics(index, lookup_table(topics), ["_id"])
    cuid_topics = named.select("cuid", F.explode("topics").alias("topic")).distinct()
    joined = views.join(cuid_topics, views["lo_cuid"] == cuid_topics["cuid"], "inner")
    return joined.groupBy("topic").agg(
        F.sum("views").cast("long").alias("views"), F.countDistinct("lo_cuid").alias("objects")
    )


def object_engagement_summary(
    page_views: DataFrame,
    objects_index: DataFrame,
    objects: DataFrame,
    downloads: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """``(cuid, views, downloads, ratings)`` per cuid found in any source, zero where none.

    The three sources are pre-aggregated, stacked and summed in one grouping
    instead of two full outer joins.
    """
    views = released_views_by_cuid(page_views, objects_index).select(
        F.col("lo_cuid").alias("cuid"), F.col("views"), F.lit(0).cast("long").alias("downloads"),
        F.lit(0).cast("long").alias("ratings"),
    )
    dl = (
        downloads.where(F.col("learningObject.cuid").isNotNull())
        .groupBy(F.col("learningObject.cuid").alias("cuid"))
        .agg(F.count(F.lit(1)).alias("downloads"))
        .select("cuid", F.lit(0).cast("long").alias("views"), "downloads", F.lit(0).cast("long").alias("ratings"))
    )
    per_source = ratings.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    owners = objects.where(F.col("cuid").isNotNull()).select(
        hex_id_column(objects, "_id").alias("_oid"), "cuid"
    )
    rt = (
        per_source.join(owners, per_source["source"] == owners["_oid"], "inner")
        .groupBy("cuid")
        .agg(F.sum("n").cast("long").alias("ratings"))
        .select("cuid", F.lit(0).cast("long").alias("views"), F.lit(0).cast("long").alias("downloads"), "ratings")
    )
    stacked = views.unionByName(dl).unionByName(rt)
    return stacked.groupBy("cuid").agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("downloads").cast("long").alias("downloads"),
        F.sum("ratings").cast("long").alias("ratings"),
    )


def collection_summary(collections: DataFrame, objects_index: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per named collection: released index entries filed under it and views of its landing pages."""
    named = collections.where(F.col("abvName").isNotNull()).select(
        hex_id_column(collections, "_id").alias("_id"), "abvName", "name"
    )
    filed = (
        objects_index.where((F.col("status") == "released") & F.col("objectCollection").isNotNull())
        .groupBy(F.col("objectCollection").alias("abvName"))
        .agg(F.count(F.lit(1)).alias("released_objects"))
    )
    viewed = (
        page_views.where(collection_page_condition(F.col("page_path")))
        .groupBy("page_path")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(collection_paths(collections), "page_path")
        .groupBy(F.col("collection").alias("abvName"))
        .agg(F.sum("n").cast("long").alias("views"))
    )
    return (
        named.join(filed, "abvName", "left")
        .join(viewed, "abvName", "left")
        .select(
            "_id",
            "abvName",
            "name",
            F.coalesce("released_objects", F.lit(0)).cast("long").alias("released_objects"),
            F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        )
    )


def collection_impact_monthly(
    collections: DataFrame,
    objects_index: DataFrame,
    objects: DataFrame,
    page_views: DataFrame,
    downloads: DataFrame,
    ratings: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    """Submissions to each collection, and views, downloads and ratings of its released objects, per UTC month.

    An object filed under several collections counts for each.  Events are
    reduced to one row per object, month and downloading user before they meet
    the collections.  Events without a time are left out, and so are months without any.
    """
    named = collections.where("abvName is not null").select(F.col("abvName").alias("collection")).distinct()
    members = (
        objects_index.where((F.col("status") == "released") & F.col("cuid").isNotNull())
        .select(F.col("objectCollection").alias("collection"), "cuid")
        .distinct()
        .join(named, "collection")
    )

    def month(time: str) -> Column:
        return F.trunc(utc_date(time), "month").alias("month")

    viewed = daily_object_views(page_views, objects_index).groupBy(
        F.col("lo_cuid").alias("cuid"), F.trunc("view_date", "month").alias("month")
    )
    user = F.when(F.octet_length("downloadedBy") == ID_BYTES, F.col("downloadedBy")).alias("user")
    downloaded = downloads.groupBy(F.col("learningObject.cuid").alias("cuid"), month("timestamp"), user)
    versions = objects.where("cuid is not null").select(hex_id_column(objects, "_id").alias("source"), "cuid")
    valid = F.when(F.col("value").between(1, 5), F.col("value"))
    rated = (
        ratings.groupBy("source", month("date"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.count(valid).alias("valid"), F.sum(valid).alias("score"))
        .join(versions, "source")
        .drop("source")
    )
    events = (
        viewed.agg(F.sum("views").alias("views"))
        .unionByName(downloaded.agg(F.count(F.lit(1)).alias("downloads")), allowMissingColumns=True)
        .unionByName(rated, allowMissingColumns=True)
        .join(members, "cuid")
        .drop("cuid")
    )
    submitted = submissions.groupBy("collection", month("timestamp")).agg(F.count(F.lit(1)).alias("submissions"))
    rows = events.unionByName(submitted.join(named, "collection"), allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    return rows.where("month is not null").groupBy("collection", "month").agg(
        total("submissions"),
        total("views"),
        total("downloads"),
        F.count_distinct("user").alias("downloaders"),
        total("ratings"),
        F.try_divide(F.sum("score"), F.sum("valid")).cast("double").alias("mean_rating"),
    )
