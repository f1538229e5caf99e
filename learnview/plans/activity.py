"""Downloads, ratings and registry summaries.

Grouped counts use Spark's partial (map-side) aggregation, so a learning
object or organization holding a large share of the rows is combined inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.functions.dates import utc_date
from learnview.functions.ids import ID_BYTES, hex_id_column, object_id_hex
from learnview.functions.text import has_visible_text
from learnview.operators.lookups import ORGANIZATION, lookup_table, map_id_scalar


def _valid_user(downloads: DataFrame) -> Column:
    return F.when(F.length("downloadedBy") == ID_BYTES, F.col("downloadedBy"))


def download_daily_counts(downloads: DataFrame) -> DataFrame:
    """Per UTC day: downloads, distinct 12-byte downloaders, distinct learning objects."""
    return (
        downloads.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("download_date"))
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.countDistinct(_valid_user(downloads)).alias("downloaders"),
            F.countDistinct("learningObject.cuid").alias("objects"),
        )
    )


def object_download_counts(downloads: DataFrame) -> DataFrame:
    """Per learning-object cuid: downloads, distinct downloaders, first and last download."""
    return (
        downloads.where(F.col("learningObject.cuid").isNotNull())
        .groupBy(F.col("learningObject.cuid").alias("cuid"))
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.countDistinct(_valid_user(downloads)).alias("downloaders"),
            F.min("timestamp").alias("first_download"),
            F.max("timestamp").alias("last_download"),
        )
    )


def user_download_activity(downloads: DataFrame) -> DataFrame:
    """Per downloading user (12-byte id): downloads, distinct objects, first and last."""
    per_user = (
        downloads.where(F.length("downloadedBy") == ID_BYTES)
        .groupBy("downloadedBy")
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.countDistinct("learningObject.cuid").alias("objects"),
            F.min("timestamp").alias("first_download"),
            F.max("timestamp").alias("last_download"),
        )
    )
    return per_user.select(
        object_id_hex("downloadedBy").alias("downloaded_by"),
        "downloads",
        "objects",
        "first_download",
        "last_download",
    )


def object_rating_summary(ratings: DataFrame, objects: DataFrame) -> DataFrame:
    """Per rated source (an objects ``_id`` as hex): counts, mean valid score, comments, cuid."""
    valid = F.col("value").between(1, 5)
    per_source = (
        ratings.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count(F.when(valid, 1)).alias("n_valid"),
            F.avg(F.when(valid, F.col("value"))).alias("mean_value"),
            F.count(F.when(has_visible_text("comment"), 1)).alias("n_comments"),
        )
    )
    owners = objects.select(hex_id_column(objects, "_id").alias("_oid"), F.col("cuid").alias("_ocuid"))
    joined = per_source.join(owners, per_source["source"] == owners["_oid"], "left")
    return joined.select(
        "source", F.col("_ocuid").alias("cuid"), "n_ratings", "n_valid", F.col("mean_value").cast("double"), "n_comments"
    )


def access_group_counts(card_users: DataFrame) -> DataFrame:
    """Users per access group name; each user counts once per distinct group."""
    groups = card_users.select(F.explode(F.array_distinct("accessGroups")).alias("access_group")).where(
        F.col("access_group").isNotNull()
    )
    return groups.groupBy("access_group").agg(F.count(F.lit(1)).alias("users"))


def organization_user_counts(card_users: DataFrame, organizations: DataFrame) -> DataFrame:
    """Users per organization id as stored (null is its own group), with the organization named."""
    counts = card_users.groupBy(F.col("organization").alias("organization_id")).agg(
        F.count(F.lit(1)).alias("users")
    )
    named = map_id_scalar(counts, "organization_id", lookup_table(organizations), ORGANIZATION, "organization_name")
    return named.select("organization_id", "organization_name", "users")


def card_resource_org_counts(card_resources: DataFrame, organizations: DataFrame) -> DataFrame:
    """Resources per listed organization id (a null element is its own value), named."""
    listed = card_resources.select(F.explode(F.array_distinct("organizations")).alias("organization_id"))
    counts = listed.groupBy("organization_id").agg(F.count(F.lit(1)).alias("resources"))
    named = map_id_scalar(
        counts, "organization_id", lookup_table(organizations), ORGANIZATION, "organization_name", null_as_element=True
    )
    return named.select("organization_id", "organization_name", "resources")


def author_download_counts(downloads: DataFrame, objects_index: DataFrame) -> DataFrame:
    """Per released author: downloads, distinct 12-byte downloaders and distinct objects downloaded.

    A download counts for every distinct released author of its cuid.
    Downloads are first reduced to one row per (cuid, user) with a count, so
    a very popular object reaches the join as one row per user, not one per
    download.
    """
    per_user = (
        downloads.where(F.col("learningObject.cuid").isNotNull())
        .groupBy(F.col("learningObject.cuid").alias("cuid"), _valid_user(downloads).alias("user"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    authors = (
        objects_index.where((F.col("status") == "released") & F.col("cuid").isNotNull())
        .select("cuid", F.col("author.username").alias("username"))
        .where(F.col("username").isNotNull())
        .distinct()
    )
    return (
        per_user.join(authors, "cuid")
        .groupBy("username")
        .agg(
            F.sum("n").cast("long").alias("downloads"),
            F.countDistinct("user").alias("downloaders"),
            F.countDistinct("cuid").alias("objects"),
        )
    )


def rating_daily_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating: ratings, valid scores (1 to 5), their mean, distinct raters."""
    valid = F.col("value").between(1, 5)
    return (
        ratings.where(F.col("date").isNotNull())
        .groupBy(utc_date("date").alias("rating_date"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count(F.when(valid, 1)).alias("valid_ratings"),
            F.avg(F.when(valid, F.col("value"))).cast("double").alias("mean_value"),
            F.countDistinct("user").alias("raters"),
        )
    )


def account_activity(users: DataFrame, objects_index: DataFrame, downloads: DataFrame, ratings: DataFrame) -> DataFrame:
    """``_id, username, name, released_objects, downloads, ratings, first_activity, last_activity`` per account.

    Accounts without activity are included with zero counts.  Downloads are
    matched by the bytes of the id, ratings by its hex text in any case, released
    objects by the exact username.
    """
    released = (
        objects_index.where((F.col("status") == "released") & F.col("author.username").isNotNull())
        .groupBy(F.col("author.username").alias("username"))
        .agg(F.count_distinct("cuid").alias("released_objects"))
    )
    events = downloads.select(
        F.lower(F.hex("downloadedBy")).alias("_id"), F.lit(1).alias("download"), F.lit(0).alias("rating"), F.col("timestamp").alias("at")
    ).unionByName(ratings.select(F.lower("user").alias("_id"), F.lit(0).alias("download"), F.lit(1).alias("rating"), F.col("date").alias("at")))
    totals = events.where(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.sum("download").alias("downloads"),
        F.sum("rating").alias("ratings"),
        F.min("at").alias("first_activity"),
        F.max("at").alias("last_activity"),
    )
    accounts = users.select(F.lower(F.hex("_id")).alias("_id"), "username", "name")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("released_objects", "downloads", "ratings")]
    return (
        accounts.join(totals, "_id", "left").join(released, "username", "left")
        .select("_id", "username", "name", *zero, "first_activity", "last_activity")
    )


def submission_review_status(submissions: DataFrame, objects: DataFrame) -> DataFrame:
    """``collection, status, objects, submissions, first_submitted, last_submitted`` of submitted objects.

    The status is that of the stored version with exactly the submitted id, null
    when there is none.
    """
    statuses = objects.select(F.lower(F.hex("_id")).alias("learningObjectId"), "status")
    rows = submissions.where(F.col("learningObjectId").isNotNull()).join(statuses, "learningObjectId", "left")
    return rows.groupBy("collection", "status").agg(
        F.count_distinct("learningObjectId").alias("objects"),
        F.count("*").alias("submissions"),
        F.min("timestamp").alias("first_submitted"),
        F.max("timestamp").alias("last_submitted"),
    )


def download_retention_cohorts(downloads: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_users, active_users`` by the UTC month of a user's first download.

    Only downloads with a time and a 12-byte user id count.
    """
    month = F.trunc(utc_date("timestamp"), "month")
    active = (
        downloads.where((F.octet_length("downloadedBy") == 12) & F.col("timestamp").isNotNull())
        .select("downloadedBy", month.alias("month"))
        .distinct()
    )
    first = active.groupBy("downloadedBy").agg(F.min("month").alias("cohort_month"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.join(first, "downloadedBy").groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_users")
    )
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_users", "active_users")
