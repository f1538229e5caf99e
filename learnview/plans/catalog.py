"""Catalogue and registry tables with ids as hex text and references named.

These are the table getters of the catalogue: each returns one row per
source row with fixed, case-sensitive column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnview.functions.dates import iso_date
from learnview.functions.ids import bytes_as_hex, hex_id_column, object_id_created_at
from learnview.operators.lookups import (
    lookup_table,
    map_organization,
    map_organizations,
    map_tags,
    map_topics,
    map_topics_and_tags,
)


def _hex_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_id", hex_id_column(df, "_id"))


def collections_table(collections: DataFrame) -> DataFrame:
    """Every column as stored; ``_id`` as hex."""
    return _hex_id(collections)


def users_table(users: DataFrame) -> DataFrame:
    """Site user accounts, every column as stored; ``_id`` as hex, whatever its length."""
    return bytes_as_hex(users, "_id")


def files_table(files: DataFrame) -> DataFrame:
    """``_id, extension`` of stored files."""
    return bytes_as_hex(files, "_id").select("_id", "extension")


def learning_objects_table(objects: DataFrame) -> DataFrame:
    """Every stored version, every column; ``_id`` as hex, topic and tag ids left as ids."""
    return _hex_id(objects)


def catalogue_index_table(objects_index: DataFrame, topics: DataFrame, tags: DataFrame) -> DataFrame:
    """The catalogue index with topic and tag names and ``objectCollection`` renamed ``collection``.

    No status filter; repeated cuids stay separate rows.
    """
    df = map_topics_and_tags(_hex_id(objects_index), lookup_table(topics), lookup_table(tags), ["_id"])
    return df.withColumnRenamed("objectCollection", "collection")


def downloads_table(downloads: DataFrame) -> DataFrame:
    """``Timestamp, cuid, downloadedBy`` (user id as hex, null unless 12 bytes)."""
    return downloads.select(
        F.col("timestamp").alias("Timestamp"),
        F.col("learningObject.cuid").alias("cuid"),
        hex_id_column(downloads, "downloadedBy").alias("downloadedBy"),
    )


def submissions_table(submissions: DataFrame) -> DataFrame:
    """``lo_id, collection, timestamp`` of collection submissions."""
    return submissions.select(
        F.col("learningObjectId").alias("lo_id"), F.col("collection"), F.col("timestamp")
    )


def organizations_table(organizations: DataFrame) -> DataFrame:
    """``Name, Type`` of partner organizations; no filter on type."""
    return organizations.select(F.col("name").alias("Name"), F.col("type").alias("Type"))


def ratings_table(ratings: DataFrame) -> DataFrame:
    """``Value, Comment, User, Source, Date`` passed through unchanged."""
    return ratings.select(
        F.col("value").alias("Value"),
        F.col("comment").alias("Comment"),
        F.col("user").alias("User"),
        F.col("source").alias("Source"),
        F.col("date").alias("Date"),
    )


def user_organization_name(card_users: DataFrame, organizations: DataFrame) -> DataFrame:
    """``_id, organization, organization_name`` for each registry user."""
    df = _hex_id(card_users).select("_id", "organization")
    return map_organization(df, lookup_table(organizations), "organization", "organization_name")


def card_users_table(card_users: DataFrame, organizations: DataFrame) -> DataFrame:
    """``_id, Name, Email, Organization, Access, createdAt`` of registry users."""
    df = card_users.select(
        hex_id_column(card_users, "_id").alias("_id"),
        F.col("name").alias("Name"),
        F.col("email").alias("Email"),
        F.col("organization").alias("Organization"),
        F.col("accessGroups").alias("Access"),
        object_id_created_at(F.col("_id")).alias("createdAt"),
    )
    return map_organization(df, lookup_table(organizations), "Organization")


def card_resources_table(card_resources: DataFrame, organizations: DataFrame) -> DataFrame:
    """``_id, Name, Status, URL, Notes, Organizations, Category, Created`` of registry resources."""
    df = card_resources.select(
        hex_id_column(card_resources, "_id").alias("_id"),
        F.col("name").alias("Name"),
        F.col("status").alias("Status"),
        F.col("url").alias("URL"),
        F.col("notes").alias("Notes"),
        F.col("organizations").alias("Organizations"),
        F.col("category").alias("Category"),
        object_id_created_at(F.col("_id")).alias("Created"),
    )
    return map_organizations(df, lookup_table(organizations), ["_id"], "Organizations")


def object_topic_names(objects_index: DataFrame, topics: DataFrame) -> DataFrame:
    """``_id, topic_names`` of each index row."""
    df = _hex_id(objects_index).select("_id", "topics")
    return map_topics(df, lookup_table(topics), ["_id"], "topics", "topic_names").select("_id", "topic_names")


def object_tag_names(objects_index: DataFrame, tags: DataFrame) -> DataFrame:
    """``_id, tag_names`` of each index row."""
    df = _hex_id(objects_index).select("_id", "tags")
    return map_tags(df, lookup_table(tags), ["_id"], "tags", "tag_names").select("_id", "tag_names")


def resource_organization_names(card_resources: DataFrame, organizations: DataFrame) -> DataFrame:
    """``_id, organization_names`` of each registry resource."""
    df = _hex_id(card_resources).select("_id", "organizations")
    return map_organizations(df, lookup_table(organizations), ["_id"], "organizations", "organization_names").select(
        "_id", "organization_names"
    )


def object_id_strings(downloads: DataFrame, strict: bool = False) -> DataFrame:
    """``_id, downloadedBy`` of downloads as hex text (null, or an error when strict, unless 12 bytes)."""
    return downloads.select(
        hex_id_column(downloads, "_id", strict).alias("_id"),
        hex_id_column(downloads, "downloadedBy", strict).alias("downloadedBy"),
    )


def object_id_created_at_table(card_users: DataFrame) -> DataFrame:
    """``_id, created_at`` of registry users, from the time held in the id."""
    return card_users.select(
        hex_id_column(card_users, "_id").alias("_id"), object_id_created_at(F.col("_id")).alias("created_at")
    )


def normalize_dates(objects: DataFrame, strict: bool = False) -> DataFrame:
    """``_id, date, parsed_date``: the stored date text parsed as the calendar date it names."""
    return objects.select(
        hex_id_column(objects, "_id").alias("_id"), F.col("date"), iso_date(F.col("date"), strict).alias("parsed_date")
    )


def latest_object_versions(objects: DataFrame) -> DataFrame:
    """The newest stored version per non-null cuid (greatest version, then greatest ``_id`` bytes).

    The maximum is aggregated partially before the shuffle, so a cuid with very
    many versions does not load one task with all its rows.  Only ``version`` and
    ``_id`` are compared; other columns may be of any type, maps included.
    """
    other = [c for c in objects.columns if c not in ("cuid", "version", "_id")]
    row = F.struct("version", "_id", *[F.col(f"`{c}`") for c in other])
    best = (
        objects.where(F.col("cuid").isNotNull())
        .groupBy("cuid")
        .agg(F.max_by(row, F.struct("version", "_id")).alias("_b"))
    )
    picked = best.select("cuid", "_b.*")
    return picked.select(
        hex_id_column(picked, "_id").alias("_id"), "cuid", "version", *[F.col(f"`{c}`") for c in other]
    )


def object_version_history(objects: DataFrame) -> DataFrame:
    """Per cuid: versions, max_version, first_date, last_date, bad_dates."""
    parsed = objects.where(F.col("cuid").isNotNull()).select(
        "cuid", "version", "date", iso_date(F.col("date")).alias("_d")
    )
    return parsed.groupBy("cuid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("max_version"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count(F.when(F.col("date").isNotNull() & F.col("_d").isNull(), 1)).alias("bad_dates"),
    )


def catalogue_status_summary(objects_index: DataFrame) -> DataFrame:
    """Per status as stored: index_rows, distinct cuids, distinct authors."""
    return objects_index.groupBy("status").agg(
        F.count(F.lit(1)).alias("index_rows"),
        F.countDistinct("cuid").alias("cuids"),
        F.countDistinct("author.username").alias("authors"),
    )
