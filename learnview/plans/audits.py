"""Data-quality audits: dangling references, repeated views, orphan pages, source readiness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnview.functions.ids import hex_id_column
from learnview.functions.urls import path_piece
from learnview.operators.traffic import ERROR_PAGE
from learnview.sources.tables import read_table

# The sources that must hold rows before reports run.
REQUIRED_SOURCES = (
    "objects_index",
    "downloads",
    "topics",
    "tags",
    "ratings",
    "organizations",
    "collections",
    "card_users",
)
#: What the traffic reports refuse to start without.
REPORT_SOURCES = (*REQUIRED_SOURCES, "users", "submissions")


def _list_refs(df: DataFrame, table: str, column: str, target: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(
        F.lit(table).alias("source_table"),
        F.lit(column).alias("source_column"),
        F.lit(target).alias("_target"),
        F.explode(column).alias("ref_id"),
    )


def _scalar_refs(df: DataFrame, table: str, column: str, target: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(
        F.lit(table).alias("source_table"),
        F.lit(column).alias("source_column"),
        F.lit(target).alias("_target"),
        F.col(column).alias("ref_id"),
    )


def unresolved_reference_audit(
    objects_index: DataFrame,
    objects: DataFrame,
    card_users: DataFrame,
    card_resources: DataFrame,
    topics: DataFrame,
    tags: DataFrame,
    organizations: DataFrame,
) -> DataFrame:
    """``(source_table, source_column, ref_id, occurrences)`` of references that resolve to nothing.

    References are counted per value first, then anti-joined with the hex ids
    of their target table, so a heavily used id is one row at the join.
    """
    refs = reduce(
        DataFrame.unionByName,
        [
            _list_refs(objects_index, "objects_index", "topics", "topics"),
            _list_refs(objects_index, "objects_index", "tags", "tags"),
            _list_refs(objects, "objects", "topics", "topics"),
            _list_refs(objects, "objects", "tags", "tags"),
            _scalar_refs(card_users, "card_users", "organization", "organizations"),
            _list_refs(card_resources, "card_resources", "organizations", "organizations"),
        ],
    )
    counted = refs.groupBy("source_table", "source_column", "_target", "ref_id").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    targets = reduce(
        DataFrame.unionByName,
        [
            t.select(F.lit(name).alias("_target"), hex_id_column(t, "_id").alias("ref_id"))
            for name, t in (("topics", topics), ("tags", tags), ("organizations", organizations))
        ],
    )
    return counted.join(targets, ["_target", "ref_id"], "left_anti").select(
        "source_table", "source_column", "ref_id", "occurrences"
    )


def duplicate_view_audit(page_views: DataFrame) -> DataFrame:
    """Groups of page-view rows identical in every column that occur at least twice, with their size."""
    return (
        page_views.groupBy("ts", "page_path", "page_query")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def orphan_detail_views(page_views: DataFrame, objects: DataFrame) -> DataFrame:
    """``(lo_cuid, views)`` of detail pages whose cuid piece matches no stored learning object."""
    cuid = path_piece("page_path", 3)
    counts = (
        page_views.where(
            F.col("page_path").contains("details/")
            & (path_piece("page_path", 1) == "details")
            & ~F.col("page_path").contains(ERROR_PAGE)
        )
        .groupBy("page_path")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(cuid.alias("lo_cuid"), "views")
        .where(F.col("lo_cuid").isNotNull() & (F.col("lo_cuid") != ""))
    )
    known = objects.where(F.col("cuid").isNotNull()).select(F.col("cuid").alias("lo_cuid")).distinct()
    return (
        counts.join(known, "lo_cuid", "left_anti")
        .groupBy("lo_cuid")
        .agg(F.sum("views").cast("long").alias("views"))
    )


def _row_count(df: DataFrame | None) -> int | None:
    """Rows of a table, or None when it cannot be read."""
    try:
        return None if df is None else df.count()
    except Exception:
        return None


def source_readiness(tables: dict[str, DataFrame | None]) -> DataFrame:
    """``(source, n_rows, is_empty)`` per table; an unreadable table (None, or with damaged files) has null counts.

    Each table is counted on its own, so that a damaged one does not hide the others.
    """
    spark = SparkSession.getActiveSession()
    counts = [(name, _row_count(df)) for name, df in tables.items()]
    report = spark.createDataFrame(counts, "source string, n_rows long")
    return report.select("source", "n_rows", (F.col("n_rows") == 0).alias("is_empty"))


def read_sources(spark: SparkSession, root: str, names=REQUIRED_SOURCES) -> dict[str, DataFrame | None]:
    """Read each named table, with None for a table that cannot be read."""
    out: dict[str, DataFrame | None] = {}
    for name in names:
        try:
            out[name] = read_table(spark, root, name)
        except Exception:
            out[name] = None
    return out


class SourcesNotReady(RuntimeError):
    """Raised when required source tables are empty or unreadable."""


def check_source_readiness(spark: SparkSession, root: str, names=REQUIRED_SOURCES) -> DataFrame:
    """The raising form: counts every table, then fails naming all empty or unreadable ones."""
    report = source_readiness(read_sources(spark, root, names))
    rows = report.collect()
    bad = [r["source"] for r in rows if r["n_rows"] is None or r["n_rows"] == 0]
    if bad:
        raise SourcesNotReady("empty or unreadable source tables: " + ", ".join(bad))
    return report
