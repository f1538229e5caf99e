"""A dated history of a document collection, built from its successive full exports.

Each export is taken once and adds one run to the history table: the entries that it
ended, and all that are current after it.  Runs appear whole or not at all
(:mod:`learnview.sources.runs`), so an export is never half taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnview.sources.runs import RUN, publish, runs

_PERIOD = ("valid_from", "valid_to")
_CURRENT = "is_current"


def _entries(spark: SparkSession, table: str, number: int) -> DataFrame:
    return spark.read.parquet(f"{table}/{RUN}={number}")


def _with_columns_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` with the columns that only ``other`` has as nulls."""
    return df.unionByName(other.limit(0), allowMissingColumns=True)


def take_export(export: DataFrame, day: dt.date, table: str) -> None:
    """Bring the history in ``table`` up to the full export of ``day``.

    ``_id`` names a document and must be unique.  A document is unchanged if all
    other columns are equal: nulls are, and lists in the same order; a column
    that an export lacks counts as null.  An export that was taken before changes
    nothing, and one older than the newest is an error.
    """
    spark = export.sparkSession
    taken, number = runs(spark, table), (day - dt.date(1970, 1, 1)).days
    if number in taken:
        return
    if taken and number < taken[-1]:
        raise ValueError(f"an export later than {day} was taken already")
    today, no_end = F.lit(day), F.lit(None).cast("date")
    if not taken:
        rows = export.withColumns({"valid_from": today, "valid_to": no_end})
    else:
        before = _entries(spark, table, taken[-1]).where(F.col(_CURRENT) == 1).drop(_CURRENT, "valid_to")
        before = _with_columns_of(before, export)
        now = _with_columns_of(export, before.drop("valid_from"))
        names = [c for c in now.columns if c != "_id"]

        def document(side: str) -> Column:
            return F.struct(*[F.col(f"{side}.`{c}`").alias(c) for c in names])

        there, here = F.col("o._id").isNotNull(), F.col("n._id").isNotNull()
        same = there & here & (document("o") == document("n"))
        met = before.alias("o").join(now.alias("n"), F.col("o._id") == F.col("n._id"), "full").select(
            F.coalesce("o._id", "n._id").alias("_id"),
            F.filter(
                F.array(
                    F.when(there, F.struct(document("o").alias("document"), F.col("o.valid_from").alias("valid_from"),
                                           F.when(~same, today).alias("valid_to"))),
                    F.when(here & ~same, F.struct(document("n").alias("document"), today.alias("valid_from"), no_end.alias("valid_to"))),
                ),
                lambda entry: entry.isNotNull(),
            ).alias("entries"),
        )
        rows = met.select("_id", F.explode("entries").alias("e")).select("_id", "e.document.*", *[f"e.{c}" for c in _PERIOD])
    publish(rows.withColumn(_CURRENT, F.col("valid_to").isNull().cast("int")), table, number, partition_by=[_CURRENT])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per ``_id`` and unbroken run of exports with equal content.

    ``valid_from`` is the day of the run's first export, ``valid_to`` that of the
    first export after it, null for what is current.
    """
    newest = runs(spark, table)[-1]
    every = spark.read.option("mergeSchema", "true").parquet(table)
    kept = every.where((F.col(_CURRENT) == 0) | (F.col(RUN) == newest)).drop(_CURRENT, RUN)
    return kept.select(*[c for c in kept.columns if c not in _PERIOD], *_PERIOD)


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The collection as the newest export up to ``day`` had it."""
    then = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(then).drop(*_PERIOD)
