"""Days on which a learning object's views leave their weekly pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnview.functions.dates import utc_date
from learnview.plans.engagement import daily_object_views

#: How many earlier weeks a day is compared with.
WEEKS = 8


def _median(values: Column) -> Column:
    """The median of ``WEEKS`` values, an even number."""
    ordered = F.array_sort(values)
    return (F.get(ordered, WEEKS // 2 - 1) + F.get(ordered, WEEKS // 2)) / 2


def traffic_anomalies(page_views: DataFrame, objects_index: DataFrame, factor: float = 5.0) -> DataFrame:
    """``(view_date, lo_cuid, views, expected, spread)`` of days far from the same weekday's usual views.

    ``expected`` is the median of the views 1 to 8 weeks earlier, ``spread`` the
    median distance from it; a day is reported when it differs by more than
    ``factor`` times the spread (at least 1).  Days without views count as 0 and
    can be reported too.  The first eight weeks of the data have no pattern yet.

    Zeros are only filled in where one of the eight weeks before had views;
    anywhere else a day without views is as expected.
    """
    span = page_views.agg(F.min(utc_date("ts")).alias("first"), F.max(utc_date("ts")).alias("last")).first()
    daily = daily_object_views(page_views, objects_index)
    day = F.datediff("view_date", F.lit(span["first"]))
    last = F.datediff(F.lit(span["last"]), F.lit(span["first"]))
    weekly = daily.select("lo_cuid", "views", F.pmod(day, F.lit(7)).alias("weekday"), F.floor(day / 7).cast("int").alias("week"))
    # A difference above the factor needs more views than that somewhere in the series.
    most = F.max("views").over(Window.partitionBy("lo_cuid", "weekday"))
    weekly = weekly.withColumn("most", most).where(F.col("most") > factor)
    one = Window.partitionBy("lo_cuid", "weekday").orderBy("week")
    final_week = F.floor((last - F.col("weekday")) / 7).cast("int")
    quiet_until = F.least(F.coalesce(F.lead("week").over(one) - 1, final_week), F.col("week") + WEEKS)
    filled = weekly.withColumn("until", quiet_until).select(
        "lo_cuid", "weekday", F.col("week").alias("from"), "views", F.explode(F.sequence("week", "until")).alias("week")
    ).withColumn("views", F.when(F.col("week") == F.col("from"), F.col("views")).otherwise(0))
    earlier = F.collect_list("views").over(one.rangeBetween(-WEEKS, -1))
    known = filled.select("lo_cuid", "weekday", "week", "views", earlier.alias("seen")).where(F.col("week") >= WEEKS)
    eight = F.concat("seen", F.array_repeat(F.lit(0).cast("long"), WEEKS - F.size("seen")))
    usual = known.withColumn("eight", eight).withColumn("expected", _median(F.col("eight")))
    usual = usual.withColumn("spread", _median(F.transform("eight", lambda v: F.abs(v - F.col("expected")))))
    found = usual.where(F.abs(F.col("views") - F.col("expected")) > factor * F.greatest("spread", F.lit(1.0)))
    date = F.date_add(F.lit(span["first"]), F.col("week") * 7 + F.col("weekday"))
    return found.select(date.alias("view_date"), "lo_cuid", "views", "expected", "spread")
