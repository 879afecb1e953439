"""Forecast of hourly counts from the rhythm of the week and the level of late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.timeline import hour_start

WEEK_HOURS = 168


def forecast_week(timed: DataFrame, start: dt.datetime, weeks: int = 52) -> DataFrame:
    """Expected lines for each of the 168 hours from ``start`` on: ``window_start, expected``.

    Only lines timed before ``start`` are used. The ``weeks`` weeks before it are each divided by
    their own mean; the median of these shares per hour of the week is the rhythm, which one burst
    or outage does not bend. It is scaled by the mean of the latest week with events. Without any
    events, 0 is expected.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    hours = (
        timed.where((F.col("event_time") < begin) & (F.col("event_time") >= begin - F.expr(f"INTERVAL {weeks * 7} DAY")))
        .groupBy(hour_start().alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Hours before the start, from 1; week 0 is the latest, slot 0 its first hour.
    ago = F.timestamp_diff("HOUR", F.col("hour"), begin)
    counts = hours.select(
        F.floor((ago - 1) / WEEK_HOURS).alias("week"), F.pmod(-ago, F.lit(WEEK_HOURS)).alias("slot"), "n"
    )
    levels = counts.groupBy("week").agg((F.sum("n") / WEEK_HOURS).alias("level"))
    slots = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))
    rhythm = (
        levels.withColumn("slot", slots)
        .join(counts, ["week", "slot"], "left")
        .groupBy("slot")
        .agg(F.median(F.coalesce("n", F.lit(0)) / F.col("level")).alias("share"))
    )
    latest = levels.select(F.min_by("level", "week")).scalar()
    coming = timed.sparkSession.range(WEEK_HOURS).select(F.col("id").alias("slot"))
    return coming.join(rhythm, "slot", "left").select(
        F.timestamp_add("HOUR", F.col("slot"), begin).alias("window_start"),
        F.coalesce(F.col("share") * latest, F.lit(0.0)).alias("expected"),
    )
