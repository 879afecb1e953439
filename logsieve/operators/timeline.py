"""Time operators: weekday, month, day and hour histograms, and event-time series.

The histograms count the time parts as written (no calendar check); the series use the event
time, a real timestamp, and skip text that is not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.timeparts import TIME_CATEGORIES, time_parts


def extract_time_parts(events: DataFrame, time_text: str = "time_text") -> DataFrame:
    """Replace ``time_text`` by ``weekday, month, day, hour``; drop rows without time parts."""
    parts = time_parts(F.col(time_text))
    keep = [c for c in events.columns if c != time_text]
    return (
        events.select(*keep, parts.alias("_parts"))
        .where(F.col("_parts").isNotNull())
        .select(*keep, "_parts.weekday", "_parts.month", "_parts.day", "_parts.hour")
    )


def unpivot_time_features(parts: DataFrame, *keys: str) -> DataFrame:
    """Four ``(category, label)`` rows per row of time parts, with ``keys`` carried along."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("category"), F.col(part).alias("label"))
            for name, part in TIME_CATEGORIES
        ]
    )
    return parts.select(*keys, F.inline(pairs))


def time_feature_count(parts: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, category, label, n)``: four separate histograms, not their cross product."""
    return (
        unpivot_time_features(parts, *keys)
        .groupBy(*keys, "category", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def time_distribution(counts: DataFrame, category: str | None = None) -> DataFrame:
    """Each category's histogram with ``is_peak`` on its busiest label(s), ties kept.

    At most a few dozen labels per category, so the per-category window is tiny.
    """
    if category is not None:
        counts = counts.where(F.col("category") == F.lit(category))
    peak = F.max("n").over(Window.partitionBy("category"))
    return counts.select("category", "label", "n", (F.col("n") == peak).alias("is_peak"))


def report_key(category: str = "category", label: str = "label"):
    """Text key of a time report row: ``<category>: <label>``."""
    return F.concat(F.col(category), F.lit(": "), F.col(label))


def sort_report(counts: DataFrame) -> DataFrame:
    """Time report rows in byte order of their text key, never by count, with ``pos`` 1..N.

    The report has at most a few hundred keys (four small categories), so one ordered window
    over it is cheap.
    """
    keyed = counts.select(report_key().alias("key"), "n")
    pos = F.row_number().over(Window.orderBy(F.col("key").asc()))
    return keyed.select(pos.cast("bigint").alias("pos"), "key", "n")


def peak_hour_per_host(parts: DataFrame) -> DataFrame:
    """Each host's busiest hour label(s), ties kept; 24-odd labels per host in the window."""
    counts = parts.groupBy("host", "hour").agg(F.count(F.lit(1)).alias("n"))
    peak = F.max("n").over(Window.partitionBy("host"))
    return (
        counts.select("host", "hour", "n", peak.alias("_peak"))
        .where(F.col("n") == F.col("_peak"))
        .select("host", "hour", "n")
    )


def hour_start(event_time: str = "event_time"):
    """Event time cut to its clock hour, as timestamp_ntz, whatever the session's time zone."""
    return F.expr(
        f"make_timestamp_ntz(year({event_time}), month({event_time}), day({event_time}), "
        f"hour({event_time}), 0, 0)"
    )


def hourly_level_series(timed: DataFrame) -> DataFrame:
    """Lines per (clock hour, level); hours without lines have no row."""
    return (
        timed.groupBy(hour_start().alias("window_start"), "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_error_trend(timed: DataFrame) -> DataFrame:
    """Per event date: lines, error lines, their share, and the share over the trailing 7 days.

    The window runs over one row per calendar date, a table bounded by the time span.
    """
    is_error = F.when(F.col("level") == F.lit("error"), 1).otherwise(0)
    daily = timed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_error).cast("bigint").alias("n_error")
    )
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "n",
        "n_error",
        (F.col("n_error") / F.col("n")).alias("share"),
        (F.sum("n_error").over(trailing) / F.sum("n").over(trailing)).alias("share_7d"),
    )


def host_share_change(timed: DataFrame) -> DataFrame:
    """Per host and day, how the error share differs from that of the host's seven days before.

    Hosts are ranked within the day, the one that worsened most first. A host's window holds one row
    per day, a day's window one row per host.
    """
    is_error = F.when(F.col("level") == F.lit("error"), 1).otherwise(0)
    daily = timed.groupBy("host", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_error).alias("_errors")
    )
    week = Window.partitionBy("host").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    shares = daily.withColumns(
        {
            "share": F.col("_errors") / F.col("n"),
            "share_week": F.sum("_errors").over(week) / F.sum("n").over(week),
        }
    ).withColumn("change", F.col("share") - F.col("share_week"))
    by_change = Window.partitionBy("day").orderBy(F.round("change", 9).desc_nulls_last())
    rank = F.when(F.col("change").isNotNull(), F.dense_rank().over(by_change))
    return shares.withColumn("rank", rank).drop("_errors")


def burst_windows(timed: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Host-hours whose error count exceeds the host's mean by ``sigmas`` standard deviations.

    Mean and population deviation run over all hours of the host that hold a timed line;
    a window per host holds one row per hour, bounded by the time span.
    """
    is_error = F.when(F.col("level") == F.lit("error"), 1).otherwise(0)
    hours = timed.groupBy("host", hour_start().alias("window_start")).agg(
        F.sum(is_error).cast("bigint").alias("n_error")
    )
    per_host = Window.partitionBy("host")
    return (
        hours.select(
            "host",
            "window_start",
            "n_error",
            F.avg("n_error").over(per_host).alias("mean"),
            F.stddev_pop("n_error").over(per_host).alias("stddev"),
        )
        .where(F.col("n_error") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
    )
