"""Time jobs: the weekday/month/day/hour report and event-time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import forecast, timeline
from logsieve.operators.timeline import report_key
from logsieve.plans.views import PARTS_SQL, TIMED_SQL, parsed_lines
from logsieve.sources import sinks
from logsieve.sources.tables import log_lines

PARTS = ("weekday", "month", "day", "hour")


def _parts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return parsed_lines(log_lines(spark, root), *columns, *PARTS, with_parts=True)


def extract_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, month, day and hour text of every parsed line whose time has that shape."""
    return _parts(spark, root)


def unpivot_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Four ``(category, label)`` rows per parsed line with time parts."""
    return timeline.unpivot_time_features(_parts(spark, root), "line_key")


def time_feature_count(
    spark: SparkSession, root: str, output: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The four time histograms; with ``output``, also writes the time report
    (``<category>: <label><TAB>n`` in byte order of the key)."""
    counts = timeline.time_feature_count(_parts(spark, root))
    if output is not None:
        sinks.write_count_report(counts, output, report_key(), mode)
    return counts


def time_distribution(spark: SparkSession, root: str, category: str | None = None) -> DataFrame:
    """Each category's histogram with its busiest label(s) flagged."""
    return timeline.time_distribution(timeline.time_feature_count(_parts(spark, root)), category)


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """The time report in key order with each row's position."""
    return timeline.sort_report(timeline.time_feature_count(_parts(spark, root)))


def time_feature_count_by_host(spark: SparkSession, root: str) -> DataFrame:
    """The four time histograms per host."""
    return timeline.time_feature_count(_parts(spark, root, "host"), "host")


def peak_hour_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Each host's busiest hour label(s) of the day."""
    return timeline.peak_hour_per_host(_parts(spark, root, "host"))


def _timed(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return parsed_lines(log_lines(spark, root), "event_time", "level", *columns, timed=True)


def hourly_level_series(spark: SparkSession, root: str) -> DataFrame:
    """Timed lines per (clock hour, level)."""
    return timeline.hourly_level_series(_timed(spark, root))


def daily_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day: lines, error lines, error share and its trailing 7-day share."""
    return timeline.daily_error_trend(_timed(spark, root))


def host_level_share_change(spark: SparkSession, root: str) -> DataFrame:
    """Hosts ranked per day by how much their error share rose over their own week before."""
    return timeline.host_share_change(_timed(spark, root, "host"))


def burst_windows(spark: SparkSession, root: str) -> DataFrame:
    """Host-hours whose error lines exceed the host's mean by three standard deviations."""
    return timeline.burst_windows(_timed(spark, root, "host"))


def host_silent_hours(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours without any timed line of a host, between that host's first and last hour.

    A run of silent hours in an otherwise busy host points at a collector or server that stopped
    shipping. Each host's span is expanded to its hours (a row count bounded by the time span)
    and the hours seen are removed with an anti join on (host, hour). The span ends with the
    host's last arrival at the latest, since lines dated after it carry a wrong time.
    """
    seen = (
        _timed(spark, root, "host")
        .select("host", timeline.hour_start().alias("window_start"))
        .distinct()
    )
    arrivals = log_lines(spark, root).groupBy("host").agg(F.max("ingested_at").alias("_arrival"))
    spans = (
        seen.groupBy("host")
        .agg(F.min("window_start").alias("_first"), F.max("window_start").alias("_last"))
        .join(arrivals, "host")
        .withColumn("_last", F.least("_last", timeline.hour_start("_arrival")))
        .where("_first <= _last")
    )
    hours = spans.select(
        "host",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("window_start"),
    )
    return hours.join(seen, ["host", "window_start"], "left_anti")


def forecast_hourly_events(
    spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2025, 6, 24)
) -> DataFrame:
    """Expected number of events for each hour of the week from ``start`` on, to plan for peaks.

    Learns from events before ``start`` only.
    """
    timed = parsed_lines(log_lines(spark, root), "event_time", timed=True)
    return forecast.forecast_week(timed, start)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_FEATURES = "WITH " + PARTS_SQL + """,
features AS (
  SELECT line_key, host, 'Week Day' AS category, weekday AS label FROM parts
  UNION ALL SELECT line_key, host, 'Month', month FROM parts
  UNION ALL SELECT line_key, host, 'Day', day FROM parts
  UNION ALL SELECT line_key, host, 'Hour', hour FROM parts
)"""

TIME_FEATURE_COUNT_SQL = _FEATURES + """
SELECT category, label, count(*) AS n FROM features GROUP BY category, label"""

EXTRACT_TIME_PARTS_SQL = "WITH " + PARTS_SQL + """
SELECT line_key, weekday, month, day, hour FROM parts"""

UNPIVOT_TIME_FEATURES_SQL = _FEATURES + """
SELECT line_key, category, label FROM features"""

TIME_DISTRIBUTION_SQL = _FEATURES + """
SELECT category, label, n, n = max(n) OVER (PARTITION BY category) AS is_peak
FROM (SELECT category, label, count(*) AS n FROM features GROUP BY category, label)"""

SORT_REPORT_SQL = _FEATURES + """
SELECT row_number() OVER (ORDER BY encode(key)) AS pos, key, n
FROM (SELECT category || ': ' || label AS key, count(*) AS n FROM features GROUP BY category, label)"""

TIME_FEATURE_COUNT_BY_HOST_SQL = _FEATURES + """
SELECT host, category, label, count(*) AS n FROM features GROUP BY host, category, label"""

PEAK_HOUR_PER_HOST_SQL = "WITH " + PARTS_SQL + """
SELECT host, hour, n FROM (
  SELECT host, hour, count(*) AS n, max(count(*)) OVER (PARTITION BY host) AS peak
  FROM parts GROUP BY host, hour) WHERE n = peak"""

HOURLY_LEVEL_SERIES_SQL = "WITH " + TIMED_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, level, count(*) AS n
FROM timed GROUP BY ALL"""

DAILY_ERROR_TREND_SQL = "WITH " + TIMED_SQL + """,
d AS (SELECT CAST(event_time AS DATE) AS day, count(*) AS n,
             count(*) FILTER (WHERE level = 'error') AS n_error FROM timed GROUP BY 1)
SELECT day, n, n_error, n_error / n AS share,
  sum(n_error) OVER w / sum(n) OVER w AS share_7d
FROM d WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

HOST_LEVEL_SHARE_CHANGE_SQL = "WITH " + TIMED_SQL + """,
d AS (SELECT host, CAST(event_time AS DATE) AS day, count(*) AS n,
             count(*) FILTER (WHERE level = 'error') AS e FROM timed GROUP BY 1, 2),
s AS (SELECT host, day, n, e / n AS share, sum(e) OVER w / sum(n) OVER w AS share_week FROM d
      WINDOW w AS (PARTITION BY host ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, share - share_week AS change, CASE WHEN share_week IS NOT NULL THEN
         dense_rank() OVER (PARTITION BY day ORDER BY round(share - share_week, 9) DESC NULLS LAST) END AS rank
FROM s"""

BURST_WINDOWS_SQL = "WITH " + TIMED_SQL + """,
h AS (SELECT host, date_trunc('hour', event_time) AS window_start,
             count(*) FILTER (WHERE level = 'error') AS n_error FROM timed GROUP BY 1, 2),
s AS (SELECT *, avg(n_error) OVER (PARTITION BY host) AS mean,
             stddev_pop(n_error) OVER (PARTITION BY host) AS stddev FROM h)
SELECT host, window_start, n_error, mean, stddev FROM s WHERE n_error > mean + 3 * stddev"""

HOST_SILENT_HOURS_SQL = "WITH " + TIMED_SQL + """,
seen AS (SELECT DISTINCT host, date_trunc('hour', event_time) AS window_start FROM timed),
arrivals AS (SELECT host, date_trunc('hour', max(ingested_at)) AS a FROM log_lines GROUP BY host),
spans AS (SELECT host, min(window_start) AS f, least(max(window_start), any_value(a)) AS l
          FROM seen JOIN arrivals USING (host) GROUP BY host),
hours AS (SELECT host, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS window_start FROM spans)
SELECT host, window_start FROM hours
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.host = hours.host AND s.window_start = hours.window_start)"""
