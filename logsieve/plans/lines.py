"""Jobs over the lines themselves: copies, parsing, numbering, and line health per host.

Every job takes the SparkSession and the folder holding the tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.parsing import is_blank, is_parsed
from logsieve.functions.timeparts import TIME_PARTS_PATTERN, event_time
from logsieve.operators import hosts, lines
from logsieve.plans.views import (
    EVENT_TIME_SQL,
    EVENTS_SQL,
    LINES_SQL,
    TIME_PARTS_SQL,
    all_lines,
    event_copies,
    parsed_lines,
)
from logsieve.sources.tables import log_lines


def dedupe_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical line with first and last arrival and its number of copies."""
    return lines.dedupe_lines(log_lines(spark, root))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Every line split into time text, level and content; nulls when it does not parse."""
    return all_lines(log_lines(spark, root), "parsed", "time_text", "level", "content")


def filter_parsed(spark: SparkSession, root: str) -> DataFrame:
    """The lines that parse, with their fields."""
    return parsed_lines(log_lines(spark, root), "time_text", "level", "content")


def number_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line numbered 1..N in file order (path, then position; pathless lines last)."""
    keyed = lines.one_per_line(log_lines(spark, root).select("line_key", "file_path", "line_no"))
    return lines.number_lines(keyed).select("line_id", "line_key", "file_path", "line_no")


def unparsed_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host: lines, lines that fail to parse, their share, and blank lines."""
    line = F.col("line")
    per_line = lines.one_per_line(
        log_lines(spark, root).select(
            "line_key", "host", is_parsed(line).alias("parsed"), is_blank(line).alias("blank")
        )
    )
    return hosts.unparsed_line_report(per_line)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host: timed lines, lines whose first copy came over an hour after their time, and
    the largest delay in seconds.

    The earliest arrival per line comes from the same aggregation that removes the copies.
    """
    copies = event_copies(log_lines(spark, root), timed=True)
    per_line = copies.groupBy("line_key").agg(
        F.any_value("host").alias("host"),
        F.any_value("event_time").alias("event_time"),
        F.min("ingested_at").alias("arrival"),
    )
    return hosts.late_arrival_report(per_line)


def invalid_time_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines whose time text is not a real, well-formed timestamp."""
    copies = event_copies(log_lines(spark, root))
    bad = copies.where(event_time(F.col("time_text")).isNull()).select(
        "line_key",
        "host",
        "time_text",
        F.col("time_text").rlike(TIME_PARTS_PATTERN).alias("has_time_parts"),
    )
    return lines.one_per_line(bad)


def line_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of raw line length (code points) per level;
    level null stands for the unparsed lines. Rank error is at most 1/``accuracy``."""
    per_line = all_lines(log_lines(spark, root), "level", F.length("line").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return per_line.groupBy("level").agg(q.alias("_q")).select(
        "level",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
DEDUPE_LINES_SQL = """
SELECT line_key, any_value(host) AS host, any_value(file_path) AS file_path,
       any_value(line_no) AS line_no, any_value(line) AS line,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) AS copies
FROM log_lines GROUP BY line_key"""

PARSE_EVENTS_SQL = "WITH " + EVENTS_SQL + """
SELECT line_key, parsed, time_text, level, content FROM events"""

FILTER_PARSED_SQL = "WITH " + EVENTS_SQL + """
SELECT line_key, time_text, level, content FROM events WHERE parsed"""

NUMBER_LINES_SQL = "WITH " + LINES_SQL + """
SELECT row_number() OVER (ORDER BY encode(file_path) NULLS LAST,
         CASE WHEN file_path IS NOT NULL THEN line_no END NULLS LAST, line_key)
         AS line_id, line_key, file_path, line_no
FROM lines"""

UNPARSED_LINE_REPORT_SQL = "WITH " + EVENTS_SQL + r"""
SELECT host, count(*) AS n, count(*) FILTER (WHERE NOT parsed) AS n_unparsed,
       count(*) FILTER (WHERE NOT parsed) / count(*) AS share,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\x0B\f\r]*')) AS n_blank
FROM events GROUP BY host"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + EVENTS_SQL + f""",
t AS (SELECT host, first_ingested_at,
             {EVENT_TIME_SQL} AS event_time FROM events WHERE parsed)
SELECT host, count(*) AS n,
  count(*) FILTER (WHERE first_ingested_at > event_time + INTERVAL 3600 SECOND) AS n_late,
  CAST(floor(max(epoch_us(first_ingested_at) - epoch_us(event_time)) / 1000000) AS BIGINT)
    AS max_delay_s
FROM t WHERE event_time IS NOT NULL GROUP BY host"""

INVALID_TIME_LINES_SQL = "WITH " + EVENTS_SQL + f"""
SELECT line_key, host, time_text,
  regexp_matches(time_text, '{TIME_PARTS_SQL}') AS has_time_parts
FROM events WHERE parsed AND ({EVENT_TIME_SQL}) IS NULL"""
