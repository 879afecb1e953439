"""Jobs over whole log files: events of several lines, and lines that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.operators import files
from logsieve.operators.lines import with_event_fields
from logsieve.plans.views import EVENT_PATTERN_SQL
from logsieve.sources.tables import log_lines


def assemble_multiline_events(spark: SparkSession, root: str) -> DataFrame:
    """Stack traces and other continuation lines joined to the event they follow.

    One row per event: the key of its first line, host, file, level, number of lines and text.
    """
    lines = files.located_lines(with_event_fields(log_lines(spark, root)), "parsed", "level", "line")
    return files.assemble_events(lines)


def missing_line_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of each log file that never arrived, to check that shipping was complete."""
    return files.missing_line_ranges(log_lines(spark, root))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
ASSEMBLE_MULTILINE_EVENTS_SQL = f"""
WITH lines AS (
  SELECT line_key, any_value(host) AS host, arg_min(file_path, ingested_at) AS file_path,
         arg_min(line_no, ingested_at) AS line_no, any_value(line) AS line
  FROM log_lines GROUP BY line_key
), parsed AS (
  SELECT *, regexp_matches(line, '{EVENT_PATTERN_SQL}') AS is_event,
         file_path IS NOT NULL AND line_no IS NOT NULL AS placed
  FROM lines
), numbered AS (
  SELECT *, CASE WHEN placed THEN 0 ELSE line_key END AS alone,
         count(*) FILTER (WHERE is_event) OVER (
           PARTITION BY host, file_path, CASE WHEN placed THEN 0 ELSE line_key END
           ORDER BY line_no, line_key ROWS UNBOUNDED PRECEDING) AS event_no
  FROM parsed
)
SELECT first(line_key ORDER BY line_no, line_key) AS event_key, host, file_path,
       first(CASE WHEN is_event THEN regexp_extract(line, '{EVENT_PATTERN_SQL}', 2) END
             ORDER BY line_no, line_key) AS level,
       count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no, line_key) AS text
FROM numbered GROUP BY host, file_path, alone, placed, event_no"""

MISSING_LINE_RANGES_SQL = """
WITH seen AS (
  SELECT DISTINCT host, file_path, line_no FROM log_lines
  WHERE host IS NOT NULL AND file_path IS NOT NULL AND line_no >= 1
), steps AS (
  SELECT *, lag(line_no, 1, 0) OVER (PARTITION BY host, file_path ORDER BY line_no) AS before FROM seen
)
SELECT host, file_path, before + 1 AS first_missing, line_no - 1 AS last_missing,
       line_no - before - 1 AS n_missing
FROM steps WHERE line_no - before > 1"""
