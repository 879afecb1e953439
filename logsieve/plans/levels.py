"""Severity-level jobs: the level report and per-host level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.operators import hosts
from logsieve.plans.views import EVENTS_SQL, parsed_lines
from logsieve.session import scratch_path
from logsieve.sources import sinks
from logsieve.sources.tables import log_lines


def level_count(
    spark: SparkSession, root: str, output: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Parsed lines per level, case-sensitive; with ``output``, also writes the level report
    (``level<TAB>n`` in byte order of level, failing if it exists unless ``mode`` is
    ``overwrite``)."""
    counts = hosts.level_count(parsed_lines(log_lines(spark, root), "level"))
    if output is not None:
        sinks.write_count_report(counts, output, "level", mode)
    return counts


def write_count_report(
    spark: SparkSession, root: str, output: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the level report and return its lines as written, ``(pos, text)``.

    Without ``output`` the report goes to a new folder under the shared checkpoint folder.
    """
    output = output or scratch_path(spark, "level-report")
    level_count(spark, root, output, mode)
    return sinks.read_text_in_order(spark, output)


def level_count_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per (host, level)."""
    return hosts.level_count(parsed_lines(log_lines(spark, root), "host", "level"), "host")


def host_level_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per host, error, notice, warn and other-level counts as columns."""
    return hosts.host_level_pivot(parsed_lines(log_lines(spark, root), "host", "level"))


def rank_hosts_by_errors(spark: SparkSession, root: str) -> DataFrame:
    """Hosts dense-ranked by their error lines."""
    return hosts.rank_hosts_by_errors(parsed_lines(log_lines(spark, root), "host", "level"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
LEVEL_COUNT_SQL = "WITH " + EVENTS_SQL + """
SELECT level, count(*) AS n FROM events WHERE parsed GROUP BY level"""

LEVEL_COUNT_BY_HOST_SQL = "WITH " + EVENTS_SQL + """
SELECT host, level, count(*) AS n FROM events WHERE parsed GROUP BY host, level"""

HOST_LEVEL_PIVOT_SQL = "WITH " + EVENTS_SQL + """
SELECT host,
  count(*) FILTER (WHERE level = 'error') AS n_error,
  count(*) FILTER (WHERE level = 'notice') AS n_notice,
  count(*) FILTER (WHERE level = 'warn') AS n_warn,
  count(*) FILTER (WHERE level NOT IN ('error', 'notice', 'warn')) AS n_other
FROM events WHERE parsed GROUP BY host"""

RANK_HOSTS_BY_ERRORS_SQL = "WITH " + EVENTS_SQL + """
SELECT host, n_error, CAST(dense_rank() OVER (ORDER BY n_error DESC) AS INTEGER) AS rank
FROM (SELECT host, count(*) FILTER (WHERE level = 'error') AS n_error
      FROM events WHERE parsed GROUP BY host)"""

WRITE_COUNT_REPORT_SQL = "WITH " + EVENTS_SQL + """
SELECT row_number() OVER (ORDER BY encode(level)) AS pos, level || chr(9) || n AS text
FROM (SELECT level, count(*) AS n FROM events WHERE parsed GROUP BY level)"""
