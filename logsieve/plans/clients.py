"""Client-address jobs over lines whose content names a ``[client X]``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from logsieve.functions.parsing import client_address
from logsieve.functions.timeparts import event_time
from logsieve.operators import clients, hosts
from logsieve.operators.lines import one_per_line
from logsieve.plans.views import EVENT_TIME_SQL, TIMED_SQL, event_copies, parsed_lines
from logsieve.session import scratch_path
from logsieve.sources.tables import log_lines


def client_error_count(spark: SparkSession, root: str) -> DataFrame:
    """Per client address: lines, distinct hosts and error lines."""
    per_line = parsed_lines(log_lines(spark, root), "client", "host", "level", with_client=True)
    return hosts.client_error_count(per_line)


def approx_clients_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per clock hour of event time."""
    per_line = parsed_lines(
        log_lines(spark, root), "client", "event_time", with_client=True, timed=True
    )
    return hosts.approx_clients_per_hour(per_line)


def sessionize_client_events(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's lines grouped into sessions split by gaps over ``gap_seconds``."""
    per_line = parsed_lines(
        log_lines(spark, root), "client", "host", "event_time", with_client=True, timed=True
    )
    return hosts.sessionize_client_events(per_line, gap_seconds)


def scanning_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per client, the hour in which it asked for the most different paths: candidates for blocking."""
    path = clients.request_path("content").alias("path")
    copies = event_copies(log_lines(spark, root), timed=True, with_client=True)
    rows = one_per_line(copies.select("line_key", "client", path, "host", "event_time"))
    return clients.scanning_clients(rows.where("path is not null"))


def site_folder_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors rolled up the folder tree of the sites: which part fails, for whom, and until when."""
    copies = event_copies(log_lines(spark, root)).where("level = 'error'")
    rows = one_per_line(
        copies.select(
            "line_key",
            clients.request_path("content").alias("path"),
            client_address("content").alias("client"),
            event_time("time_text").alias("event_time"),
        )
    )
    return clients.folder_errors(rows.where("path is not null"))


def pseudonymize_logs(
    spark: SparkSession, root: str, secret: str | None = None, output: str | None = None
) -> DataFrame:
    """Write the log with pseudonyms for client addresses, so that it can be shared.

    Returns the written rows ``line_key, line, n_addresses``. With the same ``secret``, an address has
    the same pseudonym in every run; without the secret, none can be traced back. By default a new
    random secret is used and forgotten. ``output`` must not exist yet.
    """
    line, count = clients.hide_addresses("line", secret or secrets.token_hex(32))
    lines = one_per_line(log_lines(spark, root).select("line_key", "line"))
    output = output or scratch_path(spark, "shared-log")
    lines.select("line_key", line.alias("line"), count.alias("n_addresses")).write.parquet(output)
    return spark.read.schema("line_key long, line string, n_addresses long").parquet(output)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_CLIENTS = "WITH " + TIMED_SQL + r""",
cl AS (SELECT *, regexp_extract(content, '\[client ([^\] ]+)\]', 1) AS client
       FROM classified WHERE regexp_matches(content, '\[client ([^\] ]+)\]'))"""

CLIENT_ERROR_COUNT_SQL = _CLIENTS + """
SELECT client, count(*) AS n, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE level = 'error') AS n_error
FROM cl GROUP BY client"""

SESSIONIZE_CLIENT_EVENTS_SQL = _CLIENTS + f""",
ct AS (SELECT client, host, {EVENT_TIME_SQL} AS event_time FROM cl),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY client ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY client ORDER BY event_time)
                          > INTERVAL 1800 SECOND THEN 1 ELSE 0 END AS starts
      FROM ct WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY client ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM g)
SELECT client, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS start,
       max(event_time) AS "end", count(*) AS n, count(DISTINCT host) AS hosts
FROM s GROUP BY client, session_no"""


_PATHS = TIMED_SQL + r""",
requests AS (
  SELECT line_key, host, level, event_time, regexp_extract(content, ' (/[^? \t\n\x0B\f\r]*)', 1) AS path,
         nullif(regexp_extract(content, '\[client ([^\] ]+)\]', 1), '') AS client
  FROM (SELECT *, """ + EVENT_TIME_SQL + """ AS event_time FROM classified)
  WHERE regexp_matches(content, ' /')
)"""

SCANNING_CLIENTS_SQL = "WITH " + _PATHS + """,
r AS (SELECT * FROM requests WHERE client IS NOT NULL AND event_time IS NOT NULL),
spans AS (
  SELECT a.client, a.event_time AS t, count(DISTINCT b.path) AS paths, count(DISTINCT b.line_key) AS n,
         count(DISTINCT b.host) AS hosts
  FROM (SELECT DISTINCT client, event_time FROM r) a JOIN r b
    ON a.client = b.client AND b.event_time > a.event_time - INTERVAL 1 HOUR AND b.event_time <= a.event_time
  GROUP BY ALL
)
SELECT client, paths AS peak_paths, t AS peak_at, n, hosts FROM spans
QUALIFY row_number() OVER (PARTITION BY client ORDER BY paths DESC, t) = 1"""

SITE_FOLDER_ERRORS_SQL = "WITH " + _PATHS + """,
folders AS (
  SELECT *, unnest(list_filter(range(1, length(path) + 1), lambda k: path[k] = '/')) AS cut
  FROM requests WHERE level = 'error'
)
SELECT path[1:cut] AS folder, count(*) AS n, count(DISTINCT path) AS paths, count(DISTINCT client) AS clients,
       max(event_time) AS last_error
FROM folders GROUP BY folder"""
