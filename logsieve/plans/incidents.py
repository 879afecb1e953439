"""Jobs that look for failures: incidents over all hosts, and the messages that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import changes, incidents
from logsieve.operators.lines import one_per_line
from logsieve.plans.views import TIMED_SQL, event_copies, parsed_lines
from logsieve.session import scratch_path
from logsieve.sources.tables import catalog, log_lines, window_labels


def fleet_incidents(
    spark: SparkSession, root: str, threshold: int = 50, gap_hours: int = 24
) -> DataFrame:
    """Error bursts of all hosts merged into incidents, with the template that leads each one.

    A burst is a clock hour of one host with at least ``threshold`` error lines. It belongs to the
    running incident unless it starts more than ``gap_hours`` after the burst before.
    """
    cat = catalog(spark, root)
    copies = event_copies(log_lines(spark, root), timed=True).where("level = 'error'")
    errors = one_per_line(
        copies.select("line_key", "host", "event_time", cat.priority("content").alias("priority"))
    )
    return incidents.merge_incidents(incidents.error_bursts(errors, threshold), cat, gap_hours)


def failure_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Templates that mark failures (lag 0) or foreshadow them (lag 1), by their lift.

    Lift compares the share of failures whose hour holds the template with that of normal hours.
    """
    timed = event_copies(log_lines(spark, root), catalog=catalog(spark, root), timed=True)
    return incidents.failure_signatures(timed, window_labels(spark, root))


def change_impact(
    spark: SparkSession, root: str, change_ids: tuple[str, ...] = ("E9", "E11")
) -> DataFrame:
    """Errors of a host before and after each restart or reload, to find changes that broke it.

    ``change_ids`` are the templates of the messages that announce a change. The log is parsed once:
    changes and errors are stored in the shared folder, since several steps read them.
    """
    copies = event_copies(log_lines(spark, root), catalog=catalog(spark, root), timed=True)
    needed = (F.col("level") == "error") | F.col("template_id").isin(*change_ids)
    rows = copies.select("line_key", "host", "event_time", "level", "template_id").where(needed)
    path = scratch_path(spark, "changes-and-errors")
    one_per_line(rows).write.parquet(path)
    timed = spark.read.schema(rows.schema).parquet(path)
    announced = timed.where(F.col("template_id").isin(*change_ids)).select(
        "line_key", "host", F.col("event_time").alias("changed_at"), "template_id"
    )
    return changes.change_impact(announced, timed.where("level = 'error'"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
FLEET_INCIDENTS_SQL = "WITH " + TIMED_SQL + """,
errors AS (
  SELECT host, date_trunc('hour', event_time) AS hour, template_id FROM timed WHERE level = 'error'
), bursts AS (
  SELECT host, hour, count(*) AS n FROM errors GROUP BY host, hour HAVING count(*) >= 50
), marked AS (
  SELECT *, CASE WHEN hour - lag(hour) OVER (ORDER BY hour, host) <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
  FROM bursts
), placed AS (
  SELECT *, sum(begins) OVER (ORDER BY hour, host ROWS UNBOUNDED PRECEDING) AS incident FROM marked
), ranked AS (
  SELECT incident, template_id, row_number() OVER (
           PARTITION BY incident ORDER BY count(*) DESC, any_value(coalesce(t.priority, 2147483647))) AS rank
  FROM placed JOIN errors USING (host, hour) LEFT JOIN log_templates t USING (template_id)
  GROUP BY incident, template_id
)
SELECT min(hour) AS start, max(hour) + INTERVAL 1 HOUR AS end, count(DISTINCT host) AS hosts,
       count(*) AS bursts, sum(n) AS n_error, any_value(l.template_id) AS top_template
FROM placed JOIN ranked l USING (incident) WHERE l.rank = 1 GROUP BY incident"""

FAILURE_SIGNATURES_SQL = "WITH " + TIMED_SQL + """,
present AS (SELECT DISTINCT host, date_trunc('hour', event_time) AS hour, template_id FROM timed),
totals AS (
  SELECT count(*) FILTER (WHERE anomalous = 1) AS failures,
         count(*) FILTER (WHERE anomalous = 0) AS normals FROM window_labels
), counts AS (
  SELECT p.template_id, CAST(l.lag AS INTEGER) AS lag, count(*) FILTER (WHERE w.anomalous = 1) AS n_failure,
         count(*) FILTER (WHERE w.anomalous = 0) AS n_normal
  FROM window_labels w, range(2) l(lag), present p
  WHERE p.host = w.host AND p.hour = w.window_start - to_hours(CAST(l.lag AS INTEGER))
  GROUP BY ALL
), shares AS (
  SELECT counts.*, n_failure / nullif(failures, 0) AS share_failure,
         n_normal / nullif(normals, 0) AS share_normal
  FROM counts, totals
)
SELECT *, share_failure / nullif(share_normal, 0) AS lift FROM shares"""


CHANGE_IMPACT_SQL = "WITH " + TIMED_SQL + """,
errors AS (SELECT host, event_time AS t, template_id FROM timed WHERE level = 'error')
SELECT c.line_key, c.host, c.event_time AS changed_at, c.template_id,
       count(*) FILTER (WHERE e.t >= c.event_time - INTERVAL 1 HOUR AND e.t < c.event_time) AS errors_before,
       count(*) FILTER (WHERE e.t > c.event_time AND e.t <= c.event_time + INTERVAL 1 HOUR) AS errors_after,
       list_sort(list_filter(
         coalesce(list(DISTINCT e.template_id) FILTER (WHERE e.t > c.event_time AND e.t <= c.event_time + INTERVAL 1 HOUR), []),
         lambda x: NOT list_contains(coalesce(list(DISTINCT e.template_id) FILTER (
           WHERE e.t >= c.event_time - INTERVAL 7 DAY AND e.t < c.event_time), []), x))) AS new_ids
FROM timed c LEFT JOIN errors e
  ON e.host = c.host AND e.t BETWEEN c.event_time - INTERVAL 7 DAY AND c.event_time + INTERVAL 1 HOUR
WHERE c.template_id IN ('E9', 'E11')
GROUP BY c.line_key, c.host, c.event_time, c.template_id"""
