"""Errors before and after changes to a server, such as restarts and configuration reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_SECONDS = 3600
HISTORY_DAYS = 7


def change_impact(changes: DataFrame, errors: DataFrame) -> DataFrame:
    """Errors in the hour before and after each change, and the kinds of errors that are new since.

    ``changes`` holds ``line_key, host, changed_at, template_id``; ``errors`` ``host, event_time,
    template_id``, one row per line. Both shrink to one row per second and template, or per second,
    before they meet by host and clock hour: a burst of errors costs no more than 3,600 rows there.
    Whether a kind is new is read from a table with one row per host, template and day.
    """
    second = F.unix_timestamp(F.col("event_time").cast("timestamp"))
    counts = errors.groupBy("host", "template_id", second.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    changed = F.unix_timestamp(F.col("changed_at").cast("timestamp"))
    changes = changes.withColumn("_at", changed)
    moments = changes.select("host", "_at").distinct()
    hour = F.floor(F.col("_at") / 3600)
    near = (
        moments.withColumn("_hour", F.explode(F.sequence(hour - 1, hour + 1)))
        .join(counts.withColumn("_hour", F.floor(F.col("_t") / 3600)), ["host", "_hour"])
        .where((F.abs(F.col("_t") - F.col("_at")) <= SPAN_SECONDS) & (F.col("_t") != F.col("_at")))
        .groupBy("host", "_at", "template_id")
        .agg(
            F.sum(F.when(F.col("_t") < F.col("_at"), F.col("_n"))).alias("_before"),
            F.sum(F.when(F.col("_t") > F.col("_at"), F.col("_n"))).alias("_after"),
        )
    )
    day = F.floor(F.col("_at") / 86400)
    days = counts.groupBy("host", "template_id", F.floor(F.col("_t") / 86400).alias("_day")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last")
    )
    known = (
        near.where("_after is not null")
        .select("host", "_at", "template_id", F.explode(F.sequence(day - HISTORY_DAYS, day)).alias("_day"))
        .join(days, ["host", "template_id", "_day"])
        .where((F.col("_first") < F.col("_at")) & (F.col("_last") >= F.col("_at") - HISTORY_DAYS * 86400))
        .select("host", "_at", "template_id", F.lit(True).alias("_known"))
        .distinct()
    )
    new = F.when(F.col("_after").isNotNull() & F.col("_known").isNull(), F.col("template_id"))
    impact = near.join(known, ["host", "_at", "template_id"], "left").groupBy("host", "_at").agg(
        F.sum("_before").alias("_before"),
        F.sum("_after").alias("_after"),
        F.sort_array(F.collect_set(new)).alias("_new"),
    )
    return changes.join(impact, ["host", "_at"], "left").select(
        "line_key",
        "host",
        "changed_at",
        "template_id",
        F.coalesce("_before", F.lit(0)).alias("errors_before"),
        F.coalesce("_after", F.lit(0)).alias("errors_after"),
        F.coalesce("_new", F.array().cast("array<string>")).alias("new_ids"),
    )
