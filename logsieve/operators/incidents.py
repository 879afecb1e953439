"""Operators that relate message templates to failures: incidents and failure signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.templates import Catalog
from logsieve.operators.timeline import hour_start
from logsieve.session import checkpoint_root

#: Sorts after every catalog priority; stands for lines that no template matches.
NO_PRIORITY = (1 << 31) - 1


def error_bursts(errors: DataFrame, threshold: int) -> DataFrame:
    """Host-hours with at least ``threshold`` error lines, one row per template priority in them.

    ``errors`` holds ``host, event_time, priority``, one row per error line.
    """
    hours = errors.groupBy(
        "host", hour_start().alias("hour"), F.coalesce("priority", F.lit(NO_PRIORITY)).alias("priority")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("host", "hour"))
    return hours.withColumn("_total", total).where(F.col("_total") >= threshold).drop("_total")


def merge_incidents(bursts: DataFrame, catalog: Catalog, gap_hours: int) -> DataFrame:
    """Bursts of all hosts merged to incidents: one ends where no burst starts for ``gap_hours``.

    Which hours begin an incident depends on the different hours with a burst alone, one row per
    clock hour of the log's time span however many hosts there are. Only that table is ordered as
    a whole. The bursts are checkpointed, since they are read again for their counts.
    """
    checkpoint_root(bursts.sparkSession)
    bursts = bursts.checkpoint()
    in_time = Window.orderBy("hour")
    gap = F.lag("hour").over(in_time) + F.expr(f"INTERVAL {int(gap_hours)} HOUR")
    hours = (
        bursts.select("hour")
        .distinct()
        .withColumn("_begins", F.when(F.coalesce(F.col("hour") > gap, F.lit(True)), F.col("hour")))
        .withColumn("start", F.max("_begins").over(in_time))
        .drop("_begins")
    )
    placed = bursts.join(hours, "hour")
    counts = placed.groupBy("start", "priority").agg(F.sum("n").alias("n"))
    top = counts.groupBy("start").agg(
        F.sum("n").alias("n_error"),
        F.max(F.struct("n", (-F.col("priority")).alias("rank"))).alias("_top"),
    )
    spans = placed.groupBy("start", "host", "hour").agg(F.lit(1).alias("_one")).groupBy("start").agg(
        (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("end"),
        F.countDistinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("bursts"),
    )
    return spans.join(top, "start").select(
        "start",
        "end",
        "hosts",
        "bursts",
        "n_error",
        catalog.lookup(-F.col("_top.rank"), "template_id").alias("top_template"),
    )


def failure_signatures(timed: DataFrame, labels: DataFrame, lags: tuple[int, ...] = (0, 1)) -> DataFrame:
    """How much more often each template occurs in or before failures than in normal hours.

    ``timed`` holds ``host, event_time, template_id``; ``labels`` the judged hours. Lines shrink to
    the different templates of each host-hour before they meet the labels.
    """
    present = timed.select("host", hour_start().alias("hour"), "template_id").distinct()
    failed = F.when(F.col("anomalous") == 1, 1).otherwise(0)
    windows = labels.select(
        "host",
        failed.alias("failed"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(lag).alias("lag"),
                        (F.col("window_start") - F.expr(f"INTERVAL {int(lag)} HOUR")).alias("hour"),
                    )
                    for lag in lags
                ]
            )
        ),
    )
    counts = windows.join(present, ["host", "hour"]).groupBy("template_id", "lag").agg(
        F.sum("failed").alias("n_failure"), F.sum(1 - F.col("failed")).alias("n_normal")
    )
    failures = labels.select(F.sum(failed)).scalar()
    normals = labels.select(F.sum(1 - failed)).scalar()
    shares = counts.withColumns(
        {
            "share_failure": F.try_divide(F.col("n_failure"), failures),
            "share_normal": F.try_divide(F.col("n_normal"), normals),
        }
    )
    return shares.withColumn("lift", F.try_divide(F.col("share_failure"), F.col("share_normal")))
