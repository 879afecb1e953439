"""Template sequences inside log files: transitions and a next-template model.

A file can hold a large share of all lines, so a window over a whole file would put all of it
into one task. Lines are instead cut into blocks of ``block`` consecutive positions: the pair of
neighbours inside a block comes from a window over that block (at most ``block`` rows, since a
position is unique within a file of a host), and the pair that crosses a block boundary comes
from a second window over one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def consecutive_pairs(
    rows: DataFrame, group: list[str], order: str, value: str, key: str = "line_key", block: int = BLOCK
) -> DataFrame:
    """Each row with the ``value`` of the previous row of its group in ``order``.

    Returns ``(*group, key, prev_key, prev, value)`` for every row that has a predecessor,
    ``prev_key`` being the predecessor's key.
    """
    blocked = rows.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    # Equal positions (which a clean file never has) are ordered by key, so runs are stable;
    # rows without a position come last.
    position = F.struct(F.col(order).isNull(), F.col(order), F.col(key))
    inner = Window.partitionBy(*group, "_block").orderBy(F.col(order).asc_nulls_last(), key)
    within = (
        blocked.select(*group, key, value, F.lag(value).over(inner).alias("prev"),
                       F.lag(key).over(inner).alias("prev_key"),
                       F.row_number().over(inner).alias("_rn"))
        .where(F.col("_rn") > 1)
        .select(*group, key, "prev_key", "prev", value)
    )
    edges = blocked.groupBy(*group, "_block").agg(
        F.min_by(F.col(value), position).alias("_first"),
        F.min_by(F.col(key), position).alias("_first_key"),
        F.max_by(F.col(value), position).alias("_last"),
        F.max_by(F.col(key), position).alias("_last_key"),
    )
    across = Window.partitionBy(*group).orderBy(F.col("_block").asc_nulls_last())
    crossing = (
        edges.select(*group, "_first", "_first_key", F.lag("_last").over(across).alias("prev"),
                     F.lag("_last_key").over(across).alias("prev_key"))
        .where(F.col("prev_key").isNotNull())
        .select(*group, F.col("_first_key").alias(key), "prev_key", "prev", F.col("_first").alias(value))
    )
    return within.unionByName(crossing)


def transition_counts(pairs: DataFrame, value: str = "template_id") -> DataFrame:
    """Pairs per (previous template, template)."""
    return pairs.groupBy(F.col("prev").alias("from_id"), F.col(value).alias("to_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


def with_second_previous(pairs: DataFrame, key: str = "line_key") -> DataFrame:
    """Add ``prev2``: the value two rows back, from the predecessor's own pair.

    A join on the unique line key, so no group of lines is gathered in one task."""
    earlier = pairs.select(F.col(key).alias("prev_key"), F.col("prev").alias("prev2"))
    return pairs.join(earlier, "prev_key", "left")


def next_template_model(pairs: DataFrame, min_support: int = 5) -> DataFrame:
    """Second-order model with back-off.

    For every line with a predecessor: the probability of its template given the two templates
    before it, when that two-template context was seen at least ``min_support`` times; else
    given the one template before it. The context tables have one row per template pair or
    triple, bounded by the catalog size, and are broadcast.
    """
    one = pairs.groupBy("prev", "template_id").agg(F.count(F.lit(1)).alias("n1"))
    one = one.withColumn("p1", F.col("n1") / F.sum("n1").over(Window.partitionBy("prev")))
    two = (
        pairs.where(F.col("prev2").isNotNull())
        .groupBy("prev2", "prev", "template_id")
        .agg(F.count(F.lit(1)).alias("n2"))
    )
    context = Window.partitionBy("prev2", "prev")
    two = two.withColumn("support", F.sum("n2").over(context)).withColumn(
        "p2", F.col("n2") / F.col("support")
    )
    scored = pairs.join(F.broadcast(one.select("prev", "template_id", "p1")), ["prev", "template_id"], "left")
    scored = scored.join(
        F.broadcast(two.select("prev2", "prev", "template_id", "p2", "support")),
        ["prev2", "prev", "template_id"],
        "left",
    )
    # A seen two-template context whose next template never followed it has probability 0.
    seen = F.broadcast(two.select("prev2", "prev", F.col("support").alias("_ctx")).distinct())
    scored = scored.join(seen, ["prev2", "prev"], "left")
    use_two = F.coalesce(F.col("_ctx"), F.lit(0)) >= F.lit(min_support)
    probability = F.when(use_two, F.coalesce(F.col("p2"), F.lit(0.0))).otherwise(
        F.coalesce(F.col("p1"), F.lit(0.0))
    )
    return scored.select(
        "host", "file_path", "line_key", "prev2", "prev", "template_id",
        probability.alias("probability"), use_two.alias("second_order"),
    )


def flag_unlikely(scored: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Every line with a predecessor, its probability and an ``unlikely`` flag."""
    return scored.select(
        "host",
        "file_path",
        "line_key",
        F.col("prev2").alias("prev2_template_id"),
        F.col("prev").alias("prev_template_id"),
        "template_id",
        "probability",
        "second_order",
        (F.col("probability") < F.lit(threshold)).alias("unlikely"),
    )
