"""Helpers for jobs of several steps: written intermediate tables, size-checked broadcasts, groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from logsieve.session import scratch_path

BROADCAST_BYTES = 32 << 20
#: Spark's setting that removes the shuffle files of a query as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    Later steps then start from files, so that a lost executor never repeats earlier steps. The
    shuffle files of this step are of no more use then, and removed.
    """
    return written(spark, frame, label)[0]


def written(spark: SparkSession, frame: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Like ``stored``, and also returns the new folder, so that it can be deleted early."""
    path = scratch_path(spark, label)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path), path


def row_bytes(value: Column, kind: DataType) -> Column:
    """About how much memory a value of type ``kind`` takes, lists and texts in full."""
    if isinstance(kind, StructType):
        return reduce(add, [row_bytes(value[f.name], f.dataType) for f in kind.fields], F.lit(8))
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, ArrayType | StringType | BinaryType):
            total = F.aggregate(value, F.lit(24).cast("long"), lambda x, y: x + row_bytes(y, kind.elementType))
        else:
            total = 24 + F.size(value) * row_bytes(F.get(value, F.lit(0)), kind.elementType)
        return F.coalesce(total, F.lit(8)).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value) + 16, F.lit(8)).cast("long")
    return F.lit(8).cast("long")


def small_side(frame: DataFrame) -> DataFrame:
    """``frame`` marked for broadcast if its measured size fits the limit, else for a merge join.

    Give it a stored frame: it is read once to measure it. Spark by itself judges by the size of the
    files, and compressed lists can take many times as much memory.
    """
    size = reduce(add, [row_bytes(F.col(f.name), f.dataType) for f in frame.schema.fields], F.lit(16))
    total = frame.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(frame) if total <= BROADCAST_BYTES else frame.hint("merge")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """One batch per run of rows with equal integer keys, from batches sorted by them."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy() for key in keys], axis=1)
        heads = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if last is not None and (values[0] != last).any():
            yield pa.concat_batches(rest)
            rest = []
        last = values[-1]
        edges = [0, *heads.tolist(), batch.num_rows]
        for start, stop in zip(edges[:-2], edges[1:-1], strict=True):
            yield pa.concat_batches([*rest, batch.slice(start, stop - start)])
            rest = []
        rest.append(batch.slice(edges[-2]))
    if rest:
        yield pa.concat_batches(rest)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (node, component), component the least node.

    Every step points each node's larger neighbours at its least neighbour, then the node and
    its smaller neighbours at the least one; stars remain once no link changes. Nodes without
    a link to another node are left out.
    """
    edges = stored(
        spark,
        links.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).where("a <> b").distinct(),
        "links",
    )
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        larger = both.withColumn("least", least).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")
        ).distinct()
        least = F.min("b").over(Window.partitionBy("a"))
        smaller = larger.withColumn("least", least)
        edges = stored(
            spark,
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
