"""A structured-events table keyed by line_key, kept current by merging batches of log rows.

Without a transactional table format, each merge writes a complete new snapshot
``<table>/version=<n>`` from the previous snapshot and the batch, and readers take the highest
version. A snapshot is only visible once it is fully written (Spark's commit protocol), so a
failed merge leaves the previous state intact. The merge is idempotent: every row keeps the
set of distinct arrival times of its copies, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.templates import Catalog
from logsieve.operators.lines import with_event_fields
from logsieve.session import path_exists

STATE_SCHEMA = (
    "line_key bigint, parsed boolean, level string, content string, template_id string, "
    "arrivals array<timestamp_ntz>"
)


def batch_rows(batch: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per line_key of a batch of log_lines rows, with the arrivals it brings."""
    return with_event_fields(batch).select(
        "line_key", "parsed", "level", "content",
        catalog.template_id("content").alias("template_id"),
        "ingested_at",
    ).groupBy("line_key").agg(
        F.any_value("parsed").alias("parsed"),
        F.any_value("level").alias("level"),
        F.any_value("content").alias("content"),
        F.any_value("template_id").alias("template_id"),
        F.collect_set("ingested_at").alias("arrivals"),
    )


def _versions(spark: SparkSession, table: str) -> list[int]:
    if not path_exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if path_exists(spark, f"{table}/{name}/_SUCCESS"):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_state(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest complete snapshot of the table, or None before the first merge."""
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(f"{table}/version={versions[-1]:08d}")


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, catalog: Catalog) -> int:
    """Merge a batch of log_lines rows into the table; returns the new version number.

    Existing keys gain the batch's arrival times, new keys are inserted.
    """
    incoming = batch_rows(batch, catalog)
    current = read_state(spark, table)
    merged = incoming if current is None else current.unionByName(incoming)
    state = merged.groupBy("line_key").agg(
        F.any_value("parsed").alias("parsed"),
        F.any_value("level").alias("level"),
        F.any_value("content").alias("content"),
        F.any_value("template_id").alias("template_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("arrivals")))).alias("arrivals"),
    )
    versions = _versions(spark, table)
    version = (versions[-1] + 1) if versions else 0
    state.write.mode("errorifexists").parquet(f"{table}/version={version:08d}")
    return version


def read_structured_events(spark: SparkSession, table: str) -> DataFrame:
    """The current table: one row per line_key with its first arrival and copy count."""
    state = read_state(spark, table)
    if state is None:
        return spark.createDataFrame(
            [],
            "line_key bigint, parsed boolean, level string, content string, template_id string, "
            "first_ingested_at timestamp_ntz, copies bigint",
        )
    return state.select(
        "line_key",
        "parsed",
        "level",
        "content",
        "template_id",
        F.array_min("arrivals").alias("first_ingested_at"),
        F.size("arrivals").cast("bigint").alias("copies"),
    )
