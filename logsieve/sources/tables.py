"""Readers for the Parquet tables the jobs run on.

Each table lives at ``<root>/<name>.parquet``. Readers return lazy DataFrames; projections and
filters applied later reach the Parquet scan, so a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.functions.templates import Catalog

LOG_LINES = "log_lines"
LOG_TEMPLATES = "log_templates"
REPORT_LINES = "report_lines"
WINDOW_LABELS = "window_labels"
EVENTS = "events"
DOCUMENTS = "documents"

# Column types of the log tables, applied on read so that nothing is inferred.
SCHEMAS = {
    LOG_LINES: (
        "line_key bigint, host string, file_path string, line_no bigint, "
        "ingested_at timestamp_ntz, line string"
    ),
    LOG_TEMPLATES: "priority int, template_id string, template string",
    REPORT_LINES: "path string, line_no bigint, line string",
    WINDOW_LABELS: "host string, window_start timestamp_ntz, anomalous int",
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``, with its fixed schema when it is a log table."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Shipped copies of raw log lines."""
    return read_table(spark, root, LOG_LINES)


def log_templates(spark: SparkSession, root: str) -> DataFrame:
    """The message template catalog."""
    return read_table(spark, root, LOG_TEMPLATES)


def catalog(spark: SparkSession, root: str) -> Catalog:
    """The template catalog of a table folder, compiled for classification."""
    return Catalog.from_frame(log_templates(spark, root))


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of report files saved by earlier runs."""
    return read_table(spark, root, REPORT_LINES)


def window_labels(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on labelled host-hours."""
    return read_table(spark, root, WINDOW_LABELS)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Document texts."""
    return read_table(spark, root, DOCUMENTS)
