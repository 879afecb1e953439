"""Sequence jobs: template transitions within log files and a next-template model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import sequences
from logsieve.plans.views import CLASSIFIED_SQL, parsed_lines
from logsieve.sources.tables import catalog, log_lines


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    rows = parsed_lines(
        log_lines(spark, root), "host", "file_path", "line_no", "template_id",
        catalog=catalog(spark, root),
    ).where(F.col("file_path").isNotNull())
    return sequences.consecutive_pairs(rows, ["host", "file_path"], "line_no", "template_id")


def template_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often one template follows another among the parsed lines of the same file."""
    return sequences.transition_counts(_pairs(spark, root))


def next_template_model(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Every line with a predecessor in its file, the probability of its template after the
    two (or, for rare contexts, one) templates before it under a model learned from all files,
    and whether that probability is below ``threshold``."""
    pairs = sequences.with_second_previous(_pairs(spark, root))
    return sequences.flag_unlikely(sequences.next_template_model(pairs), threshold)


# Reference SQL (DuckDB) for the job above, over views named after the tables.
TEMPLATE_TRANSITION_COUNTS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT from_id, to_id, count(*) AS n FROM (
  SELECT lag(template_id) OVER (PARTITION BY host, file_path ORDER BY line_no, line_key) AS from_id,
         template_id AS to_id
  FROM classified WHERE file_path IS NOT NULL)
WHERE from_id IS NOT NULL GROUP BY from_id, to_id"""
