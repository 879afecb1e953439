"""Neighbours inside files: block-wise lags against a whole-file window in DuckDB."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsieve.operators import sequences
from logsieve.plans import views
from logsieve.plans.sequences import _pairs
from tests.reference import assert_same, duckdb_frame


def test_previous_two_templates(spark, sf001):
    got = sequences.with_second_previous(_pairs(spark, sf001)).select(
        "line_key", "prev", "prev2", "template_id"
    )
    sql = "WITH " + views.CLASSIFIED_SQL + """
    SELECT * FROM (
      SELECT line_key,
        lag(template_id) OVER w AS prev, lag(template_id, 2) OVER w AS prev2, template_id
      FROM classified WHERE file_path IS NOT NULL
      WINDOW w AS (PARTITION BY host, file_path ORDER BY line_no, line_key))
    WHERE prev IS NOT NULL"""
    assert_same(got.toPandas(), duckdb_frame(sql, sf001))


def test_small_blocks_match_one_window(spark):
    rows = [("h", "/f", n, 1000 + n, f"t{n % 5}") for n in range(1, 400)]
    frame = spark.createDataFrame(rows, "host string, file_path string, line_no bigint, line_key bigint, template_id string")
    small = sequences.consecutive_pairs(frame, ["host", "file_path"], "line_no", "template_id", block=7)
    got = {r.line_key: (r.prev_key, r.prev) for r in small.collect()}
    assert got == {1000 + n: (999 + n, f"t{(n - 1) % 5}") for n in range(2, 400)}
    model = sequences.next_template_model(sequences.with_second_previous(small))
    # The sequence is periodic, so every line is certain under the two-template context.
    assert model.where(F.col("second_order")).agg(F.min("probability")).collect()[0][0] == 1.0
