"""Reading log files, numbering lines across splits, and the structured outputs."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from logsieve.operators.lines import number_lines
from tests.tables import write_tables


def test_number_lines_is_gap_free_in_file_order(spark):
    # Lines without a path carry positions that run against their keys.
    rows = [
        (k, f"/f{k % 7:02d}" if k % 11 else None, k // 7 if k % 11 else 9000 - k, f"l{k}")
        for k in range(1, 5001)
    ]
    frame = spark.createDataFrame(rows, "line_key bigint, file_path string, line_no bigint, line string")
    numbered = number_lines(frame.repartition(13)).toPandas()
    assert sorted(numbered.line_id) == list(range(1, 5001))
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[2] if r[1] else 0, r[0]))
    by_id = numbered.sort_values("line_id")
    assert list(by_id.line_key) == [r[0] for r in expected]


def _fixture_root(spark, folder):
    lines = [
        "[Tue Jan 02 03:04:05 2024] [notice] jk2_init() Found child 101 in scoreboard slot 7",
        '[Sat Feb 10 23:59:59 2024] [warn] pool low, "retry" later',
        "helper exited without a header",
        "[] [] ",
        "[Mon Jan 01 00:00:00 2024] [error]  edge spaces ",
    ]
    log_rows = [
        (i + 1, "h", "/f", i + 1, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), t)
        for i, t in enumerate(lines)
    ]
    log_rows.append((1, "h", "/f", 1, dt.datetime(2024, 1, 2), lines[0]))  # a later copy
    return write_tables(spark, folder, log_rows=log_rows)
