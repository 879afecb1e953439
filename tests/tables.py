"""Builds small table folders for tests from Python rows."""

from __future__ import annotations

import datetime as dt
import os

# The six templates of the original catalog, in priority order.
DEFAULT_TEMPLATES = [
    (1, "E1", "jk2_init() Found child <*> in scoreboard slot <*>"),
    (2, "E2", "workerEnv.init() ok <*>"),
    (3, "E3", "mod_jk child workerEnv in error state <*>"),
    (4, "E4", "[client <*>] Directory index forbidden by rule: <*>"),
    (5, "E5", "jk2_init() Can't find child <*> in scoreboard"),
    (6, "E6", "mod_jk child init <*> <*>"),
]

BASE_TIME = dt.datetime(2024, 7, 1, 0, 0, 0)


def write_tables(spark, folder: str, lines=None, templates=None, log_rows=None, report_rows=None) -> str:
    """Write log_lines (one row per text in ``lines``, or the full ``log_rows``), log_templates
    and report_lines as Parquet under ``folder``; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    if log_rows is None:
        log_rows = [
            (i + 1, "host-a", "/var/log/app/error_log", i + 1, BASE_TIME + dt.timedelta(seconds=i), text)
            for i, text in enumerate(lines or [])
        ]
    spark.createDataFrame(
        log_rows,
        "line_key bigint, host string, file_path string, line_no bigint, "
        "ingested_at timestamp_ntz, line string",
    ).write.parquet(os.path.join(folder, "log_lines.parquet"))
    spark.createDataFrame(
        templates if templates is not None else DEFAULT_TEMPLATES,
        "priority int, template_id string, template string",
    ).write.parquet(os.path.join(folder, "log_templates.parquet"))
    spark.createDataFrame(
        report_rows or [], "path string, line_no bigint, line string"
    ).write.parquet(os.path.join(folder, "report_lines.parquet"))
    return folder
