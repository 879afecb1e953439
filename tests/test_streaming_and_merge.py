"""Streaming jobs over a landing folder, restarted from their checkpoints, and the keyed merge.

The log rows are made up for the test; line 1 is shipped twice, the second copy in a later
file, and line 2 twice within one file.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logsieve.functions.parsing import EVENT_PATTERN
from logsieve.functions.templates import Catalog
from logsieve.plans import levels
from logsieve.plans.keyed_table import batch_rows, merge_batch, read_structured_events
from logsieve.streaming import jobs
from tests.tables import DEFAULT_TEMPLATES, write_tables

SCHEMA = (
    "line_key bigint, host string, file_path string, line_no bigint, "
    "ingested_at timestamp_ntz, line string"
)
T0 = dt.datetime(2024, 7, 1)

ROWS = [
    (1, "h", "/f", 1, T0, "[Mon Jul 01 00:00:00 2024] [error] mod_jk child init 1 2"),
    (2, "h", "/f", 2, T0 + dt.timedelta(seconds=5), "[Mon Jul 01 00:00:05 2024] [notice] workerEnv.init() ok /x"),
    (2, "h", "/f", 2, T0 + dt.timedelta(seconds=1), "[Mon Jul 01 00:00:05 2024] [notice] workerEnv.init() ok /x"),
    (3, "h", None, None, T0 + dt.timedelta(seconds=9), "plain text"),
    (1, "h", "/f", 1, T0 + dt.timedelta(days=3), "[Mon Jul 01 00:00:00 2024] [error] mod_jk child init 1 2"),
    (4, "g", "/f", 1, T0 + dt.timedelta(days=3), "[Tue Jul 02 00:00:00 2024] [error] x"),
]


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_level_stream_restarts_without_double_counting(spark, tmp_path):
    landing = str(tmp_path / "landing")
    checkpoint, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    _land(spark, landing, ROWS[:4], "slice=0000")
    first = {r.level: r.n for r in jobs.stream_level_count(spark, landing, checkpoint, sink).collect()}
    assert first == {"error": 1, "notice": 1}
    _land(spark, landing, ROWS[4:], "slice=0001")
    second = {r.level: r.n for r in jobs.stream_level_count(spark, landing, checkpoint, sink).collect()}
    assert second == {"error": 2, "notice": 1}
    # Nothing new: a restart changes nothing.
    third = {r.level: r.n for r in jobs.stream_level_count(spark, landing, checkpoint, sink).collect()}
    assert third == second
    tables = write_tables(spark, str(tmp_path / "tables"), log_rows=ROWS)
    assert {r.level: r.n for r in levels.level_count(spark, tables).collect()} == second


def test_dedupe_stream_keeps_earliest_copy(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, ROWS[:4], "slice=0000")
    _land(spark, landing, ROWS[4:], "slice=0001")
    rows = jobs.stream_dedupe_lines(spark, landing, str(tmp_path / "ck"), str(tmp_path / "sink")).collect()
    first = {r.line_key: r.ingested_at for r in rows}
    assert first == {1: T0, 2: T0 + dt.timedelta(seconds=1), 3: T0 + dt.timedelta(seconds=9),
                     4: T0 + dt.timedelta(days=3)}
    written = spark.read.parquet(str(tmp_path / "sink"))
    assert written.count() == 4  # each line passed on once


def test_structured_stream_appends_each_line_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    cat = Catalog.from_rows(DEFAULT_TEMPLATES)
    _land(spark, landing, ROWS[:4], "slice=0000")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    jobs.stream_structure_logs(spark, landing, cat, ck, sink)
    _land(spark, landing, ROWS[4:], "slice=0001")
    rows = {r.line_key: r for r in jobs.stream_structure_logs(spark, landing, cat, ck, sink).collect()}
    assert rows[1].template_id == "E6" and rows[1].first_ingested_at == T0
    assert rows[3].parsed is False and rows[3].template_id is None
    assert spark.read.parquet(sink).count() == 4


def test_merge_is_idempotent_in_any_order(spark, tmp_path):
    cat = Catalog.from_rows(DEFAULT_TEMPLATES)
    batches = [spark.createDataFrame(ROWS[i::2], SCHEMA) for i in range(2)]
    table = str(tmp_path / "table")
    for batch in (batches[1], batches[0], batches[1]):
        merge_batch(spark, table, batch, cat)
    rows = {r.line_key: r for r in read_structured_events(spark, table).collect()}
    assert rows[1].copies == 2 and rows[1].first_ingested_at == T0
    assert rows[2].copies == 2 and rows[2].first_ingested_at == T0 + dt.timedelta(seconds=1)
    assert rows[4].template_id == "OTHER" and rows[3].parsed is False


def test_burst_alerts_raised_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    burst = [
        (100 + i, "h", "/f", 10 + i, T0 + dt.timedelta(minutes=i),
         f"[Mon Jul 01 05:{i:02d}:00 2024] [error] disk full on /dev/sd{i}")
        for i in range(6)
    ]
    _land(spark, landing, burst[:3], "slice=0000")
    _land(spark, landing, burst[3:], "slice=0001")
    _land(spark, landing, burst[:2], "slice=0002")  # copies arriving again
    sink = str(tmp_path / "sink")
    rows = jobs.stream_burst_alerts(spark, landing, str(tmp_path / "ck"), sink, threshold=2).collect()
    assert [(r.host, r.window_start, r.n_error) for r in rows] == [("h", dt.datetime(2024, 7, 1, 5), 6)]
    assert jobs.raised_alerts(spark, sink).count() == 1


def test_first_copy_is_one_whole_row_however_files_are_batched(spark, tmp_path):
    landing = str(tmp_path / "landing")
    late, early = T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=1)
    _land(spark, landing, [(7, "h", "/f", 3, late, "x"), (8, "h", "/f", 4, late, "y")], "slice=0000")
    _land(spark, landing, [(7, "h", None, None, early, "x"), (8, "h", None, None, None, "y")], "slice=0001")
    for size in (None, 1):
        folders = str(tmp_path / f"ck-{size}"), str(tmp_path / f"sink-{size}")
        rows = jobs.stream_dedupe_lines(spark, landing, *folders, files_per_batch=size).collect()
        assert {tuple(r) for r in rows} == {
            (7, "h", None, None, early, "x"), (8, "h", "/f", 4, late, "y")
        }


def test_misdated_line_does_not_close_later_windows(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    days = [
        (1, "h", "/f", 1, T0, "[Mon Jul 01 00:00:00 2024] [error] a"),
        (2, "h", "/f", 2, T0, "[Tue Jul 01 00:00:00 2025] [error] dated a year ahead"),
        (3, "h", "/f", 3, T0 + dt.timedelta(hours=5), "[Mon Jul 01 05:00:00 2024] [error] b"),
        (4, "h", "/f", 4, T0 + dt.timedelta(hours=9), "[Mon Jul 01 09:00:00 2024] [error] c"),
    ]
    for name, rows in enumerate((days[:2], days[2:3], days[3:])):
        _land(spark, landing, rows, f"slice={name:04d}")
    counts = jobs.stream_windowed_template_counts(
        spark, landing, Catalog.from_rows(DEFAULT_TEMPLATES), str(tmp_path / "ck"), sink, files_per_batch=1
    )
    # The window of the last line stays open.
    assert {(r.window_start.hour, r.n) for r in counts.collect()} == {(0, 1), (5, 1)}
    assert [r.line_key for r in spark.read.parquet(f"{sink}-misdated").collect()] == [2]


@pytest.mark.parametrize("job", [jobs.stream_windowed_template_counts, jobs.stream_level_count])
def test_small_batches_keep_their_state_in_few_partitions(spark, tmp_path, job):
    _land(spark, str(tmp_path / "landing"), ROWS, "slice=0000")
    more = [Catalog.from_rows(DEFAULT_TEMPLATES)] if job is jobs.stream_windowed_template_counts else []
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.conf.set(name, cores + 5)
    try:
        folders = [str(tmp_path / x) for x in ("ck", "sink")]
        job(spark, str(tmp_path / "landing"), *more, *folders, files_per_batch=1)
        assert spark.conf.get(name) == str(cores + 5)
    finally:
        spark.conf.set(name, before)
    assert len([x for x in os.listdir(tmp_path / "ck/state/0") if x.isdigit()]) == cores


def test_each_kind_of_new_message_raises_one_alert(spark, tmp_path):
    landing, ck, sink = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "sink")
    cat = Catalog.from_rows(DEFAULT_TEMPLATES)

    def line(key, hour, content):
        return (key, "h", "/f", key, T0 + dt.timedelta(hours=hour), f"[Mon Jul 01 00:00:00 2024] [error] {content}")

    def alerts():
        rows = jobs.stream_new_message_alerts(spark, landing, cat, ck, sink).collect()
        return {(r.signature, r.line_key, r.content) for r in rows}

    # Two lines of one shape, the later one first; a known template; a line that doesn't parse.
    _land(spark, landing, [line(1, 3, "disk sda1 full"), line(2, 1, "disk  sdb2 full"),
                           line(3, 1, "workerEnv.init() ok /x"), (4, "h", "/f", 4, T0, "no header 1")], "slice=0000")
    first = {("disk <*> full", 2, "disk  sdb2 full")}
    assert alerts() == first
    _land(spark, landing, [line(5, 4, "disk sdc3 full"), line(6, 5, "Disk sdc3 full")], "slice=0001")
    both = first | {("Disk <*> full", 6, "Disk sdc3 full")}
    assert alerts() == both
    assert alerts() == both  # a restart without new files


@pytest.mark.parametrize(
    "job, more", [(jobs.stream_anomaly_scoring, ["model"]), (jobs.stream_windowed_template_counts, [])]
)
def test_event_time_stream_runs_the_event_pattern_once_per_line(spark, tmp_path, monkeypatch, job, more):
    plans = []
    monkeypatch.setattr("pyspark.ml.PipelineModel.load", lambda path: None)
    monkeypatch.setattr(jobs, "read_sink", lambda *_: None)
    monkeypatch.setattr(
        jobs, "run_to_end", lambda stream, *_: plans.append(stream._jdf.queryExecution().analyzed().toString())
    )
    _land(spark, str(tmp_path / "landing"), ROWS, "slice=0000")
    job(spark, str(tmp_path / "landing"), Catalog.from_rows(DEFAULT_TEMPLATES), *more, "checkpoint", "sink")
    assert [plan.count(EVENT_PATTERN) for plan in plans] == [1] * len(plans) != []


@pytest.mark.parametrize("job", [jobs.stream_structure_logs, jobs.stream_new_message_alerts])
def test_batch_runs_the_event_pattern_once_per_line(spark, tmp_path, monkeypatch, job):
    steps = []
    monkeypatch.setattr(jobs, "read_sink", lambda *_: spark.createDataFrame([], jobs.STRUCTURED_STREAM_SCHEMA))
    monkeypatch.setattr(jobs, "run_to_end", lambda stream, checkpoint, sink, transform: steps.append(transform))
    _land(spark, str(tmp_path / "landing"), ROWS, "slice=0000")
    catalog = Catalog.from_rows(DEFAULT_TEMPLATES)
    job(spark, str(tmp_path / "landing"), catalog, "checkpoint", str(tmp_path / "sink"))
    found = steps[0](spark.createDataFrame(ROWS, SCHEMA), 0)
    assert found._jdf.queryExecution().analyzed().toString().count(EVENT_PATTERN) == 1


def test_merge_runs_the_event_pattern_once_per_line(spark):
    rows = batch_rows(spark.createDataFrame(ROWS, SCHEMA), Catalog.from_rows(DEFAULT_TEMPLATES))
    assert rows._jdf.queryExecution().analyzed().toString().count(EVENT_PATTERN) == 1
