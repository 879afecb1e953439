"""Events over several lines, missing lines, incidents, failure signatures and the forecast.

All log lines and verdicts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from logsieve.functions.parsing import EVENT_PATTERN
from logsieve.functions.templates import Catalog
from logsieve.operators import files, forecast, incidents
from logsieve.plans.incidents import change_impact
from tests.tables import DEFAULT_TEMPLATES, write_tables

T0 = dt.datetime(2024, 7, 1)


def test_events_are_whole_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_LINES", 4)
    random.seed(3)
    rows = []
    for key in range(600):
        host, path = random.choice([("a", "/x"), ("b", "/x"), ("a", "/y"), ("a", None)])
        parsed = random.random() < 0.15
        # Positions repeat and have gaps; some lines have none.
        line_no = random.choice([None, *[random.randint(1, 300)] * 20])
        rows.append((key, host, path, line_no, parsed, "error" if parsed else None, f"t{key}"))
    expected, running = {}, {}
    for key, host, path, line_no, parsed, level, text in sorted(rows, key=lambda r: (r[3] or 0, r[0])):
        place = (host, path) if path and line_no else (key,)
        if parsed or place not in running:
            running[place] = key
            expected[key] = [host, path, level, []]
        expected[running[place]][3].append(text)
    frame = spark.createDataFrame(
        rows, "line_key long, host string, file_path string, line_no long, parsed boolean, level string, line string"
    )
    got = {
        r.event_key: [r.host, r.file_path, r.level, r.text.split("\n")]
        for r in files.assemble_events(frame.repartition(7)).collect()
    }
    assert got == expected


def test_missing_ranges_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_LINES", 8)
    random.seed(4)
    seen = {("h", "/a"): {1, 2, 3}, ("h", "/A"): {5}, ("g", "/a"): {10**12}}
    seen["g", "/b"] = {n for n in range(1, 400) if random.random() < 0.4} | {7, 8, 9, 16, 17}
    rows = [(host, path, n) for (host, path), found in seen.items() for n in found] * 2
    rows += [("h", "/a", 0), ("h", "/a", -4), ("h", None, 9), (None, "/a", 9), ("h", "/a", None)]
    expected = set()
    for (host, path), found in seen.items():
        before = 0
        for n in sorted(found):
            if n - before > 1:
                expected.add((host, path, before + 1, n - 1, n - before - 1))
            before = n
    frame = spark.createDataFrame(rows, "host string, file_path string, line_no long")
    assert {tuple(r) for r in files.missing_line_ranges(frame).collect()} == expected


def test_incidents_merge_bursts_of_all_hosts(spark):
    rows = []
    for host, hour, priorities in [
        ("a", 0, [1, 1, 2]), ("b", 24, [2, None, None]), ("a", 48, [None, None, 2]),  # gaps of 24 hours
        ("a", 73, [None, 6, 1]),  # 25 hours later; a tie goes to the lowest priority
        ("b", 60, [1, 1]),  # too few lines for a burst
    ]:
        rows += [(host, T0 + dt.timedelta(hours=hour, minutes=i), p) for i, p in enumerate(priorities)]
    errors = spark.createDataFrame(rows, "host string, event_time timestamp_ntz, priority int")
    cat = Catalog.from_rows(DEFAULT_TEMPLATES)
    found = incidents.merge_incidents(incidents.error_bursts(errors, 3), cat, 24).orderBy("start")
    hour = dt.timedelta(hours=1)
    assert [tuple(r) for r in found.collect()] == [
        (T0, T0 + 49 * hour, 2, 3, 9, "OTHER"),
        (T0 + 73 * hour, T0 + 74 * hour, 1, 1, 3, "E1"),
    ]
    nothing = incidents.merge_incidents(incidents.error_bursts(errors, 99), cat, 24)
    assert nothing.collect() == []


def test_failure_signatures_without_normal_hours(spark):
    timed = spark.createDataFrame(
        [("a", T0, "E1"), ("a", T0 + dt.timedelta(minutes=5), "E1"), ("a", T0 + dt.timedelta(hours=1), "E2")],
        "host string, event_time timestamp_ntz, template_id string",
    )
    labels = spark.createDataFrame(
        [("a", T0 + dt.timedelta(hours=1), 1), ("b", T0, 1)], "host string, window_start timestamp_ntz, anomalous int"
    )
    found = {tuple(r) for r in incidents.failure_signatures(timed, labels).collect()}
    assert found == {("E2", 0, 1, 0, 0.5, None, None), ("E1", 1, 1, 0, 0.5, None, None)}


def test_forecast_learns_the_rhythm_before_its_start_only(spark):
    start = dt.datetime(2024, 9, 2)
    # Six weeks with 3 lines at 9 o'clock and 1 at noon; double in the last week; one odd burst.
    times = []
    for day in range(1, 43):
        busy = 2 if day <= 7 else 1
        times += [start - dt.timedelta(days=day) + dt.timedelta(hours=9)] * (3 * busy)
        times += [start - dt.timedelta(days=day) + dt.timedelta(hours=12)] * busy
    later = [start + dt.timedelta(hours=h) for h in range(100)]

    def expected(stamps):
        frame = spark.createDataFrame([(t,) for t in stamps], "event_time timestamp_ntz")
        rows = forecast.forecast_week(frame, start).orderBy("window_start").collect()
        assert [r.window_start for r in rows] == [start + dt.timedelta(hours=h) for h in range(168)]
        return [round(r.expected, 6) for r in rows]

    want = [{9: 6.0, 12: 2.0}.get(h % 24, 0.0) for h in range(168)]
    assert expected(times) == want
    assert expected(times + later) == want
    assert expected(later) == [0.0] * 168


def test_change_impact_parses_the_log_once(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), lines=["[Mon Jan 01 00:00:00 2024] [error] x"])
    plan = change_impact(spark, root)._jdf.queryExecution().analyzed().toString()
    assert EVENT_PATTERN not in plan  # the steps read the stored events
