"""Parsing, levels, time parts, words and templates on hand-written log lines.

The lines are made up for the test; they cover the odd cases of the error-log layout.
"""

from __future__ import annotations

import os

import pytest

from logsieve.plans import catalog, levels, lines, timeline, words
from tests.tables import write_tables

# (line, level or None when unparsed, template_id, has time parts)
CASES = [
    ("[Tue Jan 02 03:04:05 2024] [notice] jk2_init() Found child 101 in scoreboard slot 7", "notice", "E1", True),
    ("[Tue Jan 02 03:04:06 2024] [notice] workerEnv.init() ok /srv/conf/w.properties", "notice", "E2", True),
    ("[Tue Jan 02 03:10:00 2024] [error] mod_jk child workerEnv in error state 6", "error", "E3", True),
    ("[Tue Jan 02 14:00:00 2024] [error] [client 192.0.2.9] Directory index forbidden by rule: /srv/www/", "error", "E4", True),
    ("[Sat Feb 10 14:00:01 2024] [error] jk2_init() Can't find child 102 in scoreboard", "error", "E5", True),
    ("[Sat Feb 10 14:00:02 2024] [error] mod_jk child init 1 -2", "error", "E6", True),
    ('[Sat Feb 10 23:59:59 2024] [warn] pool low, "retry" later', "warn", "OTHER", True),
    ("[Sat Feb 10 23:59:59 2024] [error] mod_jk child init 1 -2 ", "error", "OTHER", True),
    ("helper exited without a header", None, None, False),
    ("", None, None, False),
    ("junk [Mon Feb 30 99:00:00 2024] [ERROR] x", "ERROR", "OTHER", True),
    ("[Tue Jan  2 03:04:05 2024] [warn] padded day", "warn", "OTHER", False),
    ("[Tue Jan 02 03:04:05.123456 2024] [core:error] [pid 5] newer layout", "core:error", "OTHER", False),
    ("[] [] ", "", "OTHER", False),
    ("[a] [b]", None, None, False),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture-lines"))
    return write_tables(spark, folder, lines=[c[0] for c in CASES])


def test_parse_keeps_every_line(spark, root):
    rows = {r.line_key: r for r in lines.parse_events(spark, root).collect()}
    assert len(rows) == 15
    for key, (line, level, _, _) in enumerate(CASES, start=1):
        assert rows[key].parsed == (level is not None), line
        assert rows[key].level == level
        if level is None:
            assert rows[key].time_text is None and rows[key].content is None
    assert rows[11].content == "x" and rows[11].time_text == "Mon Feb 30 99:00:00 2024"
    assert rows[4].content.startswith("[client 192.0.2.9]")


def test_level_counts(spark, root):
    counts = {r.level: r.n for r in levels.level_count(spark, root).collect()}
    assert counts == {"error": 5, "notice": 2, "warn": 2, "ERROR": 1, "core:error": 1, "": 1}


def test_time_histograms(spark, root):
    counts = {(r.category, r.label): r.n for r in timeline.time_feature_count(spark, root).collect()}
    expected = {
        ("Week Day", "Mon"): 1, ("Week Day", "Sat"): 4, ("Week Day", "Tue"): 4,
        ("Month", "Feb"): 5, ("Month", "Jan"): 4,
        ("Day", "02"): 4, ("Day", "10"): 4, ("Day", "30"): 1,
        ("Hour", "03"): 3, ("Hour", "14"): 3, ("Hour", "23"): 2, ("Hour", "99"): 1,
    }
    assert counts == expected
    peaks = {(r.category, r.label) for r in timeline.time_distribution(spark, root).collect() if r.is_peak}
    assert ("Week Day", "Sat") in peaks and ("Week Day", "Tue") in peaks
    assert ("Week Day", "Mon") not in peaks


def test_word_counts(spark, root):
    counts = {r.word: r.n for r in words.word_count(spark, root).collect()}
    assert sum(counts.values()) == 85
    assert len(counts) == 48
    assert counts["error"] == 7 and counts["jan"] == 6 and counts["tue"] == 6
    assert counts["child"] == 5 and counts["feb"] == 5


def test_templates(spark, root):
    got = {r.line_key: r.template_id for r in catalog.classify_events(spark, root).collect()}
    for key, (_, level, template_id, _) in enumerate(CASES, start=1):
        if level is None:
            assert key not in got
        else:
            assert got[key] == template_id


def test_invalid_times(spark, root):
    rows = {r.line_key: r.has_time_parts for r in lines.invalid_time_lines(spark, root).collect()}
    # Feb 30 hour 99 has the shape but is no real time; padded day, fractions and '' have no shape.
    assert rows == {11: True, 12: False, 13: False, 14: False}


def test_report_written_in_key_order(spark, root, tmp_path):
    out = os.path.join(str(tmp_path), "levels")
    levels.level_count(spark, root, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == ["\t1", "ERROR\t1", "core:error\t1", "error\t5", "notice\t2", "warn\t2"]
    with pytest.raises(Exception):
        levels.level_count(spark, root, out)
    levels.level_count(spark, root, out, mode="overwrite")
