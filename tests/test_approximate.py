"""Approximate jobs against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import bisect

from logsieve.plans import clients, lines, views, words
from tests.reference import duckdb_frame

_WORDS = "WITH " + views.LINES_SQL + ", src AS (SELECT line_key, line AS t FROM lines)," + views.WORDS_SQL


def test_distinct_words_within_five_percent(spark, sf001):
    exact = duckdb_frame(_WORDS + " SELECT count(DISTINCT word) AS d FROM words", sf001).d[0]
    estimate = words.approx_distinct_words(spark, sf001).collect()[0].distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_hitters(spark, sf001):
    exact = duckdb_frame(_WORDS + " SELECT word, count(*) AS n FROM words GROUP BY word", sf001)
    total = exact.n.sum()
    got = {r.word: r.n for r in words.approx_top_words(spark, sf001).collect()}
    truth = dict(zip(exact.word, exact.n))
    assert {w for w, n in truth.items() if n >= 0.01 * total} <= set(got)
    assert all(truth[w] >= 0.005 * total for w in got)
    assert all(abs(got[w] - truth[w]) <= 0.001 * total for w in got)


def test_clients_per_hour(spark, sf001):
    sql = "WITH " + views.TIMED_SQL + r"""
    SELECT date_trunc('hour', event_time) AS window_start,
           count(DISTINCT regexp_extract(content, '\[client ([^\] ]+)\]', 1)) AS clients
    FROM timed WHERE regexp_matches(content, '\[client ([^\] ]+)\]') GROUP BY 1"""
    exact = duckdb_frame(sql, sf001)
    truth = {ts.to_pydatetime(): c for ts, c in zip(exact.window_start, exact.clients)}
    got = {r.window_start: r.clients for r in clients.approx_clients_per_hour(spark, sf001).collect()}
    assert set(got) == set(truth)
    for hour, count in truth.items():
        assert abs(got[hour] - count) <= (1 if count < 20 else 0.05 * count), hour


def test_length_quantiles_rank_error(spark, sf001):
    sql = "WITH " + views.EVENTS_SQL + " SELECT level, length(line) AS len FROM events"
    exact = duckdb_frame(sql, sf001)
    groups = {}
    for level, length in zip(exact.level, exact.len):
        groups.setdefault(None if level is None else level, []).append(int(length))
    rows = lines.line_length_quantiles(spark, sf001).collect()
    assert {r.level for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.level])
        n = len(values)
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low = bisect.bisect_left(values, estimate)
            high = bisect.bisect_right(values, estimate)
            target = q * n
            # Some rank the estimate holds lies within 1% of the target rank.
            assert low - 0.01 * n <= target <= high + 0.01 * n + 1, (r.level, q)
