"""Physical plans: no Python in the batch jobs, pruned scans, and no whole-data windows."""

from __future__ import annotations

import pytest

from logsieve.functions.templates import Catalog
from logsieve.operators import templates
from logsieve.plans import catalog, clients, levels, lines, sequences, timeline, words


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "level_count": levels.level_count,
    "word_count": words.word_count,
    "time_feature_count": timeline.time_feature_count,
    "template_count": catalog.template_count,
    "sessionize_client_events": clients.sessionize_client_events,
    "template_transition_counts": sequences.template_transition_counts,
    "number_lines": lines.number_lines,
    "sample_lines_per_template": catalog.sample_lines_per_template,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, marker


def test_level_count_reads_two_columns(spark, sf0001):
    plan = levels.level_count(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_key:bigint,line:string>" in plan


def test_template_samples_limit_before_shuffle(spark, sf0001):
    plan = _plan(catalog.sample_lines_per_template(spark, sf0001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("report", [templates.unused_templates, templates.template_overlap])
def test_reports_on_all_matches_test_each_template_once(spark, report):
    cat = Catalog.from_rows([(1, "E1", "disk <*> full"), (2, "E2", "disk <*> <*>")])
    contents = spark.createDataFrame([("disk a full",), ("disk a empty",), (None,)], "content string")
    found = report(templates.match_sets(contents, cat), cat)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(t.regex) for t in cat.templates] == [1, 1]
    assert found.count() == (report is templates.template_overlap)
