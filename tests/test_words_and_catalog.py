"""Token normalization and template catalogs, including overlapping and tricky templates."""

from __future__ import annotations

import pytest

from logsieve.functions.templates import Catalog
from logsieve.plans import catalog as catalog_jobs
from logsieve.plans import words as word_jobs
from tests.tables import write_tables

# (token, word or None when dropped)
TOKENS = [
    ("[Sun", "sun"), ("[notice]", "notice"), ("jk2_init()", "jk2_init"), ("07:21:02", None),
    ("4907", None), ("workerEnv.init()", "workerenv.init"), ("Can't", "can't"),
    ("/srv/www/", "srv/www"), ("_x_", "x"), ("-2", None), ("+2", "+2"), ("<*>", "<*>"),
    ("$HOME", "$home"), ("***", None), ("a\u000bb", "a\u000bb"), ("«Été»", "été"),
    ("٣x", None), ("𝟘x", "𝟘x"),
]


def _classify(spark, folder, templates, contents):
    lines = [f"[Mon Jan 01 00:00:00 2024] [error] {c}" for c in contents]
    root = write_tables(spark, folder, lines=lines, templates=templates)
    got = {r.line_key: r.template_id for r in catalog_jobs.classify_events(spark, root).collect()}
    return [got[i + 1] for i in range(len(contents))]


def test_custom_catalog(spark, tmp_path):
    templates = [
        (1, "E2", "cache <*> evicted"),
        (2, "E10", "cache <*> <*>"),  # shadowed by E2 for 'evicted'
        (3, "E3", "cost $5 (max) [x] {y} a+b? c|d ^e. \\z"),  # metacharacters are literal
        (4, "E4", "graceful restart requested"),  # no wildcard
    ]
    contents = [
        "cache k1 evicted",
        "cache k1 kept",
        "cost $5 (max) [x] {y} a+b? c|d ^e. \\z",
        "cost $5 (max) [x] {y} aab? c|d ^e. \\z",
        "graceful restart requested",
        "graceful restart requested ",
        "Cache k1 evicted",
        "cache \u000b evicted",
    ]
    assert _classify(spark, str(tmp_path), templates, contents) == [
        "E2", "E10", "E3", "OTHER", "E4", "OTHER", "OTHER", "OTHER",
    ]


def test_empty_catalog(spark, tmp_path):
    assert _classify(spark, str(tmp_path), [], ["anything", "x"]) == ["OTHER", "OTHER"]


def test_template_regex_is_anchored():
    cat = Catalog.from_rows([(1, "A", "a <*> b")])
    assert cat.templates[0].regex == r"\Aa [^ \t\n\x0B\f\r]+ b\z"


def test_unused_and_overlap(spark, tmp_path):
    templates = [(1, "W", "x <*>"), (2, "S", "x <*>"), (3, "N", "never <*>")]
    root = write_tables(
        spark, str(tmp_path),
        lines=["[Mon Jan 01 00:00:00 2024] [error] x 1", "[Mon Jan 01 00:00:00 2024] [error] x 2"],
        templates=templates,
    )
    unused = {(r.template_id, r.n_matching) for r in catalog_jobs.unused_templates(spark, root).collect()}
    assert unused == {("S", 2), ("N", 0)}
    overlap = [(r.winner_id, r.shadowed_id, r.n) for r in catalog_jobs.template_overlap(spark, root).collect()]
    assert overlap == [("W", "S", 2)]


@pytest.mark.parametrize("k", [1, 3])
def test_samples_are_smallest_keys(spark, tmp_path, k):
    lines = [f"[Mon Jan 01 00:00:00 2024] [error] cache k{i} evicted" for i in range(6)]
    root = write_tables(spark, str(tmp_path), lines=lines, templates=[(1, "E", "cache <*> evicted")])
    rows = catalog_jobs.sample_lines_per_template(spark, root, k).orderBy("rank").collect()
    assert [(r.rank, r.line_key) for r in rows] == [(i + 1, i + 1) for i in range(k)]


def test_catalog_of_three_thousand_templates(spark):
    catalog = Catalog.from_rows([(k, f"T{k}", f"unit{k} failed after <*> s") for k in range(3000)])
    frame = spark.createDataFrame(
        [("unit7 failed after 3 s",), ("unit2999 failed after 5 s",), ("unit3000 failed after 5 s",)],
        "content string",
    )
    found = [r[0] for r in frame.select(catalog.template_id("content")).collect()]
    assert found == ["T7", "T2999", "OTHER"]


def test_template_parameters_put_back_give_the_content(spark, tmp_path):
    templates = [
        (1, "E1", "$1 moved <*>.<*> to <*>"),  # several splits fit a.b.c
        (2, "E2", "pair <*><*> (<*>)"),
        (3, "E3", "restart requested"),
        (4, "E4", " ".join(["<*>"] * 11)),  # more groups than one digit counts
    ]
    contents = ["$1 moved a.b.c to $2\\\\x", "pair xyz ($0)", "restart requested",
                " ".join("abcdefghijk"), "something else"]
    lines = [f"[Mon Jan 01 00:00:00 2024] [error] {c}" for c in contents]
    root = write_tables(spark, str(tmp_path), lines=lines, templates=templates)
    found = {}
    for r in catalog_jobs.extract_template_parameters(spark, root).orderBy("line_key", "pos").collect():
        found.setdefault((r.line_key, r.template_id), []).append(r.value)
    assert found == {
        (1, "E1"): ["a.b", "c", "$2\\\\x"], (2, "E2"): ["xy", "z", "$0"], (4, "E4"): list("abcdefghijk"),
    }


def test_tokens_keep_their_position(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), lines=["  two\t words,  here ", "", "x"])
    rows = word_jobs.tokenize_lines(spark, root).orderBy("line_key", "pos").collect()
    assert [tuple(r) for r in rows] == [(1, 1, "two"), (1, 2, "words,"), (1, 3, "here"), (3, 1, "x")]
