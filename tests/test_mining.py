"""Template mining recovers wildcard templates from made-up message contents."""

from __future__ import annotations

from logsieve.operators.mining import mine_templates


def test_mined_templates(spark):
    contents = [f"cache entry k{i} evicted (size {i * 7})" for i in range(30)]
    contents += [f"[client 10.0.0.{i}] path denied by access rule: /srv/{'abcdefghijkl'[i % 12]}" for i in range(24)]
    contents += ["graceful restart requested"] * 3
    frame = spark.createDataFrame([(c,) for c in contents], "content string")
    got = {r.template: r.n for r in mine_templates(frame).collect()}
    assert got == {
        "cache entry <*> evicted (size <*>)": 30,
        "[client <*>] path denied by access rule: <*>": 24,
        "graceful restart requested": 3,
    }


def test_mining_goes_on_until_no_clusters_merge(spark):
    # Each field only has one value per value of the field before it, so that every round
    # turns one more position into a wildcard.
    letters = "abcdefghij"
    contents = [f"{a} {a}{b} {a}{b}{c} end" for a in letters for b in letters for c in letters]
    frame = spark.createDataFrame([(c,) for c in contents], "content string")
    mined = mine_templates(frame)
    again = mine_templates(mined.selectExpr("template as content"))
    assert {r.template for r in mined.collect()} == {r.template for r in again.collect()}
