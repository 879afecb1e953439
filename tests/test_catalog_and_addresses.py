"""Extension of the template catalog, hidden addresses and scans, on log lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import shutil

from logsieve.operators import clients as client_operators
from logsieve.plans import catalog, clients
from tests.tables import write_tables


def test_extended_catalog_takes_the_unmatched_lines(spark, tmp_path):
    templates = [(3, "E1", "known <*>"), (7, "N1", "never seen")]
    contents = [f"known {k}" for k in range(4)] + [f"disk sd{k} full" for k in range(5)] + ["disk sda full"]
    # The second shape has fewer lines, all of which the first one takes as well; white space stays.
    contents += ["disk x1 full", "disk  1 full", "disk  2 full"] + ["12 34"] * 9 + [""] * 9 + ["rare 5"]
    lines = [f"[Mon Jan 01 00:00:00 2024] [error] {c}" for c in contents]
    root = write_tables(spark, str(tmp_path / "tables"), lines=lines, templates=templates)
    out = str(tmp_path / "catalog")
    rows = catalog.extend_catalog(spark, root, min_lines=2, output=out).orderBy("priority").collect()
    assert [tuple(r) for r in rows] == [
        (3, "known <*>", False, 4), (7, "never seen", False, 0),
        (8, "disk <*> full", True, 7), (9, "disk  <*> full", True, 2),
    ]
    # The written catalog serves the other jobs and gives the same counts.
    shutil.copytree(out, str(tmp_path / "again" / "log_templates.parquet"))
    shutil.copytree(f"{root}/log_lines.parquet", str(tmp_path / "again" / "log_lines.parquet"))
    counts = {r.template_id: r.n for r in catalog.template_count(spark, str(tmp_path / "again")).collect()}
    assert counts == {"E1": 4, "N2": 7, "N3": 2, "OTHER": 19}


def test_shapes_with_a_wildcard_inside_a_piece_take_their_lines_too(spark, tmp_path):
    contents = ["x<*>y up"] * 4 + ["x5y up", "x6y up", "xay up"] + ["z.9 (up"] * 2
    lines = [f"[Mon Jan 01 00:00:00 2024] [error] {c}" for c in contents]
    root = write_tables(spark, str(tmp_path / "tables"), lines=lines, templates=[(3, "N2", "never seen")])
    rows = catalog.extend_catalog(spark, root, min_lines=2).orderBy("priority").collect()
    assert [tuple(r) for r in rows] == [
        (3, "never seen", False, 0), (4, "x<*>y up", True, 7), (5, "<*> (up", True, 2),
    ]


def test_every_address_gets_a_stable_pseudonym(spark, tmp_path):
    lines = [
        "[client 192.0.2.9] from 192.0.2.9:80, then 192.0.2.10.",
        "  [client 2001:db8::1] and [client host-a.example]  [client 192.0.2.9:4711]\t",
        "v192.0.2.9 1.2.3.4.5 1.2.3 999.1.1.1x no address", "", "[client ] [client a b]", "192.0.2.10",
    ]
    counts = [3, 3, 0, 0, 0, 1]
    root = write_tables(spark, str(tmp_path), lines=lines)

    def hidden(secret):
        rows = clients.pseudonymize_logs(spark, root, secret).orderBy("line_key").collect()
        assert [r.n_addresses for r in rows] == counts
        return [r.line for r in rows]

    names = re.compile("ip-[0-9a-f]{32}")
    found = hidden("s")
    marks = [names.findall(line) for line in found]
    one, port, two = marks[0]
    assert one == port != two and marks[1][2] == one and marks[5] == [two]
    assert len({one, two, *marks[1]}) == 4
    known = {one: "192.0.2.9", two: "192.0.2.10", marks[1][0]: "2001:db8::1", marks[1][1]: "host-a.example"}
    assert [names.sub(lambda m: known[m[0]], line) for line in found] == lines
    assert hidden("s") == found and not set(known) & {x for line in hidden("t") for x in names.findall(line)}
    assert hidden(None) != hidden(None)


def test_scans_are_counted_over_any_hour(spark):
    random.seed(8)
    start = dt.datetime(2024, 7, 1, 0, 30)
    rows = [
        (random.choice("ab"), f"/{random.randint(1, 30)}", random.choice("xyz"),
         start + dt.timedelta(seconds=random.choice([0, 1800, 3599, 3600, random.randint(0, 20_000)])))
        for _ in range(300)
    ]
    expected = set()
    for client in "ab":
        own = [r for r in rows if r[0] == client]
        spans = {}
        for t in {r[3] for r in own}:
            inside = [r for r in own if t - dt.timedelta(hours=1) < r[3] <= t]
            spans[t] = (client, len({r[1] for r in inside}), t, len(inside), len({r[2] for r in inside}))
        expected.add(min(spans.values(), key=lambda s: (-s[1], s[2])))
    frame = spark.createDataFrame(rows, "client string, path string, host string, event_time timestamp_ntz")
    assert {tuple(r) for r in client_operators.scanning_clients(frame).collect()} == expected
