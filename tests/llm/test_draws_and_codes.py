"""Resampling, vector codes and fingerprints against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsieve.llm import fingerprints, resampling, vector_codes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None, longest: int) -> list[list[int]]:
    """Buckets of all runs of up to ``longest`` words."""
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [found[i : i + k] for k in range(1, longest + 1) for i in range(len(found) - k + 1)]
    return [len(found), [zlib.crc32(" ".join(run).encode()) % 500 for run in runs]]


def drawn(texts, target, longest):
    """Rows (doc_id, n_features, weight, score, rank) by the definition."""
    docs = [(k, *features(text, longest)) for k, text in texts]
    source = np.bincount([x for _, _, f in docs for x in f], minlength=500).tolist()
    wanted = np.bincount([x for t in target for x in features(t, longest)[1]], minlength=500).tolist()
    gains = [
        math.floor(1000 * math.log((t + 1) * (sum(source) + 500) / ((s + 1) * (sum(wanted) + 500))))
        for s, t in zip(source, wanted)
    ]
    rows = []
    for k, n_words, found in docs:
        weight = sum(gains[x] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"s:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([k, len(found), weight, score, None, n_words >= 3])
    chosen = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(chosen[: 40 * len(chosen) // 100], 1):
        row[4] = rank
    return sorted(map(repr, (tuple(r[:5]) for r in rows)))


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_its_definition(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    texts = [(k, " ".join(f"Wörd{x}" for x in rng.integers(0, 60, k % 9))) for k in range(-40, 160)]
    texts += [(300, None), (301, ""), (302, "x" * 5000 + " b c"), (7, texts[0][1]), (None, "a b c"), (9, "a b c")]
    texts += [(5, "same words here")] * 4
    target = ["wörd1 wörd2 wörd3", None, "wörd1 B"]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in texts], "doc_id long, text string, score string, h int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")

    def resample(docs, wanted):
        rows = resampling.resample_documents(
            spark, docs, wanted, percent=40, min_words=3, longest=longest, buckets=500, seed="s"
        )
        return sorted(repr(tuple(r)) for r in rows.collect())

    assert resample(docs.repartition(5), wanted) == drawn(texts, target, longest)
    assert resample(docs.limit(0), wanted) == []
    assert len(resample(docs, wanted.limit(0))) == len(texts)


def test_radix_rank_orders_by_all_keys(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(6)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(0, 3, 400) * 70_000, rng.integers(0, 1 << 40, 400))]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(7)
    ranked = resampling.radix_rank(spark, frame, ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 401))
    assert [(r.a, r.b) for r in ranked] == sorted(rows)
    zeros = spark.createDataFrame([(0,)] * 20, "a long")
    assert sorted(r["rank"] for r in resampling.radix_rank(spark, zeros, ["a"]).collect()) == list(range(1, 21))


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = [(k, rng.normal(size=8).round(2).tolist(), k % 3 or None) for k in range(900)]
    odd = [(-1, None, 1), (-2, [0.5] * 7 + [None], 1), (-3, [math.inf] + [0.0] * 7, 1), (-4, [], 1)]
    odd += [(1001, [1.0] * 7, 1), (-5, [math.nan] * 8, None)]
    repeated = vectors[10:14]
    frame = spark.createDataFrame(
        [(*row, 0) for row in vectors + odd + repeated], "vec_id long, embedding array<double>, label int, code int"
    )
    codes, books = vector_codes.compress_vectors(spark, frame.repartition(4))
    rows = sorted(vectors + repeated, key=lambda r: r[0])
    ints = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int).reshape(-1, 4, 2)
    expected = ints[:256].swapaxes(0, 1).copy()
    for _ in range(4):
        nearest = np.square(ints[:, :, None] - expected[None]).sum(-1).argmin(-1)
        for part in range(4):
            for entry in range(256):
                own = ints[nearest[:, part] == entry, part]
                if len(own):
                    expected[part, entry] = own.sum(0) // len(own)
    assert (books == expected).all()
    distances = np.square(ints[:, :, None] - expected[None]).sum(-1)
    wanted = [
        (row[0], "".join(f"{x:02x}" for x in best), int(error))
        for row, best, error in zip(rows, distances.argmin(-1), distances.min(-1).sum(-1))
    ]
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == sorted(wanted)
    nothing, empty_books = vector_codes.compress_vectors(spark, frame.where("vec_id < 0"))
    assert nothing.collect() == [] and empty_books.size == 0
    few, _ = vector_codes.compress_vectors(spark, frame.where("vec_id between 0 and 4"))
    assert {r.code for r in few.collect()} == {f"{k:02x}" * 4 for k in range(5)}


def test_huge_components_keep_distances_in_range(spark):
    frame = spark.createDataFrame(
        [(k, [x] * 4, None) for k, x in enumerate([3e38, -3e38, 0.0])], "vec_id long, embedding array<float>, label int"
    )
    codes, _ = vector_codes.compress_vectors(spark, frame)
    assert [(r.code, r.error) for r in codes.orderBy("vec_id").collect()] == [(f"{k:02x}" * 4, 0) for k in range(3)]


def test_fingerprints_follow_anchors_and_compare_as_sets(spark):
    texts = {
        "same": "The old house, of a red brick wall.", "again": "the OLD house -- of a red   brick wall",
        "moved": "The old house, a stone tower, a red brick wall", "other": "Many green apples fell from the tall tree",
        "dots": "... !!!", "dashes": "-----", "none": None, "empty": "", "article": "the", "long": "the x y " * 40_000,
    }
    frame = spark.createDataFrame(list(texts.items()), "name string, text string")
    marks = {r[0]: r[1] for r in frame.select("name", fingerprints.fingerprint("text")).collect()}
    assert marks["same"] == marks["again"] and marks["none"] == marks["empty"] == ""
    assert len({marks[k] for k in ("same", "moved", "other", "dots", "dashes", "article")}) == 6
    # Start and "the" (old house), "a" (red brick); the long text repeats "the x y".
    assert len(marks["same"]) == 2 * 8 and len(marks["long"]) == 2 * 8

    def sets(mark):
        return {mark[i : i + 8] for i in range(0, len(mark), 8)}

    pairs = spark.createDataFrame(
        [(a, b, marks[a], marks[b]) for a in marks for b in marks], "a string, b string, one string, other string"
    )
    for r in pairs.withColumn("x", fingerprints.likeness("one", "other")).collect():
        one, other = sets(r.one), sets(r.other)
        assert r.x == pytest.approx(len(one & other) / len(one | other) if one | other else 1.0), (r.a, r.b)


def test_fingerprints_of_very_unlike_size_are_not_compared(spark):
    small, large = "0" * 8, "".join(f"{k:08x}" for k in range(11))
    frame = spark.createDataFrame([(small, large)], "a string, b string")
    assert frame.select(fingerprints.likeness("a", "b")).first()[0] == 0.0
    assert frame.select(fingerprints.likeness("a", "b", 0.05)).first()[0] == pytest.approx(1 / 11)
    assert frame.select(fingerprints.length_class(F.lit(""))).first()[0] == -1
