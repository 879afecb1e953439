"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is assigned to the least-hashed short gram inside it, so that
equal windows meet at the same gram. The stretches of text around grams that several texts share
are indexed together: a run-length Burrows-Wheeler transform with the text positions of its run
ends gives, for each position, the longest match that starts anywhere else. Where a gram has too
many different surroundings for one index, as in a common footer, its windows are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.frames import runs, small_side, stored, written
from logsieve.llm.texts import flat_bytes, gram_hashes, small_batches, span_hashes
from logsieve.session import delete_own_path

MIN_BYTES = 400
GRAM_BYTES = 48
INDEX_BYTES = 1 << 18
GROUP_BYTES = 1 << 20
SLICE_BYTES = 1 << 18
_SEPARATOR = 0xFF  # never part of UTF-8 text
_POSITION_BITS = 31  # no text is longer than 2 GB


def window_anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes: where its least gram starts; and all grams' hashes."""
    hashes = gram_hashes(data, gram)
    shift = np.uint64(_POSITION_BITS)
    least = (hashes >> shift << shift) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - gram + 1, 1
    count = len(hashes) - width + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span :][:count])
    return (least & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64), hashes


def stretches(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Texts cut into stretches of windows with one common gram.

    Rows (gram, content, text_key, start, size): hashes of the gram and of the stretch's bytes,
    and the bytes it covers in its text. Each window lies whole in exactly one stretch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=SLICE_BYTES):
            data, bounds = flat_bytes(batch.column("text"))
            if len(data) <= length:
                continue
            anchors, hashes = window_anchors(data, length, gram)
            whole = np.zeros(len(data) + 1, np.int32)
            fits = np.diff(bounds) > length
            np.add.at(whole, bounds[:-1][fits], 1)
            np.add.at(whole, bounds[1:][fits] - length, -1)
            inside = np.cumsum(whole[: len(anchors)]) > 0
            head = inside.copy()
            head[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
            tail = inside.copy()
            tail[:-1] &= (anchors[1:] != anchors[:-1]) | ~inside[1:]
            starts, ends = np.flatnonzero(head), np.flatnonzero(tail) + length
            row = np.searchsorted(bounds, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "gram": hashes[anchors[starts]].view(np.int64),
                    "content": span_hashes(data, starts, ends).view(np.int64),
                    "text_key": batch.column("text_key").take(pa.array(row)),
                    "start": starts - bounds[row],
                    "size": ends - starts,
                }
            )

    return docs.select("text_key", "text").mapInArrow(
        cut, "gram long, content long, text_key long, start long, size long"
    )


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and each position's next eight bytes as one number."""
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    heads = np.zeros(size, np.uint64)
    for step in range(8):
        heads = (heads << np.uint64(8)) | padded[step : step + size]
    order = np.argsort(heads, kind="stable")
    new = np.append(True, heads[order][1:] != heads[order][:-1])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    known = 8
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order, heads
        at = order[tied]
        after = np.where(at + known < size, rank[np.minimum(at + known, size - 1)] + 1, 0)
        pair = (rank[at] << 32) | after
        by_pair = np.argsort(pair, kind="stable")
        order[tied], pair = at[by_pair], pair[by_pair]
        new[tied] = np.append(True, pair[1:] != pair[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        known *= 2


def common_prefix(heads: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, compared eight bytes at a time."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        a, b = left[active] + lengths[active], right[active] + lengths[active]
        within = np.maximum(a, b) < len(heads)
        active, a, b = active[within], a[within], b[within]
        differ = heads[a] ^ heads[b]
        equal = differ == 0
        part = differ[~equal]
        count = np.zeros(len(part), np.int64)
        for step in range(1, 8):
            count += (part >> np.uint64(64 - 8 * step)) == 0
        lengths[active[~equal]] += count
        active = active[equal]
        lengths[active] += 8
    return np.minimum(lengths, len(heads) - np.maximum(left, right))


def longest_matches(data: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest match that starts at any other position.

    Only the ends of runs of the transform are compared in the text. From there, the match of
    the next position is one shorter, until a run end of its own gives a longer one.
    """
    order, heads = suffix_order(data)
    before = np.where(order > 0, data[order - 1], 256)
    border = before[1:] != before[:-1]
    border |= (before[1:] == 256) | (before[:-1] == 256)
    upper, lower = order[:-1][border], order[1:][border]
    lengths = common_prefix(heads, upper, lower)
    best = np.zeros(len(data), np.int64)
    for positions in (upper, lower):
        reach = np.zeros(len(data), np.int64)
        reach[positions] = positions + lengths
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(data)))
    return best


def repeated_parts(contents: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per string, the byte ranges covered by strings of ``length`` bytes found elsewhere too."""
    data = np.frombuffer(b"".join(x + bytes([_SEPARATOR]) for x in contents), np.uint8)
    bounds = np.cumsum([0] + [len(x) + 1 for x in contents])
    row = np.repeat(np.arange(len(contents)), np.diff(bounds))
    room = bounds[row + 1] - 1 - np.arange(len(data))
    found = (longest_matches(data) >= length) & (room >= length)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]])))
    parts: list[list[tuple[int, int]]] = [[] for _ in contents]
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        at = row[first]
        parts[at].append((first - int(bounds[at]), last - 1 + length - int(bounds[at])))
    return parts


def _index(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index the stretches of several grams at a time."""
    keys: list[int] = []
    contents: list[bytes] = []

    def flush() -> pa.RecordBatch:
        parts = repeated_parts(contents, length)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        rows = [[{"start": a, "end": b} for a, b in x] for x in parts]
        return pa.record_batch({"content": pa.array(keys, pa.int64()), "parts": pa.array(rows, kind)})

    size = 0
    for group in runs(batches, ["gram"]):
        keys += group.column("content").to_pylist()
        contents += group.column("bytes").to_pylist()
        size += group.column("bytes").nbytes
        if size >= INDEX_BYTES:
            yield flush()
            keys.clear()
            contents.clear()
            size = 0
    if contents:
        yield flush()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted stretches out of their texts."""
    for batch in small_batches(batches):
        found: dict[str, list] = {"gram": [], "content": [], "bytes": []}
        for text, wanted in zip(
            batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True
        ):
            data = text.encode()
            for item in wanted:
                found["gram"].append(item["gram"])
                found["content"].append(item["content"])
                found["bytes"].append(data[item["start"] : item["start"] + item["size"]])
        yield pa.record_batch(
            {
                "gram": pa.array(found["gram"], pa.int64()),
                "content": pa.array(found["content"], pa.int64()),
                "bytes": pa.array(found["bytes"], pa.binary()),
            }
        )


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash every window of the stretches."""
    for batch in small_batches(batches, "bytes"):
        for content, data in zip(
            batch.column("content").to_pylist(), batch.column("bytes").to_pylist(), strict=True
        ):
            places = np.arange(len(data) - length + 1)
            hashes = span_hashes(np.frombuffer(data, np.uint8), places, places + length)
            yield pa.record_batch(
                {
                    "content": np.full(len(places), content, np.int64),
                    "place": places.astype(np.int32),
                    "window": hashes.view(np.int64),
                }
            )


def _joined(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Join the windows that follow each other in a stretch."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        parts = []
        for places in batch.column("places"):
            places = places.values.to_numpy()
            breaks = np.flatnonzero(np.diff(places) > 1)
            firsts, lasts = places[np.append(0, breaks + 1)], places[np.append(breaks, -1)]
            parts.append(
                [
                    {"start": a, "end": b + length}
                    for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)
                ]
            )
        yield pa.record_batch({"content": batch.column("content"), "parts": pa.array(parts, kind)})


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measure and drop the repeated parts of each text."""
    for batch in small_batches(batches):
        rows = []
        for text, parts in zip(
            batch.column("text").to_pylist(), batch.column("parts").to_pylist(), strict=True
        ):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for part in sorted((x["start"], x["end"]) for x in parts or []):
                if spans and part[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], part[1])
                else:
                    spans.append(list(part))
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(data), len(data) - len(kept), spans, kept))
        sizes, removed, spans, kept = zip(*rows, strict=True)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def remove_repeats(
    spark: SparkSession, docs: DataFrame, length: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    Args:
        docs: a table with ``doc_id`` and ``text``; other columns are ignored.
        length: bytes of a string that must be found twice, in one text or in two. It must be
            larger than ``GRAM_BYTES``.
        group_bytes: how many bytes around one gram are indexed together at most. It changes the
            memory that a task needs, not the result.

    Returns:
        One row per row of ``docs``: doc_id, n_bytes, n_removed, spans (removed [start, end) byte
        ranges, maximal), kept_sha256 (hex digest of the remaining bytes) and kept (those bytes,
        which may end inside a character). All copies of a string go, the first one too. Null and
        empty texts have no bytes; rows that are equal remove each other.
    """
    # Tables that grow with the documents are joined by merging, at every size alike.
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    found = stored(spark, stretches(docs, length, GRAM_BYTES), "stretches")
    variants = found.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "size")).alias("at")
    )
    variants = stored(spark, variants, "variants")
    groups = variants.groupBy("gram").agg(F.count("*").alias("variants"), F.sum("at.size").alias("size"))
    groups = stored(spark, groups.where("variants > 1").select("gram", "size"), "groups")
    large = small_side(groups.where(F.col("size") > group_bytes).select("gram"))
    small = small_side(groups.where(F.col("size") <= group_bytes).select("gram"))

    parts = "content long, parts array<struct<start:long,end:long>>"
    # The large groups leave first, so that no join by gram gathers them.
    chosen = (
        variants.join(large, "gram", "left_anti")
        .join(small, "gram")
        .union(variants.join(large, "gram", "left_semi"))
    )
    wanted = chosen.groupBy("at.text_key").agg(
        F.collect_list(F.struct("gram", "content", "at.start", "at.size")).alias("wanted")
    )
    wanted = stored(spark, wanted, "wanted")
    # All texts move once here, whether or not there are large groups.
    contents, path = written(
        spark,
        docs.select("text_key", "text")
        .dropDuplicates(["text_key"])
        .join(wanted.hint("merge"), "text_key")
        .mapInArrow(_slices, "gram long, content long, bytes binary"),
        "contents",
    )
    matched = (
        contents.join(large, "gram", "left_anti")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(lambda batches: _index(batches, length), parts)
    )
    if not large.isEmpty():
        windows = contents.join(large, "gram", "left_semi").mapInArrow(
            lambda batches: _windows(batches, length), "content long, place int, window long"
        )
        windows = stored(spark, windows, "windows")
        repeated = windows.groupBy("window").count().where("count > 1").select("window")
        repeated = small_side(stored(spark, repeated, "repeated"))
        counted = (
            windows.join(repeated, "window")
            .groupBy("content")
            .agg(F.sort_array(F.collect_list("place")).alias("places"))
            .mapInArrow(lambda batches: _joined(batches, length), parts)
        )
        matched = matched.union(counted)
    whole = variants.where("copies > 1").select(
        "content", F.expr("array(named_struct('start', 0L, 'end', at.size))").alias("parts")
    )
    covered = stored(spark, matched.where("size(parts) > 0").union(whole), "covered")
    delete_own_path(spark, path)
    removed = (
        found.select("content", "text_key", "start")
        .distinct()
        .join(covered.hint("merge"), "content")
        .groupBy("text_key")
        .agg(
            F.flatten(
                F.collect_list(
                    F.transform(
                        "parts",
                        lambda x: F.struct(
                            (x.start + F.col("start")).alias("start"),
                            (x.end + F.col("start")).alias("end"),
                        ),
                    )
                )
            ).alias("parts")
        )
    )
    removed = stored(spark, removed, "removed")
    return docs.join(removed.hint("merge"), "text_key", "left").mapInArrow(
        _removed,
        "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, "
        "kept_sha256 string, kept binary",
    )
