"""Search for benchmark items inside training documents with a positional inverted index.

The index holds, for every term that any item uses, the documents and word positions where it
occurs. A run of item words is looked up by its two rarest terms: their posting lists, shifted by
each term's offset in the run, are intersected, and what remains is checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.frames import small_side, stored
from logsieve.llm.texts import find_words, flat_bytes, small_batches, span_hashes

WINDOW_WORDS = 10
INDEX_BYTES = 2 << 20
FILTER_BITS = 23

#: Bytes of words: ASCII digits and letters, and every byte of other characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and the index of each text's first word."""
    data, bounds = flat_bytes(column)
    starts, ends, first = find_words(data, bounds, WORD_BYTES)
    return span_hashes(data, starts, ends, fold_case=True), first


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each different run of ``size`` item words, with the items that have it.

    An item of fewer words is one run; an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, first = terms(batch.column("text"))
            rows, runs = [], []
            for row, (begin, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
                for start in range(begin, max(begin + 1, end - size + 1)) if end > begin else ():
                    rows.append(row)
                    runs.append(words[start : min(end, start + size)].view(np.int64))
            yield pa.record_batch(
                {
                    "item_id": batch.column("item_id").take(pa.array(rows, pa.int64())),
                    "terms": pa.array(runs, pa.list_(pa.int64())),
                }
            )

    return (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(cut, "item_id string, terms array<long>")
        .groupBy("terms")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("run", F.xxhash64("terms"))
    )


def term_filter(windows: DataFrame) -> np.ndarray:
    """A flag for each of 2^23 hash classes of terms: whether any item uses a term of it."""
    used = (
        windows.select(F.explode("terms").alias("term"))
        .select(F.col("term").bitwiseAND((1 << FILTER_BITS) - 1).alias("class"))
        .distinct()
    )
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[used.toArrow().column("class").to_numpy()] = True
    return flags


def positional_index(docs: DataFrame, used: np.ndarray) -> DataFrame:
    """Posting lists (term, text_keys, positions) of the used terms, one per term and slice."""
    flags = np.packbits(used)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(flags).view(bool)
        for batch in small_batches(batches, size=INDEX_BYTES):
            words, first = terms(batch.column("text"))
            at = np.flatnonzero(wanted[words & np.uint64((1 << FILTER_BITS) - 1)])
            at = at[np.argsort(words[at], kind="stable")]
            if not len(at):
                continue
            found = words[at]
            heads = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            row = np.searchsorted(first, at, side="right") - 1
            offsets = pa.array(np.append(heads, len(at)), pa.int32())
            keys = batch.column("text_key").take(pa.array(row))
            yield pa.record_batch(
                {
                    "term": found[heads].view(np.int64),
                    "text_keys": pa.ListArray.from_arrays(offsets, keys),
                    "positions": pa.ListArray.from_arrays(
                        offsets, pa.array(at - first[row], pa.int32())
                    ),
                }
            )

    return docs.select("text_key", "text").mapInArrow(
        build, "term long, text_keys array<long>, positions array<int>"
    )


def find_runs(spark: SparkSession, index: DataFrame, windows: DataFrame, slack: int) -> DataFrame:
    """Places (text_key, run, start) where a run's two rarest terms stand as they do in the run.

    With ``slack``, the second term may stand so many words nearer or farther.
    """
    counts = index.groupBy("term").agg(F.sum(F.size("positions")).alias("count"))
    in_run = Window.partitionBy("run")
    anchors = (
        windows.select("run", F.size("terms").alias("size"), F.posexplode("terms"))
        .toDF("run", "size", "offset", "term")
        .join(counts, "term", "left")
        .withColumn("rank", F.row_number().over(in_run.orderBy("count", "offset")))
        .withColumn("known", F.count("count").over(in_run))
        .where("rank <= 2 and known = size")  # else a term of the run is nowhere in the corpus
        .drop("known")
    )
    anchors = stored(spark, anchors, "anchors")
    shifts = F.when(F.col("rank") == 1, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(-slack), F.lit(slack))
    )
    start = F.col("at.positions") - F.col("offset")
    return (
        index.join(small_side(anchors), "term")
        .withColumn("at", F.explode(F.arrays_zip("text_keys", "positions")))
        .withColumn("start", F.explode(F.transform(shifts, lambda shift: start + shift)))
        .groupBy(F.col("at.text_keys").alias("text_key"), "run", "start")
        .agg(F.count_distinct("rank").alias("found"), F.first("size").alias("size"))
        .where("found = least(size, 2)")
        .select("text_key", "run", "start")
    )


def _marked(batches: Iterator[pa.RecordBatch], slack: int) -> Iterator[pa.RecordBatch]:
    """Check the places found in each document and mark the words they cover."""
    for batch in small_batches(batches):
        words, first = terms(batch.column("text"))
        rows: list[dict] = []
        for begin, end, places in zip(
            first[:-1].tolist(), first[1:].tolist(), batch.column("places").to_pylist(), strict=True
        ):
            own = words[begin:end].view(np.int64)
            hit = np.zeros(len(own), np.int8)
            items: set[str] = set()
            for place in places or []:
                wanted = np.array(place["terms"])
                start = place["start"]
                low, high = max(0, start - slack), start + len(wanted) + slack
                near = own[low:high]
                if np.array_equal(near, wanted) if not slack else np.isin(wanted, near).all():
                    hit[low:high] = 1
                    items.update(place["items"])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
            rows.append(
                {
                    "n_words": len(own),
                    "n_hit": int(hit.sum()),
                    "spans": edges.reshape(-1, 2).tolist(),
                    "items": sorted(items),
                }
            )
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("n_hit", pa.int64()),
                ("spans", pa.list_(pa.list_(pa.int64()))),
                ("items", pa.list_(pa.string())),
            ]
        )
        found = pa.array(rows, kind)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                **{kind.field(k).name: x for k, x in enumerate(found.flatten())},
            }
        )


def find_benchmark_text(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Find the words of documents that repeat ``size`` consecutive words of a benchmark item.

    Args:
        docs: a table with ``doc_id`` and ``text``; other columns are ignored.
        benchmark: a table with ``item_id`` and ``text``.
        size: words of a run. An item of fewer words is searched for as a whole.
        slack: 0 finds exact phrases. Otherwise all words of a run must stand within so many
            words of their place around its rarest word, in any order.

    Returns:
        One row per row of ``docs``: doc_id, text_key (hash of the text), n_words, n_hit (words
        in any match), spans (their [start, end) word ranges) and items (sorted item ids, as
        strings). Words are runs of ASCII letters and digits and all non-ASCII characters; A-Z
        count as a-z. Null and empty texts have no words; an item without id marks words, but
        is not listed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    windows = stored(spark, item_windows(benchmark, size), "item-runs")
    index = stored(spark, positional_index(docs, term_filter(windows)), "postings")
    places = (
        find_runs(spark, index, windows, slack)
        .join(windows, "run")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "terms", "items")).alias("places"))
    )
    places = stored(spark, places, "places")
    return docs.join(small_side(places), "text_key", "left").mapInArrow(
        lambda batches: _marked(batches, slack),
        "doc_id long, text_key long, n_words long, n_hit long, spans array<array<long>>, "
        "items array<string>",
    )
