"""Importance resampling of documents towards the word distribution of a target text set.

Runs of words fall into hash buckets. A bucket's gain says how much more frequent it is in the
target than in the documents; a document's weight is the mean gain of its runs. Gumbel noise from a
hash of the doc_id turns "take the highest scores" into a weighted draw without replacement. The
scores are ranked by a distributed radix sort, so that no task ever orders all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.decontamination import WORD_BYTES
from logsieve.llm.frames import stored
from logsieve.llm.texts import find_words, flat_bytes, small_batches

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"

#: Rows per block and bits per digit of the radix sort: 128 rows share a counter on average.
BLOCK_ROWS = 1 << 15
DIGIT_BITS = 8
#: Longer words are hashed one by one.
LONG_WORD = 48


def _crc_table() -> np.ndarray:
    """CRC-32 of every byte, by the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()
_SPACE = np.uint8(32)


def _feed(state: np.ndarray, value: np.ndarray | np.uint8) -> np.ndarray:
    return _CRC[(state ^ value) & np.uint32(255)] ^ (state >> np.uint32(8))


def crc_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: np.ndarray) -> np.ndarray:
    """CRC-32 registers ``state`` after one more word each; all words advance a byte at a time."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, state = starts[order], lengths[order], state[order]
    long = int(np.searchsorted(-lengths, -LONG_WORD, side="left"))
    for i in range(long):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        state[i] = zlib.crc32(word, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    for step in range(int(lengths[long]) if long < len(lengths) else 0):
        active = slice(long, int(np.searchsorted(-lengths, -step, side="left")))
        state[active] = _feed(state[active], data[starts[active] + step])
    found = np.empty_like(state)
    found[order] = state
    return found


def run_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all runs of 1, 2, ... ``longest`` words, and each text's first word.

    The array for runs of k words has one entry per word, the run's first; it is ``buckets`` where
    the text has too few words left. A-Z count as a-z.
    """
    data, bounds = flat_bytes(column)
    capital = (data >= 65) & (data <= 90)
    data = np.where(capital, data + np.uint8(32), data)
    starts, ends, first = find_words(data, bounds, WORD_BYTES)
    last = np.repeat(first[1:], np.diff(first))
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    found = []
    for extra in range(longest):
        inside = np.flatnonzero(np.arange(len(starts)) + extra < last)
        if extra:
            state[inside] = _feed(state[inside], _SPACE)
        state[inside] = crc_words(data, starts[inside + extra], ends[inside + extra], state[inside])
        run = np.full(len(starts), buckets, np.int64)
        run[inside] = (state[inside] ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets)
        found.append(run)
    return found, first


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Every task sums up its texts, so that at most one row per task and bucket is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in small_batches(batches):
            for run in run_buckets(batch.column("text"), longest, buckets)[0]:
                total += np.bincount(run, minlength=buckets + 1)
        used = np.flatnonzero(total[:buckets])
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = found.toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed target and source frequencies, rounded down."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    gains = [
        math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]
    return np.array(gains, np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: str) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(gains, 0)
        for batch in small_batches(batches):
            runs, first = run_buckets(batch.column("text"), longest, len(gains))
            features = np.zeros(batch.num_rows, np.int64)
            total = np.zeros(batch.num_rows, np.int64)
            for run in runs:
                for sums, values in ((features, run < len(gains)), (total, padded[run])):
                    running = np.concatenate([[0], np.cumsum(values)])
                    sums += running[first[1:]] - running[first[:-1]]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "h": batch.column("h"),
                    "n_words": pa.array(np.diff(first), pa.int64()),
                    "n_features": pa.array(features, pa.int64()),
                    "weight": pa.array(total // np.maximum(features, 1), pa.int64()),
                }
            )

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    weighed = docs.select(F.col("doc_id").cast("long"), h.alias("h"), "text").mapInArrow(
        weigh, "doc_id long, h long, n_words long, n_features long, weight long"
    )
    noise = F.floor(-1000 * F.log(-F.log((F.col("h") + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise).drop("h")


def radix_rank(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, 1 to the number of rows, by the columns ``keys`` of non-negative integers.

    The order is built digit by digit from the least one on. In each pass, rows are counted per
    block and digit. The counts of smaller digits, and of the same digit in earlier blocks, say
    where a block's rows of that digit begin; inside, rows keep the order of the pass before. Each
    pass is written to the shared folder. No group holds more than a block, whatever the keys.
    """
    tops = rows.agg(*[F.max(key).alias(key) for key in keys]).first()
    # First, rows are in the order of their partitions.
    place = F.monotonically_increasing_id()
    table = stored(spark, rows.withColumn("_place", place), "unsorted")
    block = F.shiftright("_place", 33)
    for key in reversed(keys):
        for shift in range(0, int(tops[key] or 0).bit_length(), DIGIT_BITS):
            digit = F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
            table = _counting_pass(spark, table.withColumns({"_block": block, "_digit": digit}))
            block = F.floor(F.col("_place") / BLOCK_ROWS)
    if "_ordered" not in table.columns:  # all keys are 0: any order will do
        table = _counting_pass(spark, table.withColumns({"_block": block, "_digit": F.lit(0)}))
    return table.withColumn("rank", F.col("_place") + 1).drop("_place", "_ordered")


def _counting_pass(spark: SparkSession, rows: DataFrame) -> DataFrame:
    earlier = (Window.unboundedPreceding, -1)
    counts = rows.groupBy("_block", "_digit").agg(F.count(F.lit(1)).alias("_n"))
    smaller = F.sum("_n").over(Window.orderBy("_digit").rowsBetween(*earlier))
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(
        "_digit", F.coalesce(smaller, F.lit(0)).alias("_smaller")
    )
    before = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block").rowsBetween(*earlier))
    begins = counts.withColumn("_before", F.coalesce(before, F.lit(0))).join(digits, "_digit").select(
        "_block", "_digit", (F.col("_before") + F.col("_smaller")).alias("_begin")
    )
    within = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_place"))
    placed = rows.withColumn("_within", within).join(begins, ["_block", "_digit"])
    moved = placed.withColumns({"_place": F.col("_begin") + F.col("_within") - 1, "_ordered": F.lit(True)})
    return stored(spark, moved.drop("_block", "_digit", "_within", "_begin"), "sorted")


def resample_documents(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: str = SEED,
) -> DataFrame:
    """Draw documents so that their words resemble those of ``target``.

    ``docs`` needs the columns doc_id (an integer) and text, ``target`` a text; further columns are
    ignored. Returns ``doc_id, n_features, weight, score, rank`` for every row. Of the N rows with at
    least ``min_words`` words, ``percent`` percent are drawn; their rank is 1, 2, ... by score, equal
    scores by doc_id, and null for all others. Null and empty texts have no words and weight 0. Rows
    that repeat a doc_id are scored and drawn each for itself; a null doc_id comes first among equal
    scores. Without documents, nothing is returned; without target texts, rare words weigh most.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    scored = stored(spark, weigh_documents(docs, gains, longest, seed), "scored")
    eligible = F.col("n_words") >= min_words
    some = scored.where(eligible)
    count, top, least = some.agg(F.count(F.lit(1)), F.max("score"), F.min("doc_id")).first()
    keyed = some.withColumns(
        {
            "_below_top": F.lit(top).cast("long") - F.col("score"),
            "_id": F.coalesce(F.col("doc_id") - F.lit(least).cast("long") + 1, F.lit(0)),
        }
    )
    drawn = percent * count // 100
    ranked = radix_rank(spark, keyed, ["_below_top", "_id"]).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))
    )
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns).unionByName(rest.select(*columns))
