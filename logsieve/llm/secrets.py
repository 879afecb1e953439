"""Search for passwords, keys and other random strings in texts, with column functions only.

Known forms are found by their patterns. Other long strings are scored by two Markov models of
neighbouring characters, one of random strings and one of ordinary words: a string is reported if
the first explains it better.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms in order of rank: name and pattern.
VALUE = "[A-Za-z0-9+/_.=-]+"
NAMED = f"((?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?)({VALUE})"
FORMS = {
    "assign": NAMED,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "random": "[A-Za-z0-9+/_=-]{20,}",
}
MIN_VALUE = 12
#: Characters that the models tell apart; all others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = len(ALPHABET) + 1
#: Least average log-likelihood ratio per pair of characters.
MIN_RATIO = 0.7
#: Added to the count of each pair, so that unseen ones keep a small probability.
SMOOTHING = 0.05
SAMPLE_TEXTS = 500
SAMPLE_STRINGS = 2000


def labelled_strings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Samples for the models: (value, is_random).

    Random strings are digests of numbers in three notations; ordinary ones are the words of the
    documents with 500 ids, chosen by a hash.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = spark.range(SAMPLE_STRINGS).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)), F.upper(F.substring(digest, 1, 24))))
    )
    # Ids are drawn first, so that no text leaves its task for the draw.
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    words = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.explode(F.regexp_extract_all("text", F.lit("([A-Za-z0-9_-]{4,})"), 1)))
    return random.toDF("value").withColumn("is_random", F.lit(True)).union(
        words.toDF("value").withColumn("is_random", F.lit(False))
    )


def _pair(value: Column, at: Column) -> Column:
    """Number of the pair of characters that begins at position ``at``, from 1."""
    first, second = (F.instr(F.lit(ALPHABET), F.substr(value, at + k, F.lit(1))) for k in (0, 1))
    return first * CLASSES + second


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random against ordinary strings for each pair of characters."""
    pairs = samples.where("length(value) > 1").select(
        "is_random",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length("value") - 1), lambda at: _pair(F.col("value"), at)
            )
        ).alias("pair"),
    )
    # At most one row per pair of characters and class reaches the driver.
    counts = {(r.is_random, r.pair): r[2] for r in pairs.groupBy("is_random", "pair").count().collect()}
    models = []
    for kind in (True, False):
        seen = [counts.get((kind, k), 0) + SMOOTHING for k in range(CLASSES * CLASSES)]
        total = sum(seen)
        models.append([math.log(x / total) for x in seen])
    return [a - b for a, b in zip(*models, strict=True)]


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: structs of value, start and end in characters."""
    values = F.regexp_extract_all(text, F.lit(f"(?:{pattern})"), F.lit(0))
    between = F.split(text, f"(?:{pattern})", -1)
    empty = F.expr("cast(array() as array<struct<value:string,start:int,end:int>>)")

    def add(found: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1)).end, F.lit(0)) + F.length(pair.before)
        item = F.struct(
            pair.value.alias("value"), start.alias("start"), (start + F.length(pair.value)).alias("end")
        )
        return F.concat(found, F.array(item))

    paired = F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("before"))
    return F.when(text.rlike(pattern), F.aggregate(paired, empty, add)).otherwise(empty)


def _spans(found: Column, rank: int) -> Column:
    return F.transform(
        found, lambda x: F.struct(x.start.alias("start"), F.lit(rank).alias("rank"), x.end.alias("end"))
    )


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Find secrets in texts.

    Args:
        docs: any table with a column ``text``.
        ratios: the models, from ``train_markov``.

    Returns:
        ``docs`` with a column ``secret_spans`` added or replaced: an array of (start, rank, end)
        in characters, end exclusive, ordered by start and rank. Ranks 0 to 3 are the forms
        assign, access, hex and random. Spans of different forms may overlap, but random ones
        overlap no other. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    # Read from one text literal, which the optimizer turns into an array once.
    model = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    named = F.filter(
        _matches(text, NAMED),
        lambda x: F.length(F.regexp_extract(x.value, NAMED, 2)) >= MIN_VALUE,
    )
    known = F.concat(
        _spans(named, 0),
        _spans(_matches(text, FORMS["access"]), 1),
        _spans(_matches(text, FORMS["hex"]), 2),
    )

    def is_random(item: Column) -> Column:
        total = F.aggregate(
            F.sequence(F.lit(1), F.length(item.value) - 1),
            F.lit(0.0),
            lambda sum_, at: sum_ + F.get(model, _pair(item.value, at)),
        )
        return total >= MIN_RATIO * (F.length(item.value) - 1)

    others = F.filter(
        F.filter(_matches(text, FORMS["random"]), is_random),
        lambda x: ~F.exists("_known", lambda y: (y.start < x.end) & (x.start < y.end)),
    )
    return (
        docs.withColumn("_known", known)
        .withColumn("secret_spans", F.array_sort(F.concat("_known", _spans(others, 3))))
        .drop("_known")
    )


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span replaced by ``mask``; overlapping spans give one mask."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(
            F.when(
                (span.start >= state.at), F.concat(state.done, before, F.lit(mask))
            ).otherwise(state.done).alias("done"),
            F.greatest(state.at, span.end).alias("at"),
        )

    return F.aggregate(
        spans, start, step, lambda state: F.concat(state.done, F.substr(text, state.at + 1))
    )
