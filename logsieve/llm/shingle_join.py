"""Join of documents whose sets of word shingles overlap strongly (Jaccard similarity).

Two documents can only reach the similarity if they share one of the first shingles of their
sets, in any order that all documents follow. Frequent shingles come last in that order, so the
posting lists that suggest candidates stay short. Candidates are then counted by T-occurrence
search: short posting lists are merged, the longest are only probed for documents that can
still reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.frames import components, runs, small_side, stored
from logsieve.llm.texts import SHINGLE_WORDS, distinct, shingles, small_batches

MIN_SIMILARITY = 75  # per cent
FREQUENT = 1 << 16
#: Shingles are counted within parts of this size; those found three times or more are summed up.
COUNTED_SHINGLES = 1 << 20
GROUP_ROWS = 256
#: Members of a posting list are chained in one of so many orders, by classes of similar size.
ORDERS = 8
SIZE_CLASSES = 4


def required_overlap(own: int | np.ndarray, other: int | np.ndarray, percent: int):
    """Least number of shared elements with which two sets of these sizes reach the similarity."""
    return -(-percent * (own + other) // (100 + percent))


def frequent_shingles(docs: DataFrame, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Up to 65,536 shingles found often, the most frequent last.

    They only set the order of shingles, so that a missing one costs time but no result.
    """

    def count(parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(parts))
        heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        counts = np.diff(np.append(heads, len(found)))
        often = counts > 2
        return pa.record_batch(
            {"shingle": found[heads[often]].view(np.int64), "count": counts[often]}
        )

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in small_batches(batches):
            parts.append(np.concatenate(shingles(batch.column("text"), width)))
            if sum(map(len, parts)) > COUNTED_SHINGLES:
                yield count(parts)
                parts = []
        if parts:
            yield count(parts)

    counted = docs.select("text").mapInArrow(repeated, "shingle long, count long")
    top = (
        counted.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "shingle")
        .limit(FREQUENT)
    )
    return np.array([row.shingle for row in top.collect()][::-1], np.int64).view(np.uint64)


def leading_shingles(
    found: np.ndarray, frequent: np.ndarray, ranks: np.ndarray, percent: int
) -> np.ndarray:
    """The first shingles of a sorted set: any similar set shares one of them.

    ``frequent`` is sorted; ``ranks`` are its shingles' places at the end of the order.
    """
    count = len(found) - -(-percent * len(found) // 100) + 1
    if not len(frequent):
        return found[:count]
    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
    often = frequent[at] == found
    rare = found[~often]
    if len(rare) >= count:
        return rare[:count]
    return np.concatenate([rare, found[often][np.argsort(ranks[at[often]])]])[:count]


def set_key(found: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def shingle_sets(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: its set's size and key, and leading shingles once per key and batch."""
    ranks = np.argsort(frequent)
    frequent = frequent[ranks]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, keys, leading, seen = [], [], [], set()
            for values in shingles(batch.column("text"), width):
                found = distinct(values)
                key = set_key(found) if len(found) else None
                new = key is not None and key not in seen
                seen.add(key)
                sizes.append(len(found))
                keys.append(key)
                leading.append(
                    leading_shingles(found, frequent, ranks, percent).view(np.int64) if new else None
                )
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "node": pa.array(keys, pa.int64()),
                    "leading": pa.array(leading, pa.list_(pa.int64())),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n_shingles long, node long, leading array<long>"
    )


def overlaps(query: np.ndarray, others: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """How many elements of ``query`` each other set has, exact where ``needed`` is reached.

    Posting lists of the query's elements over the other sets are split in two: the short ones
    are merged by counting; the longest are probed by binary search, and only for sets that the
    merge left within reach.
    """
    flat = np.concatenate(others)
    owner = np.repeat(np.arange(len(others)), [len(x) for x in others])
    at = np.minimum(np.searchsorted(query, flat), len(query) - 1)
    hit = query[at] == flat
    postings = np.sort(at[hit] * len(others) + owner[hit])
    term, owner = postings // len(others), postings % len(others)
    lengths = np.bincount(term, minlength=len(query))
    skipped = int(needed.min() // (1 + np.log2(lengths.max() + 1)))
    longest = np.argsort(-lengths, kind="stable")[:skipped]
    merged = np.ones(len(query), bool)
    merged[longest] = False
    counts = np.bincount(owner[merged[term]], minlength=len(others))
    near = np.flatnonzero(counts >= needed - skipped)
    if len(near) and len(longest):
        wanted = longest[:, None] * len(others) + near
        place = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
        counts[near] += (postings[place] == wanted).sum(axis=0)
    return counts


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set keys whose sets reach the similarity."""

    def search(group: pa.RecordBatch) -> pa.RecordBatch:
        keys = group.column("b").to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        own = int(np.flatnonzero(keys == group.column("a")[0].as_py())[0])
        sizes = np.array([len(x) for x in found])
        needed = required_overlap(len(found[own]), sizes, percent)
        linked = overlaps(found[own], found, needed) >= needed
        linked[own] = False
        return group.select(["a", "b"]).filter(pa.array(linked))

    def searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["a", "part"]):
            yield search(group)

    numbered = pairs.select(
        "a",
        "b",
        F.floor((F.row_number().over(Window.partitionBy("a").orderBy("b")) - 1) / GROUP_ROWS).alias(
            "part"
        ),
    )
    groups = numbered.union(numbered.select("a", F.col("a").alias("b"), "part").distinct())
    with_sets = groups.join(sets.withColumnRenamed("node", "b"), "b").select(
        "a", "part", "b", "shingles"
    )
    return (
        with_sets.repartition("a", "part")
        .sortWithinPartitions("a", "part")
        .mapInArrow(searches, "a long, b long")
    )


def candidate_sets(spark, docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of all keys in pairs, one row per key."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [distinct(x) for x in shingles(batch.column("text"), width)]
            found = {set_key(x): x.tobytes() for x in found if len(x)}
            yield pa.record_batch(
                {
                    "node": pa.array(found.keys(), pa.int64()),
                    "shingles": pa.array(found.values(), pa.binary()),
                }
            )

    nodes = stored(
        spark, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes"
    )
    return (
        docs.select("text")
        .mapInArrow(whole, "node long, shingles binary")
        .join(small_side(nodes), "node", "left_semi")
        .dropDuplicates(["node"])
    )


def link_similar_documents(
    spark: SparkSession,
    docs: DataFrame,
    percent: int = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Args:
        docs: a table with ``doc_id`` and ``text``; other columns are ignored.
        percent: least Jaccard similarity of two linked documents' shingle sets, in per cent.
        width: words per shingle. Words are split at ASCII white space; A-Z count as a-z.

    Returns:
        One row per row of ``docs``: doc_id, n_shingles (size of its set) and component_id, the
        least doc_id of its group. Equal sets always link. Texts without words, empty and null
        ones form groups of their own. A row without doc_id takes part, and its component_id is
        null only if no row of its group has a doc_id.

    Documents are first chained to their neighbours in each posting list. Only documents that
    this leaves in different groups are then compared pair by pair, so that a group of many
    near copies never yields all its pairs.
    """
    frequent = frequent_shingles(docs, width)
    sets = stored(spark, shingle_sets(docs, frequent, width, percent), "shingle-sets")
    in_list = Window.partitionBy("shingle").orderBy(
        F.floor(F.log2("n_shingles") * SIZE_CLASSES), F.xxhash64("node", F.expr(f"shingle % {ORDERS}")), "node"
    )
    postings = (
        sets.where("leading is not null")
        .select(F.explode("leading").alias("shingle"), "node", "n_shingles")
        .select(
            "*",
            F.lag("node").over(in_list).alias("before"),
            F.lag("n_shingles").over(in_list).alias("n_before"),
            F.lead("node").over(in_list).alias("after"),
        )
        .where("before <> node or (before is null and after is not null)")
    )
    lists = stored(spark, postings.drop("after"), "posting-lists")
    near = lists.where(
        f"100 * least(n_before, n_shingles) >= {percent} * greatest(n_before, n_shingles)"
    )
    # Similar sets share a part of their leading shingles in proportion to their size, and meet as
    # neighbours in one order at least. Rarer neighbours are left to the second search.
    chained = (
        near.groupBy(F.least("before", "node").alias("a"), F.greatest("before", "node").alias("b"))
        .agg(F.count("*").alias("met"), F.first(F.greatest("n_before", "n_shingles")).alias("larger"))
        .where(
            f"met > 1 and {100 * ORDERS * (100 + percent)} * met >= {percent * (100 - percent)} * larger"
        )
        .select("a", "b")
    )
    chained = stored(spark, chained, "pairs")
    links = stored(
        spark, similar(chained, candidate_sets(spark, docs, chained, width), percent), "similar"
    )
    groups = components(spark, links)

    placed = lists.join(small_side(stored(spark, groups, "groups")), "node", "left").select(
        "shingle", "node", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    left, right = placed.alias("l"), placed.alias("r")
    apart = (
        left.join(
            right,
            F.expr(
                "l.shingle = r.shingle and l.component <> r.component and l.node < r.node and 100 * "
                "least(l.n_shingles, r.n_shingles) >= "
                f"{percent} * greatest(l.n_shingles, r.n_shingles)"
            ),
        )
        .groupBy(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
        .agg(
            F.count("*").alias("shared"),
            F.first(F.col("l.n_shingles") + F.col("r.n_shingles")).alias("both"),
            F.first(F.greatest("l.n_shingles", "r.n_shingles")).alias("larger"),
        )
        # Beyond its leading shingles, the larger set has too few to make up for a low count.
        .where(
            f"shared + ceil({percent} * larger / 100) - 1 >= {percent} * both / {100 + percent}"
        )
        .select("a", "b")
        .join(chained, ["a", "b"], "left_anti")
    )
    apart = stored(spark, apart, "pairs")
    if not apart.isEmpty():
        more = similar(apart, candidate_sets(spark, docs, apart, width), percent)
        groups = components(spark, links.union(more))

    members = sets.select("doc_id", "n_shingles", "node").join(
        small_side(stored(spark, groups, "groups")), "node", "left"
    )
    members = members.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "node").alias("class"),
    )
    least = (
        members.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    return members.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
