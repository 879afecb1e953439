"""Toxicity of texts from averaged character n-gram embeddings.

Each word is seen as its n-grams, so that a misspelling shares most of its parts with the word it
hides. A text is the average of its n-grams' vectors, and a linear softmax on it gives the score;
vectors and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.texts import distinct, find_words, flat_bytes, small_batches, span_hashes

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
MAX_SAMPLE = 4000
EPOCHS = 12
BATCH = 32
RATE = 10.0
#: Training leaves out n-grams in fewer texts than this, or in more than this share of both kinds.
MIN_TEXTS = 5
MAX_SHARE = 0.2
#: A few words decide about texts of hundreds, so averages are small; this brings them to scale.
SCALE = 300.0
#: Every text is averaged together with so many n-grams of weight zero, which steadies short ones.
NEUTRAL = 500

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


class Grams:
    """The different words of each text of a batch, and the n-grams of each word.

    ``text`` and ``word`` are pairs: text has word. ``bucket`` and ``owner``: owner has n-gram.
    """

    def __init__(self, column: pa.Array):
        data, bounds = flat_bytes(column)
        starts, ends, first = find_words(data, bounds, _LETTERS)
        hashes = span_hashes(data, starts, ends, fold_case=True)
        _, at, number = np.unique(hashes, return_index=True, return_inverse=True)
        text = np.repeat(np.arange(len(column)), np.diff(first))
        pairs = distinct(text * max(1, len(at)) + number)
        self.text, self.word = pairs // max(1, len(at)), pairs % max(1, len(at))
        # The different words side by side, each with a border before and after it.
        starts, sizes = starts[at], ends[at] - starts[at] + 2
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(at)), sizes)
        place = np.arange(len(owner)) - begin[owner]
        border = (place == 0) | (place == sizes[owner] - 1)
        letters = np.where(border, 32, _SMALL[data[np.minimum(starts[owner] + place, len(data)) - 1]])
        buckets, owners = [], []
        for size in GRAM_SIZES:
            fits = np.flatnonzero(place + size <= sizes[owner])
            value = np.full(len(fits), size, np.uint32)
            for step in range(size):
                value = (value ^ letters[fits + step].astype(np.uint32)) * np.uint32(0x01000193)
            buckets.append((value ^ (value >> np.uint32(15))) & np.uint32(BUCKETS - 1))
            owners.append(owner[fits])
        self.bucket, self.owner = np.concatenate(buckets).astype(np.int64), np.concatenate(owners)
        self.texts, self.words = len(column), len(at)
        counts = np.bincount(self.owner, minlength=self.words)
        self.counts = NEUTRAL + np.bincount(self.text, counts[self.word], self.texts)

    def averages(self, weights: np.ndarray) -> np.ndarray:
        """Each text's average n-gram weight, scaled."""
        per_word = np.bincount(self.owner, weights[self.bucket], self.words)
        return SCALE * np.bincount(self.text, per_word[self.word], self.texts) / self.counts

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, bucket and scaled share of each n-gram, ordered by text."""
        order = np.argsort(self.owner, kind="stable")
        ends = np.searchsorted(self.owner[order], np.arange(self.words + 1))
        sizes = np.diff(ends)[self.word]
        text = np.repeat(self.text, sizes)
        skip = np.repeat(ends[self.word] - (np.cumsum(sizes) - sizes), sizes)
        bucket = self.bucket[order[np.arange(len(text)) + skip]]
        pairs, counts = np.unique(text * BUCKETS + bucket, return_counts=True)
        text = pairs // BUCKETS
        return text, pairs % BUCKETS, SCALE * counts / self.counts[text]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit n-gram vectors and a softmax over two classes to labelled texts.

    Returns one weight per n-gram bucket and a bias: a text's log-odds are the bias plus its
    scaled average weight, since the softmax is linear in the vectors.
    """
    parts, before = [], 0
    for batch in small_batches(iter([pa.record_batch({"text": texts})])):
        text, bucket, share = Grams(batch.column("text")).shares()
        parts.append(
            ((text + before).astype(np.int32), bucket.astype(np.int32), share.astype(np.float32))
        )
        before += batch.num_rows
    text, bucket, share = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    found = np.bincount(bucket, minlength=BUCKETS)
    toxic = np.bincount(bucket, labels[text], BUCKETS)
    rare = (toxic <= MAX_SHARE * labels.sum()) | (found - toxic <= MAX_SHARE * (1 - labels).sum())
    common = ((found >= MIN_TEXTS) & rare)[bucket]
    text, share = text[common], share[common]
    used = np.flatnonzero(np.bincount(bucket[common], minlength=BUCKETS))
    bucket = np.searchsorted(used, bucket[common]).astype(np.int32)
    first = np.searchsorted(text, np.arange(len(labels) + 1))
    random = np.random.default_rng(seed)
    values = [
        random.normal(0, 0.1, (len(used), DIMENSIONS)),
        random.normal(0, 0.1, (DIMENSIONS, 2)),
        np.zeros(2),
    ]
    rates = [RATE, 0.05, 0.05]
    squares: list = [1e-8, np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)]
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            at = np.concatenate([np.arange(first[k], first[k + 1]) for k in chosen])
            owner = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
            grams, shares = bucket[at], share[at]
            hidden = _sums(owner, values[0][grams] * shares[:, None], len(chosen))
            odds = hidden @ values[1] + values[2]
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            back = (error @ values[1].T)[owner] * shares[:, None]
            slopes = [_sums(grams, back, len(used)), hidden.T @ error, error.sum(axis=0)]
            for k, slope in enumerate(slopes):
                # One step size for all vectors: rare n-grams then can't learn single texts.
                squares[k] += slope**2 if k else (slope**2).sum()
                values[k] -= rates[k] * slope / np.sqrt(squares[k])
    weights = np.zeros(BUCKETS)
    weights[used] = values[0] @ (values[1][:, 1] - values[1][:, 0])
    return weights, float(values[2][1] - values[2][0])


def _sums(group: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(group, column, size) for column in rows.T], axis=1)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_SAMPLE) -> DataFrame:
    """Texts with their labels, at most ``most`` of them, chosen by a hash of doc_id."""
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").cast("long"), "toxic")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_SAMPLE) -> DataFrame:
    """Score texts for toxicity with a model trained on labelled ones.

    Args:
        docs: a table with ``doc_id`` and ``text``; other columns are ignored.
        labels: a table with ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored) for some
            of the documents.
        most: number of labelled documents that the model is trained on, at most.

    Returns:
        One row per row of ``docs``: doc_id and score, between 0 and 1. Null and empty texts get
        the score of a text without known n-grams; without labels of both kinds, all scores are next to 0.
    """
    sample = labelled_sample(docs, labels, most).orderBy("doc_id").toArrow()
    known = sample.column("toxic").to_numpy()
    weights, bias = np.zeros(BUCKETS), -np.inf
    if len(np.unique(known)) == 2:
        weights, bias = train(sample.column("text").combine_chunks(), known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            odds = np.clip(bias + Grams(batch.column("text")).averages(weights), -700, 700)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-odds))}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double"
    )
