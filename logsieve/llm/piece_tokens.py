"""Encoding and decoding of texts with a SentencePiece BPE vocabulary, many words at a time.

No piece spans a word's start, so each different word is encoded once per batch: all its
characters lie in one flat array, and in every round each word merges its best pair, the leftmost
of equals, until no word has a pair left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.texts import small_batches

SPACE = "▁"
KEPT_WORDS = 150_000
_WORDS = re.compile(r"\n| *[^ \n]+| +")
_NONE = np.int64(1 << 62)


class Pieces:
    """The vocabulary of a BPE model with byte fallback, and its merges as sorted arrays."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        normal = [
            i
            for i in range(len(names))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self.ids = {names[i]: i for i in normal}
        self.first_byte = model.piece_to_id("<0x00>")
        self.surface = [x.replace(SPACE, " ").encode() for x in names]
        for i in range(len(names)):
            if model.is_byte(i):
                self.surface[i] = bytes([i - self.first_byte])
            elif model.is_control(i):
                self.surface[i] = b""
            elif model.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        letters = sorted({c for name in self.ids for c in name} - self.ids.keys())
        self.symbols = self.ids | {c: len(names) + k for k, c in enumerate(letters)}
        self.width = len(names) + len(letters) + 1
        scores = sorted({model.get_score(i) for i in normal}, reverse=True)
        rank = {score: k for k, score in enumerate(scores)}
        merges = {}
        for name, made in self.ids.items():
            for cut in range(1, len(name)):
                left, right = self.symbols.get(name[:cut]), self.symbols.get(name[cut:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = (rank[model.get_score(made)], made)
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[x][0] for x in self.pairs.tolist()], np.int64)
        self.made = np.array([merges[x][1] for x in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting piece of pairs of symbols; pairs that do not merge rank last."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        hit = self.pairs[at] == wanted
        return np.where(hit, self.ranks[at], _NONE), self.made[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word; ``word`` gives each symbol's word, ascending."""
        rank, made = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], made[inner] = self._find(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, heads)
            sizes = np.diff(np.append(heads, len(word)))
            finished = np.repeat(best == _NONE, sizes)
            if finished.any():
                done.append((symbols[finished], word[finished]))
                symbols, word, rank, made = (x[~finished] for x in (symbols, word, rank, made))
                sizes, best = sizes[best != _NONE], best[best != _NONE]
                if not len(symbols):
                    break
            lowest = np.flatnonzero(rank == np.repeat(best, sizes))
            at = lowest[np.append(True, word[lowest][1:] != word[lowest][:-1])]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank, made = (x[keep] for x in (symbols, word, rank, made))
            at = at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[at] = _NONE
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], made[changed] = self._find(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their ids as packed 32-bit integers."""
        letters = "".join(words).replace(" ", SPACE)
        codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
        different, at = np.unique(codes, return_inverse=True)
        # A character of no piece gets a symbol below zero, which no pair contains.
        table = [self.symbols.get(chr(c), -1 - int(c)) for c in different]
        sizes = [len(x) for x in words]
        symbols, word = self.merge(
            np.array(table, np.int64)[at], np.repeat(np.arange(len(words)), sizes)
        )
        ends = np.searchsorted(word, np.arange(1, len(words) + 1))
        odd = np.unique(word[(symbols < 0) | (symbols >= len(self.surface))]).tolist()
        packed, start = symbols.astype("<i4").tobytes(), 0
        for text, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[text] = packed[start:end]
            start = end
        names = {v: k for k, v in self.symbols.items() if v >= len(self.surface)}
        for k in odd:
            ids: list[int] = []
            for symbol in symbols[ends[k - 1] if k else 0 : ends[k]].tolist():
                if 0 <= symbol < len(self.surface):
                    ids.append(symbol)
                else:
                    letter = names[symbol] if symbol >= 0 else chr(-1 - symbol)
                    ids += [self.first_byte + b for b in letter.encode()]
            self.known[words[k]] = np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, without begin and end marks."""
        split = [_WORDS.findall(" " + x.replace(SPACE, " ")) if x else [] for x in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = {word for words in split for word in words} - self.known.keys()
        if new:
            self.learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), "<i4") for x in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the space put before the first word goes."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode(errors="replace")


@lru_cache(1)
def load_pieces(path: str) -> Pieces:
    """The vocabulary of the model file ``path``, once per process."""
    return Pieces(path)


def encode_documents(spark: SparkSession, docs: DataFrame, model: str) -> DataFrame:
    """Encode texts to piece ids and decode these again.

    Args:
        docs: a table with ``doc_id`` and ``text``; other columns are ignored.
        model: file of a SentencePiece BPE model with byte fallback and no text normalization.
            It is sent to all executors.

    Returns:
        One row per row of ``docs``: doc_id, ids (without begin and end marks) and decoded, the
        text that the ids stand for. Null and empty texts have no ids and decode to ''. U+2581
        decodes to a space.
    """
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(SparkFiles.get(name))
        for batch in small_batches(batches):
            found = pieces.encode([x or "" for x in batch.column("text").to_pylist()])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "ids": pa.array(found, pa.list_(pa.int32())),
                    "decoded": pa.array([pieces.decode(x) for x in found], pa.string()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )
