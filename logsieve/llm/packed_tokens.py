"""Token ids of a corpus in files of fixed-width packed bits.

Every id takes as many bits as the largest id of the vocabulary needs, so that the id at any
place is found without reading those before it. A file holds one row per block of whole
documents, with the number of ids before it and the packed bits.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.texts import small_batches

END_ID = 2
BLOCK_BYTES = 1 << 18
KEPT_WORDS = 400_000
# Unicode white space. The tokenizer splits at least where a word ends; the last white space
# before a word is split off, and a single space stays with the word.
_SPACE = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Letters and then ASCII punctuation without an apostrophe: byte-level tokenizers split such a word
# between the two and nowhere else.
_PLAIN = re.compile(
    r"( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0391-\u03a1\u03a3-\u03c9\u0400-\u0481\u4e00-\u9fa5]+)"
    r"([!-&(-/:-@\[-`{-~]*)"
)
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: The characters that stand for bytes in byte-level vocabularies.
_BYTE_CHARACTERS = {x: x for x in _VISIBLE} | {
    byte: 256 + place for place, byte in enumerate(sorted({*range(256)} - _VISIBLE))
}


def _pattern(token: tokenizers.AddedToken) -> str:
    """What an added token covers in a text: white space too, if it takes that in."""
    found = re.escape(token.content)
    if token.single_word:
        found = rf"(?<!\w){found}(?!\w)"
    return (r"\s*" if token.lstrip else "") + found + (r"\s*" if token.rstrip else "")


class _Words(dict):
    """The ids of words as bytes, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encode(word)
        return found


class Encoder:
    """A byte-level BPE tokenizer that encodes each different word once.

    Words are remembered in two generations. When the newer one is full, it becomes the older one,
    and words not met since then are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        added.sort(key=lambda x: len(x.content), reverse=True)
        self.added = re.compile(f"({'|'.join(map(_pattern, added))})") if added else None
        splits = self.tokenizer.pre_tokenizer
        self.model = self.tokenizer.model
        self.splits_plainly = (
            self.tokenizer.normalizer is None
            and isinstance(splits, tokenizers.pre_tokenizers.ByteLevel)
            and splits.use_regex
            and not splits.add_prefix_space
        )
        self.recent = _Words(self._encode_word)
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Words that are encoded apart; added tokens of the vocabulary stay whole."""
        parts = self.added.split(text) if self.added else [text]
        found = _WORDS.findall(parts[0])
        for token, after in zip(parts[1::2], parts[2::2], strict=True):
            found += [token, *_WORDS.findall(after)]
        return found

    def _encode_word(self, word: str) -> bytes:
        known = self.older.get(word)
        if known is not None:
            return known
        plain = self.splits_plainly and _PLAIN.fullmatch(word)
        if plain and not (self.added and self.added.search(word)):
            if plain[2]:
                return self.recent[plain[1]] + self.recent[plain[2]]
            # The tokenizer would only search this word for places to split it at.
            characters = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            return array("I", [x.id for x in self.model.tokenize(characters)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """Ids of each text followed by ``end_id``."""
        if len(self.recent) > KEPT_WORDS:
            self.older, self.recent = self.recent, _Words(self._encode_word)
        end = array("I", [end_id]).tobytes()
        known = self.recent.__getitem__
        return [np.frombuffer(b"".join([*map(known, self.split(x)), end]), "<u4") for x in texts]


@lru_cache(1)
def load_encoder(path: str) -> Encoder:
    """The tokenizer of the file ``path``, once per process."""
    return Encoder(path)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits``-bit integers one after another, lowest bit first."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    flags = np.unpackbits(octets, axis=1, count=bits, bitorder="little")
    return np.packbits(flags.ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the one at ``start`` on, reading only their bytes."""
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    flags = np.unpackbits(np.frombuffer(data[first:last], np.uint8), bitorder="little")
    flags = flags[start * bits - 8 * first :][: count * bits].reshape(count, bits)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :bits] = flags
    return np.packbits(padded.ravel(), bitorder="little").view("<u4")


def write_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID
) -> int:
    """Encode texts and write their ids to files in ascending order of doc_id.

    Args:
        docs: a table with ``doc_id`` and ``text``; other columns are ignored. Rows with one
            doc_id are ordered by text; rows without doc_id come first. Null and empty texts
            have the end id only.
        tokenizer: file of a byte-level BPE tokenizer. It is sent to all executors.
        path: a new folder for Parquet files with a row per block: part and start (its place:
            parts follow each other, start counts the ids before it in its part), the ids of
            its documents, how many token ids each has, and the packed token ids.
        end_id: id put after each document.

    Returns:
        The bits per token id, which readers need.
    """
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    size = tokenizers.Tokenizer.from_file(tokenizer).get_vocab_size()
    bits = max(size - 1, end_id).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(name))
        start = 0
        for batch in small_batches(batches, size=BLOCK_BYTES):
            found = encoder.encode([x or "" for x in batch.column("text").to_pylist()], end_id)
            ids = np.concatenate(found)
            yield pa.record_batch(
                {
                    "part": batch.column("part")[:1],
                    "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id")], pa.list_(pa.int64())),
                    "counts": pa.array([[len(x) for x in found]], pa.list_(pa.int64())),
                    "packed": pa.array([pack(ids, bits)], pa.binary()),
                }
            )
            start += len(ids)

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(
            blocks, "part int, start long, doc_ids array<long>, counts array<long>, packed binary"
        )
        .write.parquet(path)
    )
    return bits


def read_tokens(spark: SparkSession, path: str, bits: int) -> DataFrame:
    """Read written token ids back: doc_id, start and ids of each document.

    ``start`` is the number of ids of all documents before it, in all files.
    """
    written = spark.read.parquet(path)
    # One row per written part, so that the running sum over all of them stays small.
    sizes = written.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["counts"])
                ids = unpack(row["packed"], bits, 0, int(ends[-1])).view(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["first"] + row["start"] + ends - row["counts"],
                        "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids),
                    }
                )

    return written.join(F.broadcast(firsts), "part").mapInArrow(
        documents, "doc_id long, start long, ids array<int>"
    )
