"""Compression of vectors to short codes: each part of a vector becomes the number of a similar one.

Components are integers after scaling, and few different ones occur in one place of a vector. So
vectors are kept as dictionary codes, per block of rows and dimension. To compare a block with a
codebook, the squared differences of every dictionary value to all entries are tabulated once; the
distance of a part is then a sum of table rows picked by its codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.frames import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger components count as this much, so that squared distances fit 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 4096
#: Rows whose distances are summed up at once, so that these stay in the processor's cache.
STEP_ROWS = 256

_BLOCKS = "ids array<long>, labels array<{label}>, sizes array<int>, values binary, codes binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite components only."""
    bad = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    return vectors.select("vec_id", "embedding", "label").where((F.size("embedding") > 0) & ~bad)


def whole_numbers(flat: np.ndarray) -> np.ndarray:
    """Components times 1024, rounded down."""
    scaled = np.floor(flat.astype(np.float64) * SCALE)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def encode_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors as dictionary codes, one row per block.

    ``values`` holds the different integers of each dimension one after the other, ``sizes`` how
    many there are, and ``codes`` a 16-bit index per dimension and row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                columns = whole_numbers(flat).reshape(-1, width).T
                found = [np.unique(x, return_inverse=True) for x in columns]
                rows = pa.array([0, batch.num_rows], pa.int32())
                yield pa.record_batch(
                    {
                        "ids": pa.ListArray.from_arrays(rows, batch.column("vec_id")),
                        "labels": pa.ListArray.from_arrays(rows, batch.column("label")),
                        "sizes": pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                        "values": [np.concatenate([values for values, _ in found]).tobytes()],
                        "codes": [np.stack([codes for _, codes in found]).astype(np.uint16).tobytes()],
                    }
                )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, _BLOCKS.format(label=label))


@dataclass
class Block:
    """One row of :func:`encode_blocks`, unpacked."""

    values: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, row: int) -> Block:
        sizes = batch.column("sizes")[row].values.to_numpy()
        values = np.frombuffer(batch.column("values")[row].as_py(), np.int64)
        codes = np.frombuffer(batch.column("codes")[row].as_py(), np.uint16)
        return cls(np.split(values, np.cumsum(sizes)[:-1]), codes.reshape(len(sizes), -1))

    def nearest(self, part: int, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry of ``book`` to a part of each vector.

        Of equally near entries, the first one counts.
        """
        width = book.shape[1]
        begin = part * width
        reach = max(int(np.abs(x).max()) for x in self.values[begin : begin + width]) + int(np.abs(book).max())
        kind = np.int32 if reach * reach * width < 1 << 31 else np.int64
        tables = [
            np.square(self.values[begin + d][:, None] - book[None, :, d]).astype(kind) for d in range(width)
        ]
        rows = self.codes.shape[1]
        index, distance = np.empty(rows, np.int64), np.empty(rows, np.int64)
        for start in range(0, rows, STEP_ROWS):
            step = slice(start, start + STEP_ROWS)
            total = tables[0][self.codes[begin, step]]
            for d in range(1, width):
                total += tables[d][self.codes[begin + d, step]]
            index[step] = total.argmin(axis=1)
            distance[step] = total[np.arange(len(total)), index[step]]
        return index, distance


def improve_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of the parts nearest to it, rounded down.

    Each task returns one row per entry with the sums of its parts. Entries without parts stay.
    """
    parts, entries, width = books.shape

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros(books.shape, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.unpack(batch, row)
                for part in range(parts):
                    index, _ = block.nearest(part, books[part])
                    counts[part] += np.bincount(index, minlength=entries)
                    for d in range(width):
                        values = block.values[part * width + d][block.codes[part * width + d]]
                        # Sums of a block stay below 2^53, where doubles are exact.
                        added = np.bincount(index, weights=values, minlength=entries)
                        sums[part, :, d] += added.astype(np.int64)
        used = np.flatnonzero(counts.ravel())
        yield pa.record_batch(
            {
                "entry": pa.array(used, pa.int64()),
                "n": pa.array(counts.ravel()[used], pa.int64()),
                "sums": pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64())),
            }
        )

    found = blocks.mapInArrow(sum_up, "entry long, n long, sums array<long>").groupBy("entry").agg(
        F.sum("n"), *[F.sum(F.col("sums")[d]) for d in range(width)]
    )
    improved = books.reshape(-1, width).copy()
    for entry, count, *sums in found.collect():
        improved[entry] = [x // count for x in sums]
    return improved.reshape(books.shape)


def assign_codes(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector; a code has two hex digits per part."""
    digits = np.array([f"{x:02x}" for x in range(ENTRIES)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.unpack(batch, row)
                found = [block.nearest(part, book) for part, book in enumerate(books)]
                code = digits[found[0][0]]
                for index, _ in found[1:]:
                    code = np.char.add(code, digits[index])
                yield pa.record_batch(
                    {
                        "vec_id": batch.column("ids")[row].values,
                        "label": batch.column("labels")[row].values,
                        "code": pa.array(code.tolist(), pa.string()),
                        "error": pa.array(sum(distance for _, distance in found), pa.int64()),
                    }
                )

    label = blocks.schema["labels"].dataType.elementType.simpleString()
    return blocks.mapInArrow(assign, f"vec_id long, label {label}, code string, error long")


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all usable vectors, and the codebooks (part, entry, component).

    ``vectors`` needs the columns vec_id, embedding and label; others are ignored. The frame holds
    ``vec_id, label, code, error``. Vectors that are null or empty, or hold a null or non-finite
    component, are dropped, and so are those of another length than the one with the least vec_id.
    That length must be a multiple of ``parts``. Repeated rows are coded like others. Codebooks start
    from the vectors with the 256 least vec_ids, so they are the same in every run. Without usable
    vectors there are no codes, and the codebooks are empty.

    The driver holds the codebooks only: 256 vectors, however many there are to compress.
    """
    usable = usable_vectors(vectors)
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = usable.select("vec_id", "embedding").orderBy(*order).limit(1).collect()
    width = len(first[0].embedding) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == width)
    seeds = usable.select("vec_id", "embedding").orderBy(*order).limit(ENTRIES).collect()
    start = whole_numbers(np.array([x.embedding for x in seeds]).reshape(-1, width))
    books = start.reshape(-1, parts, width // parts).swapaxes(0, 1)
    blocks = stored(spark, encode_blocks(usable, width), "vector-blocks")
    if seeds:
        for _ in range(rounds):
            books = improve_codebooks(blocks, books)
    return assign_codes(blocks, books), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
