"""Words and word shingles of whole Arrow batches of texts, computed with numpy.

Functions here take a batch of texts at once: the texts are laid end to end as bytes, and words
are found, hashed and combined to shingles without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5
KEPT_POWERS = SLICE_BYTES * 5 // 4

_WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Which bytes belong to words that are split at ASCII white space.
SPACED_WORDS = ~_WHITE_SPACE

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# A random 64-bit code per byte. In the folded ones, capital and small ASCII letters share a code.
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or a single row.

    At the end, memory that Arrow keeps for later goes back to the system: the process may wait for
    its next task while others need the memory.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each followed by a newline, and where each begins; null is empty.

    The second array has one more entry than there are texts: the total length.
    """
    wide = pc.fill_null(column.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(wide, pa.scalar("", wide.type), pa.scalar("\n", wide.type))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][: len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(
    data: np.ndarray, bounds: np.ndarray, wordlike: np.ndarray = SPACED_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word."""
    inside = wordlike[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        change = np.concatenate([[0], change])
    starts, ends = change[::2], change[1::2]
    return starts, ends, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and its inverse. Those for a very long text are not kept."""
    if len(_powers["up"]) >= length:
        return _powers["up"], _powers["down"]
    found = []
    for factor in (_MULTIPLIER, _INVERSE):
        steps = np.full(length, factor, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps, dtype=np.uint64))
    if length <= KEPT_POWERS:
        _powers.update(up=found[0], down=found[1])
    return found[0], found[1]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """A 64-bit hash per byte span; with ``fold_case``, A-Z count as a-z."""
    codes = _FOLDED if fold_case else _CODES
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on, as far as there are so many."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    count = len(data) - size + 1
    values = (sums[size:] - sums[:count]) * down[:count]
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])]


def shingles(column: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Hashes of each text's runs of ``width`` words, in text order.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data, bounds = flat_bytes(column)
    starts, ends, first = find_words(data, bounds)
    words = span_hashes(data, starts, ends, fold_case=True)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for step in range(width):
        runs = runs * _MULTIPLIER + words[step : step + len(runs)]
    runs = mix(runs)
    found = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= width:
            found.append(runs[begin : end - width + 1])
        elif end > begin:
            short = np.zeros(1, np.uint64)
            for word in words[begin:end]:
                short = short * _MULTIPLIER + word
            found.append(mix(short + np.uint64(end - begin)))
        else:
            found.append(runs[:0])
    return found
