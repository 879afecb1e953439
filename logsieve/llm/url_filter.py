"""Allow and block lists for URLs, kept as a file of sorted digests.

The file holds the 64-bit digests of all entries in order, and the entries themselves. A lookup
searches the digests of everything an URL could match by bisection, and compares the full entry
before it counts, so that two entries with one digest are never mixed up.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z as a-z) and path of an URL; both are empty without ``://``."""
    rest = (url or "").partition("://")[2]
    end = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_SMALL), slash + path


def write_filter(path: str, entries: Iterable[str]) -> None:
    """Write entries (``host`` or ``host/path``, lower-case host) as a digest file."""
    keys = sorted({x.encode() for x in entries}, key=xxhash.xxh64_intdigest)
    lengths = sorted({len(x.decode().partition("/")[2]) + (b"/" in x) for x in keys})
    with open(path, "wb") as out:
        np.array([len(keys), len(lengths), *lengths], "<u8").tofile(out)
        np.array([xxhash.xxh64_intdigest(x) for x in keys], "<u8").tofile(out)
        np.cumsum([0, *map(len, keys)]).astype("<u8").tofile(out)
        out.write(b"".join(keys))


class UrlFilter:
    """A digest file, mapped into memory."""

    def __init__(self, path: str):
        count, kinds = (int(x) for x in np.fromfile(path, "<u8", 2))
        data = np.memmap(path, np.uint8, "r")
        numbers = data[: 8 * (3 + kinds + 2 * count)].view("<u8")
        self.path_lengths = numbers[2 : 2 + kinds].tolist()
        self.digests = numbers[2 + kinds :][:count]
        self.offsets = numbers[2 + kinds + count :]
        self.entries = data[8 * len(numbers) :]

    def longest(self, urls: list[tuple[str, str]]) -> list[str | None]:
        """The longest entry that fits each (host, path): its host or a parent, and path start."""
        keys, owner = [], []
        for row, (host, path) in enumerate(urls):
            while host:
                for length in self.path_lengths:
                    if length <= len(path):
                        keys.append((host + path[:length]).encode())
                        owner.append(row)
                host = host.partition(".")[2]
        best: list[str | None] = [None] * len(urls)
        digests = np.array([xxhash.xxh64_intdigest(x) for x in keys], np.uint64)
        place = np.searchsorted(self.digests, digests)
        end = np.searchsorted(self.digests, digests, side="right")
        for k in np.flatnonzero(place < end).tolist():
            for at in range(place[k], end[k]):
                entry = self.entries[int(self.offsets[at]) : int(self.offsets[at + 1])].tobytes()
                found = entry.decode()
                if entry == keys[k] and len(found) > len(best[owner[k]] or ""):
                    best[owner[k]] = found
        return best


@lru_cache(4)
def load_filter(path: str) -> UrlFilter:
    """The filter file ``path``, mapped once per process."""
    return UrlFilter(path)


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: dict[str, str], blocked: Iterable[str]
) -> DataFrame:
    """Decide for each page whether its URL is allowed.

    Args:
        pages: a table with ``page_id`` and ``url``; other columns are ignored.
        rules: verdict (allow or block) by ``host/path``. A rule fits its host and all subdomains
            if the path starts with the rule's; the longest decides.
        blocked: hosts, or hosts with a path, that are blocked where no rule fits.

    Returns:
        One row per row of ``pages``: page_id, host, path, rule (the one that decided, or null)
        and verdict. Null URLs and those without ``://`` have an empty host and are allowed.
    """
    folder = tempfile.mkdtemp(prefix="url-filter-")  # Spark sends the files on to the executors
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    names = [f"{kind}-{uuid.uuid4().hex}" for kind in ("rules", "blocked")]
    for name, entries in zip(names, (rules, blocked), strict=True):
        write_filter(os.path.join(folder, name), entries)
        spark.sparkContext.addFile(os.path.join(folder, name))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rule, listed = (load_filter(SparkFiles.get(name)) for name in names)
        for batch in batches:
            urls = [split_url(x) for x in batch.column("url").to_pylist()]
            found = by_rule.longest(urls)
            other = ["block" if x else "allow" for x in listed.longest(urls)]
            yield pa.record_batch(
                {
                    "page_id": batch.column("page_id"),
                    "host": pa.array([x[0] for x in urls], pa.string()),
                    "path": pa.array([x[1] for x in urls], pa.string()),
                    "rule": pa.array(found, pa.string()),
                    "verdict": pa.array(
                        [rules[x] if x else y for x, y in zip(found, other, strict=True)]
                    ),
                }
            )

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )
