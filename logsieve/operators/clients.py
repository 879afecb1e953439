"""Operators over client addresses and request paths: scans, failing folders and pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds that a client's requests are counted together.
SPAN_SECONDS = 3600
#: Requested path of a message: from a slash after a space up to white space or a query.
PATH_PATTERN = " (/[^? \t\n\x0B\f\r]*)"

_ADDRESS = r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])"
#: IPv4 addresses anywhere, and whatever else stands for the client in ``[client ...]``.
ADDRESS_PATTERN = rf"{_ADDRESS}|(?<=\[client )(?![^\] ]*{_ADDRESS})[^\] ]+(?=\])"


def request_path(content: Column | str) -> Column:
    """The first path in a message; null without one."""
    content = F.col(content) if isinstance(content, str) else content
    found = F.regexp_extract(content, PATH_PATTERN, 1)
    return F.when(found != "", found)


def scanning_clients(requests: DataFrame) -> DataFrame:
    """Each client's busiest hour by different paths: ``client, peak_paths, peak_at, n, hosts``.

    ``requests`` holds ``client, path, host, event_time``, one row per line. The hour may begin at any
    second. A path counts from a request on until an hour has passed without another one; where such
    stretches begin and end, the number of paths changes by one. The changes are summed up within
    clock hours first, so that a busy client's requests never meet in one task.
    """
    second = F.unix_timestamp(F.col("event_time").cast("timestamp"))
    seen = requests.select("client", "path", second.alias("t")).distinct()
    times = Window.partitionBy("client", "path").orderBy("t")
    apart = seen.withColumns({"_before": F.lag("t").over(times), "_after": F.lead("t").over(times)})
    begins = F.when(F.col("_before").isNull() | (F.col("t") - F.col("_before") >= SPAN_SECONDS), F.col("t"))
    ends = F.when(F.col("_after").isNull() | (F.col("_after") - F.col("t") >= SPAN_SECONDS), F.col("t") + SPAN_SECONDS)
    changes = apart.select(
        "client",
        F.inline(
            F.array(
                F.struct(begins.alias("t"), F.lit(1).alias("change")),
                F.struct(ends.alias("t"), F.lit(-1).alias("change")),
            )
        ),
    ).where("t is not null").groupBy("client", "t").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("_hour", F.floor(F.col("t") / 3600))
    within = Window.partitionBy("client", "_hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    hours = changes.withColumn("_paths", F.sum("change").over(within)).groupBy("client", "_hour").agg(
        F.sum("change").alias("_change"), F.max(F.struct("_paths", (-F.col("t")).alias("t"))).alias("_peak")
    )
    earlier = Window.partitionBy("client").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_change").over(earlier), F.lit(0)) + F.col("_peak._paths")
    peaks = (
        hours.select("client", F.struct(total.alias("paths"), F.col("_peak.t").alias("t")).alias("_peak"))
        .groupBy("client")
        .agg(F.max("_peak").alias("_peak"))
        .select("client", F.col("_peak.paths").alias("peak_paths"), (-F.col("_peak.t")).alias("_at"))
    )
    inside = (F.col("_t") > F.col("_at") - SPAN_SECONDS) & (F.col("_t") <= F.col("_at"))
    return (
        requests.select("client", "host", "event_time", second.alias("_t"))
        .join(peaks, "client")
        .where(inside)
        .groupBy("client", "peak_paths")
        .agg(
            F.max("event_time").alias("peak_at"),
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("host").alias("hosts"),
        )
    )


def folder_errors(errors: DataFrame) -> DataFrame:
    """Errors rolled up the folder tree: ``folder, n, paths, clients, last_error``.

    ``errors`` holds ``path, client, event_time``, one row per error line. Equal paths of a client
    become one row before they are spread over their folders, all leading parts that end in '/'.
    """
    requests = errors.groupBy("path", "client").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last_error")
    )
    parts = F.split("path", "/")
    # The part after the last slash is a file, or empty.
    depth = F.sequence(F.lit(1), F.size(parts) - 1)
    folders = F.transform(depth, lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
    return requests.select("*", F.explode(folders).alias("folder")).groupBy("folder").agg(
        F.sum("n").alias("n"),
        F.countDistinct("path").alias("paths"),
        F.countDistinct("client").alias("clients"),
        F.max("last_error").alias("last_error"),
    )


def pseudonym(address: Column, secret: str) -> Column:
    """'ip-' and 32 hex digits that only holders of ``secret`` can compute from the address."""
    inner = F.sha2(F.concat(F.lit(secret), F.lit("\n"), address), 256)
    return F.concat(F.lit("ip-"), F.left(F.sha2(F.concat(F.lit(secret), inner), 256), F.lit(32)))


def hide_addresses(line: Column | str, secret: str) -> tuple[Column, Column]:
    """The line with a pseudonym for every client address, and the number of addresses."""
    line = F.col(line) if isinstance(line, str) else line
    found = F.regexp_extract_all(line, F.lit(ADDRESS_PATTERN), F.lit(0))
    # One piece more than addresses; the last one is followed by nothing.
    pieces = F.zip_with(
        F.split(line, ADDRESS_PATTERN, -1),
        found,
        lambda text, address: F.concat(text, F.coalesce(pseudonym(address, secret), F.lit(""))),
    )
    return F.array_join(pieces, ""), F.size(found).cast("long")
