"""Operators over whole log files: events that span lines, and stretches that never arrived.

A file may hold a third of all lines, so no step puts a file's lines into one task. Files are cut
into blocks of line numbers; only a few rows per block are then ordered within their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.session import checkpoint_root

#: Line numbers per block of a file.
BLOCK_LINES = 4096


def block_of(line_no: Column | str = "line_no") -> Column:
    """Number of the block that a line number falls into."""
    return F.floor((F.col(line_no) if isinstance(line_no, str) else line_no) / BLOCK_LINES)


def located_lines(log_lines: DataFrame, *columns: Column) -> DataFrame:
    """One row per line with its host, place and ``columns``.

    A copy may lack the file or the position; the earliest copy that has the value gives it.
    """
    names = ["host", "file_path", "line_no"]
    frame = log_lines.select("line_key", "ingested_at", *names, *columns)
    carried = [c for c in frame.columns if c not in ("line_key", "ingested_at", *names)]

    def earliest(name: str) -> Column:
        known = F.when(F.col(name).isNotNull(), F.struct("ingested_at", name))
        return F.min(known)[name].alias(name)

    return frame.groupBy("line_key").agg(
        *[earliest(name) for name in names], *[F.max(name).alias(name) for name in carried]
    )


def assemble_events(lines: DataFrame) -> DataFrame:
    """Join the lines without a header to the event they follow, in file order.

    ``lines`` holds ``line_key, host, file_path, line_no, parsed, level, line``, one row per line.
    Returns ``event_key, host, file_path, level, n_lines, text``. Lines before a file's first
    header form one event; a line without a file or a position is an event of its own.

    Events are put together within blocks first. What touches a block's edge, two pieces at most,
    is then ordered within its file and joined across blocks. The pieces are checkpointed, since
    both steps read them.
    """
    placed = F.col("file_path").isNotNull() & F.col("line_no").isNotNull()
    order = F.struct("line_no", "line_key")
    # A line without a place makes up a block alone.
    lines = lines.withColumns(
        {"_placed": placed, "_block": F.when(placed, block_of()).otherwise(F.col("line_key"))}
    )
    block = ["host", "file_path", "_placed", "_block"]
    so_far = Window.partitionBy(*block).orderBy("line_no", "line_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.when(F.col("parsed"), order)
    pieces = (
        lines.withColumn("_header", header)
        .withColumns(
            {
                "_head": F.max("_header").over(so_far),
                "_last": F.max("_header").over(Window.partitionBy(*block)),
            }
        )
        .groupBy(*block, "_head", "_last")
        .agg(
            F.min(F.struct("line_no", "line_key", "level")).alias("_first"),
            F.count(F.lit(1)).alias("n_lines"),
            _joined(F.struct("line_no", "line_key", F.col("line").alias("text"))).alias("text"),
        )
    )
    checkpoint_root(lines.sparkSession)
    pieces = pieces.checkpoint()
    at_edge = F.col("_placed") & (F.col("_head").isNull() | (F.col("_head") == F.col("_last")))
    whole = pieces.where(~at_edge).select(*_event_columns())
    in_file = Window.partitionBy("host", "file_path").orderBy("_first").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stitched = (
        pieces.where(at_edge)
        .withColumn("_event", F.max("_head").over(in_file))
        .groupBy("host", "file_path", "_event")
        .agg(
            F.min("_first").alias("_first"),
            F.sum("n_lines").alias("n_lines"),
            _joined(F.struct("_first", "text")).alias("text"),
        )
        .select(*_event_columns())
    )
    return whole.unionByName(stitched)


def _joined(piece: Column) -> Column:
    """The texts of the pieces, in the order of their other fields, joined by line feeds."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(piece)), lambda x: x["text"]), "\n")


def _event_columns() -> list[Column]:
    return [
        F.col("_first.line_key").alias("event_key"),
        F.col("host"),
        F.col("file_path"),
        F.col("_first.level").alias("level"),
        F.col("n_lines"),
        F.col("text"),
    ]


def missing_line_ranges(log_lines: DataFrame) -> DataFrame:
    """Stretches of line numbers of each file that never arrived, up to its largest one.

    Each block's numbers become one sorted set, which drops copies before the shuffle. Gaps inside
    a block are read from it; the gap before a block comes from the last number of the one before.
    """
    file = ["host", "file_path"]
    blocks = (
        log_lines.where("host is not null and file_path is not null and line_no > 0")
        .groupBy(*file, block_of().alias("_block"))
        .agg(F.sort_array(F.collect_set("line_no")).alias("_seen"))
    )
    before = F.lag(F.element_at("_seen", -1), 1, 0).over(Window.partitionBy(*file).orderBy("_block"))
    # Each number with the one before it; the first of a block takes the last of the block before.
    pairs = F.zip_with(
        F.concat(F.array("_before"), F.slice("_seen", F.lit(1), F.size("_seen") - 1)),
        "_seen",
        lambda a, b: F.struct((a + 1).alias("first_missing"), (b - 1).alias("last_missing")),
    )
    gaps = F.filter(pairs, lambda gap: gap["first_missing"] <= gap["last_missing"])
    return (
        blocks.withColumn("_before", before)
        .select(*file, F.inline(gaps))
        .withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1)
    )
