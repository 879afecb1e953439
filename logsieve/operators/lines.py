"""Line-level operators: copies, parsing and numbering.

The collector may ship a physical line more than once. Copies share ``line_key`` and agree on
every column but ``ingested_at``, so every job counts a line once by keeping one row per
``line_key``. Jobs compute what they need from the raw text *before* that step: the shuffle on
``line_key`` then carries a few short fields instead of whole lines, and the result is the same
because copies hold the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.parsing import EVENT_PATTERN, event_parts, event_text, is_parsed
from logsieve.session import checkpoint_root


# Columns that a copy may lack (null) while another copy of the same line carries them.
LOCATION_COLUMNS = ("file_path", "line_no")


def one_per_line(frame: DataFrame) -> DataFrame:
    """Keep one row per ``line_key``.

    Copies agree on the line text and host, so over columns derived from those a plain
    ``distinct`` keeps exactly one row per line_key. Unlike ``dropDuplicates``, whose
    ``first()`` buffers force a sort-based aggregate for strings, it runs as a hash aggregate
    with no buffers, and its partial phase drops copies before the shuffle. A copy may miss its
    file path or position, so frames carrying those group by line_key and keep the non-null
    value (the largest, should copies ever disagree).
    """
    if any(c in frame.columns for c in LOCATION_COLUMNS):
        others = [c for c in frame.columns if c != "line_key"]
        return frame.groupBy("line_key").agg(*[F.max(c).alias(c) for c in others])
    return frame.distinct()


def line_view(log_lines: DataFrame, *columns: Column | str, **named: Column) -> DataFrame:
    """One row per line with ``line_key`` and the given columns, computed before the dedupe."""
    cols = [F.col("line_key")] + [F.col(c) if isinstance(c, str) else c for c in columns]
    cols += [expr.alias(name) for name, expr in named.items()]
    return one_per_line(log_lines.select(*cols))


def with_event_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``parsed, time_text, level, content``; the fields are null where a line does not parse.

    The pattern runs once per row: exploding a one-element array keeps the optimizer from copying
    it into each field.
    """
    event = F.explode(F.array(event_text(line))).alias("_event")
    parsed = F.col("_event") != ""
    fields = {name: F.when(parsed, part) for name, part in event_parts("_event").items()}
    return lines.select("*", event).withColumns({"parsed": parsed, **fields}).drop("_event")


def parsed_view(log_lines: DataFrame, *columns: Column | str, **named: Column) -> DataFrame:
    """One row per line with its event fields, ``parsed`` included, plus extra columns."""
    fields = ("parsed", "time_text", "level", "content")
    return line_view(with_event_fields(log_lines), *columns, *fields, **named)


def dedupe_lines(log_lines: DataFrame) -> DataFrame:
    """One row per physical line with its first and last arrival and its number of copies."""
    return log_lines.groupBy("line_key").agg(
        *[F.max(c).alias(c) for c in ("host", "file_path", "line_no", "line")],
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def parse_events(log_lines: DataFrame) -> DataFrame:
    """``line_key, parsed, time_text, level, content`` for every line; nulls when unparsed."""
    return parsed_view(log_lines).select("line_key", "parsed", "time_text", "level", "content")


def filter_parsed(events: DataFrame) -> DataFrame:
    """Drop the lines that did not parse."""
    return events.where(F.col("parsed"))


# Line order: file path in byte order, then position; lines that came without a file (syslog)
# come last, by line_key. line_key also breaks ties between hosts writing equal paths.
def line_order() -> tuple[Column, ...]:
    """File order of lines: path in byte order, then position; pathless lines last, by key."""
    return (
        F.col("file_path").asc_nulls_last(),
        F.when(F.col("file_path").isNotNull(), F.col("line_no")).asc_nulls_last(),
        F.col("line_key").asc(),
    )

_ROW = "_row_in_order"
_PART = "_order_part"
_BEFORE = "_rows_before"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_lines(lines: DataFrame, order: tuple[Column, ...] | None = None) -> DataFrame:
    """Add ``line_id``: 1..N without gaps, in ``order``; one row per line expected.

    A global ``row_number()`` would pull every row into one task. Instead the rows are range
    partitioned and sorted on the order key, and each row takes its position inside its
    partition; one small table of partition sizes (one row per partition) gives every
    partition the number of rows before it. The range-partitioned, positioned rows are
    checkpointed, so the sizes and the positions are read from the same materialized data
    even if executors are lost and tasks rerun.
    """
    order = order or line_order()
    columns = lines.columns
    positioned = (
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    checkpoint_root(lines.sparkSession)
    positioned = positioned.checkpoint(eager=True)
    part = F.shiftright(F.col(_ROW), _POSITION_BITS)
    sizes = positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so this unpartitioned window stays tiny.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(_BEFORE))
    local = F.col(_ROW) - F.shiftleft(F.col(_PART), _POSITION_BITS)
    return (
        positioned.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .select((F.col(_BEFORE) + local + F.lit(1)).alias("line_id"), *columns)
    )


def count_levels(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parsed rows per level over a frame of lines where every row counts (no copies)."""
    text = F.col(line)
    parsed = is_parsed(text)
    return (
        lines.where(parsed)
        .groupBy(F.regexp_extract(text, EVENT_PATTERN, 2).alias("level"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_templates(lines: DataFrame, catalog, line: str = "line") -> DataFrame:
    """Parsed rows per template over a frame of lines where every row counts (no copies)."""
    text = F.col(line)
    content = F.regexp_extract(text, EVENT_PATTERN, 3)
    return (
        lines.where(is_parsed(text))
        .groupBy(catalog.template_id(content).alias("template_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
