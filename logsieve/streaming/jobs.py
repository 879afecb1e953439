"""Structured Streaming jobs over log lines arriving as files in a landing folder.

Every job reads the folder as a stream of ``log_lines`` rows, keeps its state in a checkpoint
folder and writes its results with ``foreachBatch`` into ``<sink>/batch_id=<n>`` folders. A
batch that is replayed after a failure rewrites its own folder with the same rows, so the sink
is exactly-once even though ``foreachBatch`` itself is at-least-once. Readers take the union of
the batch folders.

Copies of a line may arrive in any batch. The jobs that pass lines on look for their keys in the
sink; the counting jobs keep the ``line_key`` values seen as state, across batches and restarts.
That state grows with the number of distinct lines; on a cluster use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so it lives on local disk rather than the
executor heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.parsing import EVENT_PATTERN, is_parsed
from logsieve.functions.templates import OTHER, Catalog, message_shape
from logsieve.functions.timeparts import time_parts
from logsieve.operators.lines import with_event_fields
from logsieve.operators.timeline import hour_start, unpivot_time_features
from logsieve.operators.words import count_words
from logsieve.plans.views import event_copies
from logsieve.session import path_exists
from logsieve.sources.tables import LOG_LINES, SCHEMAS


def log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """``log_lines`` rows of the Parquet files under ``landing``, as a stream.

    A batch takes all files that are there, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(SCHEMAS[LOG_LINES])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _batch_writer(sink: str, transform: Callable[[DataFrame, int], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


@contextmanager
def state_partitions(spark: SparkSession, files_per_batch: int | None) -> Iterator[None]:
    """Streams started inside keep their state in a partition per file of a batch or per core.

    Every batch writes at least one file per partition and stateful step, however little it holds, so
    that many partitions of small state take most of the time. A restarted stream keeps the number it
    began with. Streams of unbounded batches keep the session's number of shuffle partitions.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if files_per_batch is not None:
        wanted = max(files_per_batch, spark.sparkContext.defaultParallelism)
        spark.conf.set(name, min(wanted, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_to_end(stream: DataFrame, checkpoint: str, sink: str, transform, output_mode: str = "append"):
    """Process everything available, batch by batch, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(_batch_writer(sink, transform))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows written to a sink so far, without the batch column."""
    frame = spark.read.schema(schema).parquet(sink)
    return frame.select(*[c for c in frame.columns if c != "batch_id"])


# --- Running counts over distinct lines -------------------------------------------------------

def _distinct_lines(stream: DataFrame) -> DataFrame:
    """Each line_key once, ever: later copies are dropped across batches and restarts."""
    return stream.select("line_key", "line").dropDuplicates(["line_key"])


def _level_delta(batch: DataFrame, _: int) -> DataFrame:
    line = F.col("line")
    return (
        batch.where(is_parsed(line))
        .groupBy(F.regexp_extract(line, EVENT_PATTERN, 2).alias("level"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _word_delta(batch: DataFrame, _: int) -> DataFrame:
    return count_words(batch, "line")


def _time_delta(batch: DataFrame, _: int) -> DataFrame:
    line = F.col("line")
    parts = (
        batch.where(is_parsed(line))
        .select(time_parts(F.regexp_extract(line, EVENT_PATTERN, 1)).alias("p"))
        .where(F.col("p").isNotNull())
        .select("p.*")
    )
    return unpivot_time_features(parts).groupBy("category", "label").agg(F.count(F.lit(1)).alias("n"))


def _totals(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    schema = ", ".join(f"{k} string" for k in keys) + ", n bigint"
    return read_sink(spark, sink, schema).groupBy(*keys).agg(F.sum("n").alias("n"))


def stream_level_count(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running parsed-line counts per level: each batch appends the counts of its new lines;
    the totals are the sums over all batches."""
    lines = _distinct_lines(log_stream(spark, landing, files_per_batch))
    with state_partitions(spark, files_per_batch):
        run_to_end(lines, checkpoint, sink, _level_delta)
    return _totals(spark, sink, ["level"])


def stream_word_count(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running word counts over the distinct lines of the stream."""
    lines = _distinct_lines(log_stream(spark, landing, files_per_batch))
    with state_partitions(spark, files_per_batch):
        run_to_end(lines, checkpoint, sink, _word_delta)
    return _totals(spark, sink, ["word"])


def stream_time_feature_count(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running weekday, month, day and hour histograms over the distinct lines."""
    lines = _distinct_lines(log_stream(spark, landing, files_per_batch))
    with state_partitions(spark, files_per_batch):
        run_to_end(lines, checkpoint, sink, _time_delta)
    return _totals(spark, sink, ["category", "label"])


# --- First copy of each line ------------------------------------------------------------------

def _first_copies(rows: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """The whole earliest row of each line_key; rows without an arrival time come last."""
    others = [c for c in rows.columns if c not in ("line_key", arrival)]
    first = F.min(F.struct(F.col(arrival).isNull().alias("_undated"), arrival, *others))
    return (
        rows.groupBy("line_key").agg(first.alias("_first"))
        .select("line_key", "_first.*")
        .select(*rows.columns)
    )


def _pass_on_first(stream: DataFrame, checkpoint: str, sink: str, arrival: str, transform) -> None:
    """Write the first copy of each line that earlier batches have not written.

    The sink itself is the memory of what was seen: only its keys and arrival times are read. A
    copy that comes in a later batch but arrived earlier is written too, and readers keep the
    earliest row of a key, so the result does not depend on how files fall into batches.
    """
    spark = stream.sparkSession

    def unseen(batch: DataFrame, batch_id: int) -> DataFrame:
        first = _first_copies(batch)
        if path_exists(spark, sink):
            written = (
                spark.read.schema(f"line_key bigint, {arrival} timestamp_ntz, batch_id int")
                .parquet(sink)
                .where(F.col("batch_id") < batch_id)
                .groupBy("line_key")
                .agg(F.min(arrival).alias("_seen"), F.lit(True).alias("_known"))
            )
            first = first.join(written, "line_key", "left").where(
                "_known is null or ingested_at < _seen or (ingested_at is not null and _seen is null)"
            )
        return transform(first)

    run_to_end(stream, checkpoint, sink, unseen)


DEDUPED_SCHEMA = (
    "line_key bigint, host string, file_path string, line_no bigint, "
    "ingested_at timestamp_ntz, line string"
)


def stream_dedupe_lines(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Pass on each line once, as its earliest copy."""
    def transform(first: DataFrame) -> DataFrame:
        return first.select("line_key", "host", "file_path", "line_no", "ingested_at", "line")

    stream = log_stream(spark, landing, files_per_batch)
    _pass_on_first(stream, checkpoint, sink, "ingested_at", transform)
    return _first_copies(read_sink(spark, sink, DEDUPED_SCHEMA))


STRUCTURED_STREAM_SCHEMA = (
    "line_key bigint, host string, parsed boolean, time_text string, level string, "
    "content string, template_id string, first_ingested_at timestamp_ntz"
)


def stream_structure_logs(
    spark: SparkSession,
    landing: str,
    catalog: Catalog,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each newly arrived line once to a structured sink, with its first arrival."""
    def transform(first: DataFrame) -> DataFrame:
        return with_event_fields(first).select(
            "line_key",
            "host",
            *("parsed", "time_text", "level", "content"),
            catalog.template_id("content").alias("template_id"),
            F.col("ingested_at").alias("first_ingested_at"),
        )

    stream = log_stream(spark, landing, files_per_batch)
    _pass_on_first(stream, checkpoint, sink, "first_ingested_at", transform)
    return _first_copies(read_sink(spark, sink, STRUCTURED_STREAM_SCHEMA), "first_ingested_at")


# --- Alerts -----------------------------------------------------------------------------------

def stream_burst_alerts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sink: str,
    threshold: int = 50,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One alert per host-hour whose distinct error lines reach ``threshold``, late lines
    included; returns each alert with its final count.

    State: seen line keys and one running count per host-hour. Each batch writes the host-hours
    that reached the threshold for the first time to ``<sink>/alerts`` (checked against the
    alerts of earlier batches, a table as small as the number of alerts) and the running counts
    of alerted host-hours to ``<sink>/counts``. A replayed batch ignores its own earlier output,
    so it writes the same rows again.
    """
    errors = (
        event_copies(log_stream(spark, landing, files_per_batch), timed=True)
        .where(F.col("level") == F.lit("error"))
        .select("line_key", "host", "event_time")
        .dropDuplicates(["line_key"])
        .groupBy("host", hour_start().alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_error"))
    )
    alerts_root, counts_root = f"{sink}/alerts", f"{sink}/counts"
    alert_schema = "host string, window_start timestamp_ntz, n_error bigint, batch_id int"

    def write(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("n_error") >= threshold)
        if path_exists(spark, alerts_root):
            raised = (
                spark.read.schema(alert_schema).parquet(alerts_root)
                .where(F.col("batch_id") < batch_id)
                .select("host", "window_start")
            )
            fresh = reached.join(raised, ["host", "window_start"], "left_anti")
        else:
            fresh = reached
        fresh.write.mode("overwrite").parquet(f"{alerts_root}/batch_id={batch_id}")
        reached.write.mode("overwrite").parquet(f"{counts_root}/batch_id={batch_id}")

    with state_partitions(spark, files_per_batch):
        query = (
            errors.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    alerts = spark.read.schema(alert_schema).parquet(alerts_root).select("host", "window_start")
    counts = spark.read.schema(alert_schema).parquet(counts_root).groupBy("host", "window_start").agg(
        F.max("n_error").alias("n_error")
    )
    return alerts.join(counts, ["host", "window_start"])


def raised_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts as raised, once each, with the batch that raised them and the count then."""
    return spark.read.schema(
        "host string, window_start timestamp_ntz, n_error bigint, batch_id int"
    ).parquet(f"{sink}/alerts")


NEW_MESSAGE_SCHEMA = (
    "signature string, line_key bigint, host string, ingested_at timestamp_ntz, content string"
)


def stream_new_message_alerts(
    spark: SparkSession,
    landing: str,
    catalog: Catalog,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One alert for each kind of message never seen before: its shape, with its earliest line.

    Only messages that no template matches count. A shape is the message with every piece that holds
    a digit masked. The alerts written so far are the memory of what was seen: a batch is reduced
    to the earliest line of each shape, and shapes with an alert from an earlier batch are dropped.
    The memory grows with the number of shapes, not of lines. It survives restarts, and a batch
    that is replayed ignores its own earlier output and writes the same alerts again.
    """
    def unseen(batch: DataFrame, batch_id: int) -> DataFrame:
        content = F.col("content")
        shape = F.when(catalog.template_id(content) == F.lit(OTHER), message_shape(content))
        # Exploding drops the matched lines without evaluating the templates twice.
        shapes = event_copies(batch).select(
            "line_key", "host", "ingested_at", "content",
            F.explode(F.array_compact(F.array(shape))).alias("signature"),
        )
        earliest = F.min(F.struct("ingested_at", "line_key", "host", "content")).alias("_first")
        alerts = shapes.groupBy("signature").agg(earliest).select(
            "signature", "_first.line_key", "_first.host", "_first.ingested_at", "_first.content"
        )
        if not path_exists(spark, sink):
            return alerts
        raised = spark.read.schema("signature string, batch_id int").parquet(sink)
        return alerts.join(raised.where(F.col("batch_id") < batch_id), "signature", "left_anti")

    run_to_end(log_stream(spark, landing, files_per_batch), checkpoint, sink, unseen)
    return read_sink(spark, sink, NEW_MESSAGE_SCHEMA)


# --- Event-time windows -----------------------------------------------------------------------

def _dated_events(stream: DataFrame, catalog: Catalog, checkpoint: str, sink: str) -> DataFrame:
    """Parsed lines with their event fields, ``event_time`` and ``template_id``, without those dated
    more than a day after their arrival.

    One line with a far future date would move the watermark there and make all later lines too
    late. Such lines are written to ``<sink>-misdated`` instead. The event pattern runs once per
    line, not once per template.
    """
    dated = event_copies(stream, timed=True)
    arrival = F.coalesce("ingested_at", F.localtimestamp())
    misdated = F.col("event_time") > arrival + F.expr("interval 1 day")
    run_to_end(
        dated.where(misdated).select(*stream.columns),
        f"{checkpoint}-misdated",
        f"{sink}-misdated",
        lambda batch, _: batch,
    )
    events = dated.where(~misdated).withColumn("template_id", catalog.template_id("content"))
    # Watermarks need the session-zone timestamp type; the jobs run with a UTC session.
    return events.withColumn("event_time", F.col("event_time").cast("timestamp"))


def stream_windowed_template_counts(
    spark: SparkSession,
    landing: str,
    catalog: Catalog,
    checkpoint: str,
    sink: str,
    lateness: str = "2 hours",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Lines per template in hourly event-time windows; a window is written once the
    watermark (latest event time minus ``lateness``) passes its end, and rows for windows
    already closed are dropped. Copies are dropped within the watermark."""
    timed = (
        _dated_events(log_stream(spark, landing, files_per_batch), catalog, checkpoint, sink)
        .select("line_key", "event_time", "template_id")
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["line_key"])
    )
    counts = timed.groupBy(F.window("event_time", "1 hour").alias("w"), "template_id").agg(
        F.count(F.lit(1)).alias("n")
    )

    def transform(batch: DataFrame, _: int) -> DataFrame:
        return batch.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "template_id",
            "n",
        )

    with state_partitions(spark, files_per_batch):
        run_to_end(counts, checkpoint, sink, transform, "append")
    return read_sink(
        spark, sink, "window_start timestamp_ntz, window_end timestamp_ntz, template_id string, n bigint"
    )


# --- Live anomaly scoring ---------------------------------------------------------------------

def stream_anomaly_scoring(
    spark: SparkSession,
    landing: str,
    catalog: Catalog,
    model_path: str,
    checkpoint: str,
    sink: str,
    lateness: str = "2 hours",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each host-hour of the live stream with a trained anomaly model once its window
    closes (watermark ``lateness`` after the latest event time), and write the hours the model
    flags as alerts with their score."""
    from pyspark.ml import PipelineModel

    from logsieve.operators import anomaly

    model = PipelineModel.load(model_path)
    timed = (
        _dated_events(log_stream(spark, landing, files_per_batch), catalog, checkpoint, sink)
        .select("line_key", "host", "event_time", "level", "template_id")
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["line_key"])
    )
    hours = timed.groupBy("host", F.window("event_time", "1 hour").alias("w")).agg(
        *anomaly.feature_aggregates(catalog)
    )

    def transform(batch: DataFrame, _: int) -> DataFrame:
        features = batch.withColumn("window_start", F.col("w.start").cast("timestamp_ntz")).drop("w")
        return anomaly.score(model, features, catalog).where(F.col("predicted") == 1)

    with state_partitions(spark, files_per_batch):
        run_to_end(hours, checkpoint, sink, transform, "append")
    return read_sink(spark, sink, "host string, window_start timestamp_ntz, score double, predicted int")
