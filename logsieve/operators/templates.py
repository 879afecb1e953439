"""Operators that classify event contents with the template catalog and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.templates import OTHER, SHAPE_SEPARATORS, WILDCARD, Catalog, regex_of, template_of
from logsieve.operators.lines import one_per_line


def classify_events(events: DataFrame, catalog: Catalog, content: str = "content") -> DataFrame:
    """Add ``template_id``: first catalog template matching the whole content, else OTHER.

    Rows whose content is null (unparsed lines) get a null template_id.
    """
    return events.withColumn("template_id", catalog.template_id(F.col(content)))


def attach_template_text(events: DataFrame, catalog: Catalog, content: str = "content") -> DataFrame:
    """Add ``template_id`` and ``template``, the catalog text of the winner (null for OTHER)."""
    winner = events.withColumn("_priority", catalog.priority(F.col(content)))
    return winner.withColumn(
        "template_id", F.when(F.col(content).isNotNull(), catalog.lookup(F.col("_priority"), "template_id"))
    ).withColumn("template", catalog.lookup(F.col("_priority"), "template")).drop("_priority")


def template_parameters(copies: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per line and wildcard of its template: ``line_key, template_id, pos, value``.

    ``copies`` may hold several copies of a line; they are dropped while all values of a line are
    still one short row. Lines without a template, or with one that has no wildcard, give none.
    """
    # Exploding drops the nulls without evaluating the templates twice, as a filter would.
    found = F.explode(F.array_compact(F.array(catalog.parameters("content"))))
    rows = one_per_line(copies.select("line_key", found.alias("_lines")))
    return rows.withColumn("_found", F.split("_lines", "\n")).select(
        "line_key",
        catalog.lookup(F.col("_found")[0].cast("int"), "template_id").alias("template_id"),
        F.posexplode("_found").alias("pos", "value"),
    ).where("pos > 0")


def template_count(classified: DataFrame) -> DataFrame:
    """Parsed lines per template_id, OTHER included; templates that win nothing have no row."""
    return classified.groupBy("template_id").agg(F.count(F.lit(1)).alias("n"))


def level_by_template(classified: DataFrame) -> DataFrame:
    """Parsed lines per (template, level)."""
    return classified.groupBy("template_id", "level").agg(F.count(F.lit(1)).alias("n"))


def content_length_by_template(classified: DataFrame) -> DataFrame:
    """Length of the content in code points, summarised per template."""
    length = F.length("content").cast("bigint")
    return classified.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
        F.avg(length).alias("avg_len"),
    )


def template_coverage_by_host(classified: DataFrame) -> DataFrame:
    """Per host: parsed lines, lines a catalog template recognises, and their share."""
    matched = F.sum(F.when(F.col("template_id") != F.lit(OTHER), 1).otherwise(0)).cast("bigint")
    return (
        classified.groupBy("host")
        .agg(F.count(F.lit(1)).alias("parsed"), matched.alias("matched"))
        .withColumn("coverage", F.col("matched") / F.col("parsed"))
    )


def first_last_seen(classified_timed: DataFrame) -> DataFrame:
    """Per template: earliest and latest event time, distinct hosts and lines."""
    return classified_timed.groupBy("template_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("n"),
    )


def match_sets(contents: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``matches``: priorities of every template that matches the content, ascending.

    Exploding a one-element array keeps the optimizer from matching again for each use.
    """
    return contents.select("*", F.explode(F.array(catalog.all_matches("content"))).alias("matches"))


def unused_templates(matched: DataFrame, catalog: Catalog) -> DataFrame:
    """Catalog rows that win no line, with how many lines they match ignoring priority.

    ``matched`` holds one row per parsed line with its ``matches`` array. The catalog side is
    the fixed-size catalog itself, so broadcasting it is bounded.
    """
    per_template = (
        matched.select(F.posexplode("matches").alias("rank", "priority"))
        .groupBy("priority")
        .agg(
            F.count(F.lit(1)).alias("n_matching"),
            F.sum(F.when(F.col("rank") == 0, 1).otherwise(0)).alias("n_won"),
        )
    )
    spark = matched.sparkSession
    return (
        F.broadcast(catalog.frame(spark))
        .join(per_template, "priority", "left")
        .where(F.coalesce(F.col("n_won"), F.lit(0)) == 0)
        .select(
            "priority",
            "template_id",
            "template",
            F.coalesce(F.col("n_matching"), F.lit(0)).cast("bigint").alias("n_matching"),
        )
    )


def template_overlap(matched: DataFrame, catalog: Catalog) -> DataFrame:
    """Lines matched by more than one template, counted by (winner, shadowed template)."""
    ids = catalog.frame(matched.sparkSession).select("priority", "template_id")
    pairs = (
        matched.where(F.size("matches") > 1)
        .select(
            F.col("matches")[0].alias("winner"),
            F.explode(F.slice("matches", 2, 1 << 20)).alias("shadowed"),
        )
        .groupBy("winner", "shadowed")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    winner_ids = F.broadcast(ids.withColumnRenamed("priority", "winner").withColumnRenamed("template_id", "winner_id"))
    shadowed_ids = F.broadcast(ids.withColumnRenamed("priority", "shadowed").withColumnRenamed("template_id", "shadowed_id"))
    return (
        pairs.join(winner_ids, "winner")
        .join(shadowed_ids, "shadowed")
        .groupBy("winner_id", "shadowed_id")
        .agg(F.sum("n").alias("n"))
    )


def sample_lines_per_template(candidates: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lines with the smallest line_key per template, ranked 1..k.

    ``candidates`` may hold several copies of a line (one row per shipped copy). A dense rank
    over line_key keeps all copies of the k smallest keys; Spark applies this rank limit inside
    each partition before the shuffle, so even the hottest template sends at most k keys per
    partition. Copies are then collapsed on the small remainder.
    """
    by_key = Window.partitionBy("template_id").orderBy("line_key")
    kept = candidates.withColumn("_dense", F.dense_rank().over(by_key)).where(F.col("_dense") <= k)
    return (
        kept.dropDuplicates(["template_id", "line_key"])
        .withColumn("rank", F.row_number().over(by_key))
        .where(F.col("rank") <= k)
        .select("template_id", F.col("rank").cast("int").alias("rank"), "line_key", "line")
    )


def first_shape_matches(contents: DataFrame, shapes: DataFrame) -> DataFrame:
    """Messages per shape of ``shapes``, each message counted for its first match: ``rank, n``.

    ``contents`` holds ``content, n``; ``shapes`` holds ``rank, template``, made by
    :func:`~logsieve.functions.templates.template_of`. A message fits a shape when both have the same
    white space and every piece is equal or stands for a wildcard. So each message is masked once in
    every way in which shapes with its white space are, and looked up by equality: the work does not
    grow with messages times shapes. Only shapes from messages that held ``<*>`` within a piece need
    a regex, and only against messages with their white space.
    """
    def laid_out(frame: DataFrame, text: str) -> DataFrame:
        pieces = F.filter(F.split(text, SHAPE_SEPARATORS), lambda p: p != "")
        layout = F.regexp_replace(text, r"[^ \t\n\x0B\f\r]+", "_")
        return frame.withColumns({"_layout": layout, "_pieces": pieces})

    inside = F.col("template").rlike(r"[^ \t\n\x0B\f\r]<\*>|<\*>[^ \t\n\x0B\f\r]")
    shapes = laid_out(shapes, "template")
    whole = shapes.where(~inside).select("rank", "_layout", F.col("_pieces").alias("_masked"))
    masks = whole.select(
        "_layout", F.transform("_masked", lambda p: p == WILDCARD).alias("_mask")
    ).distinct()
    contents = contents.withColumn("_shape", template_of(F.col("content")))
    kinds = laid_out(contents.select("_shape").distinct(), "_shape")
    masked = F.zip_with("_pieces", "_mask", lambda p, wild: F.when(wild, WILDCARD).otherwise(p))
    by_shape = (
        kinds.join(masks, "_layout")
        .select("_shape", "_layout", masked.alias("_masked"))
        .join(whole, ["_layout", "_masked"])
        .groupBy("_shape")
        .agg(F.min("rank").alias("_by_shape"))
    )
    partial = shapes.where(inside).select("rank", "_layout", regex_of(F.col("template")).alias("_regex"))
    by_regex = (
        laid_out(contents.select("content"), "content")
        .join(partial, "_layout")
        .where(F.rlike("content", F.col("_regex")))
        .groupBy("content")
        .agg(F.min("rank").alias("_by_regex"))
    )
    return (
        contents.join(by_shape, "_shape", "left")
        .join(by_regex, "content", "left")
        .groupBy(F.least("_by_shape", "_by_regex").alias("rank"))
        .agg(F.sum("n").alias("n"))
        .where("rank is not null")
    )
