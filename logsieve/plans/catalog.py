"""Template jobs: classification against the catalog and reports on the catalog itself."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.templates import OTHER, Catalog, message_shape, template_of
from logsieve.operators import templates
from logsieve.operators.lines import number_lines, one_per_line
from logsieve.operators.timeline import hour_start
from logsieve.plans.views import CLASSIFIED_SQL, TIMED_SQL, event_copies, parsed_lines
from logsieve.session import checkpoint_root, scratch_path
from logsieve.sources.tables import catalog, log_lines


def _classified(spark: SparkSession, root: str, *columns: str, timed: bool = False) -> DataFrame:
    return parsed_lines(
        log_lines(spark, root), "template_id", *columns, catalog=catalog(spark, root), timed=timed
    )


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed line with the first catalog template matching its whole content."""
    return _classified(spark, root, "content").select("line_key", "content", "template_id")


def attach_template_text(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed line with its template id and the template's catalog text."""
    cat = catalog(spark, root)
    copies = event_copies(log_lines(spark, root))
    winners = one_per_line(copies.select("line_key", cat.priority(F.col("content")).alias("_p")))
    return winners.select(
        "line_key",
        cat.lookup(F.col("_p"), "template_id").alias("template_id"),
        cat.lookup(F.col("_p"), "template").alias("template"),
    )


def extract_template_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The variable parts of every classified message: one row per line and ``<*>`` of its template.

    They make addresses, sizes and delays queryable. Putting the values back into the template
    gives the content.
    """
    return templates.template_parameters(event_copies(log_lines(spark, root)), catalog(spark, root))


def template_count(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per winning template, OTHER included."""
    return templates.template_count(_classified(spark, root))


def level_by_template(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per (template, level)."""
    return templates.level_by_template(_classified(spark, root, "level"))


def content_length_by_template(spark: SparkSession, root: str) -> DataFrame:
    """Count, shortest, longest and mean content length (code points) per template."""
    return templates.content_length_by_template(
        _classified(spark, root, "content").select("template_id", "content")
    )


def first_last_seen_template(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest event time, hosts and lines per template."""
    return templates.first_last_seen(_classified(spark, root, "host", "event_time", timed=True))


def template_coverage_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host, the share of parsed lines that a catalog template recognises."""
    return templates.template_coverage_by_host(_classified(spark, root, "host"))


def host_hour_template_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (host, clock hour, template): the event-count matrix for anomaly detection."""
    timed = _classified(spark, root, "host", "event_time", timed=True)
    return timed.groupBy("host", hour_start().alias("window_start"), "template_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def template_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Per event date and template: lines, and their share of that day's timed parsed lines.

    A template whose share moves from one day to the next, or OTHER growing, shows the catalog
    drifting from what the servers write, for example after a deployment. The share window
    runs over one day's templates, a group bounded by the catalog size.
    """
    timed = _classified(spark, root, "event_time", timed=True)
    daily = timed.groupBy(F.to_date("event_time").alias("day"), "template_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("day"))
    return daily.select("day", "template_id", "n", (F.col("n") / total).alias("share"))


def _matched(spark: SparkSession, root: str):
    cat = catalog(spark, root)
    contents = parsed_lines(log_lines(spark, root), "content")
    return cat, templates.match_sets(contents, cat)


def unused_templates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that win no line, with the lines they would match ignoring priority."""
    cat, matched = _matched(spark, root)
    return templates.unused_templates(matched, cat)


def template_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Lines matched by several templates, per (winner, shadowed template)."""
    cat, matched = _matched(spark, root)
    return templates.template_overlap(matched, cat)


def sample_lines_per_template(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """``k`` example lines per template: those with the smallest line_key."""
    copies = event_copies(log_lines(spark, root), catalog=catalog(spark, root))
    return templates.sample_lines_per_template(copies.select("template_id", "line_key", "line"), k)


def cluster_unmatched_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages no template matches, grouped by shape, to propose new templates."""
    other = _classified(spark, root, "host", "content").where(F.col("template_id") == F.lit(OTHER))
    return other.groupBy(message_shape(F.col("content")).alias("signature")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("host").alias("hosts"),
        F.min("content").alias("example"),
    )



def extend_catalog(
    spark: SparkSession, root: str, min_lines: int = 10, output: str | None = None
) -> DataFrame:
    """Extend the catalog by the shapes of unmatched messages, and count the lines of each template.

    The extended catalog is written to ``output``, a new folder, in the form of log_templates. A shape
    needs ``min_lines`` lines and some fixed text; shapes with more lines come first. Old templates keep
    their lines. Returns ``priority, template, is_new, n``.

    Equal messages are counted once and for all before they are matched. Shapes may be many, so they
    are ranked, matched and numbered as tables; only the old catalog passes through the driver.
    """
    old = catalog(spark, root)
    # Exploding keeps the optimizer from matching the templates once for each use of the priority.
    copies = event_copies(log_lines(spark, root)).select(
        "line_key", "content", F.explode(F.array(old.priority("content"))).alias("priority")
    )
    unmatched = F.when(F.col("priority").isNull(), F.col("content")).alias("content")
    rows = one_per_line(copies.select("line_key", "priority", unmatched))
    checkpoint_root(spark)
    counts = rows.groupBy("priority", "content").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    other = counts.where("priority is null").select("content", "n")
    proposed = (
        other.groupBy(template_of(F.col("content")).alias("template"))
        .agg(F.sum("n").alias("_lines"))
        .where((F.col("_lines") >= min_lines) & ~F.col("template").rlike(r"\A(<\*>|[ \t\n\x0B\f\r])*\z"))
    )
    ranked = number_lines(proposed, (F.desc("_lines"), F.asc("template"))).select(
        F.col("line_id").alias("rank"), "template"
    ).checkpoint()
    taken = templates.first_shape_matches(other, ranked).join(ranked, "rank")
    new = number_lines(taken, (F.asc("rank"),))
    # The k-th name N1, N2, ... that no old template has.
    used = {t.template_id for t in old.templates}
    numbers = sorted(int(name[1:]) for name in used if re.fullmatch("N[1-9][0-9]*", name))
    free = F.col("line_id")
    for number in numbers:
        free = free + F.when(free >= number, 1).otherwise(0)
    last = old.templates[-1].priority if old.templates else 0
    new = new.select(
        (F.col("line_id") + last).cast("int").alias("priority"),
        F.concat(F.lit("N"), free.cast("string")).alias("template_id"),
        "template", "n", F.lit(True).alias("is_new"),
    )
    kept = {r.priority: r.n for r in counts.where("priority is not null").select("priority", "n").collect()}
    before = spark.createDataFrame(
        [(t.priority, t.template_id, t.template, kept.get(t.priority, 0), False) for t in old.templates],
        "priority int, template_id string, template string, n bigint, is_new boolean",
    )
    table = before.union(new).checkpoint()
    table.select("priority", "template_id", "template").write.parquet(output or scratch_path(spark, "catalog"))
    return table.select("priority", "template", "is_new", "n")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
CLASSIFY_EVENTS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT line_key, content, template_id FROM classified"""

ATTACH_TEMPLATE_TEXT_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT line_key, template_id, template FROM classified"""

EXTRACT_TEMPLATE_PARAMETERS_SQL = "WITH " + CLASSIFIED_SQL + r""",
places AS (
  SELECT template_id, replace(rx, '[^ \t\n\x0B\f\r]+', '([^ \t\n\x0B\f\r]+)') AS groups_rx,
         unnest(range(1, CAST((length(template) - length(replace(template, '<*>', ''))) / 3 + 1 AS INTEGER))) AS pos
  FROM templates)
SELECT line_key, template_id, CAST(pos AS INTEGER) AS pos,
       regexp_replace(content, groups_rx, '\' || pos) AS value
FROM classified JOIN places USING (template_id)"""

TEMPLATE_COUNT_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT template_id, count(*) AS n FROM classified GROUP BY template_id"""

LEVEL_BY_TEMPLATE_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT template_id, level, count(*) AS n FROM classified GROUP BY template_id, level"""

CONTENT_LENGTH_BY_TEMPLATE_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT template_id, count(*) AS n, min(length(content)) AS min_len,
       max(length(content)) AS max_len, avg(length(content)) AS avg_len
FROM classified GROUP BY template_id"""

FIRST_LAST_SEEN_TEMPLATE_SQL = "WITH " + TIMED_SQL + """
SELECT template_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT host) AS hosts, count(*) AS n
FROM timed GROUP BY template_id"""

TEMPLATE_COVERAGE_BY_HOST_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT host, count(*) AS parsed, count(*) FILTER (WHERE template_id <> 'OTHER') AS matched,
       count(*) FILTER (WHERE template_id <> 'OTHER') / count(*) AS coverage
FROM classified GROUP BY host"""

HOST_HOUR_TEMPLATE_COUNTS_SQL = "WITH " + TIMED_SQL + """
SELECT host, date_trunc('hour', event_time) AS window_start, template_id, count(*) AS n
FROM timed GROUP BY ALL"""

UNUSED_TEMPLATES_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT t.priority, t.template_id, t.template,
  (SELECT count(*) FROM classified c WHERE regexp_full_match(c.content, t.rx)) AS n_matching
FROM templates t
WHERE NOT EXISTS (SELECT 1 FROM classified c
                  JOIN templates w ON regexp_full_match(c.content, w.rx)
                  WHERE w.priority = t.priority
                    AND NOT EXISTS (SELECT 1 FROM templates b
                                    WHERE b.priority < w.priority
                                      AND regexp_full_match(c.content, b.rx)))"""

TEMPLATE_OVERLAP_SQL = "WITH " + CLASSIFIED_SQL + """,
m AS (SELECT c.line_key, t.priority, t.template_id
      FROM classified c JOIN templates t ON regexp_full_match(c.content, t.rx)),
w AS (SELECT line_key, min(priority) AS p FROM m GROUP BY line_key)
SELECT a.template_id AS winner_id, b.template_id AS shadowed_id, count(*) AS n
FROM w JOIN m a ON a.line_key = w.line_key AND a.priority = w.p
       JOIN m b ON b.line_key = w.line_key AND b.priority > w.p
GROUP BY 1, 2"""

SAMPLE_LINES_PER_TEMPLATE_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT template_id, CAST(rank AS INTEGER) AS rank, line_key, line FROM (
  SELECT template_id, row_number() OVER (PARTITION BY template_id ORDER BY line_key) AS rank,
         line_key, line FROM classified) WHERE rank <= 3"""

CLUSTER_UNMATCHED_MESSAGES_SQL = "WITH " + CLASSIFIED_SQL + r""",
o AS (SELECT line_key, host, content,
        array_to_string(list_transform(
          list_filter(string_split_regex(content, '[ \t\n\x0B\f\r]+'), lambda p: p <> ''),
          lambda p: CASE WHEN regexp_matches(p, '[0-9]') THEN '<*>' ELSE p END), ' ') AS signature
      FROM classified WHERE template_id = 'OTHER')
SELECT signature, count(*) AS n, count(DISTINCT host) AS hosts,
       decode(min(encode(content))) AS example
FROM o GROUP BY signature"""

TEMPLATE_DAILY_SHARE_SQL = "WITH " + TIMED_SQL + """
SELECT day, template_id, n, n / sum(n) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(event_time AS DATE) AS day, template_id, count(*) AS n FROM timed GROUP BY 1, 2)"""
