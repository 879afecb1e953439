"""Shared first steps of the jobs: one row per physical line, with what the job needs.

Every view computes its fields on each shipped copy, filters, and only then keeps one row per
``line_key``: the dedupe shuffle carries the few fields a job needs rather than raw lines, and
lines a job ignores never reach it. Copies agree on their text, so the result is the same as
deduplicating first. Unused fields are pruned by the optimizer, so asking for ``level`` alone
runs only the event regex, not the template or time expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.parsing import client_address, event_parts, event_text
from logsieve.functions.templates import Catalog
from logsieve.functions.timeparts import TIME_PARTS_PATTERN, event_time, time_parts_of_run
from logsieve.operators.lines import one_per_line, with_event_fields

# Derived fields a view can provide besides the raw log_lines columns.
EVENT_FIELDS = ("time_text", "level", "content")


def event_copies(
    log_lines: DataFrame,
    catalog: Catalog | None = None,
    timed: bool = False,
    with_parts: bool = False,
    with_client: bool = False,
) -> DataFrame:
    """Every shipped copy of a parsed line with its event fields.

    Adds ``template_id`` with a catalog, ``event_time`` (and drops rows without one) with
    ``timed``, ``weekday, month, day, hour`` (dropping rows without them) with ``with_parts``,
    and ``client`` (dropping rows without one) with ``with_client``.
    """
    # The pattern runs once per line: '' stands for lines that don't parse, which are left out.
    event = F.explode(F.array_remove(F.array(event_text("line")), "")).alias("_event")
    frame = log_lines.select("*", event).withColumns(event_parts("_event")).drop("_event")
    if catalog is not None:
        frame = frame.withColumn("template_id", catalog.template_id(F.col("content")))
    if timed:
        frame = keep_present(frame, "event_time", event_time(F.col("time_text")))
    if with_parts:
        run = F.regexp_extract(F.col("time_text"), TIME_PARTS_PATTERN, 0)
        # A match is never empty, so '' means no match.
        frame = frame.select("*", F.explode(F.array_remove(F.array(run), "")).alias("_run"))
        frame = frame.select("*", *time_parts_of_run(F.col("_run"))).drop("_run")
    if with_client:
        frame = keep_present(frame, "client", client_address(F.col("content")))
    return frame


def keep_present(frame: DataFrame, name: str, expr) -> DataFrame:
    """Add ``expr`` as column ``name`` and drop the rows where it is null.

    A plain filter on a computed column is pushed below the projection by the optimizer and
    the expression is then evaluated twice, once in the filter and once in the projection.
    Exploding a zero- or one-element array evaluates it once and drops the null rows.
    """
    return frame.select("*", F.explode(F.array_compact(F.array(expr))).alias(name))


def _without_key(columns) -> list:
    return [c for c in columns if not (isinstance(c, str) and c == "line_key")]


def parsed_lines(log_lines: DataFrame, *columns, **options) -> DataFrame:
    """One row per parsed line with ``line_key`` and ``columns``; see :func:`event_copies`."""
    copies = event_copies(log_lines, **options)
    return one_per_line(copies.select("line_key", *_without_key(columns)))


def all_lines(log_lines: DataFrame, *columns) -> DataFrame:
    """One row per line, parsed or not, with ``line_key``, ``parsed``, the event fields and
    the requested raw columns (event fields are null for unparsed lines)."""
    frame = with_event_fields(log_lines)
    return one_per_line(frame.select("line_key", *_without_key(columns)))


# --- Reference SQL --------------------------------------------------------------------------
# The same first steps written for DuckDB over views named after the tables, used by the tests
# as an independent statement of what each job returns. RE2's '.' differs from Java's, so the
# line-break characters are excluded explicitly.

_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
EVENT_PATTERN_SQL = rf"\[({_ANY}*?)\] \[({_ANY}*?)\] ({_ANY}*)"

# One row per line_key with its raw columns.
LINES_SQL = """
lines AS (
  SELECT line_key, any_value(host) AS host, any_value(file_path) AS file_path,
         any_value(line_no) AS line_no, any_value(line) AS line,
         min(ingested_at) AS first_ingested_at
  FROM log_lines GROUP BY line_key
)"""

# Every line with its parse; the fields are null when it does not parse.
EVENTS_SQL = LINES_SQL + f""",
events AS (
  SELECT *,
    CASE WHEN parsed THEN regexp_extract(line, '{EVENT_PATTERN_SQL}', 1) END AS time_text,
    CASE WHEN parsed THEN regexp_extract(line, '{EVENT_PATTERN_SQL}', 2) END AS level,
    CASE WHEN parsed THEN regexp_extract(line, '{EVENT_PATTERN_SQL}', 3) END AS content
  FROM (SELECT *, regexp_matches(line, '{EVENT_PATTERN_SQL}') AS parsed FROM lines)
)"""

# Catalog templates as RE2 patterns: metacharacters escaped, each <*> a run of non-space.
TEMPLATES_SQL = r"""
templates AS (
  SELECT priority, template_id, template,
         replace(
           regexp_replace(template, '([\\.\[\]{}()*+?^$|])', '\\\1', 'g'),
           '<\*>', '[^ \t\n\x0B\f\r]+') AS rx
  FROM log_templates
)"""

# Parsed lines with their winning template.
CLASSIFIED_SQL = EVENTS_SQL + "," + TEMPLATES_SQL + """,
classified AS (
  SELECT e.*, coalesce(m.template_id, 'OTHER') AS template_id, m.template AS template
  FROM events e
  LEFT JOIN (
    SELECT e2.line_key, arg_min(t.template_id, t.priority) AS template_id,
           arg_min(t.template, t.priority) AS template
    FROM events e2 JOIN templates t ON regexp_full_match(e2.content, t.rx)
    WHERE e2.parsed GROUP BY e2.line_key
  ) m USING (line_key)
  WHERE e.parsed
)"""

TIME_PARTS_SQL = r"([A-Za-z]+) ([A-Za-z]+) ([0-9]{2}) ([0-9]{2}):[0-9]{2}:[0-9]{2} [0-9]{4}"

# Parsed lines with time parts.
PARTS_SQL = EVENTS_SQL + f""",
parts AS (
  SELECT *, regexp_extract(time_text, '{TIME_PARTS_SQL}', 1) AS weekday,
         regexp_extract(time_text, '{TIME_PARTS_SQL}', 2) AS month,
         regexp_extract(time_text, '{TIME_PARTS_SQL}', 3) AS day,
         regexp_extract(time_text, '{TIME_PARTS_SQL}', 4) AS hour
  FROM events WHERE parsed AND regexp_matches(time_text, '{TIME_PARTS_SQL}')
)"""

_EVENT_TIME_SHAPE = (
    r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}"
)

# Event time of a time text (a SQL expression over time_text).
EVENT_TIME_SQL = (
    f"CASE WHEN regexp_full_match(time_text, '{_EVENT_TIME_SHAPE}') "
    "AND substr(time_text, 18, 2) <= '59' "
    "THEN try_strptime(substr(time_text, 5), '%b %d %H:%M:%S %Y') END"
)

# Parsed, classified lines with an event time.
TIMED_SQL = CLASSIFIED_SQL + f""",
timed AS (
  SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM classified)
  WHERE event_time IS NOT NULL
)"""

# Words of a text column t, one row per occurrence (a FROM-clause fragment over `src`).
WORDS_SQL = r"""
tokens AS (
  SELECT src.*, unnest(string_split_regex(src.t, '[ \t\n\r\f]+')) AS token FROM src
),
words AS (
  SELECT * FROM (
    SELECT *, lower(
      -- Full Unicode lowercasing, as Spark's lower does: dotted capital I keeps its dot as a
      -- combining mark, and a capital sigma ending a word becomes the final form.
      regexp_replace(replace(regexp_replace(token, '^\p{P}+|\p{P}+$', '', 'g'), 'İ', 'i̇'),
                     '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS word FROM tokens
    WHERE token <> ''
  ) WHERE word <> '' AND NOT (regexp_matches(word, '^\p{Nd}') AND unicode(word) <= 65535)
)"""
