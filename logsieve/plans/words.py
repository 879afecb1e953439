"""Word jobs over whole raw lines (parsed or not) and over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import words
from logsieve.operators.lines import one_per_line
from logsieve.plans.views import EVENTS_SQL, LINES_SQL, WORDS_SQL, parsed_lines
from logsieve.sources import sinks
from logsieve.sources.tables import documents, log_lines


def _raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return one_per_line(log_lines(spark, root).select("line_key", "line"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every whitespace-separated token of every line, with its 1-based position."""
    return words.tokenize_lines(_raw_lines(spark, root))


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with their normalized word (edge punctuation stripped, lowercased)."""
    return words.normalize_tokens(words.tokenize_lines(_raw_lines(spark, root)))


def filter_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that count as words: ``line_key, pos, word``."""
    normalized = words.normalize_tokens(words.tokenize_lines(_raw_lines(spark, root)))
    return words.filter_words(normalized).select("line_key", "pos", "word")


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all lines, unparsed ones included."""
    return words.count_words(_raw_lines(spark, root), "line")


def word_count(
    spark: SparkSession, root: str, output: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Word counts; with ``output``, also writes the word report in byte order of word."""
    counts = word_counts(spark, root)
    if output is not None:
        sinks.write_count_report(counts, output, "word", mode)
    return counts


def word_count_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per level, over the whole raw text of parsed lines."""
    per_line = parsed_lines(log_lines(spark, root), "level", "line")
    return words.count_words(per_line, "line", "level")


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their ranks."""
    return words.top_words(word_counts(spark, root), k)


def distinct_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Total word occurrences and distinct words."""
    return words.distinct_word_count(word_counts(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct words (within about 5%)."""
    return words.approx_distinct_words(words.word_occurrences(_raw_lines(spark, root), "line"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Words holding at least 1% of all occurrences, with counts."""
    return words.approx_top_words(words.word_occurrences(_raw_lines(spark, root), "line"))


def word_count_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every document text; repeated documents count again."""
    texts = documents(spark, root).select(F.col("text"))
    return words.count_words(texts, "text")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_LINE_WORDS = "WITH " + LINES_SQL + ", src AS (SELECT line_key, line AS t FROM lines)," + WORDS_SQL

WORD_COUNT_SQL = _LINE_WORDS + """
SELECT word, count(*) AS n FROM words GROUP BY word"""

TOP_WORDS_SQL = _LINE_WORDS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(word)) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
QUALIFY rank <= 100"""

DISTINCT_WORD_COUNT_SQL = _LINE_WORDS + """
SELECT count(*) AS occurrences, count(DISTINCT word) AS distinct_words FROM words"""

WORD_COUNT_BY_LEVEL_SQL = (
    "WITH " + EVENTS_SQL + ", src AS (SELECT level, line AS t FROM events WHERE parsed),"
    + WORDS_SQL + """
SELECT level, word, count(*) AS n FROM words GROUP BY level, word"""
)

WORD_COUNT_DOCUMENTS_SQL = "WITH src AS (SELECT text AS t FROM documents WHERE text IS NOT NULL)," + WORDS_SQL + """
SELECT word, count(*) AS n FROM words GROUP BY word"""
