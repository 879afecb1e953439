"""Quality rules for texts, applied as a short-circuit cascade of column expressions.

A document is kept if it passes every rule, so the order of rules changes the cost but not the
verdict. The order is measured: each rule runs on a sample, and the rules that reject most for
their run time come first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words
SAMPLE_ROWS = 2000

#: Rules beyond the base: a text fails where the condition on its measures or text holds.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
    "word length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
    "shouting": "3 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars",
    "marks": "2 * regexp_count(text, '[!?]{2,}') > n_words",
}


def _repeated_words(words: Column) -> Column:
    """Words in runs of three that a text has more than once, the first occurrence included.

    The runs are sorted by hash, so that equal ones are neighbours; their positions are then
    sorted again, and each adds the words that the run before it does not cover.
    """
    keyed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.struct(
            F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("hash"),
            at.alias("at"),
        ),
    )

    def positions(runs: Column) -> Column:
        equal = F.filter(
            runs,
            lambda run, k: (F.get(runs, k - 1).hash == run.hash)
            | (F.get(runs, k + 1).hash == run.hash),
        )
        return F.array_sort(F.transform(equal, lambda run: run["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(3), F.get(at, k + 1) - x))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(3)))

    # Arrays of one element give intermediate results a name inside the expression.
    sorted_runs = F.array(F.sort_array(keyed))
    return F.get(F.transform(F.transform(sorted_runs, positions), covered), F.lit(0))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add counts that quality rules use to a table with a column ``text``.

    The columns, added or replaced: n_words, word_chars (characters in words), n_symbols,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line), n_repeat_words
    (words in three-word runs found more than once). Null and empty texts count 0 everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("_words", "_lines")
    )


def order_rules(docs: DataFrame, rules: dict[str, str], rows: int = SAMPLE_ROWS) -> list[str]:
    """Conditions of the rules, those with most rejections per second on a sample first."""
    sample = docs.limit(rows).persist()
    total = sample.count()
    gains = {}
    for condition in rules.values():
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        gains[condition] = (rejected + 1) / (total + 1) / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(gains, key=gains.get, reverse=True)


def judge_quality(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge texts by the base rules and a cascade of further ones.

    Args:
        docs: a table with a column ``text``.
        rules: SQL conditions under which a text fails, by name, on the columns of ``docs`` and
            the measures. By default ``RULES``.

    Returns:
        ``docs`` with the measures, base_failed (fewer than 50 words, or more than half of them in
        repeated runs) and kept. A condition that is null rejects nothing. Null and empty texts
        fail.
    """
    measured = measure_texts(docs)
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words")
    measured = measured.withColumn("base_failed", failed)
    verdict = F.when(F.col("base_failed"), False)
    for condition in order_rules(measured, rules or RULES):
        verdict = verdict.when(F.expr(condition), False)
    return measured.withColumn("kept", verdict.otherwise(True))
