"""Template discovery: cluster message contents into templates with ``<*>`` wildcards.

The method follows the usual log-parsing heuristics, as grouped aggregations:

1. Split each content into tokens and, inside each token, replace every run that holds a digit
   (bounded by brackets, braces, parentheses, commas, semicolons and quotes) by ``<*>``, so most
   variable fields disappear at once while ``[client <*>]`` or ``(size <*>)`` keep their
   punctuation. Identical masked token lists form the first clusters.
2. Clusters with the same token count and the same first two literal tokens are one group. A
   position where the clusters of a group take more than ``max_values`` different tokens is a
   variable field: it becomes ``<*>`` for the whole group, and clusters that now agree merge.
3. Step 2 repeats until nothing changes. It ends, since wildcards only ever become more.

Every step is a partial-then-final aggregation over clusters, never over a whole group of
lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.templates import WILDCARD
from logsieve.session import scratch_path

# Token separators inside a content: space, \t, \n, \v, \f and \r.
CONTENT_SEPARATORS = "[ \t\n\x0B\f\r]+"


# A run inside a token that holds a digit, bounded by bracketing and separating punctuation.
VARIABLE_RUN = r"""[^()\[\]{},;"']*[0-9][^()\[\]{},;"']*"""


def masked_tokens(content: F.Column) -> F.Column:
    """Tokens of a content with every digit-bearing run replaced by the wildcard."""
    tokens = F.filter(F.split(content, CONTENT_SEPARATORS), lambda t: t != F.lit(""))
    return F.transform(tokens, lambda t: F.regexp_replace(t, VARIABLE_RUN, WILDCARD))


def _merge(clusters: DataFrame) -> DataFrame:
    """Sum up clusters with equal tokens and write them to the shared scratch folder, so that
    no later round computes them again."""
    merged = clusters.groupBy("tokens").agg(
        F.sum("n").alias("n"), F.min("example").alias("example"), F.max("changed").alias("changed")
    )
    path = scratch_path(clusters.sparkSession, "clusters")
    merged.write.parquet(path)
    return clusters.sparkSession.read.schema(merged.schema).parquet(path)


def mine_templates(contents: DataFrame, max_values: int = 8) -> DataFrame:
    """``template, n, example`` per discovered template over one row per line with
    ``content``."""
    clusters = _merge(
        contents.select(
            masked_tokens(F.col("content")).alias("tokens"),
            F.lit(1).alias("n"),
            F.col("content").alias("example"),
            F.lit(True).alias("changed"),
        )
    )
    while not clusters.where("changed").isEmpty():
        literal = F.filter("tokens", lambda t: ~t.contains(WILDCARD))
        keyed = clusters.withColumn("_len", F.size("tokens")).withColumn(
            "_head", F.array_join(F.slice(literal, 1, 2), " ")
        )
        variety = (
            keyed.select("_len", "_head", F.posexplode("tokens").alias("_pos", "_tok"))
            .groupBy("_len", "_head", "_pos")
            .agg(F.countDistinct("_tok").alias("_values"))
            .where(F.col("_values") > max_values)
            .groupBy("_len", "_head")
            .agg(F.collect_set("_pos").alias("_wild"))
        )
        generalized = keyed.join(variety, ["_len", "_head"], "left").select(
            F.col("tokens").alias("before"),
            F.when(
                F.col("_wild").isNull(), F.col("tokens")
            ).otherwise(
                F.transform(
                    "tokens",
                    lambda t, i: F.when(F.array_contains(F.col("_wild"), i), F.lit(WILDCARD)).otherwise(t),
                )
            ).alias("tokens"),
            "n",
            "example",
        )
        clusters = _merge(generalized.withColumn("changed", F.expr("tokens <> before")))
    return clusters.select(F.array_join("tokens", " ").alias("template"), "n", "example")
