"""Prepare a table of documents for language-model training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents with benchmark text
go, secrets are masked, and what is left is encoded to token ids. Documents without a doc_id can't
be told apart by their verdicts; the filtering stages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import decontamination, piece_tokens, secrets, shingle_join, toxicity
from logsieve.llm.frames import small_side, stored
from logsieve.llm.queries import vocabulary
from logsieve.session import scratch_path
from logsieve.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``."""
    rejected = stored(spark, ids.select("doc_id").distinct(), "rejected")
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below one half."""
    scores = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(spark, docs, scores.where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of similar ones.

    Of several rows with one doc_id, a single one stays.
    """
    linked = shingle_join.link_similar_documents(spark, docs).select("doc_id", "component_id")
    linked = stored(spark, linked, "linked")
    repeated = linked.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    kept = without(spark, docs, linked.where("doc_id <> component_id"))
    repeated = stored(spark, repeated.select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = small_side(repeated)
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(single).select(COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no ten words of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontamination.find_benchmark_text(spark, docs, benchmark)
    return without(spark, docs, found.where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    ratios = secrets.train_markov(secrets.labelled_strings(spark, docs))
    found = secrets.find_secrets(docs, ratios)
    masked = F.when(
        F.size("secret_spans") > 0, secrets.mask_secrets(F.col("text"), F.col("secret_spans"))
    ).otherwise(F.col("text"))
    changed = found.withColumn("text", masked)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to SentencePiece ids; ``decoded`` is what these stand for."""
    return piece_tokens.encode_documents(spark, docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
