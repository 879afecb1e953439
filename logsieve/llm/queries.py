"""The corpus operators applied to whole tables, each reduced to one checkable row per document."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import (
    byte_repeats,
    decontamination,
    packed_tokens,
    piece_tokens,
    quality,
    resampling,
    secrets,
    shingle_join,
    toxicity,
    url_filter,
    vector_codes,
)
from logsieve.llm.frames import stored
from logsieve.session import scratch_path
from logsieve.sources.tables import read_table


URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Advertising, betting and spam sites, under any of their top-level domains.
BLOCKED_SITES = [
    f"{name}.example.{domain}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for domain in ("com", "net", "org")
]


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents by similarity: doc_id, n_shingles, component_id."""
    return shingle_join.link_similar_documents(spark, read_table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Measure what the removal of repeated 400-byte strings leaves of each document."""
    found = byte_repeats.remove_repeats(spark, read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Count the words of each document that repeat ten words of a benchmark item."""
    found = decontamination.find_benchmark_text(
        spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and sum them up per document."""
    path = scratch_path(spark, "token-ids")
    docs = read_table(spark, root, "documents")
    bits = packed_tokens.write_tokens(spark, docs, vocabulary("byte_bpe_50k.json"), path)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in ids]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "start": batch.column("start"),
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    return packed_tokens.read_tokens(spark, path, bits).mapInArrow(
        summed, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to SentencePiece ids, decode them, and digest both per document."""
    found = piece_tokens.encode_documents(
        spark, read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model")
    )
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents and say which pass the quality rules."""
    judged = quality.judge_quality(read_table(spark, root, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, "base_failed", "kept")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """List the secrets in all documents, by kind and place."""
    docs = read_table(spark, root, "documents")
    ratios = secrets.train_markov(secrets.labelled_strings(spark, docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), ratios)
    names = F.array(*map(F.lit, secrets.FORMS))

    def joined(spans):
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"])
            ),
            ",",
        )

    def count(rank):
        same = F.filter("secret_spans", lambda x: x["rank"] == rank)
        return F.size(same).cast("long")

    known = F.filter("secret_spans", lambda x: x["rank"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("secret_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labels is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out)
    scores = toxicity.score_toxicity(read_table(spark, root, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URLs of all pages by rules and a list of blocked sites."""
    return url_filter.judge_urls(spark, read_table(spark, root, "pages"), URL_RULES, BLOCKED_SITES)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble the benchmark's."""
    return resampling.resample_documents(
        spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings to four bytes each, with the error of each vector and label."""
    codes, books = vector_codes.compress_vectors(spark, read_table(spark, root, "embeddings"))
    codes = stored(spark, codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"),
    )
