"""The operators applied to the tables of a data folder, with production settings.

Each query takes ``(spark, data_dir)``, reads whole tables and returns one row
per document, page or result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    bpe, exact_dedup, language_model, mixing, quality, repeated_text, secret_scan, sharding, simhash, topk, vector_codes, warc,
)
from tallyspark.llm.rows import table
from tallyspark.plans.storage import run_folder

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
GOOD_SCORE = 0.3


def _held_out(folds: int, id_col: str = "doc_id") -> Column:
    """One row in ``folds``, by a checksum of the id, is kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def vocabulary_path() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents: counts by kind as the text stands, a digest of those, and all spans with encoded ones."""
    found = secret_scan.secret_spans(table(spark, data_dir, "documents"))
    named = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.KINDS), F.sha2(named("base").cast("binary"), 256).alias("base_sha256"), named("spans").alias("spans"), "unopened"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of nine tenths of them."""
    docs, held_out = table(spark, data_dir, "documents"), _held_out(LANGUAGE_MODEL_FOLDS)
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back as capture histories."""
    folder = run_folder(spark, "web_archive")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.capture_history(spark, folder)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, none above the byte limit."""
    return sharding.assign_shards(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, data_dir, "documents"), vocabulary_path())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    return mixing.mix(table(spark, data_dir, "documents")).drop("ranges")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> tuple:
    """A quality classifier learnt from the labelled documents outside the held-out fold."""
    labels = table(spark, data_dir, "labels").filter(~_held_out(QUALITY_FOLDS)).select("doc_id", "quality").dropna()
    # The first ids by hash, chosen from the labels alone; few, so the texts are not shuffled for them.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.TRAINING_DOCUMENTS)
    return quality.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id", "text", "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, from 0 to 1, and whether it is good enough to keep."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", _held_out(QUALITY_FOLDS).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, of which the one with the largest id stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def vector_code_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code with its error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"),
    )


def repeated_text_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is removed as repeated text, and a digest of what stays."""
    cut = repeated_text.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
