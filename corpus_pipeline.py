"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. Results are written and read again between stages,
so a lost executor costs part of one stage only. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from tallyspark.llm.rows import table
from tallyspark.plans.storage import cut_lineage, run_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, queries.quality_model(spark, docs, data_dir), queries.GOOD_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts that a weighted mix takes; a document used twice gives two rows."""
    return mixing.mixed_documents(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text decoded from them."""
    return bpe.encode_and_decode(docs, queries.vocabulary_path())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding and decoding", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    *early, (_, last) = STAGES
    for number, (_, stage) in enumerate(early):
        docs = cut_lineage(spark, stage(spark, docs, data_dir), f"{folder}/{number}")
    return last(spark, docs, data_dir)
