"""Turns raw documents into tokenised training text, stage by stage.

Low-quality documents go first, then exact copies, near copies and documents
that hold benchmark items; what is left is encoded. Each stage's result is
written to the shared folder, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.llm import bpe, decontamination, exact_dedup, near_dedup, resampling
from claimsight.sources.storage import fresh_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling towards good text draws."""
    return resampling.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of every document."""
    return bpe.encode_documents(docs, bpe.tokenizer_path(bpe.WORD_TOKENIZER))


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_documents),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "pipeline", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
