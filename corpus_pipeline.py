"""From raw documents to token shards: language filter, near-duplicate removal,
benchmark decontamination, source mixing and tokenisation, each stage written as
Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common, decontaminate, language, minhash, mixing, token_shards
from fieldlake.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: those without text or without a letter."""
    model = language.train(docs)
    if not model.members:  # no labelled text to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return minhash.distinct_documents(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontaminate.contamination(docs, common.table(spark, tables_dir, "benchmark"))
    return found.where("not contaminated").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix to token shards and return what they hold."""
    return token_shards.encode(docs)


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed),
    ("token-ID output", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    folder = work_dir(spark, "corpus")
    docs = common.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
