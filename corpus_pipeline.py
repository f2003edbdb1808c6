"""From raw documents to training tokens.

Each stage is a function of (spark, documents, tables folder) and works on what
the one before it kept. ``run`` writes every stage's result to the shared folder
and reads it again, so that a lost executor costs at most one stage, and
returns the last one: the token ids of each document that stayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.llm import benchmark_leaks, byte_pairs, near_duplicates, quality, shared_lines
from tripcraft.llm.vocabulary import vocabulary_folder, vocabulary_text
from tripcraft.session import fresh_path


def clean_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that are no prose, and documents that are mostly such lines."""
    return quality.clean_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that many sites share."""
    return shared_lines.remove_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return byte_pairs.encode_documents(docs, vocabulary_text(vocabulary_folder(), "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    folder = fresh_path(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
