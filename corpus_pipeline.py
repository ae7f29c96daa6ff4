"""Prepares the documents table for training in five stages, each written before the next one reads it.

Low-quality documents go, one of each group of similar texts stays, documents with benchmark
passages go, personal data is masked, and what is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import benchmark_leaks, personal_data, quality_rules, similar_texts, subwords
from blotter.llm.frames import free_name
from blotter.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a rule of the web-text policy."""
    return quality_rules.keep_good(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of similar texts."""
    return similar_texts.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's ``ids`` and their number ``n_tokens``, and replaces the text by what the ids decode to.

    Where the documents have columns of those names, the new ones get an underscore.
    """
    vocabulary = subwords.Subwords.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, number = free_name(docs, "ids"), free_name(docs, "n_tokens")
    coded = subwords.decode(subwords.encode(docs, vocabulary, ids).drop("text"), vocabulary, ids, into="text")
    return coded.withColumn(number, F.size(ids))


STAGES = [
    ("quality rules", keep_good),
    ("similar texts", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("subwords", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's rows."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
