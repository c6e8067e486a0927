"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes (spark, docs, folder), with ``docs`` the documents that the stage before
kept, and its result is written as Parquet and read again for the next one. All but the
last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import benchmark_overlap
from crashlens.llm.language import UNDETERMINED, fit_language_model, predicted_languages
from crashlens.llm.near_dedup import near_duplicates
from crashlens.llm.packing import packed_sequences
from crashlens.llm.privacy import sanitized
from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_lookup(docs, rejected.select("doc_id"), on="doc_id", how="left_anti")


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    languages = predicted_languages(docs, fit_language_model(docs))
    return _without(docs, languages.where(F.col("lang_pred") == UNDETERMINED))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    overlap = benchmark_overlap(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return _without(docs, overlap.where("contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return sanitized(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("personal_data", without_personal_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus/{name}")
    return docs
