"""Turns raw documents into a training mix: quality, repeated lines, near duplicates, leaks, mixing.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result is written as Parquet
and read again as the next stage's documents. All stages return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import decontamination, mixing, near_duplicates, repeated_lines
from lookalike.llm.frames import free_name, staged
from lookalike.llm.queries import document_scores


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.

    Null and empty texts are scored as texts without words. Rows without doc_id stay, and of rows that
    repeat a doc_id all go if one is rejected.
    """
    rejected = document_scores(docs, spark.read.parquet(f"{folder}/labels.parquet")).where("predicted = 0")
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes later copies of repeated lines, and documents of which nothing is left."""
    count = free_name(docs, "removed_lines")
    edited = repeated_lines.without_repeated_lines(docs, removed=count)
    edited = edited.where((F.col(count) == 0) | (F.trim(F.col("text")) != ""))
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return edited.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, as ``near_duplicates.keep_one_of_each`` defines it."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the folder's benchmark table; null and empty texts stay."""
    return decontamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The texts that the mix takes, by weight of their sources; null and empty texts hold nothing to take."""
    mixed = mixing.mixed_texts(docs, weights)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Applies all stages to the documents of a folder; ``weights`` are those of ``mixing.mix``."""
    settings = {"mixing": {"weights": weights}}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder, **settings.get(name, {})), f"pipeline_{name}")
    return docs
