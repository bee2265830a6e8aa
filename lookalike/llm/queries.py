"""The operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import (
    decontamination,
    languages,
    main_text,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    repeated_passages,
    secrets,
    vector_search,
)
from lookalike.llm.frames import staged

#: Vectors are searched as fixed-point numbers with this many steps per unit.
VECTOR_STEPS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed third of the documents, kept from all learning to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, and a digest of those in known formats."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(VECTOR_STEPS) * x.cast("double")))
    vectors = vectors.where(finite).select("vec_id", steps.alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mixing.mix(_table(spark, folder, "documents")).drop("spans")


def document_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; learns from labels of documents that are not held out."""
    features = staged(quality.with_features(docs), "features")
    model = quality.learn(features, labels.where(~held_out()))
    scored = quality.score(features, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return document_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.without_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents")
    model = languages.learn(docs.where(~held_out()))
    found = languages.identify(docs, *model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    model = main_text.learn([page for layout in main_text.labelled_pages() for page in layout])
    found = main_text.with_main_text(_table(spark, folder, "pages"), model)
    return found.select("page_id", "url", "text", F.length("text").alias("n_chars"))
