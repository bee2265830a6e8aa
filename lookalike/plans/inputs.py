"""Clean inputs shared by the jobs, derived lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookalike.sources import ingest
from lookalike.sources.tables import (
    ACCOUNT_SNAPSHOTS,
    HOUSEHOLD_REVENUE,
    PRODUCT_MAP,
    PRODUCT_OPENINGS,
    SEGMENT_HISTORY,
    TXN_DAILY,
    read_table,
)


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_account_snapshots(read_table(spark, root, ACCOUNT_SNAPSHOTS))[0]


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_transactions(read_table(spark, root, TXN_DAILY))[0]


def clean_openings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_product_openings(read_table(spark, root, PRODUCT_OPENINGS))[0]


def clean_segments(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_segment_history(read_table(spark, root, SEGMENT_HISTORY))[0]


def product_map(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_product_map(read_table(spark, root, PRODUCT_MAP))


def revenue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOUSEHOLD_REVENUE)
