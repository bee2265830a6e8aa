"""Where the raw feeds live: one Parquet dataset per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_SNAPSHOTS = "account_snapshots"
TXN_DAILY = "txn_daily"
SEGMENT_HISTORY = "segment_history"
HOUSEHOLD_REVENUE = "household_revenue"
PRODUCT_OPENINGS = "product_openings"
PRODUCT_MAP = "product_map"
SEARCH_TERMS = "search_terms"
REPO_FILES = "repo_files"
NN_TRAINING = "nn_training"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads one raw table, projected to ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
