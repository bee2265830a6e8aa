"""Merging newly loaded snapshot rows into the stored clean table.

The winner of an account-day is the maximum under a total order (latest load,
then higher balances, then the other columns), so a merge is associative,
commutative and idempotent: batches can be merged in any grouping or order,
or replayed after a failure, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.session import ensure_checkpoint_dir
from lookalike.sources import ingest, sinks


def merge_into_store(spark: SparkSession, store: str, batch_raw: DataFrame) -> tuple[list[str], DataFrame]:
    """Upserts a raw batch into the store; returns the business dates it touched and its quarantined rows.

    Only the days of the batch are read and written again. Readers see all of them change at once,
    and a run that stops before leaves the store as it was.
    """
    ensure_checkpoint_dir(spark)
    clean_batch, quarantine = ingest.ingest_account_snapshots(batch_raw)
    clean_batch = clean_batch.checkpoint()
    days = [str(r[0]) for r in clean_batch.select("business_date").distinct().collect()]
    if days:
        stored = sinks.read_published(spark, store, days, clean_batch.schema).select(*ingest.SNAPSHOT_COLUMNS)
        merged = ingest.latest_load_per_account_day(stored.unionByName(clean_batch))
        sinks.publish_partitions(merged, store, "business_date", days)
    return days, quarantine


def read_store(spark: SparkSession, store: str, days: list[str] | None = None) -> DataFrame:
    return sinks.read_published(spark, store, days).select(*ingest.SNAPSHOT_COLUMNS)


def daily_product_balances(snapshots: DataFrame) -> DataFrame:
    """Accounts and balance totals per business date and product name; an account has one clean row a day."""
    return snapshots.groupBy("business_date", "prd_name").agg(
        F.count("*").alias("accounts"),
        F.sum("curr_bal_amt").alias("balance_sum"),
        F.sum("ledger_bal_amt").alias("ledger_sum"),
    )
