"""Continuous ingestion of account snapshots and of daily product totals.

Each micro-batch is validated, its invalid rows are written to the quarantine
under the batch id, and its valid rows are upserted into the clean store (see
``lookalike.sources.upsert``). Writes are keyed by the batch id or are
idempotent merges, so a batch replayed after a crash changes nothing twice;
Spark's checkpoint records which batches committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lookalike.sources import ingest, sinks, upsert


def snapshot_batch_writer(spark: SparkSession, store: str, quarantine: str, totals: str | None = None):
    """The ``foreachBatch`` function that merges one micro-batch of raw rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        days, bad = upsert.merge_into_store(spark, store, batch.select(*ingest.SNAPSHOT_COLUMNS))
        sinks.publish(bad, quarantine, str(batch_id))
        if totals is not None and days:
            sinks.publish_partitions(upsert.daily_product_balances(upsert.read_store(spark, store, days)), totals, "business_date", days)

    return write


def start_snapshot_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    store: str,
    quarantine: str,
    checkpoint: str,
    totals: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts merging a stream of raw snapshot rows into ``store``.

    ``raw_stream`` delivers rows in load order; late rows merge like any other,
    so nothing is dropped for lateness. With ``totals``, daily balance totals
    per product are recomputed for every business date a batch touches.
    """
    writer = raw_stream.writeStream.foreachBatch(snapshot_batch_writer(spark, store, quarantine, totals)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return sinks.read_published(spark, quarantine)
