"""Jobs over all past month ends, from monthly household states that are built once."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions import parse_date_text
from lookalike.operators import conversion, drift, monthly
from lookalike.operators.household import NUMERIC_FEATURES
from lookalike.plans import inputs
from lookalike.session import scratch_dir
from lookalike.sources.sinks import stored
from lookalike.sources.tables import ACCOUNT_SNAPSHOTS, read_table


def household_states(spark: SparkSession, root: str) -> DataFrame:
    return stored(monthly.monthly_states(inputs.clean_snapshots(spark, root), inputs.product_map(spark, root)), "household_months")


def _month_ends(states: DataFrame) -> list[dt.date]:
    """Last days of the months with rows: one date a month."""
    return sorted(r["day"] for r in states.select(F.last_day("month").alias("day")).distinct().collect())


def followed_month_ends(states: DataFrame, segs: DataFrame, months: int = 6) -> list[dt.date]:
    """Month ends with household states for which the segment history covers each of the ``months`` after them."""
    covered = {r[0] for r in segs.select("business_date").distinct().collect()}
    following = lambda day: [(pd.Timestamp(day) + pd.offsets.MonthBegin(k)).date() for k in range(1, months + 1)]
    return [day for day in _month_ends(states) if covered.issuperset(following(day))]


def conversion_training_table(spark: SparkSession, root: str, months: int = 6, history: int = 12, out_dir: str | None = None) -> DataFrame:
    """Every past month end's candidates, their features then, and whether they became members within ``months``.

    A month end counts when the segment history covers each of the months after it. Candidates were
    first seen ``history`` months before it or earlier and had no member month by then. The table is stored
    by month end.
    """
    out_dir = out_dir or scratch_dir(spark, "conversion_training_table")
    states, segs = household_states(spark, root), stored(inputs.clean_segments(spark, root), "segment_months")
    table = monthly.features_at(states, followed_month_ends(states, segs, months), inputs.product_map(spark, root))
    result = conversion.month_end_candidates(table, states, segs, months, history)
    result.hint("rebalance", "as_of").write.mode("errorifexists").partitionBy("as_of").parquet(out_dir)
    return spark.read.schema(result.schema).parquet(out_dir).select(*result.columns)


def monthly_feature_shifts(spark: SparkSession, root: str) -> DataFrame:
    """How far each household feature moved between any two month ends, from one stored summary per month end and feature."""
    snaps, products = inputs.clean_snapshots(spark, root), inputs.product_map(spark, root)
    days = read_table(spark, root, ACCOUNT_SNAPSHOTS).select(parse_date_text("business_date").alias("month")).where("month IS NOT NULL")
    # Features are merged from the states in the same job, where each household's are together already.
    table = monthly.features_at(monthly.monthly_states(snaps, products), _month_ends(days), products)
    return drift.shifts(stored(drift.summaries(table, NUMERIC_FEATURES), "feature_summaries"))
