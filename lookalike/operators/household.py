"""Point-in-time household features for clustering members and scoring prospects.

Each block is a list of named aggregate expressions over snapshot rows that
carry a few per-row helper columns; ``household_feature_table`` runs every
block in a single ``groupBy`` on the household, so the facts shuffle once.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.operators import sequence
from lookalike.sources.ingest import standardize_products

HH = "hh_id_in_wh"
BAL = "curr_bal_amt"
LEDGER = "ledger_bal_amt"
#: Snapshot columns that the features are computed from.
INPUTS = (HH, "ar_id", "business_date", "open_date", BAL, LEDGER, "prd_name", "st_code", "cntry_code", "ar_type_code")

NUMERIC_FEATURES = [
    "hh_longevity", "latest_balance", "latest_ledger_balance",
    "balance_mean", "balance_max", "balance_min", "balance_std",
    "ledger_balance_mean", "ledger_balance_max", "ledger_balance_min", "ledger_balance_std",
    "product_diversity", "transaction_count", "transaction_recency", "state_count",
    "country_count", "account_type_count", "transaction_frequency", "balance_trend",
    "recent_activity_1m", "recent_product_diversity_3m", "max_moving_avg",
    "balance_sum", "balance_variance", "max_rolling_std",
]
_BIGINT_FEATURES = {
    "hh_longevity", "product_diversity", "transaction_count", "transaction_recency",
    "state_count", "country_count", "account_type_count", "recent_activity_1m",
    "recent_product_diversity_3m",
}


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def flag_column(product_std: str) -> str:
    """``prd_`` plus the standard name in lower case with runs of other characters as ``_``."""
    return "prd_" + re.sub(r"[^0-9a-z]+", "_", product_std.lower()).strip("_")


def product_flag_names(product_map: DataFrame) -> list[str]:
    """Standard product names of the map plus ``Other``: the fixed flag layout.

    The map is a validated, size-checked dimension, so its distinct targets are
    read once to fix the output schema; members, candidates and later months
    then share one column layout.
    """
    names = sorted({r[0] for r in product_map.select("standardized_prd_name").distinct().collect()})
    return [n for n in names if n != "Other"] + ["Other"]


def cut_off(snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Snapshot rows known by ``as_of``; the filter reaches the scan."""
    return snapshots.where(F.col("business_date") <= F.lit(as_date(as_of)))


def household_aggregates(as_of: dt.date, flags: list[str]) -> list[Column]:
    """Named aggregates of every block, in output order, before the first rows of periods and the NULL fill."""
    a = F.lit(as_of)
    order = F.struct(F.col("business_date"), F.col("ar_id"))
    latest = F.max_by(F.struct(F.col(BAL).alias("b"), F.col(LEDGER).alias("l")), order)
    first_date, last_date = F.min("business_date"), F.max("business_date")
    aggs = [
        F.datediff(a, F.min("open_date")).cast("bigint").alias("hh_longevity"),
        latest["b"].alias("latest_balance"),
        latest["l"].alias("latest_ledger_balance"),
        F.avg(BAL).alias("balance_mean"),
        F.max(BAL).alias("balance_max"),
        F.min(BAL).alias("balance_min"),
        F.stddev_samp(BAL).alias("balance_std"),
        F.avg(LEDGER).alias("ledger_balance_mean"),
        F.max(LEDGER).alias("ledger_balance_max"),
        F.min(LEDGER).alias("ledger_balance_min"),
        F.stddev_samp(LEDGER).alias("ledger_balance_std"),
        # Small domains per household: a set per group avoids the row-multiplying
        # Expand that several COUNT(DISTINCT) would plan.
        F.size(F.collect_set("product_std")).cast("bigint").alias("product_diversity"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.datediff(a, last_date).cast("bigint").alias("transaction_recency"),
        F.size(F.collect_set("st_code")).cast("bigint").alias("state_count"),
        F.size(F.collect_set("cntry_code")).cast("bigint").alias("country_count"),
        F.size(F.collect_set("ar_type_code")).cast("bigint").alias("account_type_count"),
        F.try_divide(F.count(F.lit(1)).cast("double"), F.months_between(last_date, first_date)).alias(
            "transaction_frequency"
        ),
        F.struct(F.sum("_step_slope").alias("total"), F.count("_step_slope").alias("steps")).alias("balance_trend"),
        F.count_if(F.col("business_date") >= F.date_sub(a, 30)).alias("recent_activity_1m"),
        F.size(F.collect_set(F.when(F.col("business_date") >= F.date_sub(a, 90), F.col("product_std"))))
        .cast("bigint")
        .alias("recent_product_diversity_3m"),
        F.max("_moving_mean").alias("max_moving_avg"),
        F.sum(BAL).alias("balance_sum"),
        F.var_samp(BAL).alias("balance_variance"),
        F.max("_moving_std").alias("max_rolling_std"),
    ]
    aggs += [
        F.max(F.when(F.col("product_std") == name, 1).otherwise(0)).cast("int").alias(flag_column(name))
        for name in flags
    ]
    return aggs


def household_feature_table(
    snapshots: DataFrame,
    product_map: DataFrame,
    as_of: str | dt.date = "2023-12-31",
    flags: list[str] | None = None,
    more: Sequence[Column] = (),
) -> DataFrame:
    """One row of 25 numeric features and the product flags per household.

    ``snapshots`` are clean rows (``ingest_account_snapshots``); only rows with
    ``business_date <= as_of`` are used. ``product_map`` comes from
    ``load_product_map``; ``flags`` fixes the product flag columns (default:
    every standard name of the map plus ``Other``). NULL inputs are skipped and
    NULL results become 0. ``more`` are named aggregates over the same rows, for callers that
    would otherwise read them again.
    """
    as_of = as_date(as_of)
    flags = flags if flags is not None else product_flag_names(product_map)
    rows = cut_off(snapshots, as_of).select(*INPUTS)
    rows = standardize_products(rows, product_map).withColumn("_period", F.trunc("business_date", "year"))
    rows = sequence.with_figures(rows, HH, "_period", BAL)
    table = rows.groupBy(HH).agg(*household_aggregates(as_of, flags), *more, F.sort_array(F.collect_list("_edge")).alias("_edges"))
    table = table.withColumn("_first", sequence.figures_at_edges("_edges", BAL))
    steps = sequence.count_up("_first", "_step_slope", F.col("balance_trend.steps"))
    found = {
        "balance_trend": F.try_divide(sequence.add_up("_first", "_step_slope", F.col("balance_trend.total")), steps),
        "max_moving_avg": sequence.highest("_first", "_moving_mean", F.col("max_moving_avg")),
        "max_rolling_std": sequence.highest("_first", "_moving_std", F.col("max_rolling_std")),
    }
    return fill_features(table.withColumns(found).drop("_edges", "_first"))


def fill_features(table: DataFrame) -> DataFrame:
    """``table`` with 0 for features that are NULL."""
    fill = {c: 0 for c in NUMERIC_FEATURES if c in _BIGINT_FEATURES}
    fill.update({c: 0.0 for c in NUMERIC_FEATURES if c not in _BIGINT_FEATURES})
    return table.fillna(fill)


def feature_columns(table: DataFrame) -> list[str]:
    """Numeric features and product flags of a household feature table."""
    return NUMERIC_FEATURES + [c for c in table.columns if c.startswith("prd_")]
