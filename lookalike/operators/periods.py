"""Household and party aggregates over trailing periods before a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.household import BAL, HH, LEDGER, as_date, cut_off
from lookalike.sources.ingest import standardize_products


def hh_period_balance_stats(snapshots: DataFrame, as_of: str | dt.date = "2023-12-31", months=(1, 3, 6)) -> DataFrame:
    """Mean, max, min and sample stddev of both balances per trailing period.

    A row is in period N when ``add_months(as_of, -N) < business_date <= as_of``
    (month ends clamp). Empty statistics and single-value stddevs are 0. One
    conditional aggregate per period and statistic, all in one ``groupBy``.
    """
    as_of = as_date(as_of)
    rows = cut_off(snapshots, as_of).select(HH, "business_date", BAL, LEDGER)
    aggs = []
    for n in months:
        inside = F.col("business_date") > F.add_months(F.lit(as_of), -n)
        for src, name in ((BAL, "balance"), (LEDGER, "ledger_balance")):
            v = F.when(inside, F.col(src))
            aggs += [
                F.avg(v).alias(f"{name}_mean_{n}m"),
                F.max(v).alias(f"{name}_max_{n}m"),
                F.min(v).alias(f"{name}_min_{n}m"),
                F.stddev_samp(v).alias(f"{name}_std_{n}m"),
            ]
    out = rows.groupBy(HH).agg(*aggs)
    return out.fillna(0.0, subset=[c for c in out.columns if c != HH])


def hh_recent_openings(
    snapshots: DataFrame, product_map: DataFrame, as_of: str | dt.date = "2023-12-31", days=(30, 90, 180, 365)
) -> DataFrame:
    """Distinct (standard product, open date) pairs opened in each trailing period.

    ``as_of - N <= open_date <= as_of``, both ends inclusive. Pairs are made
    distinct first, which spreads a large household over its pairs; households
    without openings get 0.
    """
    as_of = as_date(as_of)
    rows = cut_off(snapshots, as_of).select(HH, "prd_name", "open_date")
    widest = max(days)
    pairs = (
        standardize_products(rows, product_map)
        .where(F.col("open_date").between(F.date_sub(F.lit(as_of), widest), F.lit(as_of)))
        .select(HH, "product_std", "open_date")
        .distinct()
    )
    counts = pairs.groupBy(HH).agg(
        *[F.count_if(F.col("open_date") >= F.date_sub(F.lit(as_of), n)).alias(f"opened_{n}d") for n in days]
    )
    spine = rows.select(HH).distinct()
    return spine.join(counts, HH, "left").fillna(0, subset=[f"opened_{n}d" for n in days])


def recent_opening_counts(as_of: str | dt.date, days=(30, 90, 180, 365)) -> list[Column]:
    """The counts of ``hh_recent_openings`` as aggregates over a household's rows, for ``household_feature_table``.

    A household has at most one pair per product and day of the widest period, whatever its number of rows.
    """
    since = lambda n: F.date_sub(F.lit(as_date(as_of)), n)
    recent = F.col("open_date").between(since(max(days)), since(0))
    pairs = F.collect_set(F.when(recent, F.struct("product_std", "open_date")))
    return [F.size(F.filter(pairs, lambda p: p["open_date"] >= since(n))).cast("bigint").alias(f"opened_{n}d") for n in days]


def hh_revenue_features(revenue: DataFrame, as_of: str | dt.date = "2023-12-31", days=(90, 180)) -> DataFrame:
    """Revenue sum, max and min, and the mean of the trailing 90 and 180 days.

    Identical rows count once; rows without a date or dated after ``as_of`` are
    ignored; an aggregate without input is NULL.
    """
    as_of = as_date(as_of)
    rows = (
        revenue.select(HH, "revenue_amt", "transaction_date")
        .where(F.col("transaction_date") <= F.lit(as_of))
        .distinct()
    )
    amt = F.col("revenue_amt")
    return rows.groupBy(HH).agg(
        F.sum(amt).alias("revenue_sum"),
        F.max(amt).alias("revenue_max"),
        F.min(amt).alias("revenue_min"),
        *[
            F.avg(F.when(F.col("transaction_date") >= F.date_sub(F.lit(as_of), n), amt)).alias(f"revenue_mean_{n}d")
            for n in days
        ],
    )


def party_product_balance(
    snapshots: DataFrame, product: str = "Everyday Checking", as_of: str | dt.date = "2023-12-31"
) -> DataFrame:
    """How summing a party's balances over snapshot days overstates its holding.

    Per party holding ``product`` (exact ``prd_name``): the sum over all rows
    and days, the latest day with its summed balance, the gap and the number of
    snapshot days. Rows are first summed per party and day, so a party with
    many accounts costs one row per day in the second step.
    """
    as_of = as_date(as_of)
    daily = (
        cut_off(snapshots, as_of)
        .where(F.col("prd_name") == F.lit(product))
        .groupBy("ip_id", "business_date")
        .agg(F.sum(BAL).alias("day_balance"))
    )
    out = daily.groupBy("ip_id").agg(
        F.sum("day_balance").alias("total_balance"),
        F.max("business_date").alias("latest_date"),
        F.max_by("day_balance", "business_date").alias("latest_balance"),
        F.count(F.lit(1)).alias("snapshot_days"),
    )
    return out.select(
        "ip_id", "total_balance", "latest_date", "latest_balance",
        (F.col("total_balance") - F.col("latest_balance")).alias("gap"), "snapshot_days",
    )


def latest_snapshot_rows(snapshots: DataFrame, as_of: str | dt.date = "2023-12-31") -> DataFrame:
    """Every row on the latest ``business_date`` at or before ``as_of``.

    The latest date is a scalar subquery inside the plan; nothing is collected.
    """
    known = cut_off(snapshots, as_of)
    latest = known.agg(F.max("business_date")).scalar()
    return known.where(F.col("business_date") == latest)


def index_officers_by_frequency(snapshots: DataFrame, as_of: str | dt.date = "2023-12-31") -> DataFrame:
    """0-based officer index, most rows first, ties by code in code-point order.

    Officers are ranked among those with the same number of rows; a running
    total over the distinct numbers tells how many officers come before them.
    """
    counts = (
        cut_off(snapshots, as_of)
        .where(F.col("prim_officer_code").isNotNull())
        .groupBy("prim_officer_code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    ties = counts.groupBy("row_count").agg(F.count(F.lit(1)).alias("_officers"))
    before = F.sum("_officers").over(Window.orderBy(F.col("row_count").desc())) - F.col("_officers")
    rank = F.row_number().over(Window.partitionBy("row_count").orderBy("prim_officer_code"))
    placed = counts.join(ties.select("row_count", before.alias("_before")), "row_count")
    return placed.select("prim_officer_code", "row_count", (F.col("_before") + rank - 1).cast("int").alias("officer_index"))


def hh_outgoing_payments(
    snapshots: DataFrame, transactions: DataFrame, as_of: str | dt.date = "2023-12-31", months: int = 12
) -> DataFrame:
    """Number and amount of transfers and mortgage payments by a household's parties in the trailing ``months``.

    Parties are those on the household's snapshot rows; a party of two
    households counts fully in each. Payments are summed per party before they
    meet the households. Households without payments are left out.
    """
    as_of = as_date(as_of)
    total = lambda kind: F.sum(sum(F.coalesce(f"{source}_outgoing_{kind}", F.lit(0)) for source in ("transfer", "mortgage")))
    recent = (F.col("txn_date") > F.add_months(F.lit(as_of), -months)) & (F.col("txn_date") <= F.lit(as_of))
    paid = transactions.where(recent).groupBy("ip_id").agg(total("cnt").alias("_cnt"), total("amt").alias("_amt"))
    parties = cut_off(snapshots, as_of).select(HH, "ip_id").distinct()
    return parties.join(paid, "ip_id").groupBy(HH).agg(
        F.sum("_cnt").alias(f"outgoing_cnt_{months}m"), F.sum("_amt").alias(f"outgoing_amt_{months}m")
    )
