"""Validation and deduplication of the raw feeds.

Every job starts from these typed, deduplicated views. Each ``ingest_*``
function returns ``(clean, quarantine)``: the clean rows, and the rejected raw
rows with a ``reason``. Both are lazy; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.functions import parse_date_text, strip_white_space

SNAPSHOT_COLUMNS = [
    "ar_id", "ip_id", "hh_id_in_wh", "business_date", "open_date", "close_date",
    "curr_bal_amt", "ledger_bal_amt", "prd_name", "prd_dm_name", "prd_cls_name",
    "ar_type_code", "prim_officer_code", "st_code", "st_name", "cntry_code",
    "cntry_name", "city_name", "load_ts",
]
SNAPSHOT_KEY = ["ar_id", "business_date"]
# After the key, the columns that decide which load of an account-day wins,
# most important first; the rest only make the choice total.
SNAPSHOT_PRECEDENCE = ["load_ts", "curr_bal_amt", "ledger_bal_amt"]

TXN_COLUMNS = [
    "ip_id", "txn_date", "transfer_outgoing_cnt", "mortgage_outgoing_cnt",
    "transfer_outgoing_amt", "mortgage_outgoing_amt", "load_ts",
]
OPENING_COLUMNS = [
    "ip_id", "segmt_prod_type", "business_date", "open_date",
    "one_year_before_open_date", "flag", "balance",
]
SEGMENT_COLUMNS = ["hh_id_in_wh", "business_date", "seg_code", "is_member", "member_segment"]


def _quarantine(raw: DataFrame, bad: F.Column, reason: F.Column) -> DataFrame:
    return raw.where(bad).withColumn("reason", reason)


def latest_load_per_account_day(typed: DataFrame) -> DataFrame:
    """One row per ``(ar_id, business_date)``: the latest load wins.

    Ties on ``load_ts`` go to the higher current balance, then the higher ledger
    balance (NULL lowest), then the remaining columns, so the winner never
    depends on input order. One shuffle on the key and a first-row-per-group
    window, which Spark plans with a group limit ahead of the window.
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY + SNAPSHOT_PRECEDENCE]
    order = [F.col(c).desc_nulls_last() for c in SNAPSHOT_PRECEDENCE + rest]
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(*order)
    return typed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*SNAPSHOT_COLUMNS)


def ingest_account_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean account snapshots and the quarantined raw rows.

    Rows whose ``business_date`` is not a trimmed ``yyyy-MM-dd`` calendar date
    are quarantined. Unreadable open and close dates become NULL. Of the rest,
    one row per account and day survives (see ``latest_load_per_account_day``).
    Text, NULLs and balances are left exactly as loaded.
    """
    parsed = raw.select(*SNAPSHOT_COLUMNS).withColumn("_bd", parse_date_text("business_date"))
    quarantine = parsed.where(F.col("_bd").isNull()).drop("_bd").withColumn(
        "reason",
        F.when(F.col("business_date").isNull(), F.lit("missing business_date")).otherwise(F.lit("unreadable business_date")),
    )
    typed = parsed.where(F.col("_bd").isNotNull()).withColumns(
        {
            "business_date": F.col("_bd"),
            "open_date": parse_date_text("open_date"),
            "close_date": parse_date_text("close_date"),
        }
    ).drop("_bd")
    # The deduplication needs rows clustered by account. Dates are parsed before the shuffle, as they are smaller than
    # their texts; an account has at most a few rows per day, so the key cannot be hot.
    return latest_load_per_account_day(typed.repartition("ar_id")), quarantine


def ingest_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed daily transactions, with reloaded facts collapsed.

    Rows equal in every column except ``load_ts`` are one fact loaded twice; the
    earliest load is kept. Distinct rows of one party and day all stay, since
    they add up.
    """
    measures = ["transfer_outgoing_cnt", "mortgage_outgoing_cnt", "transfer_outgoing_amt", "mortgage_outgoing_amt"]
    raw = raw.select("ip_id", "ods_business_dt", *measures, "load_ts")
    txn_date = parse_date_text("ods_business_dt")
    quarantine = _quarantine(raw, txn_date.isNull(), F.lit("unreadable ods_business_dt"))
    typed = raw.where(txn_date.isNotNull()).withColumn("txn_date", txn_date)
    clean = typed.groupBy("ip_id", "txn_date", *measures).agg(F.min("load_ts").alias("load_ts"))
    return clean.select(*TXN_COLUMNS), quarantine


def ingest_product_openings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed product anchors and labels; exact duplicate rows collapse.

    A row is quarantined when ``business_date`` or ``open_date`` is unreadable
    or ``flag`` is not 0 or 1. An unreadable ``one_year_before_open_date``
    becomes NULL.
    """
    raw = raw.select(*OPENING_COLUMNS)
    bd = parse_date_text("business_date")
    od = parse_date_text("open_date")
    bad_flag = ~F.coalesce(F.col("flag").isin(0, 1), F.lit(False))
    reason = (
        F.when(bd.isNull(), F.lit("unreadable business_date"))
        .when(od.isNull(), F.lit("unreadable open_date"))
        .when(bad_flag, F.lit("flag not 0 or 1"))
    )
    quarantine = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    clean = (
        raw.where(bd.isNotNull() & od.isNotNull() & ~bad_flag)
        .withColumns(
            {
                "business_date": bd,
                "open_date": od,
                "one_year_before_open_date": parse_date_text("one_year_before_open_date"),
            }
        )
        .distinct()
    )
    return clean.select(*OPENING_COLUMNS), quarantine


def ingest_segment_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per household and month of premium-segment membership.

    ``seg_code`` is compared after trimming and upper-casing; codes starting
    with ``NON_`` are non-member months, every other code is a member month.
    The last column, the segment, is trimmed and lower-cased (``affluent`` or ``high net
    worth``). Rows with an unreadable month or no ``seg_code`` are quarantined.
    Of several rows in one month one survives whole: a member row before others,
    then the highest code, then the highest segment.
    """
    raw = raw.select("hh_id_in_wh", "seg_code", "business_date", F.col(raw.columns[-1]).alias("segment"))
    month = parse_date_text("business_date")
    code = F.upper(strip_white_space("seg_code"))
    reason = (
        F.when(month.isNull(), F.lit("unreadable business_date"))
        .when(F.coalesce(code, F.lit("")) == "", F.lit("missing seg_code"))
    )
    quarantine = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    typed = raw.where(reason.isNull()).select(
        "hh_id_in_wh",
        F.trunc(month, "month").alias("business_date"),
        code.alias("seg_code"),
        (~code.startswith("NON_")).alias("is_member"),
        F.nullif(F.lower(strip_white_space("segment")), F.lit("")).alias("member_segment"),
    )
    best = F.max(F.struct("is_member", "seg_code", "member_segment")).alias("best")
    clean = typed.groupBy("hh_id_in_wh", "business_date").agg(best).select("hh_id_in_wh", "business_date", "best.*")
    return clean.select(*SEGMENT_COLUMNS), quarantine


class ProductMapConflict(ValueError):
    """A detailed product name maps to two different standard names."""


def load_product_map(raw: DataFrame) -> DataFrame:
    """Validated detailed-to-standard product mapping, one row per ``prd_name``.

    Names are matched exactly (case and blanks matter). Exact duplicates
    collapse. A key with two different targets raises ``ProductMapConflict``
    naming up to ten such keys, before any job uses the map.
    """
    pairs = raw.select("prd_name", "standardized_prd_name").distinct()
    conflicts = pairs.groupBy("prd_name").agg(F.count("*").alias("targets")).where("targets > 1").orderBy("prd_name").limit(10)
    names = [repr(r["prd_name"]) for r in conflicts.collect()]
    if names:
        raise ProductMapConflict(f"product_map has keys with two targets: {', '.join(names)}")
    return pairs


def standardize_products(df: DataFrame, product_map: DataFrame, col: str = "prd_name", out: str = "product_std") -> DataFrame:
    """Adds the exact-match standard product name, ``Other`` when unmapped.

    ``product_map`` must come from ``load_product_map``. Spark broadcasts it
    if it is small enough.
    """
    m = product_map.select(F.col("prd_name").alias("_map_key"), F.col("standardized_prd_name").alias(out))
    return (
        df.join(m, df[col] == m["_map_key"], "left")
        .drop("_map_key")
        .withColumn(out, F.coalesce(F.col(out), F.lit("Other")))
    )
