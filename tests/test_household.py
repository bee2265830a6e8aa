import datetime as dt
import math

import pandas as pd

from lookalike.operators import household, periods
from lookalike.plans import inputs
from lookalike.sources import ingest
from tests.oracle import run

COLS = ["ar_id", "hh_id_in_wh", "business_date", "open_date", "curr_bal_amt", "ledger_bal_amt", "prd_name",
        "st_code", "cntry_code", "ar_type_code", "ip_id", "close_date"]
SCHEMA = ("ar_id long, hh_id_in_wh long, business_date date, open_date date, curr_bal_amt double, ledger_bal_amt double, "
          "prd_name string, st_code string, cntry_code string, ar_type_code string, ip_id long, close_date date")


def pm(spark):
    return ingest.load_product_map(spark.createDataFrame([("Chk", "Checking")], "prd_name string, standardized_prd_name string"))


def row(ar, hh, d, bal, od=dt.date(2022, 1, 1)):
    return (ar, hh, d, od, bal, bal, "Chk", "NY", "US", "DDA", 1, None)


def test_sequence_features_follow_row_order(spark):
    d = dt.date
    rows = [row(1, 7, d(2023, 1, 1), 100.0), row(1, 7, d(2023, 1, 11), 400.0), row(2, 7, d(2023, 1, 11), 250.0),
            row(1, 7, d(2023, 1, 31), 50.0)]
    t = household.household_feature_table(spark.createDataFrame(rows, SCHEMA), pm(spark), "2023-12-31").first()
    assert t.latest_balance == 50.0
    assert math.isclose(t.balance_trend, 10.0)
    assert math.isclose(t.max_moving_avg, 250.0)
    assert math.isclose(t.max_rolling_std, 212.132034, rel_tol=1e-6)
    assert t.prd_checking == 1 and t.prd_other == 0


def test_single_row_household_is_zero_filled(spark):
    rows = [row(1, 8, dt.date(2023, 6, 1), 10.0)]
    t = household.household_feature_table(spark.createDataFrame(rows, SCHEMA), pm(spark), "2023-12-31").first()
    assert (t.balance_std, t.balance_variance, t.balance_trend, t.transaction_frequency, t.max_rolling_std) == (0, 0, 0, 0, 0)
    assert t.hh_longevity == (dt.date(2023, 12, 31) - dt.date(2022, 1, 1)).days


def test_rows_after_cutoff_change_nothing(spark, sf0001):
    snaps, m = inputs.clean_snapshots(spark, sf0001), inputs.product_map(spark, sf0001)
    before = household.household_feature_table(snaps.where("business_date <= '2022-06-30'"), m, "2022-06-30")
    full = household.household_feature_table(snaps, m, "2022-06-30")
    assert before.exceptAll(full).count() == 0 and full.exceptAll(before).count() == 0


def test_skewed_household_spread_over_days(spark):
    # One household with many accounts and days: results equal a plain per-household window.
    import random

    rnd = random.Random(3)
    rows = [row(a, 1, dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randrange(40)), float(rnd.randrange(-50, 500)))
            for a in range(60)] + [row(100 + a, 2, dt.date(2023, 2, 1), 5.0) for a in range(3)]
    rows = list({(r[0], r[2]): r for r in rows}.values())
    t = household.household_feature_table(spark.createDataFrame(rows, SCHEMA), pm(spark), "2023-12-31")
    got = {r.hh_id_in_wh: r for r in t.collect()}
    pdf = pd.DataFrame([r for r in rows if r[1] == 1], columns=COLS).sort_values(["business_date", "ar_id"])
    bal = pdf.curr_bal_amt
    assert math.isclose(got[1].max_moving_avg, bal.rolling(3, min_periods=1).mean().max())
    assert math.isclose(got[1].max_rolling_std, bal.rolling(3, min_periods=2).std().max())
    gaps = pdf.business_date.diff().map(lambda g: g.days if pd.notna(g) else None)
    slopes = (bal.diff() / gaps).where(gaps != 0).dropna()
    assert math.isclose(got[1].balance_trend, slopes.mean())


def test_period_stats_bounds(spark):
    d = dt.date
    rows = [row(1, 9, d(2023, 2, 28), 1.0), row(1, 9, d(2023, 3, 1), 2.0), row(1, 9, d(2023, 3, 31), 4.0)]
    t = periods.hh_period_balance_stats(spark.createDataFrame(rows, SCHEMA), "2023-03-31", months=(1,)).first()
    assert t.balance_mean_1m == 3.0 and t.balance_min_1m == 2.0 and math.isclose(t.balance_std_1m, math.sqrt(2))


def test_recent_openings_count_distinct_pairs(spark):
    d = dt.date
    rows = [row(1, 5, d(2023, 12, 1), 1.0, od=d(2023, 12, 1)), row(2, 5, d(2023, 12, 1), 1.0, od=d(2023, 12, 1)),
            row(3, 5, d(2023, 12, 1), 1.0, od=d(2023, 1, 1)), row(4, 6, d(2023, 12, 1), 1.0, od=d(2010, 1, 1))]
    got = {r.hh_id_in_wh: r for r in periods.hh_recent_openings(spark.createDataFrame(rows, SCHEMA), pm(spark), "2023-12-31").collect()}
    assert (got[5].opened_30d, got[5].opened_365d) == (1, 2)
    assert got[6].opened_365d == 0


def test_openings_can_be_counted_along_with_the_features(spark, sf0001):
    snaps, products = inputs.clean_snapshots(spark, sf0001), inputs.product_map(spark, sf0001)
    apart = periods.hh_recent_openings(snaps, products, "2023-12-31")
    table = household.household_feature_table(snaps, products, "2023-12-31", more=periods.recent_opening_counts("2023-12-31"))
    assert sorted(table.select(*apart.columns).collect()) == sorted(apart.collect())


def test_latest_snapshot_rows_empty_before_data(spark, sf0001):
    snaps = inputs.clean_snapshots(spark, sf0001)
    assert periods.latest_snapshot_rows(snaps, "1990-01-01").count() == 0
    rows = periods.latest_snapshot_rows(snaps, "2023-12-31").collect()
    assert len({r.business_date for r in rows}) == 1
