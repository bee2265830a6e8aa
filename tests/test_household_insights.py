import datetime as dt
import os
import statistics

from lookalike.operators import periods
from lookalike.plans import jobs, prospecting

D = dt.date


def test_outgoing_payments_of_a_households_parties(spark):
    snaps = spark.createDataFrame(
        [(1, 10, D(2023, 1, 1)), (1, 10, D(2023, 2, 1)), (1, 11, D(2023, 1, 1)), (2, 10, D(2023, 1, 1)), (3, 12, D(2024, 1, 1))],
        "hh_id_in_wh long, ip_id long, business_date date",
    )
    txns = spark.createDataFrame(
        [(10, D(2022, 12, 31), 9, 9, 9.0, 9.0), (10, D(2023, 1, 1), 1, None, 2.5, None), (11, D(2023, 12, 31), 2, 1, 1.0, 4.0),
         (11, D(2024, 1, 1), 9, 9, 9.0, 9.0), (12, D(2023, 5, 1), 9, 9, 9.0, 9.0)],
        "ip_id long, txn_date date, transfer_outgoing_cnt long, mortgage_outgoing_cnt long, transfer_outgoing_amt double, mortgage_outgoing_amt double",
    )
    assert sorted(map(tuple, periods.hh_outgoing_payments(snaps, txns).collect())) == [(1, 4, 7.5), (2, 1, 2.5)]


def test_officers_with_equal_counts_follow_by_code(spark):
    codes = ["b", "a", "c", "c", None, "d", "d"]
    df = spark.createDataFrame([(c, D(2023, 1, 1)) for c in codes], "prim_officer_code string, business_date date")
    got = periods.index_officers_by_frequency(df)
    assert sorted(map(tuple, got.collect())) == [("a", 1, 2), ("b", 1, 3), ("c", 2, 0), ("d", 2, 1)]


def test_model_features_have_one_full_row_per_household(spark, sf0001):
    table, base = jobs.household_model_features(spark, sf0001), jobs.household_features(spark, sf0001)
    assert table.count() == base.count() == table.dropna().count()
    assert {*base.columns, "opened_30d", "balance_std_6m", "revenue_mean_180d", "outgoing_amt_12m"} <= set(table.columns)


def test_backtest_months_have_history_and_a_whole_period(spark):
    day = lambda *days: spark.createDataFrame([(d,) for d in days], "business_date date")
    ends = prospecting.usable_month_ends(day(D(2021, 1, 1), D(2023, 1, 5)), day(D(2021, 1, 1), D(2022, 9, 1)), months=6)
    assert ends == [D(2022, 1, 31), D(2022, 2, 28), D(2022, 3, 31)]
    assert prospecting.usable_month_ends(day(), day(), months=6) == []
