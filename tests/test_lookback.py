import datetime as dt
import math

from lookalike.operators import lookback
from tests.oracle import run

D = dt.date
SNAP = "ip_id long, hh_id_in_wh long, business_date date, curr_bal_amt double"
OPEN = "ip_id long, open_date date"
TXN = ("ip_id long, txn_date date, transfer_outgoing_cnt long, mortgage_outgoing_cnt long, "
       "transfer_outgoing_amt double, mortgage_outgoing_amt double")


def test_lookback_bounds_and_separate_anchors(spark):
    snaps = spark.createDataFrame(
        [(1, 10, D(2023, 2, 28), 1.0), (1, 10, D(2023, 3, 1), 2.0), (2, 10, D(2023, 3, 31), 4.0), (1, 10, D(2023, 4, 1), 8.0),
         (1, 10, D(2023, 1, 15), 100.0), (1, 10, D(2023, 6, 15), 300.0)],
        SNAP,
    )
    anchors = spark.createDataFrame([(1, D(2023, 3, 31)), (1, D(2023, 1, 31)), (1, D(2023, 6, 30)), (3, D(2023, 1, 1))], OPEN)
    got = {r.anchor_date: r for r in lookback.hh_lookback_balance(snaps, anchors).collect()}
    assert set(got) == {D(2023, 3, 31), D(2023, 1, 31), D(2023, 6, 30)}
    assert got[D(2023, 3, 31)].avg_bal_1m == 3.0
    assert got[D(2023, 1, 31)].avg_bal_1m == 100.0
    assert got[D(2023, 6, 30)].avg_bal_1m == 300.0


def test_deviation_ratio_rules(spark):
    rows = [(1, D(2023, 1, 10), 4, 0, 0.0, 0.0), (1, D(2022, 1, 1), 6, 0, 0.0, 0.0)]
    txn = spark.createDataFrame(rows, TXN)
    anchors = spark.createDataFrame([(1, D(2023, 1, 31))], OPEN)
    r = lookback.txn_lookback_features(txn, anchors).first()
    assert r.cnt_total == 10 and r.cnt_mean_2m == 4.0 and math.isclose(r.cnt_ratio_2m, 1.5)
    assert r.amt_mean_2m == 0.0 and r.amt_ratio_2m == 0.0 - 0.0
    assert r.ip_id_short == "1"
    txn2 = spark.createDataFrame([(1, D(2023, 1, 10), 10, 0, 1.0, None)], TXN)
    r2 = lookback.txn_lookback_features(txn2, anchors).first()
    assert r2.amt_total is None and r2.amt_mean_2m is None and r2.amt_ratio_2m is None


def test_latest_feature_row_per_party(spark):
    rows = [(1, 10, D(2023, 1, 1), 1.0), (1, 11, D(2023, 5, 1), 2.0), (1, 12, D(2023, 5, 1), 3.0), (2, 10, D(2022, 1, 1), None)]
    df = spark.createDataFrame(rows, "ip_id long, hh_id_in_wh long, anchor_date date, avg_bal_1m double")
    got = {r.ip_id: r for r in lookback.latest_feature_row_per_party(df.repartition(3)).collect()}
    assert (got[1].hh_id_in_wh, got[1].avg_bal_1m) == (12, 3.0)
    assert got[2].avg_bal_1m is None
