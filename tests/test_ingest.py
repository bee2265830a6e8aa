import datetime as dt

import pytest
from pyspark.sql import Row

from lookalike.functions import parse_date_text
from lookalike.sources import ingest

SNAP_SCHEMA = (
    "ar_id long, ip_id long, hh_id_in_wh long, business_date string, open_date string, close_date string, "
    "curr_bal_amt double, ledger_bal_amt double, prd_name string, prd_dm_name string, prd_cls_name string, "
    "ar_type_code string, prim_officer_code string, st_code string, st_name string, cntry_code string, "
    "cntry_name string, city_name string, load_ts timestamp"
)


def snap(ar, bd, load, bal=1.0, ledger=1.0, od="2020-01-01", cd=None, st="NY", prd="Everyday Checking"):
    return (ar, 10, 100, bd, od, cd, bal, ledger, prd, "Deposits", "Demand", "DDA", "OF1", st, "New York", "US",
            "United States", "City", dt.datetime(2023, 1, 1) + dt.timedelta(hours=load))


def test_parse_date_text_is_strict(spark):
    df = spark.createDataFrame(
        [("2023-01-05",), (" 2023-02-28\t",), ("2023-1-5",), ("2023-02-30",), ("20230115",), ("",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [dt.date(2023, 1, 5), dt.date(2023, 2, 28), None, None, None, None, None]


def test_snapshots_keep_latest_load_and_quarantine_bad_days(spark):
    # Made-up rows for the test, with deliberately malformed dates.
    rows = [
        snap(1, "2023-01-02", 1, bal=5.0),
        snap(1, "2023-01-02", 1, bal=5.0),            # exact reload
        snap(1, "2023-01-02", 3, bal=7.0),            # restatement, later load wins
        snap(2, "2023-01-02", 2, bal=1.0, ledger=None),
        snap(2, "2023-01-02", 2, bal=1.0, ledger=2.0),  # tie on load and balance: higher ledger wins
        snap(3, "20230102", 1),                       # unreadable day
        snap(4, "2023-02-30", 1),                     # not a calendar date
        snap(5, " 2023-01-03", 1, od="bad", cd="2023-01-09"),
    ]
    clean, quarantine = ingest.ingest_account_snapshots(spark.createDataFrame(rows, SNAP_SCHEMA))
    got = {(r.ar_id, r.business_date): r for r in clean.collect()}
    assert set(got) == {(1, dt.date(2023, 1, 2)), (2, dt.date(2023, 1, 2)), (5, dt.date(2023, 1, 3))}
    assert got[(1, dt.date(2023, 1, 2))].curr_bal_amt == 7.0
    assert got[(2, dt.date(2023, 1, 2))].ledger_bal_amt == 2.0
    assert got[(5, dt.date(2023, 1, 3))].open_date is None
    assert got[(5, dt.date(2023, 1, 3))].close_date == dt.date(2023, 1, 9)
    assert sorted(r.ar_id for r in quarantine.collect()) == [3, 4]
    assert clean.columns == ingest.SNAPSHOT_COLUMNS


def test_snapshot_dedup_ignores_partitioning(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/account_snapshots.parquet")
    a = ingest.ingest_account_snapshots(raw)[0]
    b = ingest.ingest_account_snapshots(raw.repartition(7, "city_name").sortWithinPartitions("load_ts"))[0]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_transactions_collapse_reloads_but_keep_distinct_rows(spark):
    # Made-up rows for the test; "bad" is a deliberately unreadable date.
    schema = ("ip_id long, ods_business_dt string, transfer_outgoing_cnt long, mortgage_outgoing_cnt long, "
              "transfer_outgoing_amt double, mortgage_outgoing_amt double, load_ts timestamp")
    t0, t1 = dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 5)
    rows = [
        (1, "2023-01-01", 1, 0, 10.0, 0.0, t1),
        (1, "2023-01-01", 1, 0, 10.0, 0.0, t0),   # reload of the same fact
        (1, "2023-01-01", 2, 0, 20.0, 0.0, t0),   # another fact the same day
        (1, "bad", 2, 0, 20.0, 0.0, t0),
    ]
    clean, quarantine = ingest.ingest_transactions(spark.createDataFrame(rows, schema))
    got = sorted((r.transfer_outgoing_cnt, r.load_ts) for r in clean.collect())
    assert got == [(1, t0), (2, t0)]
    assert quarantine.count() == 1


def test_openings_quarantine_and_distinct(spark):
    # Made-up rows for the test, with a deliberately impossible month and label.
    schema = ("ip_id long, segmt_prod_type string, business_date string, open_date string, "
              "one_year_before_open_date string, flag long, balance double")
    rows = [
        (1, "A", "2023-01-01", "2022-12-01", "2021-12-01", 1, 1.0),
        (1, "A", "2023-01-01", "2022-12-01", "2021-12-01", 1, 1.0),
        (1, "A", "2023-01-01", "2022-12-01", "bad", 0, 1.0),
        (2, "A", "2023-01-01", "2022-13-01", "2021-12-01", 0, 1.0),
        (3, "A", "2023-01-01", "2022-12-01", "2021-12-01", 2, 1.0),
    ]
    clean, quarantine = ingest.ingest_product_openings(spark.createDataFrame(rows, schema))
    assert clean.count() == 2
    assert {r.reason for r in quarantine.collect()} == {"unreadable open_date", "flag not 0 or 1"}


def test_product_map_collapses_duplicates_and_rejects_conflicts(spark):
    ok = spark.createDataFrame([("a", "X"), ("a", "X"), ("a ", "Y")], "prd_name string, standardized_prd_name string")
    assert ingest.load_product_map(ok).count() == 2
    bad = spark.createDataFrame([("a", "X"), ("a", "Y")], "prd_name string, standardized_prd_name string")
    with pytest.raises(ingest.ProductMapConflict, match="'a'"):
        ingest.load_product_map(bad)


def test_standardize_products_matches_exactly(spark):
    pm = ingest.load_product_map(spark.createDataFrame([("Basic Savings", "Savings")], "prd_name string, standardized_prd_name string"))
    df = spark.createDataFrame([Row(prd_name="Basic Savings"), Row(prd_name="basic savings"), Row(prd_name="Basic Savings ")])
    got = sorted(r.product_std for r in ingest.standardize_products(df, pm).collect())
    assert got == ["Other", "Other", "Savings"]


def test_segment_history_normalizes_codes(spark):
    rows = [(1, "NON_PWM", "2023-01-01", None), (1, " pwm", "2023-02-01", "High Net Worth "),
            (1, "PWM", "2023-02-01", "high net worth"), (1, None, "2023-03-01", None), (1, "PWM", "bad", None)]
    clean, quarantine = ingest.ingest_segment_history(
        spark.createDataFrame(rows, "hh_id_in_wh long, seg_code string, business_date string, segment string")
    )
    got = sorted((r.business_date, r.is_member, r.member_segment) for r in clean.collect())
    assert got == [(dt.date(2023, 1, 1), False, None), (dt.date(2023, 2, 1), True, "high net worth")]
    assert quarantine.count() == 2


def test_large_product_maps_load(spark):
    raw = spark.range(100_001).selectExpr("concat('p', id) AS prd_name", "'Savings' AS standardized_prd_name")
    assert ingest.load_product_map(raw.unionByName(raw.limit(5))).count() == 100_001


def test_snapshots_are_shuffled_with_parsed_dates(spark):
    clean, _ = ingest.ingest_account_snapshots(spark.createDataFrame([], SNAP_SCHEMA))
    plan = clean._jdf.queryExecution().analyzed().toString()
    assert plan.index("RepartitionByExpression") < plan.index("RLIKE")
