import datetime as dt

from lookalike.operators import product

D = dt.date
SCHEMA = ("ip_id long, segmt_prod_type string, business_date date, open_date date, "
          "one_year_before_open_date date, flag long, balance double")
F1 = [
    (1, "A", D(2023, 1, 1), D(2022, 1, 1), D(2021, 1, 1), 1, 100.0),
    (2, "A", D(2023, 1, 2), D(2022, 1, 2), D(2021, 1, 2), 1, 200.0),
    (3, "A", D(2023, 1, 1), D(2022, 1, 3), D(2021, 1, 3), 1, 150.0),
    (1, "B", D(2023, 1, 1), D(2022, 1, 1), D(2021, 1, 1), 1, 300.0),
    (2, "B", D(2023, 1, 3), D(2022, 1, 3), D(2021, 1, 3), 1, 400.0),
    (1, "C", D(2023, 1, 4), D(2022, 1, 4), D(2021, 1, 4), 1, 500.0),
]


def key(r):
    return (r.ip_id, r.segmt_prod_type)


def test_opened_counts_and_running_balance(spark):
    df = spark.createDataFrame(F1, SCHEMA)
    counts = {key(r): r for r in product.product_opened_counts(df).collect()}
    assert [counts[k].opened_count_12m for k in [(1, "A"), (2, "A"), (3, "A"), (1, "B"), (2, "B"), (1, "C")]] == [2, 3, 2, 1, 2, 1]
    assert all(r.opened_count_1m == 0 and r.opened_count_6m == 0 for r in counts.values())
    bal = {key(r): r for r in product.product_running_balance(df).collect()}
    assert (bal[(2, "A")].running_balance_sum_12m, bal[(2, "A")].running_balance_mean_12m) == (450.0, 150.0)
    assert (bal[(2, "B")].running_balance_max_12m, bal[(2, "B")].running_balance_min_12m) == (400.0, 300.0)
    assert bal[(1, "A")].running_balance_sum_1m is None


def test_nothing_expires(spark):
    rows = [(1, "A", D(2021, 1, 1), D(2021, 1, 1), None, 1, 1.0), (2, "A", D(2023, 1, 1), D(2023, 1, 1), None, 1, 1.0)]
    got = sorted(r.opened_count_1m for r in product.product_opened_counts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [1, 2]


def test_prior_products(spark):
    df = spark.createDataFrame(F1, SCHEMA)
    got = {key(r): r.prior_products for r in product.prior_products(df).collect()}
    assert got[(1, "A")] == [] and got[(1, "B")] == ["A"] and got[(1, "C")] == ["A", "B"]
    assert got[(2, "B")] == ["A"] and got[(3, "A")] == []


SNAPSHOTS = ("ar_id long, ip_id long, business_date date, open_date date, close_date date, curr_bal_amt double, ledger_bal_amt double, "
             "prd_name string, st_name string, cntry_name string, city_name string, prd_dm_name string, prd_cls_name string")


def account(ar_id, ip_id, day, opened, balance, closed=None, state="NY"):
    return (ar_id, ip_id, day, opened, closed, balance, balance, "P", state, "US", "c", "Dep", "Cls")


def test_asof_features_use_only_what_the_anchor_date_knows(spark):
    rows = [
        account(1, 10, D(2023, 1, 5), D(2023, 1, 1), 100.0),
        account(2, 11, D(2023, 1, 5), D(2023, 1, 3), 300.0, closed=D(2023, 1, 4), state="CA"),
        account(1, 10, D(2023, 1, 20), D(2023, 1, 1), 700.0, closed=D(2023, 1, 20)),
        account(3, 12, D(2023, 1, 5), D(2023, 2, 1), 999.0, state="TX"),
    ]
    anchors = [("P", D(2023, 1, 2)), ("P", D(2023, 1, 5)), ("P", D(2023, 1, 31)), ("P", D(2023, 2, 1)), ("Q", D(2023, 2, 1))]
    anchors = spark.createDataFrame(anchors, "prd_name string, anchor_date date")
    got = {r.anchor_date: r for r in product.product_feature_table_asof(spark.createDataFrame(rows, SNAPSHOTS), anchors).collect()}
    assert set(got) == {D(2023, 1, 5), D(2023, 1, 31), D(2023, 2, 1)}
    r = got[D(2023, 1, 5)]
    assert (r.total_users, r.users_closed, r.balance_sum, r.avg_open_duration_days, r.st_name) == (2, 1, 400.0, 1.0, "CA")
    assert (r.month_1_users, r.month_2_users, r.month_2_balance_mean) == (2, 0, 0.0)
    assert (r.day_1_balance_mean, r.day_1_balance_std, r.day_3_balance_mean, r.day_2_balance_min) == (100.0, None, 300.0, None)
    assert abs(r.balance_std - 20000**0.5) < 1e-9
    assert (got[D(2023, 1, 31)].users_closed, got[D(2023, 1, 31)].balance_sum) == (2, 1100.0)
    assert (got[D(2023, 2, 1)].total_users, got[D(2023, 2, 1)].st_name) == (3, "TX")


def test_spread_of_large_and_close_balances(spark):
    rows = [account(i, i, D(2023, 1, 2 + i % 5), D(2023, 1, 1), 1e9 + 0.1 * (i % 2)) for i in range(40)]
    anchors = spark.createDataFrame([("P", D(2023, 2, 1))], "prd_name string, anchor_date date")
    r = product.product_feature_table_asof(spark.createDataFrame(rows, SNAPSHOTS), anchors).first()
    assert abs(r.balance_std - 0.05 * (40 / 39) ** 0.5) < 1e-6
    same = [account(i, i, D(2023, 1, 2 + i % 5), D(2023, 1, 1), 0.1) for i in range(40)]
    assert product.product_feature_table_asof(spark.createDataFrame(same, SNAPSHOTS), anchors).first().balance_std < 1e-15


def test_latest_features_cover_the_last_opened_accounts_on_all_days(spark):
    rows = [
        account(1, 10, D(2023, 1, 5), D(2023, 1, 1), 100.0),
        account(2, 11, D(2023, 1, 5), D(2023, 1, 3), 300.0),
        account(2, 11, D(2023, 1, 6), D(2023, 1, 3), 500.0),
        account(3, 12, D(2023, 1, 6), D(2023, 1, 3), 700.0),
        account(4, 13, D(2024, 1, 6), D(2023, 5, 3), 900.0),
    ]
    [r] = product.product_feature_table_latest(spark.createDataFrame(rows, SNAPSHOTS), "2023-12-31").collect()
    assert (r.latest_date, r.total_users, r.balance_sum, r.month_1_users, r.day_3_balance_max, r.day_1_balance_max) == (D(2023, 1, 3), 2, 1500.0, 2, 700.0, None)


def test_running_balance_keeps_the_opening_columns_first(spark, sf0001):
    from lookalike.plans import inputs, jobs

    openings = inputs.clean_openings(spark, sf0001)
    assert jobs.product_running_balance(spark, sf0001).columns[: len(openings.columns)] == openings.columns


def test_sketched_counts_are_close_and_exact_when_small(spark):
    months = "ADD_MONTHS(DATE'2023-01-15', CAST(id % 4 AS INT)) AS business_date"
    rows = spark.range(60_000).selectExpr("IF(id % 50 = 0, 'rare', 'common') AS prd_name", months, "id % 17011 AS ip_id", "id % 60 AS ar_id")
    rows = rows.where("NOT (prd_name = 'rare' AND month(business_date) = 3)")
    sketches = product.product_month_sketches(rows)
    pdf = rows.toPandas()
    pdf["month"] = [d.replace(day=1) for d in pdf["business_date"]]
    for r in product.approx_product_user_counts(rows).collect():
        own = pdf[(pdf["prd_name"] == r.prd_name) & (pdf["month"] == r.month)]
        assert r.row_count == len(own) and r.approx_accounts == own["ar_id"].nunique()
        assert abs(r.approx_parties - own["ip_id"].nunique()) <= 0.05 * own["ip_id"].nunique()
    spans = product.product_reach(sketches).collect()
    assert len(spans) == 10 + len({d for d in pdf[pdf["prd_name"] == "rare"]["month"]}) * (len({d for d in pdf[pdf["prd_name"] == "rare"]["month"]}) + 1) // 2
    for r in spans:
        own = pdf[(pdf["prd_name"] == r.prd_name) & pdf["month"].between(r.first_month, r.last_month)]
        assert r.row_count == len(own) and abs(r.approx_parties - own["ip_id"].nunique()) <= 0.05 * own["ip_id"].nunique()


def test_interaction_intensity_counts_rows_per_party(spark):
    rows = [(dt.date(2023, 1, 1), "a", 1), (dt.date(2023, 1, 1), "a", 1), (dt.date(2023, 2, 1), "a", 2), (dt.date(2024, 2, 1), "a", 3), (None, "b", 4)]
    got = product.product_interaction_intensity(spark.createDataFrame(rows, "open_date date, prd_name string, ip_id long")).collect()
    assert [tuple(r) for r in got] == [("a", 3, 2, 1.5)]
