"""Reports and writers on a few rows whose results are worked out by hand."""

import csv
import datetime as dt
import math
from pathlib import Path

import numpy as np
from lookalike.operators import  periods
from lookalike.sources import sinks

D = dt.date


def test_revenue_features(spark):
    rows = [(1, 10.0, D(2023, 12, 31)), (1, 10.0, D(2023, 12, 31)), (1, -4.0, D(2023, 10, 2)), (1, 6.0, D(2023, 7, 4)), (1, 99.0, D(2024, 1, 1)),
            (1, None, D(2023, 12, 1)), (1, 7.0, None), (2, None, D(2023, 1, 1)), (3, 5.0, D(2023, 7, 3)), (4, 1.0, None)]
    got = periods.hh_revenue_features(spark.createDataFrame(rows, "hh_id_in_wh long, revenue_amt double, transaction_date date"), "2023-12-31")
    assert {tuple(r) for r in got.collect()} == {(1, 12.0, 10.0, -4.0, 3.0, 4.0), (2, None, None, None, None, None), (3, 5.0, 5.0, 5.0, None, None)}


def test_summed_balances_against_the_latest_day(spark):
    rows = [(1, D(2023, 1, 1), "A", 10.0), (1, D(2023, 1, 1), "A", 5.0), (1, D(2023, 2, 1), "A", 20.0), (1, D(2023, 3, 1), "a", 9.0),
            (1, D(2024, 1, 1), "A", 1.0), (2, D(2023, 1, 1), "A", 3.0), (2, D(2023, 2, 1), "A", None)]
    got = periods.party_product_balance(spark.createDataFrame(rows, "ip_id long, business_date date, prd_name string, curr_bal_amt double"), "A", "2023-12-31")
    assert {tuple(r) for r in got.collect()} == {(1, 35.0, D(2023, 2, 1), 20.0, 15.0, 2), (2, 3.0, D(2023, 2, 1), None, None, 2)}


SCORED = [(0, "A", D(2023, 1, 1), 1, 0.9), (0, "A", D(2023, 1, 1), 0, 0.6), (0, "A", D(2023, 1, 2), 0, 0.2), (0, "B", D(2023, 1, 2), 1, 0.4),
          (0, "B", D(2023, 1, 3), 1, 0.8), (0, None, D(2023, 1, 3), 0, 0.1)]


def test_group_files_read_back(spark, tmp_run):
    rows = spark.createDataFrame([(0, "A b", 1.5, 1), (0, "C", None, 2), (1, "A b", 2.0, 3), (1, "A b", 3.0, 4)], "model_id int, product string, x double, n int")
    sinks.write_group_csv(rows.repartition(4), f"{tmp_run}/summary", ["model_id", "product"])
    files = {f.parent.parent.name + "/" + f.parent.name: list(csv.reader(f.open())) for f in Path(f"{tmp_run}/summary").rglob("*.csv")}
    assert len(files) == 3 and all(f[0] == ["x", "n"] for f in files.values())
    back = spark.read.option("header", True).schema("x double, n int, model_id int, product string").csv(f"{tmp_run}/summary")
    assert back.select(rows.columns).exceptAll(rows).isEmpty() and back.count() == 4
