"""Features of all month ends from merged monthly states, against those computed from raw rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookalike.operators import drift, household, segments
from lookalike.plans import history, inputs
from lookalike.sources.sinks import stored

ENDS = [dt.date(2021, 2, 28), dt.date(2022, 9, 30), dt.date(2024, 6, 30)]


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return stored(inputs.clean_snapshots(spark, sf0001), "snapshots"), inputs.product_map(spark, sf0001)


def assert_equal_features(found, clean):
    for end in ENDS:
        expected = household.household_feature_table(*clean, end).toPandas().set_index(household.HH).sort_index()
        got = found.where(F.col("as_of") == F.lit(end)).drop("as_of").toPandas().set_index(household.HH).sort_index()
        assert list(got.columns) == list(expected.columns) and list(got.index) == list(expected.index)
        assert np.allclose(got.astype(float), expected.astype(float), rtol=1e-9, atol=1e-4)


def test_conversion_training_table(spark, sf0001, clean):
    table = history.conversion_training_table(spark, sf0001).toPandas()
    months = inputs.clean_segments(spark, sf0001)
    day = dt.date(2023, 3, 31)
    rows = table[table["as_of"] == day]
    assert set(rows[household.HH]) == {r[0] for r in segments.eligible_candidates(clean[0], months, day).collect()}
    members = {r[0] for r in months.where("is_member AND business_date BETWEEN '2023-04-01' AND '2023-09-01'").select(household.HH).collect()}
    assert set(rows.loc[rows["converted"] == 1, household.HH]) == members & set(rows[household.HH])
    assert table["as_of"].max() == dt.date(2023, 12, 31) and not table.duplicated(["as_of", household.HH]).any()


def test_shifts_from_summaries_are_close_to_exact(spark):
    random = np.random.default_rng(2)
    periods = {dt.date(2023, m, 1): random.normal(m, 1 + m, 4000).round(m % 3) for m in (1, 2, 3)} | {dt.date(2023, 4, 1): np.zeros(5)}
    table = spark.createDataFrame([(d, float(v), 7) for d, x in periods.items() for v in x], "as_of date, x double, same int")
    got = {(r.earlier, r.later, r.feature): r["shift"] for r in drift.shifts(drift.summaries(table, ["x", "same"])).collect()}
    assert len(got) == 12 and {v for (_, _, f), v in got.items() if f == "same"} == {0.0}
    for (a, b, feature), shift in got.items():
        if feature == "x":
            values = np.concatenate((periods[a], periods[b]))
            exact = max(abs((periods[a] <= v).mean() - (periods[b] <= v).mean()) for v in values)
            assert abs(shift - exact) <= 0.02


def test_shifts_store_summaries_only(spark, sf0001, monkeypatch):
    kept = []
    monkeypatch.setattr(history, "stored", lambda df, purpose: kept.append(purpose) or stored(df, purpose))
    assert set(history.monthly_feature_shifts(spark, sf0001).columns) >= {"earlier", "later", "shift"}
    assert kept == ["feature_summaries"]
