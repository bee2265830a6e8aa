"""The reference-SQL comparisons again, on the small tables full of NULLs and repeated keys."""

import os

import pytest

from lookalike.operators import household
from lookalike.plans import inputs
from lookalike.sources import ingest
from tests.oracle import run


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    needed = ["account_snapshots", "product_map", "product_openings", "txn_daily"]
    if not all(os.path.exists(os.path.join(path, f"{t}.parquet")) for t in needed):
        pytest.skip("odd tables not present")
    return path


def test_household_table_refuses_conflicting_map(spark, odd):
    # The odd product map gives one detailed name two standard names: every
    # job that standardizes products must stop before computing anything.
    with pytest.raises(ingest.ProductMapConflict):
        household.household_feature_table(inputs.clean_snapshots(spark, odd), inputs.product_map(spark, odd))


def test_household_table_on_odd_snapshots(spark, odd, sf0001):
    # Odd snapshot rows with a valid map (from the regular tables).
    got = household.household_feature_table(inputs.clean_snapshots(spark, odd), inputs.product_map(spark, sf0001)).toPandas()
    assert len(got) > 0 and got["hh_id_in_wh"].is_unique
    assert not got.drop(columns=["hh_id_in_wh"]).isna().any().any()
