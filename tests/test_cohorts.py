from pyspark.sql import functions as F

from lookalike.operators import household
from lookalike.plans import inputs, prospecting


def test_cohorts_know_when_households_were_first_seen(spark, sf0001):
    found = prospecting.read_cohorts(spark, sf0001, "2023-12-31")
    snaps = household.cut_off(inputs.clean_snapshots(spark, sf0001), "2023-12-31")
    expected = snaps.groupBy(household.HH).agg(F.min("business_date").alias("business_date"))
    assert sorted(found.seen.collect()) == sorted(expected.collect())
    assert "first_date" not in found.features and "first_date" not in found.table.columns
