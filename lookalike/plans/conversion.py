"""Chances of conversion for today's candidates, and how well they rank beside similarity to members."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators import conversion, modeling, monthly, prospects, segments
from lookalike.operators.household import HH, as_date, cut_off, feature_columns
from lookalike.plans import history, inputs, prospecting
from lookalike.session import ensure_checkpoint_dir, scratch_dir
from lookalike.sources.sinks import stored

AS_OF = "2023-12-31"


def _known(spark: SparkSession, root: str, day: dt.date, months: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Household states until ``day``, the segment history, and features at ``day`` and each month end to learn from."""
    products = inputs.product_map(spark, root)
    states = stored(monthly.monthly_states(cut_off(inputs.clean_snapshots(spark, root), day), products), "household_months")
    segs = stored(inputs.clean_segments(spark, root), "segment_months")
    ends = history.followed_month_ends(states, segs.where(F.col("business_date") <= F.lit(day)), months)
    return states, segs, monthly.features_at(states, [*ends, day], products)


def _predict(states: DataFrame, segs: DataFrame, features_by_end: DataFrame, day: dt.date, model_dir: str, months: int) -> DataFrame:
    segs = segs.where(F.col("business_date") <= F.lit(day))
    table = conversion.month_end_candidates(features_by_end, states, segs, months)
    features = feature_columns(table)
    rows = stored(conversion.model_inputs(table, features, ["as_of", HH, "converted"]), "conversion_inputs", partition_by=["as_of"])
    past, now = rows.where(F.col("as_of") < F.lit(day)), rows.where(F.col("as_of") == F.lit(day))
    if past.where("converted = 1").isEmpty():
        return now.select(HH, F.lit(0.0).alias("probability"))
    model = conversion.conversion_pipeline(features).fit(past)
    modeling.save_model(model, model_dir)
    return modeling.probability_of_one(model.transform(now)).select(HH, "probability")


def predict_conversions(spark: SparkSession, root: str, as_of: str | dt.date = AS_OF, months: int = 6, model_dir: str | None = None) -> DataFrame:
    """Every eligible candidate's chance of becoming a member within ``months`` after ``as_of``, the last day of a month.

    The model learns from the candidates of all month ends whose following ``months`` had ended by then, and
    is saved with its scaling to ``model_dir``. Nothing dated after ``as_of`` is read. Without a past
    conversion there is no model, and all chances are 0.
    """
    day = as_date(as_of)
    chances = _predict(*_known(spark, root, day, months), day, model_dir or scratch_dir(spark, "conversion_model"), months)
    return conversion.with_place(chances, "probability", "conversion_rank")


def compare_prospect_methods(
    spark: SparkSession, root: str, as_of: str | dt.date = AS_OF, months: int = 6, sizes: Sequence[int] = (100, 500, 1000, 5000)
) -> DataFrame:
    """Later conversions captured by lists of growing length, ranked by similarity to members and by chance of conversion.

    Both methods rank all eligible candidates of ``as_of``. Similarity is the highest to a cluster centre of any segment.
    """
    ensure_checkpoint_dir(spark)
    day = as_date(as_of)
    states, segs, table = _known(spark, root, day, months)
    table = stored(table, "features_by_month_end", partition_by=["as_of"])
    chances = _predict(states, segs, table, day, scratch_dir(spark, "conversion_model"), months)
    chances = conversion.with_place(chances, "probability", "place").select(HH, "place")
    seen = stored(states.groupBy(HH).agg(F.min("first_date").alias("business_date")), "first_dates")
    now = table.where(F.col("as_of") == F.lit(day)).drop("as_of").repartition(HH).checkpoint()
    found = prospecting.cohorts(seen, segs, now, day)
    if not found.members:
        raise ValueError(f"no segment has members on {as_of}")
    scores = [prospecting.similarities(found, segment)[0].select(HH, "score") for segment in found.members]
    best = reduce(DataFrame.unionByName, scores).groupBy(HH).agg(F.max("score").alias("score"))
    similar = conversion.with_place(found.candidates.select(HH).join(best, HH, "left"), "score", "place")
    ranked = similar.select(HH, "place", F.lit("similarity").alias("method")).unionByName(chances.withColumn("method", F.lit("conversion_model")))
    joined = segments.converting_candidates(seen, segs, as_of, months)
    return conversion.captured_by_size(ranked, joined, sizes)
