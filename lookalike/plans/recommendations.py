"""Product recommendations for every party, and their check against later openings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lookalike.operators import modeling, recommendations
from lookalike.operators.household import cut_off
from lookalike.plans import inputs
from lookalike.session import scratch_dir

AS_OF = "2023-12-31"


def recommend_products(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = 6, out_dir: str | None = None) -> DataFrame:
    """Ranks, for every party, the products it never held by the chance of opening them within ``months``.

    The model learns from the situation ``months`` before ``as_of`` and the openings since then, as far
    as they were recorded by ``as_of``. It is saved to ``out_dir``.
    """
    snaps, openings = inputs.clean_snapshots(spark, root), cut_off(inputs.clean_openings(spark, root), as_of)
    earlier = (pd.Timestamp(as_of) - pd.DateOffset(months=months)).date()
    opened = recommendations.opened_pairs(openings, earlier, months)
    past = recommendations.with_outcome(recommendations.unheld_products(snaps, openings, earlier), opened, "opened").persist()
    try:
        model = recommendations.opening_pipeline().fit(past)
    finally:
        past.unpersist()
    modeling.save_model(model, out_dir or scratch_dir(spark, "recommend_products"))
    scored = model.transform(recommendations.unheld_products(snaps, openings, as_of))
    return recommendations.rank_products(modeling.probability_of_one(scored))


def recommendation_backtest(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Hit and capture rates of the recommendations of ``as_of``, by rank."""
    opened = recommendations.opened_pairs(inputs.clean_openings(spark, root), as_of, months)
    return recommendations.hits_by_rank(recommend_products(spark, root, as_of, months), opened)
