"""The chance that a candidate household becomes a member, learned from candidates of past month ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.operators.household import HH
from lookalike.operators.ordering import with_total_before


def month_end_candidates(table: DataFrame, states: DataFrame, segments: DataFrame, months: int = 6, history: int = 12) -> DataFrame:
    """The rows of ``table`` whose household was a candidate at ``as_of``, with ``converted`` and ``converted_segment``.

    ``table`` holds features by ``as_of`` and household, ``states`` the households' monthly states. A candidate was
    first seen ``history`` months before or earlier and had no member month yet. It converted if its
    first member month is among the ``months`` that follow.
    """
    seen = states.groupBy(HH).agg(F.min("first_date").alias("first_seen"))
    member = segments.where("is_member").groupBy(HH).agg(F.min("business_date").alias("since"), F.min_by("member_segment", "business_date").alias("segment"))
    known = table.join(seen, HH).where(F.col("first_seen") <= F.add_months("as_of", -history)).join(member, HH, "left")
    candidates = known.where(F.col("since").isNull() | (F.col("since") > F.col("as_of")))
    converted = F.coalesce(F.col("since") <= F.add_months(F.trunc("as_of", "month"), months), F.lit(False))
    features = [c for c in table.columns if c not in ("as_of", HH)]
    return candidates.select("as_of", HH, converted.cast("int").alias("converted"), F.when(converted, F.col("segment")).alias("converted_segment"), *features)


def model_inputs(table: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and the features as signed logarithms, since balances span many orders of magnitude; NULL and NaN become 0."""
    value = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    return table.select(*keep, *((F.signum(value(c)) * F.log1p(F.abs(value(c)))).alias(c) for c in features))


def conversion_pipeline(features: Sequence[str], penalty: float = 1e-4) -> Pipeline:
    """Scaling and a logistic regression on ``converted``; its probabilities average to the share of converted rows."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="converted", featuresCol="features", probabilityCol="_prob", maxIter=100, regParam=penalty),
        ]
    )


def with_place(df: DataFrame, score: str, name: str) -> DataFrame:
    """Adds ``name``: each household's place by ``score`` from 1, highest first and NULL last, ties by household id."""
    ordered = df.withColumns({"_unscored": F.col(score).isNull(), "_lowest": -F.col(score)})
    placed = with_total_before(ordered, [], ["_unscored", "_lowest", HH], F.lit(1), "_before")
    return placed.select(*df.columns, (F.col("_before") + 1).cast("int").alias(name))


def captured_by_size(ranked: DataFrame, converted: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """How many conversions the first households of each method hold, for lists of each size.

    ``ranked`` holds ``method``, household and ``place`` for every candidate, ``converted`` the households that joined.
    """
    rows = ranked.join(converted.select(HH).distinct().withColumn("_joined", F.lit(True)), HH, "left")
    joined = F.coalesce("_joined", F.lit(False))
    lists = F.array(
        *(
            F.struct(
                F.lit(size).cast("int").alias("list_size"), F.count_if(F.col("place") <= size).alias("listed"),
                F.count_if(joined).alias("conversions"), F.count_if(joined & (F.col("place") <= size)).alias("captured"),
            )
            for size in sizes
        )
    )
    share = lambda total: F.coalesce(F.try_divide("captured", total), F.lit(0.0))
    counts = rows.groupBy("method").agg(lists.alias("lists")).select("method", F.inline("lists"))
    return counts.select("*", share("listed").alias("precision"), share("conversions").alias("recall"))
