"""Shifts of feature distributions between any two periods, from small stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a quantile sketch: shares read from it are off by about 0.2 percentage points, and exact for fewer rows.
SKETCH_SIZE = 2000
#: A period's distribution is taken as so many equal parts, each at its middle value.
PARTS = 128


def summaries(table: DataFrame, features: Sequence[str], period: str = "as_of") -> DataFrame:
    """``(period, feature, rows, sketch)``: one quantile sketch per period and feature, by one plain aggregate."""
    sketches = table.groupBy(period).agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(F.col(f).cast("double"), F.lit(SKETCH_SIZE)).alias(f) for f in features))
    each = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("sketch")) for f in features))).alias("s")
    return sketches.select(F.col(period).alias("period"), "rows", each).select("period", "s.feature", "rows", "s.sketch")


def shifts(found: DataFrame) -> DataFrame:
    """The largest difference between two periods' shares of rows at or below a value, for each feature and pair of periods.

    It lies within 0.02 of the exact value. Only summaries are read; there is a row per period and
    feature, however large the tables behind them.
    """
    middles = F.array(*(F.lit((i + 0.5) / PARTS) for i in range(PARTS)))
    points = found.select("period", "feature", F.explode(F.kll_sketch_get_quantile_double("sketch", middles)).alias("value"))
    points = points.groupBy("period", "feature", "value").agg((F.count("*") / PARTS).alias("share"))
    # Every period's share at every value that any period of the feature was cut at.
    values = found.select("period", "feature", "rows").join(points.select("feature", "value").distinct(), "feature")
    so_far = Window.partitionBy("period", "feature").orderBy("value")
    shares = values.join(points, ["period", "feature", "value"], "left").withColumn("share", F.sum(F.coalesce("share", F.lit(0.0))).over(so_far))
    shares = shares.groupBy("period", "feature", "rows").agg(F.sort_array(F.collect_list(F.struct("value", "share")))["share"].alias("shares"))
    earlier = shares.select("feature", F.col("period").alias("earlier"), F.col("rows").alias("households_earlier"), F.col("shares").alias("before"))
    later = shares.select("feature", F.col("period").alias("later"), F.col("rows").alias("households_later"), F.col("shares").alias("after"))
    both = earlier.join(later, "feature").where("earlier < later")
    shift = F.least(F.array_max(F.zip_with("before", "after", lambda a, b: F.abs(a - b))), F.lit(1.0))
    return both.select("earlier", "later", "feature", "households_earlier", "households_later", shift.alias("shift"))
