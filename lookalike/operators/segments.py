"""Membership populations and conversions from monthly segment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.household import HH, as_date, cut_off

MEMBER_SEGMENTS = ("affluent", "high net worth")
CANDIDATE = "candidate"
UNSEGMENTED = "member_unsegmented"


def split_population(
    snapshots: DataFrame,
    segments: DataFrame,
    as_of: str | dt.date = "2023-12-31",
    lookback_months: int | None = None,
) -> DataFrame:
    """Tags each household seen by ``as_of`` as a member segment or ``candidate``.

    A household is a member when it has a member month dated ``<= as_of``
    (and, with ``lookback_months``, after ``as_of`` minus that many months). Its
    population is the member segment of its latest such month, or
    ``member_unsegmented`` when that month has none.
    """
    as_of = as_date(as_of)
    spine = cut_off(snapshots, as_of).select(HH).distinct()
    months = segments.where(F.col("is_member") & (F.col("business_date") <= F.lit(as_of)))
    if lookback_months is not None:
        months = months.where(F.col("business_date") > F.add_months(F.lit(as_of), -lookback_months))
    last = months.groupBy(HH).agg(
        F.max("business_date").alias("last_member_month"),
        F.max_by("member_segment", "business_date").alias("_segment"),
    )
    out = spine.join(last, HH, "left")
    population = (
        F.when(F.col("last_member_month").isNull(), F.lit(CANDIDATE))
        .otherwise(F.coalesce(F.col("_segment"), F.lit(UNSEGMENTED)))
    )
    return out.select(HH, population.alias("population"), "last_member_month")


def eligible_candidates(
    snapshots: DataFrame,
    segments: DataFrame,
    as_of: str | dt.date = "2023-12-31",
    lookback_months: int | None = None,
    min_history_months: int = 12,
) -> DataFrame:
    """Candidates first seen at least ``min_history_months`` before ``as_of``."""
    as_of = as_date(as_of)
    population = split_population(snapshots, segments, as_of, lookback_months)
    first_seen = snapshots.groupBy(HH).agg(F.min("business_date").alias("first_seen"))
    return (
        population.where(F.col("population") == CANDIDATE)
        .join(first_seen, HH)
        .where(F.col("first_seen") <= F.add_months(F.lit(as_of), -min_history_months))
        .select(HH, "first_seen")
    )


def segment_switches(segments: DataFrame, start: str | dt.date = "2023-01-01", months: int = 6) -> DataFrame:
    """Households with a non-member month directly followed by a member month.

    Only months in ``[start, start + months)`` are seen, so the period's first
    row is never a switch and missing months are skipped. The window is per
    household over at most one row per month.
    """
    start = as_date(start)
    rows = segments.where(
        (F.col("business_date") >= F.lit(start)) & (F.col("business_date") < F.add_months(F.lit(start), months))
    ).select(HH, "business_date", "is_member")
    w = Window.partitionBy(HH).orderBy("business_date")
    switches = rows.withColumn("_prev_member", F.lag("is_member").over(w)).where(
        F.col("is_member") & (F.col("_prev_member") == F.lit(False))
    )
    return switches.groupBy(HH).agg(F.min("business_date").alias("first_switch_date"))


def conversions(segments: DataFrame) -> DataFrame:
    """Every member month directly preceded by a non-member month, over all history."""
    w = Window.partitionBy(HH).orderBy("business_date")
    return (
        segments.withColumn("_prev_member", F.lag("is_member").over(w))
        .where(F.col("is_member") & (F.col("_prev_member") == F.lit(False)))
        .select(HH, F.col("business_date").alias("conversion_date"))
    )


def converting_candidates(
    snapshots: DataFrame, segments: DataFrame, as_of: str | dt.date = "2023-12-31", months: int = 6
) -> DataFrame:
    """Candidates at ``as_of`` with a member month within the next ``months``: the first such month and its segment."""
    as_of = as_date(as_of)
    candidates = split_population(snapshots, segments, as_of).where(F.col("population") == CANDIDATE)
    later = segments.where(
        F.col("is_member")
        & (F.col("business_date") > F.lit(as_of))
        & (F.col("business_date") < F.add_months(F.lit(as_of), months))
    ).groupBy(HH).agg(F.min("business_date").alias("member_since"), F.min_by("member_segment", "business_date").alias("segment"))
    return candidates.join(later, HH).select(HH, "member_since", "segment")


def valid_conversions(
    snapshots: DataFrame, segments: DataFrame, as_of: str | dt.date = "2023-12-31", months: int = 6
) -> DataFrame:
    """Candidates at ``as_of`` that become members within the next ``months``.

    The ground truth for prospect lists: a household known and not a member at
    the cutoff, with a member month in ``(as_of, add_months(as_of, months))``.
    """
    return converting_candidates(snapshots, segments, as_of, months).drop("segment")
