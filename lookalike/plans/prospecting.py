"""Monthly look-alike prospect lists per member segment, and their backtest.

Members of each member segment are clustered on the household feature table;
eligible candidates are scored by cosine similarity to the nearest centroid and
the top ``n`` per segment form the list. The feature table is checkpointed
once, since every fit and every score reads it; it also tells which households
were known when, so the snapshots are read in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike.operators import household, monthly, periods, prospects, segments
from lookalike.plans import inputs
from lookalike.session import ensure_checkpoint_dir, scratch_dir
from lookalike.sources import sinks

SEGMENTS = ("affluent", "high net worth")
#: Trailing periods in which a household's openings are counted.
OPENING_DAYS = (30, 90, 180, 365)


@dataclass
class Cohorts:
    """Households with their features at one date: each segment's members and their number, and eligible candidates."""

    table: DataFrame
    features: list[str]
    members: dict[str, tuple[DataFrame, int]]
    candidates: DataFrame
    #: Each household's first ``business_date``: all that populations need to know of the snapshots.
    seen: DataFrame
    #: The clean segment history.
    segs: DataFrame


def cohorts(snaps: DataFrame, segs: DataFrame, table: DataFrame, as_of: str | dt.date) -> Cohorts:
    """The cohorts of ``as_of``, whose household features are in ``table``; segments without members are left out.

    Of ``snaps`` only households and dates count.
    """
    ensure_checkpoint_dir(snaps.sparkSession)
    population = segments.split_population(snaps, segs, as_of).where(F.col("population").isin(*SEGMENTS)).select(prospects.HH, "population").checkpoint()
    sizes = {r["population"]: r["n"] for r in table.join(population, prospects.HH).groupBy("population").agg(F.count("*").alias("n")).collect()}
    members = {
        s: (table.join(population.where(F.col("population") == s).select(prospects.HH), prospects.HH, "left_semi"), sizes[s]) for s in SEGMENTS if s in sizes
    }
    eligible = segments.eligible_candidates(snaps, segs, as_of).select(prospects.HH).checkpoint()
    candidates = table.join(eligible, prospects.HH, "left_semi")
    return Cohorts(table, household.feature_columns(table), members, candidates, snaps, segs)


def read_cohorts(spark: SparkSession, root: str, as_of: str | dt.date, more: Sequence[Column] = (), snaps: DataFrame | None = None) -> Cohorts:
    """The cohorts of ``as_of``; ``more`` are aggregates over a household's snapshots that its features come with.

    ``snaps`` are the clean snapshots, for callers that have stored them.
    """
    snaps = inputs.clean_snapshots(spark, root) if snaps is None else snaps
    ensure_checkpoint_dir(spark)
    first = F.min("business_date").alias("first_date")
    table = household.household_feature_table(snaps, inputs.product_map(spark, root), as_of, more=[first, *more]).checkpoint()
    seen = table.select(prospects.HH, F.col("first_date").alias("business_date"))
    segs = sinks.stored(inputs.clean_segments(spark, root), "segment_months")
    found = cohorts(seen, segs, table.drop("first_date"), as_of)
    if not found.members:
        raise ValueError(f"no segment has members on {as_of}")
    return found


def similarities(found: Cohorts, segment: str, k: int = 10, seed: int = 42) -> tuple[DataFrame, prospects.ClusterFit]:
    """All candidates with their most similar cluster of the segment's members, and the fitted clusters.

    A segment with fewer members than ``k`` gets as many clusters as it has members.
    """
    members, size = found.members[segment]
    fit = prospects.cluster_members(members, found.features, k=min(k, size), seed=seed)
    return prospects.nearest_cluster(prospects.cosine_scores(prospects.scaled_array(fit, found.candidates), fit.centroids)), fit


def list_segment(found: Cohorts, segment: str, k: int = 10, n: int = 1000, seed: int = 42) -> tuple[DataFrame, prospects.ClusterFit]:
    """The top ``n`` candidates for one segment, with their cluster's profile, and the fitted clusters."""
    scored, fit = similarities(found, segment, k, seed)
    profile = prospects.cluster_profile(fit.model.transform(found.members[segment][0]))
    listed = prospects.top_prospects(scored, profile, n).withColumn("segment", F.lit(segment))
    return listed.select("segment", *[c for c in listed.columns if c != "segment"]), fit


def list_segments(found: Cohorts, **settings) -> tuple[DataFrame, dict]:
    """The lists of all segments in one table, and the fitted clusters by segment."""
    lists = {segment: list_segment(found, segment, **settings) for segment in found.members}
    return reduce(DataFrame.unionByName, [listed for listed, _ in lists.values()]), {s: fit for s, (_, fit) in lists.items()}


def prospect_list(spark: SparkSession, root: str) -> DataFrame:
    return list_segments(read_cohorts(spark, root, "2023-12-31"))[0]


def publish_prospect_lists(
    spark: SparkSession, root: str, store: str | None = None, as_of: str = "2023-12-31", snaps: DataFrame | None = None
) -> DataFrame:
    """Publishes the month's ranked list of each member segment, with cluster centres and scaling, and reads it back."""
    store = store or scratch_dir(spark, "prospect_lists")
    listed, fits = list_segments(read_cohorts(spark, root, as_of, snaps=snaps))
    # A list has at most ``n`` rows, so ranking one is a small sort.
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(F.col("score").desc(), prospects.HH))
    listed = listed.withColumn("prospect_rank", rank).withColumnRenamed("score", "similarity")
    centres = [prospects.cluster_centres(spark, fit).withColumn("segment", F.lit(segment)) for segment, fit in fits.items()]
    sinks.publish_snapshot(reduce(DataFrame.unionByName, centres), f"{store}/clusters", as_of)
    sinks.publish_snapshot(listed, f"{store}/lists", as_of)
    profile = [*prospects.PROFILE, *[f"cluster_{f}" for f in prospects.PROFILE]]
    columns = ["as_of", "segment", prospects.HH, "prospect_rank", "similarity", "cluster_id", *profile]
    return sinks.read_snapshot(spark, f"{store}/lists", as_of).select(*columns)


def member_cluster_insights(spark: SparkSession, root: str, as_of: str = "2023-12-31", k: int = 10) -> DataFrame:
    """What sets each member cluster apart: mean features and openings, and shares of product owners."""
    counts = [f"opened_{n}d" for n in OPENING_DAYS]
    found = read_cohorts(spark, root, as_of, periods.recent_opening_counts(as_of, OPENING_DAYS))
    assigned = []
    for segment, (members, size) in found.members.items():
        fit = prospects.cluster_members(members, found.features, k=min(k, size))
        assigned.append(fit.model.transform(members).select(prospects.HH, "cluster_id", *found.features, *counts).withColumn("segment", F.lit(segment)))
    rows = reduce(DataFrame.unionByName, assigned)
    return prospects.cluster_insights(sinks.stored(rows, "clustered_members"), [*found.features, *counts])


def projection_extent(spark: SparkSession, root: str) -> DataFrame:
    """Axis limits and cluster count that all cluster plots of a member segment share."""
    return prospects.projection_extent(member_projection(spark, root))


def prospect_reason_codes(spark: SparkSession, root: str, as_of: str = "2023-12-31", n: int = 1000) -> DataFrame:
    """The three features that most explain each listed prospect's similarity."""
    found = read_cohorts(spark, root, as_of)
    listed, fits = list_segments(found, n=n)
    out = []
    for segment, fit in fits.items():
        chosen = listed.where(F.col("segment") == segment).select(prospects.HH, "cluster_id", "score")
        rows = prospects.scaled_array(fit, found.table.join(chosen, prospects.HH))
        out.append(prospects.reason_codes(rows, fit).withColumn("segment", F.lit(segment)))
    return reduce(DataFrame.unionByName, out)


def prospect_list_quality(spark: SparkSession, root: str, as_of: str = "2023-12-31", months: int = 6) -> DataFrame:
    """Precision and recall of each segment's list against conversions in the next ``months``."""
    found = read_cohorts(spark, root, as_of)
    listed, _ = list_segments(found)
    actual = segments.valid_conversions(found.seen, found.segs, as_of, months)
    return prospects.list_precision_recall(listed, actual)


def member_projection(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Two principal coordinates of every member, with its segment and its cluster in that segment."""
    found = read_cohorts(spark, root, as_of)
    out = []
    for segment, (members, size) in found.members.items():
        fit = prospects.cluster_members(members, found.features, k=min(10, size))
        assigned = fit.model.transform(members).select(prospects.HH, *found.features, "cluster_id")
        out.append(prospects.pca_projection(prospects.scaled_array(fit, assigned), fit).withColumn("segment", F.lit(segment)))
    return reduce(DataFrame.unionByName, out)


def choose_cluster_count(
    spark: SparkSession, root: str, as_of: str = "2023-12-31", counts=(2, 5, 10, 15, 20), months: int = 6, n: int = 1000
) -> DataFrame:
    """For each segment and number of clusters, the share of later conversions that its prospect list captures."""
    found = read_cohorts(spark, root, as_of)

    def lists(segment: str) -> list[DataFrame]:
        return [list_segment(found, segment, k=k, n=n)[0].select("segment", prospects.HH).withColumn("k", F.lit(k)) for k in counts]

    with ThreadPoolExecutor(len(found.members)) as pool:
        listed = reduce(DataFrame.unionByName, [df for dfs in pool.map(lists, found.members) for df in dfs])
    grid = spark.createDataFrame([(segment, k) for segment in found.members for k in counts], "segment string, k int")
    actual = segments.converting_candidates(found.seen, found.segs, as_of, months)
    return prospects.cluster_count_quality(grid, listed, actual)


def usable_month_ends(snaps: DataFrame, segs: DataFrame, months: int, history: int = 12) -> list[dt.date]:
    """Month ends with ``history`` months of snapshots before them and ``months`` of segment history after them."""
    first = snaps.agg(F.min("business_date")).first()[0]
    last = segs.agg(F.max("business_date")).first()[0]
    if first is None or last is None:
        return []
    start, end = pd.Timestamp(first) + pd.DateOffset(months=history), pd.Timestamp(last).replace(day=1) - pd.DateOffset(months=months - 1)
    return [d.date() for d in pd.date_range(start, end, freq="ME")]


def prospect_backtest(
    spark: SparkSession,
    root: str,
    cutoffs: list[str] | None = None,
    months: int = 6,
    min_precision: float = 0.75,
    min_recall: float = 0.65,
    parallelism: int = 8,
) -> DataFrame:
    """Monthly backtest: each month end's lists against the next ``months`` of conversions.

    One row per cutoff with list precision and recall, their change from the
    previous cutoff, alert flags when a metric is not above its threshold, and
    the mean and variance of the listed prospects' similarity scores. Without
    ``cutoffs`` it covers every month end that has a year of history before it
    and a whole conversion period after it. One pass over the snapshots gives the
    features of all month ends; then cutoffs run side by side as independent jobs.
    """
    from lookalike.operators import monitoring

    products = inputs.product_map(spark, root)
    states = sinks.stored(monthly.monthly_states(inputs.clean_snapshots(spark, root), products), "household_months")
    # Every cutoff asks who was known by then, which the first date of each household tells.
    snaps = sinks.stored(states.groupBy(household.HH).agg(F.min("first_date").alias("business_date")), "first_dates")
    segs = sinks.stored(inputs.clean_segments(spark, root), "backtest_segments")
    days = [household.as_date(c) for c in cutoffs] if cutoffs else usable_month_ends(snaps, segs, months)
    tables = sinks.stored(monthly.features_at(states, days, products), "features_by_month_end", partition_by=["as_of"])
    out = scratch_dir(spark, "prospect_backtest")

    def run(as_of: dt.date) -> None:
        actual = segments.valid_conversions(snaps, segs, as_of, months).select(prospects.HH)
        actual.write.parquet(f"{out}/actual/as_of={as_of}")
        found = cohorts(snaps, segs, tables.where(F.col("as_of") == F.lit(as_of)).drop("as_of"), as_of)
        if found.members:
            list_segments(found)[0].select(prospects.HH, "score").write.parquet(f"{out}/lists/as_of={as_of}")

    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(run, days))
    lists, actual = (
        spark.read.schema(schema).parquet(f"{out}/{name}")
        for name, schema in (("lists", f"{prospects.HH} long, score double, as_of date"), ("actual", f"{prospects.HH} long, as_of date"))
    )
    alerts = monitoring.backtest_alerts(prospects.list_quality_by_period(lists, actual), "as_of", min_precision, min_recall)
    return alerts.join(monitoring.score_stability(lists, "as_of"), "as_of").orderBy("as_of")


def converter_traits(spark: SparkSession, root: str, as_of: str = "2023-12-31", months: int = 6) -> DataFrame:
    """How candidates that become members within ``months`` differ from the other candidates, feature by feature."""
    from lookalike.operators import monitoring

    snaps, segs = inputs.clean_snapshots(spark, root), inputs.clean_segments(spark, root)
    table = household.household_feature_table(snaps, inputs.product_map(spark, root), as_of)
    candidates = segments.split_population(snaps, segs, as_of).where(F.col("population") == segments.CANDIDATE)
    converters = segments.converting_candidates(snaps, segs, as_of, months)
    return monitoring.converter_traits(table, candidates, converters, household.feature_columns(table))
