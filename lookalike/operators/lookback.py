"""Features as of each anchor date, without leaking data past the anchor.

Two patterns keep these joins cheap and skew-proof:

* Bounded windows (``hh_lookback_balance``) pre-aggregate facts to one row per
  entity and day, then equi-join anchors on ``(entity, month)``: each anchor is
  exploded to the months its widest window touches, so one large household is
  split across months instead of pairing every anchor with every day.
* Unbounded totals (``txn_lookback_features``) use running sums of the daily
  rows; each anchor sends probe rows into the same ordered sequence and picks up
  the running sums as of the anchor and as of each period's lower bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.household import BAL, HH

def anchors_of(openings: DataFrame) -> DataFrame:
    """Distinct ``(ip_id, anchor_date)`` of the clean product openings."""
    return openings.select("ip_id", F.col("open_date").alias("anchor_date")).distinct()


def _months_touched(lower_exclusive: Column, upper: Column) -> Column:
    """First days of every month overlapping ``(lower_exclusive, upper]``."""
    return F.explode(F.sequence(F.trunc(F.date_add(lower_exclusive, 1), "month"), F.trunc(upper, "month"), F.expr("INTERVAL 1 MONTH")))


def hh_lookback_balance(snapshots: DataFrame, openings: DataFrame, months=(1, 3, 6)) -> DataFrame:
    """Mean household balance in the months before each party's anchor date.

    One row per ``(ip_id, hh_id_in_wh, anchor_date)`` for each household on the
    party's snapshot rows. ``avg_bal_Nm`` averages ``curr_bal_amt`` over all
    the household's rows, from every party, with ``add_months(anchor, -N) <
    business_date <= anchor``; NULL when none qualifies. Each anchor sees only
    its own window.
    """
    widest = max(months)
    party_hh = snapshots.select("ip_id", HH).distinct()
    ip_hh_anchor = anchors_of(openings).join(party_hh, "ip_id")
    hh_anchor = ip_hh_anchor.select(HH, "anchor_date").distinct()
    daily = (
        snapshots.groupBy(HH, "business_date")
        .agg(F.sum(BAL).alias("_sum"), F.count(BAL).alias("_n"))
        .withColumn("_month", F.trunc("business_date", "month"))
    )
    probes = hh_anchor.withColumn(
        "_month", _months_touched(F.add_months(F.col("anchor_date"), -widest), F.col("anchor_date"))
    )
    pairs = probes.join(daily, [HH, "_month"]).where(F.col("business_date") <= F.col("anchor_date"))
    aggs = []
    for n in months:
        inside = F.col("business_date") > F.add_months(F.col("anchor_date"), -n)
        total, count = F.sum(F.when(inside, F.col("_sum"))), F.sum(F.when(inside, F.col("_n")))
        aggs.append(F.when(count > 0, total / count).alias(f"avg_bal_{n}m"))
    means = pairs.groupBy(HH, "anchor_date").agg(*aggs)
    return ip_hh_anchor.join(means, [HH, "anchor_date"], "left").select(
        "ip_id", HH, "anchor_date", *[f"avg_bal_{n}m" for n in months]
    )


def latest_feature_row_per_party(features: DataFrame) -> DataFrame:
    """Each party's row with the latest ``anchor_date``; ties to the highest household.

    A ``max_by`` aggregate, so a party with many anchors is reduced map-side.
    """
    rest = [c for c in features.columns if c != "ip_id"]
    best = features.groupBy("ip_id").agg(
        F.max_by(F.struct(*rest), F.struct(F.col("anchor_date"), F.col(HH))).alias("_row")
    )
    return best.select("ip_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def _ratio(total: Column, mean: Column) -> Column:
    return (total - mean) / F.when(mean == 0, F.lit(1.0)).otherwise(mean)


def txn_lookback_features(
    transactions: DataFrame, openings: DataFrame, months=(2, 3, 6, 12), include_future: bool = False
) -> DataFrame:
    """Transfer plus mortgage activity per party and anchor: totals, trailing means, deviations.

    ``cnt`` and ``amt`` add the transfer and mortgage measures of a row (NULL
    when either is NULL; NULL measures are skipped). Totals cover every row
    dated ``<= anchor`` (all rows with ``include_future``); ``*_mean_Nm``
    averages rows in ``(add_months(anchor, -N), anchor]``; ``*_diff_Nm`` is
    total minus mean and ``*_ratio_Nm`` that over the mean (over 1 when the mean
    is 0). Anchors of parties without transactions drop.
    """
    rows = transactions.select(
        "ip_id",
        "txn_date",
        (F.col("transfer_outgoing_cnt") + F.col("mortgage_outgoing_cnt")).alias("cnt"),
        (F.col("transfer_outgoing_amt") + F.col("mortgage_outgoing_amt")).alias("amt"),
    )
    daily = rows.groupBy("ip_id", "txn_date").agg(
        F.sum("cnt").alias("cs"), F.count("cnt").alias("cn"), F.sum("amt").alias("as"), F.count("amt").alias("an")
    )
    anchors = anchors_of(openings).join(daily.select("ip_id").distinct(), "ip_id", "left_semi")

    # Probe 0 reads the running sums as of the anchor, probe N as of its period's lower bound.
    kinds = [0, *months]
    probe_dates = F.array(
        *[
            F.struct(F.lit(k).alias("kind"), (F.col("anchor_date") if k == 0 else F.add_months("anchor_date", -k)).alias("d"))
            for k in kinds
        ]
    )
    probes = anchors.select("ip_id", "anchor_date", F.explode(probe_dates).alias("p")).select(
        "ip_id", "anchor_date", F.col("p.kind").alias("kind"), F.col("p.d").alias("d")
    )
    facts = daily.select(
        "ip_id", F.col("txn_date").alias("d"), "cs", "cn", "as", "an",
        F.lit(None).cast("date").alias("anchor_date"), F.lit(None).cast("int").alias("kind"),
    )
    seq = facts.unionByName(probes, allowMissingColumns=True).withColumn(
        "_is_probe", F.col("kind").isNotNull()
    )
    run = Window.partitionBy("ip_id").orderBy("d", "_is_probe").rowsBetween(Window.unboundedPreceding, 0)
    seq = seq.withColumns({f"run_{c}": F.sum(c).over(run) for c in ("cs", "cn", "as", "an")})
    picked = seq.where("_is_probe")

    def at(kind: int, c: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col(f"run_{c}"))), F.lit(0))

    aggs = [at(k, c).alias(f"{c}_{k}") for k in kinds for c in ("cs", "cn", "as", "an")]
    wide = picked.groupBy("ip_id", "anchor_date").agg(*aggs)

    if include_future:
        totals = daily.groupBy("ip_id").agg(
            F.sum("cs").alias("_tcs"), F.sum("cn").alias("_tcn"), F.sum("as").alias("_tas"), F.sum("an").alias("_tan")
        )
        wide = wide.join(totals, "ip_id")
        cnt_total = F.when(F.col("_tcn") > 0, F.col("_tcs"))
        amt_total = F.when(F.col("_tan") > 0, F.col("_tas"))
    else:
        cnt_total = F.when(F.col("cn_0") > 0, F.col("cs_0"))
        amt_total = F.when(F.col("an_0") > 0, F.col("as_0"))

    out = [
        "ip_id", "anchor_date",
        F.right(F.col("ip_id").cast("string"), F.lit(8)).alias("ip_id_short"),
        cnt_total.cast("bigint").alias("cnt_total"), amt_total.cast("double").alias("amt_total"),
    ]
    for n in months:
        for m, s, c, total in (("cnt", "cs", "cn", cnt_total), ("amt", "as", "an", amt_total)):
            k = F.col(f"{c}_0") - F.col(f"{c}_{n}")
            mean = F.when(k > 0, (F.col(f"{s}_0") - F.col(f"{s}_{n}")).cast("double") / k)
            out += [
                mean.alias(f"{m}_mean_{n}m"),
                (total - mean).alias(f"{m}_diff_{n}m"),
                _ratio(total, mean).alias(f"{m}_ratio_{n}m"),
            ]
    return wide.select(*out)
