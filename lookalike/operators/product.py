"""Product-level features: running openings, point-in-time product tables, dashboards.

Products are few and rows many, so nothing here windows over raw rows by
product. Rows are first reduced to one row per product and day, running
windows run over that small daily table, and results join back on
``(product, day)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.household import BAL, LEDGER, as_date

OPENING_KEY = "segmt_prod_type"


def _qualifies(n: int) -> Column:
    """An opening row counts for period N when opened within N months of its own date."""
    return F.col("open_date") >= F.add_months(F.col("business_date"), -n)


def _running(order: str, partition: str) -> Window:
    return Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def product_opened_counts(openings: DataFrame, months=(1, 2, 6, 12)) -> DataFrame:
    """Each opening row with its product's running count of qualifying openings.

    ``opened_count_Nm`` counts rows of the same product dated ``<=`` the row's
    ``business_date`` whose own ``open_date >= business_date - N months``;
    nothing expires (see the module note on why the work is daily).
    """
    daily = openings.groupBy(OPENING_KEY, "business_date").agg(
        *[F.count_if(_qualifies(n)).alias(f"_d{n}") for n in months]
    )
    run = _running("business_date", OPENING_KEY)
    running = daily.select(
        OPENING_KEY, "business_date", *[F.sum(f"_d{n}").over(run).alias(f"opened_count_{n}m") for n in months]
    )
    return openings.join(running, [OPENING_KEY, "business_date"], "left").select(
        *openings.columns, *[F.col(f"opened_count_{n}m").cast("bigint") for n in months]
    )


def product_running_balance(openings: DataFrame, months=(1, 2, 6, 12)) -> DataFrame:
    """Each opening row with running sum, mean, max and min of qualifying balances.

    Same frame and test as ``product_opened_counts``; NULL balances are
    ignored and the statistics stay NULL until a qualifying balance exists.
    """
    aggs = []
    for n in months:
        v = F.when(_qualifies(n), F.col("balance"))
        aggs += [F.sum(v).alias(f"_s{n}"), F.count(v).alias(f"_c{n}"), F.max(v).alias(f"_x{n}"), F.min(v).alias(f"_m{n}")]
    daily = openings.groupBy(OPENING_KEY, "business_date").agg(*aggs)
    run = _running("business_date", OPENING_KEY)
    cols = []
    for n in months:
        s, c = F.sum(f"_s{n}").over(run), F.sum(f"_c{n}").over(run)
        cols += [
            F.when(c > 0, s).alias(f"running_balance_sum_{n}m"),
            F.when(c > 0, s / c).alias(f"running_balance_mean_{n}m"),
            F.max(f"_x{n}").over(run).alias(f"running_balance_max_{n}m"),
            F.min(f"_m{n}").over(run).alias(f"running_balance_min_{n}m"),
        ]
    running = daily.select(OPENING_KEY, "business_date", *cols)
    added = [c for c in running.columns if c not in openings.columns]
    return openings.join(running, [OPENING_KEY, "business_date"], "left").select(*openings.columns, *added)


def prior_products(openings: DataFrame) -> DataFrame:
    """Each opening row with the products of the party's earlier, already-open rows.

    A party's rows are ordered by ``business_date``, ``open_date``, product,
    ``flag`` and ``balance`` (NULL first). The list keeps order and repeats and
    is empty, never NULL, for the first row. Its length grows with the party's
    rows, as the list itself does.
    """
    order = Window.partitionBy("ip_id").orderBy(
        "business_date", "open_date", OPENING_KEY, "flag", F.col("balance").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.when(F.col("open_date") < F.col("business_date"), F.col(OPENING_KEY))).over(order)
    return openings.withColumn("prior_products", F.coalesce(earlier, F.array().cast("array<string>")))


def product_interaction_intensity(snapshots: DataFrame, as_of: str | dt.date = "2023-12-31") -> DataFrame:
    """Rows per distinct party for each product, over rows opened by ``as_of``."""
    rows = snapshots.where(F.col("open_date") <= F.lit(as_date(as_of)))
    return rows.groupBy("prd_name").agg(
        F.count("ip_id").alias("row_count"),
        F.count_distinct("ip_id").alias("parties"),
    ).withColumn("avg_interactions_per_user", F.col("row_count") / F.col("parties"))


#: Registers of a distinct-count sketch, as a power of two: 1.6 % standard error, and exact counts of some hundred values.
SKETCH_BITS = 12


def product_month_sketches(snapshots: DataFrame) -> DataFrame:
    """Rows, parties and accounts per product and month, with parties and accounts as sketches that merge over months.

    Sketches merge map-side, so a hot product costs no more than a cold one.
    """
    month = F.trunc("business_date", "month").alias("month")
    sketch = lambda c: F.hll_sketch_agg(c, F.lit(SKETCH_BITS))
    return snapshots.groupBy("prd_name", month).agg(F.count("*").alias("row_count"), sketch("ip_id").alias("parties"), sketch("ar_id").alias("accounts"))


def _estimate(sketch: str) -> Column:
    return F.least(F.hll_sketch_estimate(sketch), F.col("row_count"))


def approx_product_user_counts(snapshots: DataFrame) -> DataFrame:
    """Approximate distinct parties and accounts per product and month; small counts are exact."""
    found = product_month_sketches(snapshots)
    return found.select("prd_name", "month", "row_count", _estimate("parties").alias("approx_parties"), _estimate("accounts").alias("approx_accounts"))


def product_reach(sketches: DataFrame) -> DataFrame:
    """Rows and approximate distinct parties of each product over every span of months that begins and ends with rows.

    ``sketches`` are stored ``product_month_sketches``; a party seen in several months counts once.
    """
    spans = sketches.select("prd_name", F.col("month").alias("first_month"))
    spans = spans.join(sketches.select("prd_name", F.col("month").alias("last_month")), "prd_name").where("first_month <= last_month")
    months = spans.join(sketches, "prd_name").where("month BETWEEN first_month AND last_month")
    merged = months.groupBy("prd_name", "first_month", "last_month").agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("parties").alias("parties"))
    return merged.select("prd_name", "first_month", "last_month", "row_count", _estimate("parties").alias("approx_parties"))


PERCENTILES = (10, 25, 50, 75, 90)


def approx_balance_quantiles(
    snapshots: DataFrame, as_of: str | dt.date = "2023-12-31", accuracy: int = 10_000
) -> DataFrame:
    """Approximate balance percentiles per product at a cutoff (Greenwald-Khanna sketches)."""
    rows = snapshots.where((F.col("business_date") <= F.lit(as_date(as_of))) & F.col(BAL).isNotNull())
    q = F.percentile_approx(BAL, [p / 100 for p in PERCENTILES], accuracy)
    out = rows.groupBy("prd_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("prd_name", "n", *[F.col("_q")[i].alias(f"p_{p}") for i, p in enumerate(PERCENTILES)])


# --- point-in-time product feature table -------------------------------------------------

ATTRIBUTES = ["st_name", "cntry_name", "city_name", "prd_dm_name", "prd_cls_name"]
_MONTHS = range(1, 13)
_WEEKDAYS = range(1, 8)
#: Kinds of party counts beside the twelve opening months.
_ANY, _CLOSED = 0, 13


def _partials(rows: DataFrame) -> DataFrame:
    """Balances per product, day on which rows became known, and month and weekday of opening."""
    duration = F.datediff("close_date", "open_date")
    latest = F.struct("open_date", "business_date", "ar_id", *ATTRIBUTES)
    return rows.groupBy("prd_name", "d", F.month("open_date").alias("m"), F.dayofweek("open_date").alias("w")).agg(
        F.count(BAL).alias("b_n"), F.sum(BAL).alias("b_s"), F.avg(BAL).alias("b_avg"), F.var_pop(BAL).alias("b_var"),
        F.max(BAL).alias("b_max"), F.min(BAL).alias("b_min"),
        F.count(LEDGER).alias("l_n"), F.sum(LEDGER).alias("l_s"), F.avg(LEDGER).alias("l_avg"), F.var_pop(LEDGER).alias("l_var"),
        F.max(LEDGER).alias("l_max"), F.min(LEDGER).alias("l_min"),
        F.sum(duration).alias("dur_s"), F.count(duration).alias("dur_n"),
        F.max(latest).alias("latest"),
    )


def _new_parties(rows: DataFrame) -> DataFrame:
    """Parties per product, day and kind, each counted once: on the first day at which it qualifies.

    Spark has no distinct running aggregate, so running sums of these counts take its place.
    """
    kinds = F.array(F.lit(_ANY), F.month("open_date"), F.when(F.col("close_date").isNotNull(), _CLOSED))
    first = (
        rows.where(F.col("ip_id").isNotNull())
        .select("prd_name", "ip_id", "d", F.explode(F.array_compact(kinds)).alias("kind"))
        .groupBy("prd_name", "ip_id", "kind")
        .agg(F.min("d").alias("d"))
    )
    return first.groupBy("prd_name", "d", "kind").agg(F.count("*").alias("parties"))


def product_feature_table_asof(snapshots: DataFrame, anchors: DataFrame) -> DataFrame:
    """Product features per ``(prd_name, anchor_date)``, from what was known on the anchor date.

    ``anchors`` has ``prd_name`` and ``anchor_date``. A snapshot row counts when its ``open_date`` and
    its ``business_date`` are both at or before the anchor, so later balances and closures change
    nothing. Features: distinct parties (all, and with a closed account), sums, means, extremes and
    sample stddevs of both balances, mean open duration of closed rows, mean balance and distinct
    parties per opening month (0 when empty), min, max, mean and stddev of balance per opening
    weekday (Sunday = 1, NULL when empty), and the state, country, city, domain and class of the
    latest-opened row. Anchors without any row are left out.

    Anchors are lined up with the partial results of each product's days, and running aggregates
    read off their state, so the work grows with products times days, not with anchors times rows.
    """
    dated = snapshots.where("open_date IS NOT NULL AND business_date IS NOT NULL")
    rows = dated.select(
        "ar_id", "ip_id", "business_date", "open_date", "close_date", BAL, LEDGER, "prd_name", *ATTRIBUTES,
        F.greatest("open_date", "business_date").alias("d"),
    )
    probes = anchors.select("prd_name", F.col("anchor_date").alias("d"), F.lit(True).alias("is_anchor")).distinct()
    line = _partials(rows).unionByName(_new_parties(rows), allowMissingColumns=True).unionByName(probes, allowMissingColumns=True)
    run = Window.partitionBy("prd_name").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    # Squares are summed around a typical balance, as sums of large squares lose the digits that matter.
    for x in ("b", "l"):
        near = F.col(f"{x}_avg") - F.first(f"{x}_avg", ignorenulls=True).over(run.orderBy("d", "m", "w"))
        line = line.withColumn(f"{x}_near", near)

    def total(c: Column | str, on: Column | None = None) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        return F.sum(c if on is None else F.when(on, c)).over(run)

    def mean(x: str, on: Column | None = None) -> Column:
        return F.try_divide(total(f"{x}_s", on), total(f"{x}_n", on))

    def std(x: str, on: Column | None = None) -> Column:
        n, near = F.col(f"{x}_n"), F.col(f"{x}_near")
        count, shift = total(n, on), total(n * near, on)
        squares = total(n * (F.col(f"{x}_var") + near * near), on)
        return F.when(count > 1, F.sqrt(F.greatest(F.lit(0.0), squares - shift * shift / count) / (count - 1)))

    def parties(kind: int) -> Column:
        return F.coalesce(total("parties", F.col("kind") == kind), F.lit(0)).cast("bigint")

    feats = {"total_users": parties(_ANY), "users_opened": parties(_ANY), "users_closed": parties(_CLOSED)}
    for name, x in (("balance", "b"), ("ledger_balance", "l")):
        feats |= {
            f"{name}_sum": total(f"{x}_s"), f"{name}_mean": mean(x),
            f"{name}_max": F.max(f"{x}_max").over(run), f"{name}_min": F.min(f"{x}_min").over(run), f"{name}_std": std(x),
        }
    feats["avg_open_duration_days"] = F.try_divide(total("dur_s"), total("dur_n"))
    for m in _MONTHS:
        feats |= {f"month_{m}_balance_mean": F.coalesce(mean("b", F.col("m") == m), F.lit(0.0)), f"month_{m}_users": parties(m)}
    for w in _WEEKDAYS:
        on = F.col("w") == w
        feats |= {
            f"day_{w}_balance_min": F.min(F.when(on, F.col("b_min"))).over(run),
            f"day_{w}_balance_max": F.max(F.when(on, F.col("b_max"))).over(run),
            f"day_{w}_balance_mean": mean("b", on), f"day_{w}_balance_std": std("b", on),
        }
    state = line.select("prd_name", F.col("d").alias("anchor_date"), "is_anchor", F.max("latest").over(run).alias("latest"), *[c.alias(k) for k, c in feats.items()])
    return state.where("is_anchor AND latest IS NOT NULL").select("prd_name", "anchor_date", *feats, *[f"latest.{a}" for a in ATTRIBUTES])


def product_feature_table_latest(snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The same features of each product's most recently opened accounts at a cutoff, on all their days.

    ``latest_date`` is the last ``open_date`` known at the cutoff; every account opened then counts.
    """
    cut = F.lit(as_date(as_of))
    known = snapshots.where((F.col("open_date") <= cut) & (F.col("business_date") <= cut))
    latest = known.groupBy("prd_name").agg(F.max("open_date").alias("latest_date"))
    newest = known.join(latest.withColumnRenamed("latest_date", "open_date"), ["prd_name", "open_date"], "left_semi")
    feats = product_feature_table_asof(newest, latest.select("prd_name", cut.alias("anchor_date")))
    return latest.join(feats.drop("anchor_date", *ATTRIBUTES), "prd_name")


def anchor_features(openings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Point-in-time features of every product and ``open_date`` among ``openings``: many openings share a row."""
    anchors = openings.select(F.col(OPENING_KEY).alias("prd_name"), F.col("open_date").alias("anchor_date")).distinct()
    return product_feature_table_asof(snapshots, anchors).withColumnRenamed("prd_name", OPENING_KEY)


def with_anchor_features(openings: DataFrame, features: DataFrame) -> DataFrame:
    """``openings`` with ``anchor_date`` and the ``anchor_features`` of their product and date, NULL where there are none."""
    return openings.withColumn("anchor_date", F.col("open_date")).join(features, [OPENING_KEY, "anchor_date"], "left").select(
        *openings.columns, "anchor_date", *[c for c in features.columns if c not in (OPENING_KEY, "anchor_date")]
    )


def recommendation_training_table(openings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each clean opening row with the point-in-time features of its product and date.

    ``anchor_date = open_date``; the features join on ``(segmt_prod_type =
    prd_name, anchor_date)`` and are NULL when the product has no account
    opened by then. No row is added, dropped or repeated.
    """
    return with_anchor_features(openings, anchor_features(openings, snapshots))
