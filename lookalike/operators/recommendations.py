"""Which products a party may open next, and how past recommendations turned out."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.household import BAL, as_date, cut_off

PAIR = ["ip_id", "prd_name"]
FEATURES = ["product_share", "products_held", "mean_balance", "days_known"]
#: Added to a product's share of openings before the logarithm, for products nobody opened yet.
SHARE_FLOOR = 1e-4


def unheld_products(snapshots: DataFrame, openings: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every party with every product it has not held by ``as_of``, and what was known of both by then.

    Parties come from the snapshots and products from the openings. The list of products is short, and
    pairing it with every party is the result itself, so each party row is repeated once per product.
    """
    as_of = as_date(as_of)
    rows = cut_off(snapshots, as_of)
    parties = rows.groupBy("ip_id").agg(
        F.size(F.collect_set("prd_name")).alias("products_held"),
        (F.signum(F.avg(BAL)) * F.log1p(F.abs(F.avg(BAL)))).alias("mean_balance"),
        F.log1p(F.datediff(F.lit(as_of), F.min("business_date"))).alias("days_known"),
    )
    opened = F.count_if((F.col("flag") == 1) & (F.col("open_date") <= F.lit(as_of)))
    products = cut_off(openings, as_of).groupBy(F.col("segmt_prod_type").alias("prd_name")).agg(opened.alias("opened"))
    share = F.coalesce(F.try_divide("opened", products.agg(F.sum("opened")).scalar()), F.lit(0.0))
    products = products.select("prd_name", F.log(share + SHARE_FLOOR).alias("product_share"))
    pairs = parties.crossJoin(products).join(rows.select(*PAIR).distinct(), PAIR, "left_anti")
    return pairs.select(*PAIR, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def opened_pairs(openings: DataFrame, as_of: str | dt.date, months: int = 6) -> DataFrame:
    """Distinct party and product pairs opened after ``as_of`` and before ``months`` later."""
    day = F.lit(as_date(as_of))
    inside = (F.col("flag") == 1) & (F.col("open_date") > day) & (F.col("open_date") < F.add_months(day, months))
    return openings.where(inside).select("ip_id", F.col("segmt_prod_type").alias("prd_name")).distinct()


def with_outcome(pairs: DataFrame, opened: DataFrame, name: str) -> DataFrame:
    """Adds a 0/1 column: whether the pair is among ``opened``."""
    return pairs.join(opened.withColumn(name, F.lit(1.0)), PAIR, "left").fillna(0.0, [name])


def opening_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="opened", featuresCol="features", probabilityCol="_prob", maxIter=50),
        ]
    )


def rank_products(scored: DataFrame) -> DataFrame:
    """``product_rank`` per party: highest ``probability`` first, ties by product name."""
    order = Window.partitionBy("ip_id").orderBy(F.col("probability").desc(), "prd_name")
    return scored.select(*PAIR, "probability", F.row_number().over(order).alias("product_rank"))


def hits_by_rank(ranked: DataFrame, opened: DataFrame) -> DataFrame:
    """Per rank: recommended pairs, those that were opened, and the share of all hits at this rank or better."""
    per_rank = with_outcome(ranked, opened, "hit").groupBy("product_rank").agg(
        F.count("*").alias("recommended"), F.sum("hit").cast("bigint").alias("hits")
    )
    # One row per rank, of which there are as many as products.
    so_far = F.sum("hits").over(Window.orderBy("product_rank"))
    all_hits = F.sum("hits").over(Window.partitionBy())
    return per_rank.select(
        "product_rank", "recommended", "hits", (F.col("hits") / F.col("recommended")).alias("hit_rate"),
        F.coalesce(F.try_divide(so_far, all_hits), F.lit(0.0)).alias("capture_rate"),
    )
