"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the tables it needs (``<root>/<table>.parquet``), runs with
the documented defaults, and returns its result as a lazy DataFrame. Jobs that
store results write below a fresh folder under ``spark.checkpoint.dir`` and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators import household, lookback, periods, product, segments
from lookalike.plans import inputs
from lookalike.session import scratch_dir
from lookalike.sources import ingest, sinks
from lookalike.sources.tables import ACCOUNT_SNAPSHOTS, PRODUCT_OPENINGS, SEGMENT_HISTORY, TXN_DAILY, read_table

AS_OF = "2023-12-31"


# --- ingestion ---------------------------------------------------------------------------

def ingest_account_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the snapshot feed, stores it by ``business_date`` and its quarantine beside it."""
    out_dir = out_dir or scratch_dir(spark, "ingest_account_snapshots")
    clean, quarantine = ingest.ingest_account_snapshots(read_table(spark, root, ACCOUNT_SNAPSHOTS))
    sinks.write_partitioned(clean, f"{out_dir}/clean", ["business_date"])
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean").select(*ingest.SNAPSHOT_COLUMNS)


def ingest_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the daily transaction feed, stored by ``txn_date``."""
    out_dir = out_dir or scratch_dir(spark, "ingest_transactions")
    clean, quarantine = ingest.ingest_transactions(read_table(spark, root, TXN_DAILY))
    sinks.write_partitioned(clean, f"{out_dir}/clean", ["txn_date"])
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean").select(*ingest.TXN_COLUMNS)


def ingest_product_openings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the product anchors and stores them and their quarantine."""
    return _stored(spark, ingest.ingest_product_openings(read_table(spark, root, PRODUCT_OPENINGS)), out_dir or scratch_dir(spark, "ingest_product_openings"))


def ingest_segment_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the monthly segment feed to one row per household and month; stores it and its quarantine."""
    tables = ingest.ingest_segment_history(read_table(spark, root, SEGMENT_HISTORY))
    return _stored(spark, tables, out_dir or scratch_dir(spark, "ingest_segment_history")).withColumnRenamed("member_segment", "segment")


def _stored(spark: SparkSession, tables: tuple[DataFrame, DataFrame], out_dir: str) -> DataFrame:
    for df, name in zip(tables, ("clean", "quarantine")):
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/clean")


def load_product_map(spark: SparkSession, root: str) -> DataFrame:
    return inputs.product_map(spark, root)


# --- household features ------------------------------------------------------------------

def household_features(spark: SparkSession, root: str) -> DataFrame:
    return household.household_feature_table(inputs.clean_snapshots(spark, root), inputs.product_map(spark, root), AS_OF)


def household_feature_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stores the household features and reads them back."""
    out_dir = out_dir or scratch_dir(spark, "household_feature_table")
    household_features(spark, root).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def hh_recent_openings(spark: SparkSession, root: str) -> DataFrame:
    return periods.hh_recent_openings(inputs.clean_snapshots(spark, root), inputs.product_map(spark, root), AS_OF)


def hh_period_balance_stats(spark: SparkSession, root: str) -> DataFrame:
    return periods.hh_period_balance_stats(inputs.clean_snapshots(spark, root), AS_OF)


def hh_revenue_features(spark: SparkSession, root: str) -> DataFrame:
    return periods.hh_revenue_features(inputs.revenue(spark, root), AS_OF)


def household_model_features(spark: SparkSession, root: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Stores everything known of a household at ``as_of`` in one table, without NULLs, and reads it back."""
    out_dir = out_dir or scratch_dir(spark, "household_model_features")
    known = household.cut_off(inputs.clean_snapshots(spark, root), as_of)
    columns = ["hh_id_in_wh", "ip_id", "ar_id", "business_date", "open_date", household.BAL, household.LEDGER, "prd_name", "st_code", "cntry_code", "ar_type_code"]
    snaps, products = sinks.stored(known.select(*columns), "household_model_snapshots"), inputs.product_map(spark, root)
    table = household.household_feature_table(snaps, products, as_of)
    blocks = [
        periods.hh_recent_openings(snaps, products, as_of),
        periods.hh_period_balance_stats(snaps, as_of),
        periods.hh_revenue_features(inputs.revenue(spark, root), as_of),
        periods.hh_outgoing_payments(snaps, inputs.clean_transactions(spark, root), as_of),
    ]
    joined = table
    for block in blocks:
        joined = joined.join(block, household.HH, "left")
    added = [c for block in blocks for c in block.columns if c != household.HH]
    joined.fillna(0).select(household.HH, *added, *[c for c in table.columns if c != household.HH]).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def party_product_balance(spark: SparkSession, root: str) -> DataFrame:
    return periods.party_product_balance(inputs.clean_snapshots(spark, root), "Everyday Checking", AS_OF)


def latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return periods.latest_snapshot_rows(inputs.clean_snapshots(spark, root), AS_OF)


def index_officers_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    return periods.index_officers_by_frequency(inputs.clean_snapshots(spark, root), AS_OF)


def hh_lookback_balance(spark: SparkSession, root: str) -> DataFrame:
    return lookback.hh_lookback_balance(inputs.clean_snapshots(spark, root), inputs.clean_openings(spark, root))


def latest_feature_row_per_party(spark: SparkSession, root: str) -> DataFrame:
    return lookback.latest_feature_row_per_party(hh_lookback_balance(spark, root))


def txn_lookback_features(spark: SparkSession, root: str) -> DataFrame:
    return lookback.txn_lookback_features(inputs.clean_transactions(spark, root), inputs.clean_openings(spark, root))


# --- populations -------------------------------------------------------------------------

def split_population(spark: SparkSession, root: str) -> DataFrame:
    return segments.split_population(inputs.clean_snapshots(spark, root), inputs.clean_segments(spark, root), AS_OF)


def eligible_candidates(spark: SparkSession, root: str) -> DataFrame:
    return segments.eligible_candidates(inputs.clean_snapshots(spark, root), inputs.clean_segments(spark, root), AS_OF)


def segment_switches(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_switches(inputs.clean_segments(spark, root), "2023-01-01", 6)


def valid_conversions(spark: SparkSession, root: str) -> DataFrame:
    return segments.valid_conversions(inputs.clean_snapshots(spark, root), inputs.clean_segments(spark, root), "2023-06-30", 6)


# --- product features --------------------------------------------------------------------

def product_interaction_intensity(spark: SparkSession, root: str) -> DataFrame:
    return product.product_interaction_intensity(inputs.clean_snapshots(spark, root), AS_OF)


def product_opened_counts(spark: SparkSession, root: str) -> DataFrame:
    return product.product_opened_counts(inputs.clean_openings(spark, root))


def product_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return product.product_running_balance(inputs.clean_openings(spark, root))


def prior_products(spark: SparkSession, root: str) -> DataFrame:
    return product.prior_products(inputs.clean_openings(spark, root))


def approx_product_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return product.approx_product_user_counts(inputs.clean_snapshots(spark, root))


def product_reach(spark: SparkSession, root: str) -> DataFrame:
    """Parties reached per product over any span of months, from one stored sketch per product and month."""
    sketches = product.product_month_sketches(inputs.clean_snapshots(spark, root)).drop("accounts")
    return product.product_reach(sinks.stored(sketches, "product_month_sketches"))


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return product.approx_balance_quantiles(inputs.clean_snapshots(spark, root), AS_OF)


def recommendation_training_table(spark: SparkSession, root: str) -> DataFrame:
    return product.recommendation_training_table(inputs.clean_openings(spark, root), inputs.clean_snapshots(spark, root))


def write_training_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stores the labelled training table, partitioned by product, and reads it back."""
    out_dir = out_dir or scratch_dir(spark, "recommendation_training_table")
    table = recommendation_training_table(spark, root)
    sinks.write_partitioned(table, out_dir, ["segmt_prod_type"])
    return spark.read.parquet(out_dir).select(*table.columns)


# --- monitoring ----------------------------------------------------------------------------

def data_quality(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import monitoring

    return monitoring.data_quality(read_table(spark, root, ACCOUNT_SNAPSHOTS), inputs.product_map(spark, root), "2024-06-30")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import monitoring

    snaps, pm = inputs.clean_snapshots(spark, root), inputs.product_map(spark, root)
    base = household.household_feature_table(snaps, pm, "2022-12-31")
    cur = household.household_feature_table(snaps, pm, "2023-12-31")
    return monitoring.feature_drift(base, cur)


def compare_cohorts(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import monitoring

    snaps = inputs.clean_snapshots(spark, root)
    feats = household.household_feature_table(snaps, inputs.product_map(spark, root), AS_OF)
    return monitoring.compare_cohorts(feats, segments.split_population(snaps, inputs.clean_segments(spark, root), AS_OF))


# --- text search ---------------------------------------------------------------------------

def readable_text_files(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import search
    from lookalike.sources.tables import REPO_FILES

    return search.readable_text_files(read_table(spark, root, REPO_FILES, ["path", "content"])).drop("text")


def term_search(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import search
    from lookalike.sources.tables import REPO_FILES, SEARCH_TERMS

    terms = search.normalize_terms(read_table(spark, root, SEARCH_TERMS))
    docs = search.readable_text_files(read_table(spark, root, REPO_FILES, ["path", "content"]))
    return search.term_presence(terms, docs)


# --- feature store -------------------------------------------------------------------------

def publish_feature_snapshot(spark: SparkSession, root: str, store: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Publishes the household features of ``as_of`` in the store and reads them back."""
    store = store or scratch_dir(spark, "feature_store")
    table = household.household_feature_table(inputs.clean_snapshots(spark, root), inputs.product_map(spark, root), as_of)
    sinks.publish_snapshot(table, store, as_of)
    back = sinks.read_snapshot(spark, store, as_of)
    return back.select("as_of", *table.columns)


def upsert_account_snapshots(
    spark: SparkSession, root: str, load_cutoff: str = "2023-07-01 00:00:00", store: str | None = None
) -> DataFrame:
    """Builds the store from rows loaded before ``load_cutoff``, then merges the later rows.

    This is the incremental load: everything loaded since the last high-water
    mark is one batch, merged with ``merge_into_store``.
    """
    from lookalike.sources import upsert

    store = store or scratch_dir(spark, "snapshot_store")
    raw = read_table(spark, root, ACCOUNT_SNAPSHOTS)
    cutoff = F.to_timestamp(F.lit(load_cutoff))
    for name, batch in (("first", F.col("load_ts") < cutoff), ("later", F.col("load_ts") >= cutoff)):
        _, quarantine = upsert.merge_into_store(spark, store, raw.where(batch))
        sinks.publish(quarantine, f"{store}/quarantine", name)
    return upsert.read_store(spark, store)


# --- training data -------------------------------------------------------------------------

def undersample_stratified(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import sampling

    return sampling.undersample_stratified(inputs.clean_openings(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import sampling

    return sampling.holdout_split(inputs.clean_openings(spark, root), 0.2)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import sampling

    return sampling.time_split(inputs.clean_openings(spark, root), 0.2)


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    from lookalike.operators import modeling

    return modeling.prepare_features(recommendation_training_table(spark, root))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category codes fitted on the training part of the time-ordered holdout split."""
    from lookalike.operators import modeling
    from lookalike.plans.propensity import split_training_table

    train = modeling.prepare_features(split_training_table(spark, root).where("part = 'train'").drop("part"))
    return modeling.encode_categories(train, modeling.categorical_columns(train))


def product_feature_table(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Product features at one cutoff: the point-in-time table with one anchor per product."""
    snaps = inputs.clean_snapshots(spark, root)
    anchors = snaps.select("prd_name").distinct().withColumn("anchor_date", F.lit(household.as_date(as_of)))
    return product.product_feature_table_asof(snaps, anchors)


def product_feature_table_asof(spark: SparkSession, root: str) -> DataFrame:
    """Product features at every product and date that an opening is anchored at."""
    anchors = inputs.clean_openings(spark, root).select(F.col(product.OPENING_KEY).alias("prd_name"), F.col("open_date").alias("anchor_date"))
    return product.product_feature_table_asof(inputs.clean_snapshots(spark, root), anchors)


def product_feature_table_latest(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return product.product_feature_table_latest(inputs.clean_snapshots(spark, root), as_of)
