"""Writers: partitioned tables, stores whose parts are replaced safely, per-group CSV files."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookalike.session import scratch_dir


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Writes Parquet partitioned by ``partition_by``; overwrites only the partitions present.

    Rows are clustered by the partition columns first, so a partition has few
    files; Spark splits a large one among several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and reads it back, for inputs that several jobs read."""
    path = scratch_dir(df.sparkSession, purpose)
    (df.hint("rebalance", *partition_by) if partition_by else df).write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


LOG = "part string, path string, number long"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (Hadoop API, so any cluster store works)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _log(spark: SparkSession, store: str) -> DataFrame:
    """Which folder holds which part of a store; of several rows for a part, the highest number counts."""
    return spark.read.schema(LOG).parquet(f"{store}/log") if path_exists(spark, f"{store}/log") else spark.createDataFrame([], LOG)


def _new_version(store: str) -> str:
    return f"{store}/data/version=v{uuid.uuid4().hex}"


def _switch(spark: SparkSession, store: str, paths: dict[str, str]) -> None:
    """Makes readers see new folders, by adding one file to the log."""
    number = 1 + (_log(spark, store).agg(F.max("number")).first()[0] or 0)
    rows = [(part, path, number) for part, path in paths.items()]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")


def publish(df: DataFrame, store: str, part: str) -> None:
    """Stores ``df`` as one part of a store, in place of what the part held; other parts stay.

    New rows go to a folder of their own and the log names it last, so a run that fails at any point
    leaves the earlier rows readable. A store has one writer at a time. Earlier folders are kept.
    """
    path = _new_version(store)
    df.write.parquet(path)
    _switch(df.sparkSession, store, {part: path})


def publish_partitions(df: DataFrame, store: str, column: str, parts: list[str]) -> None:
    """As ``publish``, for all ``parts`` at once: the values of ``column``, each with rows in ``df``."""
    path = _new_version(store)
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    _switch(df.sparkSession, store, {part: f"{path}/{column}={part}" for part in parts})


def read_published(spark: SparkSession, store: str, parts: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
    """The current rows of a store, or of some parts; without any it is empty if ``schema`` is given."""
    newest = _log(spark, store).groupBy("part").agg(F.max_by("path", "number").alias("path"))
    current = {r["part"]: r["path"] for r in newest.collect()}  # file names of the parts, not their rows
    paths = [path for part, path in current.items() if parts is None or part in set(parts)]
    if not paths and schema is None:
        raise ValueError(f"{store} holds none of the parts asked for")
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", f"{store}/data")
    return (reader.schema(schema) if schema else reader).parquet(*paths).drop("version")


def publish_snapshot(df: DataFrame, store: str, as_of: str | dt.date, column: str = "as_of") -> None:
    """Stores ``df`` as the ``as_of`` snapshot; a rerun replaces only that one."""
    day = dt.date.fromisoformat(str(as_of))
    publish(df.withColumn(column, F.lit(day)), store, str(day))


def read_snapshot(spark: SparkSession, store: str, as_of: str | dt.date) -> DataFrame:
    return read_published(spark, store, [str(as_of)])


def write_group_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """One CSV file with a header per combination of ``partition_by`` values."""
    (
        df.repartition(*[F.col(c) for c in partition_by])
        .write.mode("errorifexists")
        .option("header", True)
        .partitionBy(*partition_by)
        .csv(path)
    )
