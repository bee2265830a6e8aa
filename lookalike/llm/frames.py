"""DataFrame helpers shared by the operators: staged tables, free column names, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.session import scratch_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and reads it back.

    Cuts the lineage and survives lost executors: every executor sees the files.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row.

    Spark may copy a plain column's expression into the lambda functions that read it and run it for
    each element, which is quadratic in the length of a text. It never does so with a generator's output.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Every pass hooks each component to the least one next to it, halves the resulting chains and
    contracts the edges, so the number of passes grows with the logarithm of the longest path.
    Rows are combined before each shuffle; no component is ever gathered in one place.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        hook = staged(hook.select("node", F.least("node", "to").alias("to")), "hooks")
        above = hook.select(F.col("node").alias("to"), F.col("to").alias("top"))
        hook = staged(hook.join(above, "to").select("node", F.col("top").alias("to")), "hooks")
        labels = staged(
            labels.join(hook.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")),
            "labels",
        )
        for side in ("a", "b"):
            edges = edges.join(hook.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("to", side)
        edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    return labels
