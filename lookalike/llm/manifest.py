"""Merkle manifest of a dataset: one root digest for all rows, and a proof of membership for each row.

Rows are the leaves of one tree per source, and the roots of these trees are the leaves of a last
tree. Both sweeps are time-forward processing. A node's label is its tree, level and place; on the way
up each node sends its digest to its parent's label, and Spark's sorted, disk-backed shuffle is the
priority queue that hands a label all its messages at once. Back down, in reverse order, each node
hands its children what their proofs need from there to the root. So proofs are joined to runs of 16
nodes, never to single rows, and no task holds a tree. Built-in functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.llm.frames import staged

#: Children of a node.
ARITY = 16
#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
_ROW_BITS = 33


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value as UTF-8 byte count, colon and text; null is ``-``, so no two rows read alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest leads to by its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``at``, a node's place within its tree, and ``width``, the number of nodes there.

    Sorted partitions are counted, so that a tree of any size is numbered without a task that sees all of it.
    """
    nodes = nodes.withColumn("tie", F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order, "tie")]
    line = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
    line = staged(line.withColumn("line", F.monotonically_increasing_id()), "manifest_order").withColumn("part", F.shiftright("line", _ROW_BITS))
    parts = line.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("rows").over(tree).alias("width"))
    return line.join(parts, ["tree", "part"]).withColumn("at", F.col("line") - F.col("shift")).drop("line", "part", "shift")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of siblings level by level, and ``(tree, level, top)`` for the root of each tree.

    ``nodes`` are ``(tree, width, at, digest, row)``; ``row`` is handed back on the way down.
    """
    levels, tops = [], []
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest or not levels:
        run = F.expr(f"at div {ARITY}").alias("at")
        runs = nodes.groupBy("tree", "width", run).agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
        joined = F.array_join(F.col("nodes.digest"), "")
        # A tree of one leaf is that leaf.
        runs = staged(runs.withColumn("digest", F.when(F.col("width") > 1, F.sha2(joined, 256)).otherwise(joined)), "manifest_level")
        tops.append(runs.where(F.col("width") <= ARITY).select("tree", F.lit(len(levels)).alias("level"), F.col("digest").alias("top")))
        levels.append(runs)
        above = F.ceil(F.col("width") / ARITY).alias("width")
        nodes = runs.where(F.col("width") > ARITY).select("tree", above, "at", "digest", F.lit(None).cast("string").alias("row"))
        widest = -(-widest // ARITY) if widest > ARITY else 0
    return levels, reduce(DataFrame.unionByName, tops)


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, top, proof)`` of the nodes that ``_climb`` started from; ``tops`` are ``(tree, level, top, proof)``."""
    above = None
    for level, runs in reversed(list(enumerate(levels))):
        heads = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("at"), "top", "proof")
        above = heads if above is None else heads.unionByName(above.drop("row"))
        digests = F.col("nodes.digest")
        left = lambda i: F.array_join(F.slice(digests, F.lit(1), i), "")
        right = lambda i: F.array_join(F.slice(digests, i + 2, F.lit(ARITY)), "")
        step = lambda i: F.struct(left(i).alias("left"), right(i).alias("right"))
        own = F.when(F.col("width") > 1, F.transform("nodes", lambda node, i: step(i)))
        siblings = runs.select("tree", "at", F.col("nodes").alias("children"), own.alias("steps")).join(above, ["tree", "at"])
        child = siblings.select("tree", "top", "proof", "steps", F.posexplode("children").alias("i", "child"))
        here = F.when(F.col("steps").isNull(), F.col("proof")).otherwise(F.concat(F.array(F.get("steps", F.col("i"))), F.col("proof")))
        above = child.select("tree", F.col("child.at").alias("at"), F.col("child.row").alias("row"), "top", here.alias("proof"))
    return above


def with_proofs(rows: DataFrame, leaf: str = "leaf", source: str = "source", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (root of its source's tree), ``root`` (of all rows) and ``proof``.

    ``leaf`` names a column of digests, such as ``row_digest`` gives. A proof lists, from the leaf to
    the root, the digests ``left`` and ``right`` of the node in its run of siblings; ``fold`` applies it.

    Leaves are ordered by ``order``, nulls first, and rows that repeat its value by their digest. Rows
    without source form the first tree. Repeated rows are leaves of their own, and an empty table gives
    an empty result. Columns of ``rows`` that bear a name of the result are replaced.
    """
    # An empty name for null sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    leaves = staged(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")), "manifest_leaves")
    levels, subroots = _climb(_placed(leaves, "place", "digest"))
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("digest"), F.struct("tree", "level", "top").alias("row"))
    upper, root = _climb(_placed(sources, "place"))
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    ends = _descend(upper, root.withColumn("proof", no_steps))
    ends = ends.select("row.tree", "row.level", F.struct(F.col("row.top").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    return _descend(levels, staged(ends, "manifest_roots")).select("row.*", "top.subroot", "top.root", "proof")
