"""Mixes document sources to target weights by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookalike.llm.frames import staged

BLOCK_WORDS = 32
SHARD_WORDS = 250_000
MAX_REPEATS = 3
_SPACE = r"\x20\x09-\x0D"


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Seats by highest quotients ``weight / (2 * seats so far + 1)``; ties go to the earlier entry.

    A divisor gives most seats at once; only the last few are dealt one by one.
    """
    weights = np.asarray(weights, dtype=float)
    if seats <= 0 or not weights.sum() > 0:
        return np.zeros(len(weights), dtype=np.int64)
    won = np.floor(weights * max(seats - len(weights) / 2, 0) / weights.sum() + 0.5).astype(np.int64)
    while won.sum() > seats:
        won = np.maximum(won - 1, 0)
    queue = [(-w / (2 * s + 1), i) for i, (w, s) in enumerate(zip(weights, won)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * won[i] + 1), i))
    return won


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_REPEATS) -> np.ndarray:
    """Shares the sum of ``sizes`` by weight; no share exceeds ``most`` times its size, and what is over is shared again."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    full = np.zeros(len(sizes), dtype=bool)
    while True:
        rest = sizes.sum() - most * sizes[full].sum()
        share = np.where(full, most * sizes, rest * weights / max(weights[~full].sum(), 1e-300))
        over = ~full & (share > most * sizes)
        if not over.any():
            return share
        full |= over


def _source_quotas(weights: Mapping[str | None, float] | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Gives each source its target and blocks."""

    def quotas(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.assign(order=[k.encode() for k in sources["source_key"]]).sort_values("order").drop(columns="order")
        if weights is None:
            shares = np.arange(len(sources)) % 3 + 1
        else:
            shares = np.array([weights.get(None if k == "~" else k[1:], 0) for k in sources["source_key"]], dtype=float)
        sources["target"] = targets(sources["source_size"], shares)
        sources["blocks"] = apportion(sources["target"], round(sources["source_size"].sum() / BLOCK_WORDS))
        return sources

    return quotas


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Deals the blocks of one source to its shards, by their size."""
    shards = shards.sort_values("shard")
    return shards.assign(quota=apportion(shards["shard_size"], int(shards["blocks"].iloc[0])))


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))
    words = F.coalesce(F.regexp_count("text", F.lit(rf"[^{_SPACE}]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", key.alias("source_key"), words.alias("size"), F.xxhash64("text").alias("version"), *more)


def _with_spans(rows: DataFrame, sizes: DataFrame, weights: Mapping[str | None, float] | None, seed: int) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``spans``; ``sizes`` are the same rows without further columns."""
    # One row per source, and below one row per shard: summaries, not documents.
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.groupBy().applyInPandas(_source_quotas(weights), "source_key string, source_size long, target double, blocks long")
    sources = staged(sources, "sources")
    shards = F.ceil((F.col("source_size") + 1) / SHARD_WORDS)
    dealt = lambda df: df.join(sources, "source_key").withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), shards))
    quotas = (
        dealt(sizes)
        .groupBy("source_key", "shard")
        .agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
        .groupBy("source_key")
        .applyInPandas(_shard_quotas, "source_key string, shard long, shard_size long, blocks long, quota long")
    )
    line = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size", "version")
    placed = dealt(rows).withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = placed.join(quotas.drop("blocks"), ["source_key", "shard"])
    wanted = F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * MAX_REPEATS)
    start = F.pmod(F.xxhash64(F.lit(seed), "source_key", "shard"), F.greatest("shard_size", F.lit(1)))
    placed = placed.withColumns({"wanted": wanted, "start": start})
    placed = placed.withColumn("passes", F.when(F.col("shard_size") > 0, F.expr("wanted div shard_size")).otherwise(0))
    placed = placed.withColumn("stop", F.col("start") + F.col("wanted") - F.col("passes") * F.col("shard_size"))
    span = lambda a, b: F.struct(a.cast("long").alias("start"), b.cast("long").alias("stop"))
    begin = F.col("end") - F.col("size")
    inside = lambda shift: span(F.greatest(F.lit(0), F.col("start") - begin - shift), F.least("size", F.col("stop") - begin - shift))
    spans = F.concat(F.array_repeat(span(F.lit(0), F.col("size")), F.col("passes").cast("int")), F.array(inside(F.lit(0)), inside(F.col("shard_size"))))
    return placed.select(*rows.columns, "source_size", "target", F.filter(spans, lambda x: x["stop"] > x["start"]).alias("spans"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, spans)``: which words the mix takes of each document.

    A document's size is its number of words. Each source gets a target, then a whole number of
    equal blocks, which go to its shards by size. A shard lines up its documents in seeded order and
    takes its blocks from a seeded place on, starting over at the end; a quota above the shard's size
    first takes everything once or twice. So a source comes within about a block of its target, and
    no document is taken more than three times.

    ``weights`` has a weight for each source, and under None that of rows without source; sources it
    leaves out are not taken. By default, sources in order of their names weigh 1, 2, 3, 1, 2, 3, ...
    ``spans`` lists ``start`` and ``stop`` of the words taken, once for each time, and ``taken`` is
    their number.

    Null texts and texts without words have size 0, and nothing is taken. Rows without source form
    the last source. Repeated rows and rows without doc_id count like any other.
    """
    sizes = staged(_sized(docs), "sizes")
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return _with_spans(sizes, sizes, weights, seed).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "spans")


def mixed_texts(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 17) -> DataFrame:
    """The mix itself: a row of ``docs`` for each span that ``mix`` takes, with these words as its ``text``.

    White space between the words stays. A document taken twice gives two rows, one not taken gives none.
    """
    rows = _sized(docs, F.struct(*docs.columns).alias("row"))
    spans = _with_spans(rows, staged(_sized(docs), "sizes"), weights, seed).select("row", "size", F.explode("spans").alias("span"))
    text, start, stop = F.col("row")["text"], F.col("span")["start"], F.col("span")["stop"]
    blank = F.lit(" \t\n\x0b\x0c\r")
    words = F.split(F.ltrim(text, blank), rf"(?<=[{_SPACE}])(?=[^{_SPACE}])", -1)
    part = F.rtrim(F.array_join(F.slice(words, (start + 1).cast("int"), (stop - start).cast("int")), ""), blank)
    piece = F.when(stop - start == F.col("size"), text).otherwise(part)
    return spans.select(*((piece if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
