"""Finds benchmark items inside documents by MinHash containment search.

Built-in Spark functions only. The similarity of a short item and a long document is close to 0
however much of the item it holds, so signatures of documents would miss it. Instead each item keeps
its smallest shingle hashes (a bottom-k sketch). Items are partitioned by size: the sketches of larger
items end lower, so a document's hashes are looked up in each partition only up to that partition's
highest one. Hits are then checked by exact containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.frames import staged, with_computed

CONTAINMENT = 0.8
SHINGLE_WORDS = 5
#: Hashes in an item's sketch. At the threshold a document misses all of them once in 15,000 items.
SKETCH = 6


def _with_shingles(df: DataFrame, key: str) -> DataFrame:
    """``(key, shingles)``: hashes of each five lower-cased words in a row, null for shorter texts."""
    plain = F.translate(F.lower("text"), "\t\n\x0b\x0c\r", " " * 5)
    words = F.array_remove(F.transform(F.split(plain, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))
    words = with_computed(df.select(key, "text"), "words", words)
    starts = F.when(F.size("words") >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS))
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(SHINGLE_WORDS))))
    return words.select(key, hashed.alias("shingles"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` where ``docs`` hold at least this share of an item's shingles.

    Items are ``(item_id, text)``. Null texts and texts of fewer than five words match nothing. Rows
    without doc_id or item_id are left out, repeated rows count once, and rows that repeat an id with
    another text are read as one text. Other columns are ignored; empty tables give an empty result.
    """
    wanted = _with_shingles(items.where("item_id IS NOT NULL"), "item_id").select("item_id", F.explode("shingles").alias("hash")).distinct()
    grouped = wanted.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    grouped = staged(grouped, "items")
    # Sizes in a partition differ by a factor of two at most, so there are a few dozen at the very most.
    part = F.floor(F.log2(F.size("hashes"))).cast("int").alias("part")
    sketches = staged(grouped.select("item_id", part, F.explode(F.slice("hashes", 1, SKETCH)).alias("hash")), "sketches")
    highest = {r["part"]: r["highest"] for r in sketches.groupBy("part").agg(F.max("hash").alias("highest")).collect()}

    # An outer explode, as Spark filters an inner one by size first and so computes the arrays twice.
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    low = F.filter("shingles", lambda h: h <= F.lit(max(highest.values(), default=None)).cast("long"))
    looked_up = _with_shingles(known, "doc_id").select("doc_id", F.explode_outer(low).alias("hash"))
    parts = F.array(*(F.when(F.col("hash") <= h, F.lit(p)) for p, h in sorted(highest.items()))).cast("array<int>")
    looked_up = looked_up.select("doc_id", "hash", F.explode(F.array_compact(parts)).alias("part"))
    candidates = staged(looked_up.join(sketches, ["part", "hash"]).select("doc_id", "item_id").distinct(), "candidates")

    texts = known.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = _with_shingles(texts, "doc_id").select("doc_id", F.explode_outer("shingles").alias("hash"))
    full = grouped.select("item_id", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))
    shared = found.join(full, "hash").distinct().groupBy("doc_id", "item_id").agg((F.count("*") / F.first("size")).alias("containment"))
    return shared.where(F.col("containment") >= containment)


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain an item; rows without doc_id stay."""
    return docs.join(contained_items(docs, items, containment).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
