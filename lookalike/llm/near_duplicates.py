"""Near-duplicate documents by weighted MinHash signatures, banding and an exact check.

Signatures follow DartMinHash (Christiani, 2020): every element owns a region as wide as its
weight; darts fall into it at positions and ranks given by hashes alone, so equal regions of two
documents receive the same darts. The earliest dart of each coordinate is the signature, and two
signatures agree in a coordinate with a probability equal to the weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.frames import connected_components, staged
from lookalike.llm.shingles import HASH_BITS, chunks, distinct_shingles, lower, mix

BANDS = 32
ROWS = 6
SIMILARITY = 0.8
#: Ranks below this lie in one cell of a region; above it, each cell is twice as tall as the one below.
FIRST_CELL = 1.0
#: Buckets of more members are compared in blocks of about this many shingles.
SMALL_BUCKET = 32
BLOCK_SHINGLES = 1 << 21
EMPTY = np.uint64(2**64 - 1)


@lru_cache(maxsize=64)
def _dart_counts(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities: how many darts fall into a cell of this area."""
    k = np.arange(int(mean + 12 * mean**0.5 + 12))
    return np.cumsum(np.exp(k * log(mean) - mean - np.array([lgamma(i + 1) for i in k])))


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n_owners: int, size: int) -> np.ndarray:
    """Signatures of ``n_owners`` weighted sets given as flat arrays; ``EMPTY`` where no dart fell.

    Darts are thrown up to a rank that gives each set about ``size * (ln(size) + 2)`` of them,
    which fills all coordinates but for about one in a thousand.
    """
    table = np.full(n_owners * size, EMPTY, dtype=np.uint64)
    total = np.bincount(owners, weights, n_owners)
    reach = size * (log(size) + 2) / np.maximum(total, 1e-300)
    units = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), units)  # weights above 1 own several cells side by side
    column = np.arange(len(at)) - np.repeat(np.cumsum(units) - units, units)
    seeds = mix(elements[at] + mix(column.astype(np.uint64) + np.uint64(1)))
    room, owner, low, high = weights[at] - column, owners[at], 0.0, FIRST_CELL
    while len(at):
        cell = mix(seeds + np.uint64(int(high / FIRST_CELL)))
        darts = np.searchsorted(_dart_counts(high - low), _uniform(cell))
        hit = np.repeat(np.arange(len(at)), darts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell[hit] + mix(number.astype(np.uint64) + np.uint64(7)))
        rank = low + (high - low) * _uniform(dart)
        place = mix(dart + np.uint64(1))
        inside = (_uniform(place) < room[hit]) & (rank < reach[owner[hit]])
        rank, place, dart, hit = rank[inside], place[inside], dart[inside], hit[inside]
        slot = owner[hit] * size + (mix(place) % np.uint64(size)).astype(np.int64)
        first = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(table, slot, first | (dart & np.uint64(0xFFFFFFFF)))
        low, high = high, 2 * high
        more = reach[owner] > low
        seeds, room, owner, at = seeds[more], room[more], owner[more], at[more]
    return table.reshape(n_owners, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each band of each signature, and whether the band is full."""
    parts = signatures.reshape(len(signatures), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for j in range(rows):
        keys = mix(keys + parts[:, :, j])
    return keys, (parts != EMPTY).all(axis=2)


def _signature_batches(bands: int, rows: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.string()), ("shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(lower(batch.column(2))):
                n = len(offsets) - 1
                owner, hashes = distinct_shingles(data, offsets)
                signatures = dart_signatures(hashes, np.ones(len(hashes)), owner, n, bands * rows)
                keys, full = band_keys(signatures, bands, rows)
                ends = np.concatenate(([0], np.cumsum(full.sum(axis=1)))).astype(np.int32)
                part = batch.slice(first, n)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.bincount(owner, minlength=n)), lists], schema=schema)

    return run


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in chunks(lower(batch.column(1))):
            n = len(offsets) - 1
            owner, hashes = distinct_shingles(data, offsets)
            ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((hashes >> np.uint64(HASH_BITS - 32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), lists], names=["node", "hashes"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets have at least this Jaccard similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("hashes").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.where(common >= F.lit(similarity) * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _block_links(similarity: float):
    """Finds links between the components of one block of documents, at most one for each merge."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes = block["node"].to_numpy(), block["hashes"].str.len().to_numpy()
        _, tokens = np.unique(np.concatenate(block["hashes"].to_list()), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        component = np.unique(block["component"], return_inverse=True)[1]
        found, largest = [], np.bincount(component).argmax()
        for i in np.flatnonzero(component != largest):
            own = np.zeros(tokens.max() + 1, dtype=np.int32)
            own[tokens[starts[i] : starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(own[tokens], starts)
            close = (common >= similarity * (sizes + sizes[i] - common)) & (component != component[i])
            for j in np.flatnonzero(close):
                if component[j] != component[i]:
                    found.append((nodes[i], nodes[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _links_between(members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that share a bucket but lie in different components.

    Small buckets give all such pairs to an exact check. In large ones, such as thousands of edited
    copies or of documents around one quoted passage, documents are compared in blocks of bounded
    size, each block with itself and with every other, and only links leave a block.
    """
    named = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.sum("shingles").alias("total"))
    mixed = mixed.where("least <> most").select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks"))
    named = staged(named.join(mixed, "bucket").select("bucket", "node", "component", "shingles", "members", "blocks"), "mixed")

    small = named.where(F.col("members") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("node").alias("b"), F.col("component").alias("of_b"), F.col("shingles").alias("n"))
    pairs = small.join(other, "bucket").where(
        (F.col("node") < F.col("b"))
        & (F.col("component") != F.col("of_b"))
        & (F.least("n", "shingles") >= F.lit(similarity) * F.greatest("n", "shingles"))
    )
    pairs = _similar(pairs.select(F.col("node").alias("a"), "b").distinct(), sets, similarity)

    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    large = named.where(F.col("members") > SMALL_BUCKET).withColumn("block", block)
    large = large.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    large = large.select("bucket", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "node", "component")
    return pairs.unionByName(large.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(_block_links(similarity), "a long, b long"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs(doc_id, text)``; a class is named by its least doc_id.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
    least ``similarity``; classes are the connected components of these links. With 32 bands of 6
    coordinates a pair at 0.8 shares a bucket with a probability of 0.9999, and every pair that
    shares one is either checked exactly or already joined by checked links.

    Exact copies are one node from the start, however many there are. In each bucket all members
    are first compared with the least one, so a large group of near copies costs about as many
    comparisons as it has members. Only where a bucket still holds several components are members
    of different components compared with each other.

    Null texts count as empty. Texts of fewer than five words, empty ones too, match exact copies
    only. Rows without doc_id get a null class unless a copy has an id. Rows that repeat a doc_id
    are the same document; other columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5(text).alias("text_key"), text.alias("text"))
    signed = staged(keyed.mapInArrow(_signature_batches(bands, rows), "doc_id long, text_key string, shingles long, bands array<long>"), "signatures")
    nodes = staged(
        signed.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")),
        "texts",
    )
    entries = nodes.where("node IS NOT NULL").select("node", "shingles", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"), F.count("*").alias("members"))
    members = staged(entries.join(buckets.where("leader <> last").drop("last"), "bucket"), "buckets")

    linked = members.select("node").distinct()
    texts = keyed.select(F.col("doc_id").alias("node"), "text").join(linked, "node", "left_semi")
    sets = staged(texts.mapInArrow(_shingle_batches, "node long, hashes array<int>").dropDuplicates(["node"]), "shingles")

    pairs = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = staged(_similar(pairs, sets, similarity), "links")
    labels = connected_components(links)
    more = staged(_links_between(members, labels, sets, similarity), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))
    classes = nodes.join(labels, "node", "left").select("text_key", F.coalesce("component", "node").alias("class_id"))
    return signed.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller doc_id in their class.

    Rows without doc_id stay.
    """
    classes = near_duplicate_classes(docs, similarity)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
