"""Finds passages that occur again, in the same document or another, by content-defined chunking with a gear rolling hash.

Texts are cut where the hash of the last 16 bytes is the smallest among neighbouring words. Cuts depend
on the text around them alone, so an insertion moves no cut outside its surroundings, and a passage is
cut alike wherever it stands. Chunks are compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookalike.llm.frames import free_name, staged
from lookalike.llm.shingles import chunks, mix, word_hashes, word_starts

#: Each run of this many words has a cut, so chunks have about half as many words, and never more.
CUT_WORDS = 14
#: Words in a row that must be shared. A shared passage of 51 words always holds whole chunks of 20.
MIN_WORDS = 20

_GEAR = mix(np.arange(1000, 1256, dtype=np.uint64)).astype(np.uint16)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, ``h = 2 * h + gear[byte]`` modulo 2**16, which forgets all but the last 16 bytes."""
    hashes = _GEAR[data]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << np.uint16(span)
    return hashes


def chunk_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts: text, first and end code point, words, digest. A chunk reaches to the start of the next."""
    words, before = word_hashes(data, offsets)
    starts = word_starts(data, offsets)
    if not len(words):
        return (np.zeros(0, np.int64),) * 5
    hashes = gear_hashes(data)[np.maximum(starts - 1, 0)]
    cuts = []
    for a, b in zip(before[:-1], before[1:]):
        if b > a:
            cuts.append([a])
        if b - a > CUT_WORDS + 3:  # the first words' hashes reach back beyond the text
            near = np.lib.stride_tricks.sliding_window_view(hashes[a + 3 : b], CUT_WORDS).argmin(axis=1)
            cuts.append(np.unique(near + np.arange(a + 3, a + 3 + len(near))))
    cuts = np.concatenate(cuts).astype(np.int64)
    power = np.multiply.accumulate(np.full(len(words), _STEP))
    inverse = np.multiply.accumulate(np.full(len(words), _STEP_INVERSE))
    digests = mix(np.add.reduceat(words * power, cuts) * inverse[cuts])
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    owner = np.searchsorted(before, cuts, side="right") - 1
    ends = np.append(cuts[1:], len(words))
    last = np.append(owner[1:] != owner[:-1], True)
    stop = np.where(last, offsets[owner + 1], np.append(starts, len(data))[ends])
    return owner, points[starts[cuts]] - points[offsets[owner]], points[stop] - points[offsets[owner]], ends - cuts, digests.view(np.int64)


def seen_before(owner: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether an earlier chunk of the same text has the same digest."""
    order = np.lexsort((digest, owner))  # stable, so equal chunks stay in the order of the text
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = (np.diff(owner[order]) == 0) & (np.diff(digest[order]) == 0)
    return again


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in chunks(batch.column(1)):
            owner, start, end, words, digest = chunk_texts(data, offsets)
            columns = [batch.column(0).take(pa.array(owner + first)), *(pa.array(x.astype(np.int32)) for x in (start, end, words)), pa.array(digest), pa.array(seen_before(owner, digest))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end", "words", "digest", "again"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, end, words, first_doc_id)``: later copies of passages of ``docs(doc_id, text)``.

    The first copy is that of the least doc_id, and within a document the one that starts first.
    Chunks in a row that are later copies make up a passage if they hold at least ``min_words`` words.
    Offsets are in code points. Up to a chunk of a repeated passage may be missing at either end.
    Null and empty texts have no passages, rows without doc_id take no part, and rows that repeat a
    doc_id count as one document.
    """
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    parts = known.mapInArrow(_chunk_batches, "doc_id long, start int, end int, words int, digest long, again boolean")
    parts = staged(parts, "chunks")
    first = parts.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Spark splits a frequent digest among tasks only where neither side of the join is an aggregate by digest.
    first = staged(first, "first_chunks")
    later = parts.join(first, "digest").where("doc_id > first_doc_id OR again").select("doc_id", "start", "end", "words", "first_doc_id").distinct()
    line = Window.partitionBy("doc_id").orderBy("start", "end")
    begins = (F.col("start") > F.coalesce(F.lag("end").over(line), F.lit(-1))).cast("int")
    runs = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first_doc_id").alias("first_doc_id")
    )
    return passages.where(F.col("words") >= min_words).drop("run")


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, removed: str = "removed_words") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and a column with the number of words cut.

    The first copy of a passage stays. Rows without doc_id keep their text. The new column
    takes a free name if ``docs`` has one of that name.
    """
    id_, spans, count = (free_name(docs, n) for n in ("passage_doc", "passage_spans", removed))
    spans_of = repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias(id_)).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans), F.sum("words").alias(count)
    )
    joined = docs.join(spans_of, docs["doc_id"] == F.col(id_), "left")
    # What stays lies between the end of one passage and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.col(spans)["end"])
    ends = F.concat(F.col(spans)["start"], F.array(F.length("text")))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), "")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(kept)
    return joined.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns), F.coalesce(count, F.lit(0)).alias(count))
