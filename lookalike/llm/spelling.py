"""Groups spelling variants: words of the whole vocabulary that differ by one character.

The neighbours of a word are found by generating its edits and asking a Bloom filter which of them may
be words. The filter has a part for each word length, and a word is looked up in one block of 256 bits
of its part. Only edits that pass are shuffled, to a join with the vocabulary that removes the false
ones. A filter of limited size is broadcast; a vocabulary too large for one is split by hash into as
many filters as it takes, and the edits are tried on each in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.llm.frames import staged
from lookalike.llm.shingles import mix

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A variant's form is at least so many times as frequent.
RATIO = 10
#: The most that one broadcast filter takes.
FILTER_BYTES = 64 << 20

_BITS_PER_WORD = 16
_LANES = 4
_EDITS_AT_ONCE = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for every maximal run of at least so many letters in ``text``, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(length - 1, _BASE, dtype=np.uint64))))


class _Filter:
    """Where the words of each length lie in a blocked filter, and which of its parts a word belongs to."""

    def __init__(self, counts: dict[int, int], filter_bytes: int):
        self.parts = -(-sum(counts.values()) * _BITS_PER_WORD // (8 * filter_bytes)) or 1
        self.blocks = {n: -(-c * _BITS_PER_WORD // (64 * _LANES * self.parts)) for n, c in sorted(counts.items())}
        self.first = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()])))

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, block and a hash of which every lane takes 12 bits."""
        place, bits = mix(hashes), mix(hashes ^ np.uint64(_BASE))
        block = ((place >> np.uint64(32)) * np.uint64(self.blocks[length])) >> np.uint64(32)
        return (place & np.uint64(0xFFFFFFFF)) % np.uint64(self.parts), block.astype(np.int64) + self.first[length], bits

    @staticmethod
    def mask(bits: np.ndarray, lane: int) -> np.ndarray:
        """The two bits that a word sets in a lane."""
        one, two = ((bits >> np.uint64(12 * lane + k)) & np.uint64(63) for k in (0, 6))
        return (np.uint64(1) << one) | (np.uint64(1) << two)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, rows, code points)`` of groups of words."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, _codes(words.take(pa.array(rows)).to_pylist())


def _bits(batches: Iterator[pa.RecordBatch], layout: _Filter) -> Iterator[pa.RecordBatch]:
    """What each word sets in the filters."""
    for batch in batches:
        for length, _, codes in _by_length(batch["word"]):
            part, block, bits = layout.places((_values(codes) * _powers(length)).sum(axis=1, dtype=np.uint64), length)
            masks = {f"lane{k}": layout.mask(bits, k).view(np.int64) for k in range(_LANES)}
            yield pa.RecordBatch.from_pydict({"part": part.view(np.int64), "block": block, **masks})


def _edits(codes: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(length, word, position, character, hash)`` of edited words, at most some millions at once.

    Deletions, and replacements by a later character, find every pair from one of its sides. A
    deletion has character 0. Of a run of equal characters only the first is deleted.
    """
    count, length = codes.shape
    values, powers = _values(codes), _powers(length)
    terms = values * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length > 1:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = before - terms + (whole[:, None] - before) * _INVERSE
        word, at = np.nonzero(np.diff(codes.astype(np.int64), axis=1, prepend=-1))
        yield length - 1, word, at, np.zeros(len(word), dtype=np.uint32), shorter[word, at]
    letters = _values(alphabet)
    step = max(_EDITS_AT_ONCE // max(count * len(alphabet), 1), 1)
    for start in range(0, length, step):
        span = slice(start, start + step)
        word, at, letter = np.nonzero(alphabet > codes[:, span, None])
        at += start
        yield length, word, at, alphabet[letter], whole[word] + (letters[letter] - values[word, at]) * powers[at]


def _probe(batches: Iterator[pa.RecordBatch], layout: _Filter, part: int, lanes, alphabet: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(word, n, other)`` for the edits that may be words of this part."""
    lanes = lanes.value
    for batch in batches:
        for length, rows, codes in _by_length(batch["word"]):
            few = max(_EDITS_AT_ONCE // (length * len(alphabet)), 1)
            for start in range(0, len(rows), few):
                some = codes[start : start + few]
                for edited, word, at, letter, hashes in _edits(some, alphabet):
                    if edited not in layout.blocks:
                        continue
                    own, block, bits = layout.places(hashes, edited)
                    hit = np.flatnonzero(own == part)
                    for k in range(_LANES):
                        mask = layout.mask(bits[hit], k)
                        hit = hit[lanes[block[hit], k] & mask == mask]
                    for i in np.array_split(hit, len(hit) * length // _EDITS_AT_ONCE + 1):
                        found = batch.select(["word", "n"]).take(pa.array(rows[start + word[i]]))
                        yield found.append_column("other", pa.array(_apply(some[word[i]], at[i], letter[i]), pa.string()))


def _apply(codes: np.ndarray, at: np.ndarray, letter: np.ndarray) -> list[str]:
    """The edited words, of which all are deletions or none is."""
    if not len(codes):
        return []
    if letter.any():
        codes = codes.copy()
        codes[np.arange(len(codes)), at] = letter
    else:
        codes = codes[np.arange(codes.shape[1]) != at[:, None]].reshape(len(codes), -1)
    text, width = codes.astype("<u4").tobytes().decode("utf-32-le"), codes.shape[1]
    return [text[i : i + width] for i in range(0, len(text), width)]


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(word, n, other, other_n)`` for every two words of ``vocabulary(word, n)`` at distance one, in one order each."""
    spark = vocabulary.sparkSession
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct()
    alphabet = np.sort(np.array([ord(r["c"]) for r in letters.collect()], dtype=np.uint32))
    layout = _Filter(counts, filter_bytes)
    lanes = [f"lane{k}" for k in range(_LANES)]
    bits = vocabulary.mapInArrow(partial(_bits, layout=layout), "part long, block long, " + ", ".join(f"{c} long" for c in lanes))
    bits = staged(bits.groupBy("part", "block").agg(*(F.bit_or(c).alias(c) for c in lanes)), "word_filter")
    found = []
    for part in range(layout.parts):
        rows: pa.Table = bits.where(F.col("part") == part).drop("part").toArrow()
        table = np.zeros((sum(layout.blocks.values()), _LANES), dtype=np.uint64)
        table[rows["block"].to_numpy()] = np.stack([rows[c].to_numpy().view(np.uint64) for c in lanes], axis=1) if len(rows) else 0
        probe = partial(_probe, layout=layout, part=part, lanes=spark.sparkContext.broadcast(table), alphabet=alphabet)
        found.append(vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, other string"))
    words = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return reduce(DataFrame.unionByName, found).join(words, "other").select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``. Each pass doubles the steps taken, and a form is far more frequent than its
    variant, so a few passes reach every end."""
    ahead = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ahead = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return ahead


def spelling_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of ``words``, which has a row for each occurrence.

    Words of fewer than ``min_length`` characters or ``min_count`` occurrences are left out. Two words
    are near if one inserted, deleted or replaced character tells them apart. A word's form is its most
    frequent near word (of several, the first in code-point order), if that is ``ratio`` times as
    frequent as the word or more; else null. ``root`` is where the forms of forms end, the word itself if
    it has no form. Null words don't count, other columns are ignored, and an empty table gives an
    empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    vocabulary = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = staged(vocabulary.where(F.col("n") >= min_count), "vocabulary")
    pairs = near_words(vocabulary, filter_bytes)
    side = lambda *c: F.struct(*(F.col(x).alias(y) for x, y in zip(c, ("word", "n", "near", "near_n"))))
    both = pairs.select(F.explode(F.array(side("word", "n", "other", "other_n"), side("other", "other_n", "word", "n"))).alias("p")).select("p.*")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = vocabulary.join(near, "word", "left")
    form_n = -F.col("best.order")
    taken = form_n >= ratio * F.col("n")
    chosen = joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(taken, F.col("best.near")).alias("form"), F.when(taken, form_n).alias("form_n"))
    chosen = staged(chosen, "variants")
    roots = _roots(chosen.where("form IS NOT NULL").select("word", "form"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
