"""Word shingles of whole texts as 48-bit hashes, computed for many texts at once with NumPy.

Words are lower-cased runs of characters other than space, tab, newline and the other ASCII line
breaks. A shingle is five words in a row; a text of fewer words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
HASH_BITS = 48
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[_SPACE] = 0


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(n, b, dtype=np.uint64)))) for b in (_ODD, _ODD_INVERSE))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, UTF-8 bytes, offsets)`` of runs of texts that hold about 0.5 MB; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + (1 << 15), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of each word."""
    space = _SPACE[data]
    after = np.concatenate(([True], space))[: len(space)]
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(after & ~space)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the number of words before each text (one entry more than texts)."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    power, inverse = _powers(1 << int(len(data)).bit_length())
    hashes = np.add.reduceat(_CODES[data] * power[: len(data)], starts) * inverse[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, shingle hash)`` of the distinct shingles, ordered by both."""
    words, before = word_hashes(data, offsets)
    n = len(words) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    total = np.zeros(n, dtype=np.uint64)
    for j in range(SHINGLE_WORDS):
        total = total * _ODD + words[j : j + n]
    whole = owner[:n] == owner[SHINGLE_WORDS - 1 :]
    keys = (owner[:n].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(total) >> np.uint64(64 - HASH_BITS))
    keys = np.sort(keys[whole])
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)


def lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))
