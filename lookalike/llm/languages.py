"""Language identification that reads a document as a mixture of languages.

Each language has smoothed frequencies of byte trigrams. Expectation-maximisation estimates the share of
each language in a document, and a penalised likelihood decides how many languages it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.shingles import chunks, lower

BUCKETS = 1 << 15
STEPS = 12
#: Log-likelihood, in units of log(trigrams) / 2 per language, that a further language must bring.
PENALTY = 20.0
_WORD_SIGN = re.compile(r"[^\W\d_]")

# Bytes that are no letters, all alike; bytes of non-ASCII characters count as letters.
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _has_letter(text: str) -> bool:
    """Whether any sign is a letter; fractions, Roman numerals and circled digits are none."""
    return any(found[0].isalpha() for found in _WORD_SIGN.finditer(text))


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, bucket, count)`` of the hashed byte trigrams that lie within a text and hold a letter."""
    plain = _PLAIN[data]
    if len(plain) < 3:
        return (np.zeros(0, np.int64),) * 3
    code = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    use = (owner[:-2] == owner[2:]) & (code != 0x202020)
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(17)
    keys = np.sort(owner[:-2][use] * BUCKETS + bucket[use])
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // BUCKETS, keys[first] % BUCKETS, np.diff(first, append=len(keys))


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and trigram frequencies, from all rows of ``docs(text, lang)`` with both.

    Tasks count trigrams per language; what reaches the driver is one row per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, data, offsets in chunks(lower(batch.column(0))):
                owner, bucket, n = trigrams(data, offsets)
                of = langs[first + owner]
                for lang in set(of):
                    total.setdefault(lang, np.zeros(BUCKETS))
                    total[lang] += np.bincount(bucket[of == lang], n[of == lang], BUCKETS)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], names=["lang", "bucket", "n"])

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = known.mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS, len(langs)))
    table[counts["bucket"].astype(int), [langs.index(x) for x in counts["lang"]]] = counts["n"]
    table += 0.5 / BUCKETS * np.maximum(table.sum(axis=0), 1) ** 0.5
    return langs, table / table.sum(axis=0)


def mixtures(owner: np.ndarray, bucket: np.ndarray, n: np.ndarray, texts: int, table: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text; zero for languages outside its chosen set."""
    langs = table.shape[1]
    shares = np.full((texts, langs), 1 / langs)
    if not len(owner):
        return shares
    likelihood, total = table[bucket], np.bincount(owner, n, texts)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    present = owner[starts]

    def fit(shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        for step in range(steps + 1):
            mixed = np.einsum("ij,ij->i", likelihood, shares[owner])
            if step == steps:
                score = np.zeros(texts)
                score[present] = np.add.reduceat(n * np.log(mixed), starts)
                return shares, score
            part = np.add.reduceat(likelihood * (n / mixed)[:, None], starts, axis=0)
            shares = shares.copy()
            shares[present] *= part / total[present, None]

    shares, _ = fit(shares, STEPS)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_score = shares, np.full(texts, -np.inf)
    penalty = PENALTY * np.log(np.maximum(total, 2)) / 2
    # No mixture is likelier than each trigram in the language where it is most frequent.
    ceiling = np.zeros(texts)
    ceiling[present] = np.add.reduceat(n * np.log(likelihood.max(axis=1)), starts)
    for size in range(1, langs + 1):
        if not (ceiling - penalty * size > best_score).any():
            break
        chosen = np.where(rank < size, np.maximum(shares, 1e-6), 0)
        chosen, score = fit(chosen / chosen.sum(axis=1, keepdims=True), STEPS if size > 1 else 0)
        score = score - penalty * size
        best = np.where((score > best_score)[:, None], chosen, best)
        best_score = np.maximum(score, best_score)
    return best


def identify(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for every row of ``docs(doc_id, text)``.

    ``lang_pred`` is the language with the largest share and ``score`` its share; ``languages`` lists
    the chosen set by share. Texts that are null or have no letter give ``und`` with score 0, and so
    does every text if no language was learned. Other columns are ignored.
    """
    names = np.array([*langs, "und"], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(lower(batch.column(1))):
                n = len(offsets) - 1
                part = batch.slice(first, n)
                known = np.array([bool(langs) and _has_letter(t.as_py() or "") for t in part.column(1)], dtype=bool)
                shares = mixtures(*trigrams(data, offsets), n, table) if langs else np.zeros((n, 1))
                order = np.argsort(-shares, axis=1, kind="stable")
                sets = [[names[j] for j in o if s[j] > 0] if k else [] for o, s, k in zip(order, shares, known)]
                top = np.where(known, order[:, 0], len(names) - 1)
                score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names[top], pa.string()), pa.array(score), pa.array(sets, pa.list_(pa.string()))], names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, languages array<string>")
