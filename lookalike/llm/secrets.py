"""Finds secrets in texts: known key formats, and strings of high entropy in a sliding window."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf, log2
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings worth an entropy test. Keys of the formats above lie within such strings, values apart.
CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{20,}")

#: Characters in a window; the shortest candidate fills one.
WINDOW = 20
#: Per character class, narrowest first: what its strings consist of, and bits per character from which a window is random.
#: Hexadecimal strings may come in groups, as in a UUID.
CLASSES = (
    ("entropy_hex", re.compile(r"[0-9a-fA-F]+(?:[_-][0-9a-fA-F]{4,})*"), 3.0),
    ("entropy_letters", re.compile(r"[A-Za-z]+"), 3.95),
    ("entropy_alnum", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("entropy_base64", re.compile(r"[A-Za-z0-9+/=_-]+"), 3.9),
)
KINDS = ("assign", "access", "hex", *(c[0] for c in CLASSES))
#: Parts of strings that look random but are not secrets: placeholders, alphabets (some leave letters out), long repeats.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy|your[_-]?(?:key|token|secret)[a-z0-9_-]*",
    "(?i)0123456789|abcdefgh" + "".join(f"{c}?" for c in ascii_lowercase[8:]),
    r"(.)\1{7,}",
)

Span = tuple[str, int, int]


def random_stretches(text: str, window: int, bits: float | list[float]) -> Iterator[tuple[int, int]]:
    """Merged windows of ``text`` whose Shannon entropy is at least ``bits``, or the entry of ``bits`` at their start.

    Counts change by one character a step.
    """
    if len(text) < window:
        return
    least = bits if isinstance(bits, list) else [bits] * (len(text) - window + 1)
    weight = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    count, total, start, end = dict.fromkeys(text, 0), 0.0, -1, -1
    for i, c in enumerate(text):
        total += weight[count[c] + 1] - weight[count[c]] if count[c] < window else 0.0
        count[c] += 1
        if i >= window:
            old = text[i - window]
            total += weight[count[old] - 1] - weight[min(count[old], window)]
            count[old] -= 1
        if i >= window - 1 and log2(window) - total / window >= least[i - window + 1] - 1e-9:
            if start >= 0 and i - window + 1 > end:
                yield start, end
                start = -1
            start, end = (i - window + 1 if start < 0 else start), i + 1
    if start >= 0:
        yield start, end


def known_formats(text: str) -> list[Span]:
    """Assigned values of six characters or more, access keys, and long hexadecimal strings."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def random_strings(text: str, allowed: list[re.Pattern]) -> list[Span]:
    """Random stretches of all candidates. The narrowest class that holds a window sets its limit; windows that touch an allowed part don't count."""
    spans = []
    for m in CANDIDATE.finditer(text):
        windows = len(m[0]) - WINDOW + 1
        kinds = [len(CLASSES) - 1] * windows
        for k in reversed(range(len(CLASSES) - 1)):
            for run in CLASSES[k][1].finditer(m[0]):
                inside = run.end() - WINDOW + 1 - run.start()
                if inside > 0:
                    kinds[run.start() : run.start() + inside] = [k] * inside
        bits = [CLASSES[k][2] for k in kinds]
        for pattern in allowed:
            for part in pattern.finditer(m[0]):
                first, last = max(part.start() - WINDOW + 1, 0), min(part.end(), windows)
                bits[first:last] = [inf] * (last - first)
        spans += [(CLASSES[max(kinds[a : b - WINDOW + 1])][0], m.start() + a, m.start() + b) for a, b in random_stretches(m[0], WINDOW, bits)]
    return spans


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its secrets; offsets are in code points, ends exclusive.

    Columns: ``n_assign``, ``n_access`` and ``n_hex`` count matches of the known formats; ``base_spans``
    lists these matches, and ``spans`` also random strings, as ``kind:start:end`` by start. What
    matches a pattern of ``allowed`` is never reported as random, but the rest of its string can be;
    known formats always are reported.
    Null and empty texts have no secrets. Other columns are ignored.
    """
    patterns = [re.compile(p) for p in allowed]
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_assign", "n_access", "n_hex")), ("base_spans", pa.string()), ("spans", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = known_formats(text) if "=" in text or ":" in text or CANDIDATE.search(text) else []
                kinds = [k for k, _, _ in base]
                rows.append((*(kinds.count(k) for k in KINDS[:3]), joined(base), joined(base + random_strings(text, patterns))))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string")
