"""Reference SQL kept beside the jobs, as plain DuckDB/ANSI text over the raw tables.

Each ``.sql`` file states what one job returns, independently of how the
Spark job computes it; ``compose`` prefixes the shared clean-table
definitions so the text runs over nothing but the raw tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent

CLEAN_VIEWS = {
    "clean": "sources/clean_snapshots.sql",
    "clean_openings": "sources/clean_openings.sql",
    "clean_transactions": "sources/clean_transactions.sql",
}


def text(rel: str) -> str:
    return (HERE / rel).read_text()


def compose(rel: str) -> str:
    """The query of ``rel`` with the clean views it uses defined inline."""
    body = text(rel)
    ctes = [f"{name} AS (\n{text(path)}\n)" for name, path in CLEAN_VIEWS.items() if name in body]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS result"
