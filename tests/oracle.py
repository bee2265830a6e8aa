"""Runs the library's reference SQL in DuckDB over the raw tables of one scale."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

LIB = Path(__file__).resolve().parent.parent / "lookalike"
RAW = [
    "account_snapshots", "txn_daily", "segment_history", "household_revenue",
    "product_openings", "product_map", "search_terms", "repo_files", "nn_training",
]
CLEAN_VIEWS = {
    "clean_transactions": "sources/clean_transactions.sql",
}


def sql_text(rel: str) -> str:
    return (LIB / rel).read_text()


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    for view, rel in CLEAN_VIEWS.items():
        con.execute(f"CREATE VIEW {view} AS {sql_text(rel)}")
    return con


def run(root: str, rel: str) -> pd.DataFrame:
    return connect(root).execute(sql_text(rel)).df()


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol=1e-9, atol=1e-6):
    """Same keys, and every shared column equal within tolerance (NULL equals NULL)."""
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    for c in want.columns:
        if c not in g.columns:
            raise AssertionError(f"missing column {c}")
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(b) and pd.api.types.is_numeric_dtype(a):
            av, bv = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {np.flatnonzero(~ok)[:5]} got {av[~ok][:5]} want {bv[~ok][:5]}"
        else:
            av = a.astype(object).where(a.notna(), None).map(lambda v: str(v)[:10] if hasattr(v, "year") else v)
            bv = b.astype(object).where(b.notna(), None).map(lambda v: str(v)[:10] if hasattr(v, "year") else v)
            bad = [i for i, (x, y) in enumerate(zip(av, bv)) if x != y]
            assert not bad, f"{c}: rows {bad[:5]} got {[av[i] for i in bad[:5]]} want {[bv[i] for i in bad[:5]]}"
