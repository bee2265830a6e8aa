"""Column expressions shared by the jobs: date parsing, guarded arithmetic, text cleanup."""

from lookalike.functions.columns import (
    parse_date_text,
    ratio_or_zero,
    strip_white_space,
)

__all__ = ["parse_date_text", "ratio_or_zero", "strip_white_space"]
