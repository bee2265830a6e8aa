"""Column expressions used across jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: Unicode White_Space plus the
# four ASCII information separators (0x1C-0x1F).
_WS_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS_CLASS}+|{_WS_CLASS}+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_white_space(col: Column | str) -> Column:
    """Removes surrounding white space of every kind (tabs, no-break spaces, ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def parse_date_text(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` calendar date after trimming white space, else NULL.

    ``20230115``, ``2023-1-5``, ``2023-02-30``, blanks and NULL all give NULL;
    ANSI mode stays on because ``try_to_date`` never raises.
    """
    raw = F.col(col) if isinstance(col, str) else col
    text = strip_white_space(raw)
    # Most texts are already clean; only the others pay for the white-space regex.
    return F.when(raw.rlike(_ISO_DATE), raw.try_cast("date")).otherwise(
        F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    )


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
