"""Figures that depend on the rows before a household's row, without one task per household.

One household can hold a large share of all snapshot rows, so its sequence is cut into periods, and windows run per
household and period. Only the first rows of a period need rows of earlier periods. They are worked out last, from
the few rows at the edges of periods, which are gathered by the aggregate that sums up all the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows before a row that its figures depend on.
DEPTH = 2


def _figures(day: Column, day_before: Column, values: list[Column]) -> dict[str, Column]:
    """Slope of the step to a row, and mean and sample deviation of its value and those of the two rows before; NULL values are skipped.

    Squares are summed over pairs of values, which spares a repeated mean: the expressions stay small enough to be compiled.
    """
    now, before, before_that = values
    n = sum(v.isNotNull().cast("int") for v in values)
    squares = sum(F.coalesce((a - b) * (a - b), F.lit(0.0)) for a, b in ((now, before), (now, before_that), (before, before_that)))
    return {
        "_step_slope": F.try_divide(now - before, F.datediff(day, day_before).cast("double")),
        "_moving_mean": F.try_divide(sum(F.coalesce(v, F.lit(0.0)) for v in values), n.cast("double")),
        "_moving_std": F.sqrt(F.try_divide(squares, (n * (n - 1)).cast("double"))),
    }


def with_figures(rows: DataFrame, entity: str, period: str, value: str) -> DataFrame:
    """Adds ``_step_slope``, ``_moving_mean`` and ``_moving_std``, NULL for the first rows of a period, and ``_edge``.

    Rows of an ``entity`` are ordered by ``business_date`` then ``ar_id``. ``_edge`` holds the first and last rows
    of each period, from which ``figures_at_edges`` gives what is missing.
    """
    w = Window.partitionBy(entity, period).orderBy("business_date", "ar_id")
    seen = {
        "_place": F.row_number().over(w),
        "_is_last": F.lead("business_date", DEPTH).over(w).isNull(),
        "_day_before": F.lag("business_date", 1).over(w),
        **{f"_value_{k}": F.lag(value, k).over(w) for k in (1, 2)},
    }
    rows, first = rows.withColumns(seen), F.col("_place") <= DEPTH
    edge = F.struct("business_date", "ar_id", value, first.alias("first"))
    found = _figures(F.col("business_date"), F.col("_day_before"), [F.col(c) for c in (value, "_value_1", "_value_2")])
    return rows.withColumns({name: F.when(~first, c) for name, c in found.items()} | {"_edge": F.when(first | F.col("_is_last"), edge)}).drop(*seen)


def figures_at_edges(edges: str, value: str) -> Column:
    """The figures of the ``first`` rows among ``edges``, a column with the sorted edges of successive periods."""

    def figures(row: Column, i: Column) -> Column:
        before, before_that = (F.get(F.col(edges), i - k) for k in (1, 2))
        found = _figures(row["business_date"], before["business_date"], [r[value] for r in (row, before, before_that)])
        return F.when(row["first"], F.struct(*(c.alias(name) for name, c in found.items())))

    return F.filter(F.transform(edges, figures), lambda x: x.isNotNull())


def add_up(figures: str, name: str, total: Column) -> Column:
    """``total`` plus the figures called ``name``; NULL if there are none at all."""
    known = F.filter(F.col(figures)[name], lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.coalesce(total, F.lit(0.0)) + F.aggregate(known, F.lit(0.0), lambda a, b: a + b)).otherwise(total)


def count_up(figures: str, name: str, count: Column) -> Column:
    return count + F.size(F.filter(F.col(figures)[name], lambda x: x.isNotNull()))


def highest(figures: str, name: str, top: Column) -> Column:
    return F.greatest(top, F.array_max(F.col(figures)[name]))
