"""Exact decimal metrics.

All report numbers are computed in decimal arithmetic and rounded once, half
away from zero (``F.round`` on decimals).  ``avg`` is avoided on purpose: on
two-place decimals Spark's ``avg`` keeps only a few extra places, so rounding
its result can round twice.  A mean here is the exact sum over the count of
non-NULL values.  Division uses ``try_divide`` so an empty divisor yields NULL
instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ColumnOrName = Column | str


def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def out(c: Column, scale: int) -> Column:
    """Cast a finished metric to the published ``decimal(38, scale)``."""
    return c.cast(f"decimal(38,{scale})")


def loans() -> Column:
    """Number of rows (loans) in the group."""
    return F.count(F.lit(1))


def at_risk_count() -> Column:
    """Number of at-risk loans: the sum of the 0/1 ``is_risk`` flag."""
    return F.coalesce(F.sum("is_risk"), F.lit(0)).cast("bigint")


def total(c: ColumnOrName, scale: int) -> Column:
    """Sum rounded to ``scale`` places; NULL over no values."""
    return out(F.round(F.sum(_col(c)), scale), scale)


def mean(c: ColumnOrName, scale: int) -> Column:
    """Exact mean of the non-NULL values, rounded once."""
    c = _col(c)
    return out(F.round(F.try_divide(F.sum(c), F.count(c)), scale), scale)


def ratio_pct(numerator: Column, denominator: Column, scale: int) -> Column:
    """``100 * numerator / denominator`` rounded once; NULL when the divisor is 0 or NULL."""
    return out(F.round(F.try_divide(numerator * _hundred(), denominator), scale), scale)


def count_pct(numerator: Column, denominator: Column, scale: int) -> Column:
    """Percentage of two counts, computed in decimals."""
    return ratio_pct(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"), scale)


def risk_pct(scale: int = 2) -> Column:
    """At-risk percentage of the group's loans."""
    return count_pct(at_risk_count(), loans(), scale)


def share_pct(c: ColumnOrName, scale: int = 2, as_type: str = "decimal(20,0)") -> Column:
    """Share of a column's total across all rows of an aggregated result.

    ``as_type`` is a decimal type that holds the column and its total; keeping
    it narrow keeps the quotient's scale wide enough for a single rounding.
    The window has no partition key, so it must only be applied to the few rows
    of a finished aggregate, never to loan rows.
    """
    c = _col(c)
    whole = F.sum(c).over(Window.partitionBy())
    return ratio_pct(c.cast(as_type), whole.cast(as_type), scale)


def fraction(numerator: Column, denominator: Column) -> Column:
    """Unrounded ratio as a double fraction, 0 when the divisor is 0 or missing.

    This is the BI layer's safe division: a missing numerator also gives 0.
    """
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def rate_crosstab(
    df,
    rows: list[str] | tuple[str, ...],
    column: str,
    values: list[str] | tuple[str, ...],
    names: list[str] | tuple[str, ...],
    flag: str = "is_risk",
    scale: int = 1,
):
    """One-pass pivot of a rate: per ``rows`` group, for each value of
    ``column``, 100 x rows with ``flag`` = 1 / rows with that value.

    A single grouped aggregate with one conditional ratio per value; an empty
    cell is NULL.  Unlike ``pivot()`` it needs no pass to find the values.
    """
    cells = []
    for value, name in zip(values, names):
        hit = F.col(column) == value
        cells.append(count_pct(F.count_if(hit & (F.col(flag) == 1)), F.count_if(hit), scale).alias(name))
    return df.groupBy(*rows).agg(*cells)
