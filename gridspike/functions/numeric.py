"""Exact means and conditional counts for DECIMAL(p,2) money columns.

``avg`` of a DECIMAL(10,2) is already rounded to six places, so rounding it to
two places again can round twice. These helpers divide the exact decimal sum by
the non-null count instead. The double means are computed in integer cents,
``cents_sum / (100 * n)``, which is a single correctly rounded division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0, never NULL, when none match."""
    return F.count_if(cond)


def mean_rounded(x, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean of the non-null values, rounded half away from zero once.

    NULL when every value is NULL.
    """
    c = _col(x)
    exact = F.try_divide(F.sum(c), F.count(c))
    return F.round(exact, scale).cast(f"decimal({precision},{scale})")


def mean_double(x, scale: int = 2) -> Column:
    """Exact mean of a DECIMAL(p, ``scale``) column as a double; NULL when none."""
    c = _col(x)
    unit = 10 ** scale
    cents = (F.sum(c) * F.lit(unit)).cast("double")
    return F.try_divide(cents, (F.count(c) * F.lit(unit)).cast("double"))


def mean_double_over(x, window, scale: int = 2) -> Column:
    """:func:`mean_double` over a window frame."""
    c = _col(x)
    unit = 10 ** scale
    cents = (F.sum(c).over(window) * F.lit(unit)).cast("double")
    return F.try_divide(cents, (F.count(c).over(window) * F.lit(unit)).cast("double"))


def round_half_up(x, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places (decimal inputs stay exact)."""
    return F.round(_col(x), scale)
