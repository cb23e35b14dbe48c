"""Guarded statistics: NULL instead of an error where a statistic is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-NULL.

    NULL, never a division-by-zero error, with fewer than two rows or a constant side.
    Built from Spark's numerically stable co-moment aggregates, so it matches ``corr``
    wherever that is defined.
    """
    x, y = _col(x), _col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Rounding can push |r| a hair past 1; clamp to the valid range. greatest/least skip
    # NULLs, so the clamp applies only where r is defined.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; 0 when previous is NULL or 0 or current is NULL."""
    current, previous = _col(current), _col(previous)
    g = F.try_divide(current - previous, previous) * F.lit(100.0)
    return F.coalesce(g, F.lit(0.0))


def percent(part: str | Column, total: str | Column) -> Column:
    """100 * part / total, NULL when total is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total))
