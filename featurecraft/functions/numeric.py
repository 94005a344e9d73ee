"""Numeric column transforms guarded against ANSI errors and non-finite results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(x: Column) -> Column:
    """NULL for NaN and +-Infinity, otherwise the value."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def sentinel_to_null(x: Column, sentinels=(-1,)) -> Column:
    """NULL for the listed sentinels and NaN, the value as double otherwise."""
    d = x.cast("double")
    cond = F.isnan(d)
    for s in sentinels:
        cond = cond | (d == F.lit(float(s)))
    return F.when(d.isNull() | cond, F.lit(None).cast("double")).otherwise(d)


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a, F.when(b == 0, F.lit(None)).otherwise(b))


def logistic(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def binary_log_loss(p: Column, y: Column, eps: float | None = 1e-7, nudge: float | None = None) -> Column:
    """Per-row negative log-likelihood of label ``y`` under probability ``p``.

    ``eps`` clips p into [eps, 1 - eps]; ``nudge`` instead moves only exact 0 and 1 inward.
    """
    p = p.cast("double")
    if eps is not None:
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    if nudge is not None:
        p = F.when(p == 0, F.lit(nudge)).when(p == 1, F.lit(1.0 - nudge)).otherwise(p)
    y = y.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
