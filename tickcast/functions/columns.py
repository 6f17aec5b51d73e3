"""Column expressions shared by the jobs (all native, no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money arithmetic: two-decimal prices are exact at scale 6, and the
# tick unit price keeps 19 decimals so that equal ratios compare equal.
PRICE_DECIMAL = "decimal(18,6)"
QTY_DECIMAL = "decimal(18,0)"
REVENUE_SUM_DECIMAL = "decimal(24,6)"
TICK_QTY_DECIMAL = "decimal(12,0)"


def nan_to_null(c: Column) -> Column:
    """NaN -> null, so that NaN never passes a filter or a distinct count."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def exact_revenue(price: Column, quantity: Column) -> Column:
    """price * quantity as a decimal (sums of it are exact)."""
    return price.cast(PRICE_DECIMAL) * quantity.cast(QTY_DECIMAL)


def unit_price(revenue_dec: Column, quantity: Column) -> Column:
    """Exact revenue over units as a high-scale decimal; null when units are 0."""
    q = quantity.cast(TICK_QTY_DECIMAL)
    return F.when(q != 0, revenue_dec.cast(REVENUE_SUM_DECIMAL) / q)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den that never raises: x/0 is +inf for x > 0, 0/0 is null."""
    return (
        F.when(den.isNull() | num.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf"))))
        .otherwise(num.cast("double") / den.cast("double"))
    )


def half_even(c: Column) -> Column:
    """Round to a whole number, halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.rint(c)


def clip_lower(c: Column, low: float) -> Column:
    """max(c, low) that keeps null as null."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(float(low))))


def month_sin(d: Column) -> Column:
    return F.sin(F.month(d) * F.lit(2.0 * math.pi / 12.0))


def month_cos(d: Column) -> Column:
    return F.cos(F.month(d) * F.lit(2.0 * math.pi / 12.0))


def ewma_decay(span: int) -> float:
    """Per-tick decay of an exponentially weighted mean with the given span."""
    return (span - 1.0) / (span + 1.0)


def ewma_weight(tick_idx: Column, span: int) -> Column:
    """Weight (1/r)^tick_idx of the closed-form bias-adjusted EWMA.

    sum_i r^(t-i) x_i / sum_i r^(t-i) equals sum_i w_i x_i / sum_i w_i with
    w_i = (1/r)^i, so two running sums give the mean in one window pass.
    """
    return F.pow(F.lit(1.0 / ewma_decay(span)), tick_idx.cast("double"))
