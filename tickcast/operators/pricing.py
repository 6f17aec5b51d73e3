"""Candidate price grid per product and the revenue arg-max over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast import config


def price_grid(state: DataFrame, steps: int = config.PRICE_GRID_STEPS,
               low: float = config.PRICE_GRID_LOW, high: float = config.PRICE_GRID_HIGH) -> DataFrame:
    """``steps`` evenly spaced prices from low*p to high*p per product (inclusive).

    Each product's state row is repeated by a narrow explode (no join, no
    shuffle); only Price changes, the other features ride along. The
    current price is kept as ``base_price``.
    """
    p = F.col("Price")
    step = F.col("step")
    lo = F.lit(low) * p
    hi = F.lit(high) * p
    return (
        state.withColumn("base_price", p)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
        .withColumn("Price", lo + (hi - lo) * step / F.lit(steps - 1))
    )


def best_price(grid: DataFrame, revenue_col: str = "revenue") -> DataFrame:
    """Per product: the lowest step with the highest revenue, its price and revenue."""
    best = F.max_by(
        F.struct(F.col("step").alias("best_step"), F.col("Price").alias("optimal_price"),
                 F.col(revenue_col).alias("max_revenue")),
        F.struct(F.col(revenue_col), -F.col("step")),
    )
    return grid.groupBy("StockCode").agg(best.alias("b")).select(
        "StockCode", F.col("b.best_step").cast("int").alias("best_step"), "b.optimal_price", "b.max_revenue"
    )


def linear_demand(ewma: Column, price: Column, base_price: Column) -> Column:
    """Simple price-response stand-in: EWMA * (2 - price / base), rounded, >= 0."""
    return F.when(base_price == 0, F.lit(0.0)).otherwise(
        F.rint(F.greatest(F.lit(0.0), ewma * (F.lit(2.0) - price / base_price)))
    )
