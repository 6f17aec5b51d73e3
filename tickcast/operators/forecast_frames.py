"""Forecast rows: step dates, labels, clips and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.functions.columns import clip_lower
from tickcast.operators.ranking import global_rank


def step_targets(start: str, n_ticks: int, tick_size: int) -> Column:
    """Array of (k, target day) for k = 1..n_ticks, target = start + k * tick_size."""
    d0 = F.to_date(F.lit(start).cast("timestamp_ntz"))
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_ticks)),
        lambda k: F.struct(k.alias("k"), F.date_add(d0, k * F.lit(tick_size)).alias("target")),
    )


def assemble(rows: DataFrame, target: Column, tick_size: int, quantity: Column, price: Column) -> DataFrame:
    """forecast_from / forecast_to labels and the engine's clips (qty >= 0, price >= 0.1)."""
    return rows.select(
        F.date_format(F.date_sub(target, tick_size), "yyyy-MM-dd").alias("forecast_from"),
        F.date_format(target, "yyyy-MM-dd").alias("forecast_to"),
        "StockCode",
        clip_lower(quantity.cast("double"), 0.0).alias("predicted_quantity"),
        clip_lower(price.cast("double"), 0.1).alias("optimal_price"),
    )


def to_json_records(forecast: DataFrame) -> DataFrame:
    """One JSON object per forecast row, keys in the forecast column order."""
    rec = F.to_json(
        F.struct("forecast_from", "forecast_to", "StockCode", "predicted_quantity", "optimal_price"),
        {"ignoreNullFields": "false"},
    )
    return forecast.select("forecast_to", "StockCode", rec.alias("record"))


def display_order(forecast: DataFrame) -> DataFrame:
    """Forecast rows with their 1-based position by (forecast_from, forecast_to, StockCode)."""
    keys = ["forecast_from", "forecast_to", "StockCode"]
    placed = global_rank(forecast, keys, "position").withColumn("position", F.col("position") + 1)
    return placed.select("position", *keys, *[c for c in forecast.columns if c not in keys]).orderBy("position")
