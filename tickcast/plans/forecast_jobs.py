"""Forecast-state, pricing and assembly jobs with transparent stand-in predictors.

These jobs run the forecasting machinery (state seeding, placeholder rows,
write-back, price grid, arg-max, assembly, records, daily spread) with
simple closed-form predictors based on the demand trend, so that every
step can be checked exactly; the model-driven jobs live in model_jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import config
from tickcast.operators import cleaning, features, forecast_frames, pricing, requests, reshape, state, ticks
from tickcast.plans.feature_jobs import build_feature_matrix
from tickcast.session import new_work_dir
from tickcast.sources import sinks
from tickcast.sources.tables import read_forecast_requests, read_retail_lines


def _history(spark: SparkSession, data_dir: str, start: str) -> DataFrame:
    return cleaning.history_cutoff(read_retail_lines(spark, data_dir), start)


def last_known_state(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START) -> DataFrame:
    """Each product's latest known value of every sales column up to start."""
    return state.last_known_state(_history(spark, data_dir, start))


def forecast_placeholder_rows(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START,
                              step_days: int = 1) -> DataFrame:
    """History plus one placeholder row per product at start + step_days."""
    return state.with_placeholders(_history(spark, data_dir, start), start, step_days)


def state_rows(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START,
               tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Latest feature row per forecastable product, from history up to start."""
    fm = build_feature_matrix(spark, data_dir, tick_days, training=False, cutoff=start)
    return state.last_feature_row(fm)


def last_feature_row(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START) -> DataFrame:
    """Latest feature values per forecastable product."""
    return state_rows(spark, data_dir, start)


def prediction_writeback(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START,
                         step_days: int = 1) -> DataFrame:
    """Placeholder rows filled with a trend stand-in prediction (rounded EWMA)."""
    ph = state.with_placeholders(_history(spark, data_dir, start), start, step_days)
    pred = state_rows(spark, data_dir, start).select("StockCode", F.rint("EWMA_Target").alias("prediction"))
    return state.write_back_predictions(ph, pred)


def price_grid(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START) -> DataFrame:
    """50 candidate prices from 80 % to 120 % of each product's current price."""
    return pricing.price_grid(state_rows(spark, data_dir, start)).select("StockCode", F.col("step").cast("int"), "Price", "base_price")


def _stand_in_best(spark: SparkSession, data_dir: str, start: str) -> DataFrame:
    grid = pricing.price_grid(state_rows(spark, data_dir, start))
    demand = pricing.linear_demand(F.col("EWMA_Target"), F.col("Price"), F.col("base_price"))
    grid = grid.withColumn("revenue", F.col("Price") * demand)
    return pricing.best_price(grid)


def best_price_argmax(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START) -> DataFrame:
    """Revenue-maximising grid price per product under a linear stand-in demand."""
    return _stand_in_best(spark, data_dir, start)


def forecast_assembly(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START,
                      n_ticks: int = 7, tick_size: int = 1) -> DataFrame:
    """Per-step forecast rows with labels and clips, from stand-in quantity and price."""
    rows = state_rows(spark, data_dir, start)
    best = _stand_in_best(spark, data_dir, start).select("StockCode", "optimal_price")
    rows = rows.join(best, "StockCode").withColumn(
        "_t", F.explode(forecast_frames.step_targets(start, n_ticks, tick_size))
    )
    qty = F.rint(F.col("lag_1t") - F.col("EWMA_Target"))
    return forecast_frames.assemble(rows, F.col("_t.target"), tick_size, qty, F.col("optimal_price") - F.lit(1.0))


def forecast_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows as JSON records, also written as JSON lines files."""
    recs = forecast_frames.to_json_records(forecast_assembly(spark, data_dir))
    path = new_work_dir(spark, "forecast_records")
    recs.select("record").write.mode("overwrite").text(path)
    return recs


def daily_upsample_bfill(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Tick quantities spread to days, each day taking the next tick's value."""
    series = ticks.tick_demand(cleaning.clean_transactions(read_retail_lines(spark, data_dir)), tick_days).select(
        "StockCode", "tick_start", F.col("Quantity").alias("value")
    )
    return reshape.daily_bfill(series, "StockCode", "tick_start", ["value"])


def forecast_product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clean units as a wide table: one row per day, one column per product."""
    daily = ticks.daily_product_sales(cleaning.clean_transactions(read_retail_lines(spark, data_dir)))
    return reshape.pivot_by_product(daily, "day", "stock_code", "quantity")


def recursive_ewma_forecast(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START,
                            n_steps: int = 7, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Multi-step trend forecast that feeds each step's forecast back as a tick.

    Appending the EWMA's own value as the next observation leaves the
    bias-adjusted EWMA unchanged ((r*D*F + F) / (r*D + 1) = F), so the state
    after the last observed tick fixes every later step. The state is the
    product's last-tick EWMA, read with one grouping (no per-step job).
    """
    clean = cleaning.clean_transactions(_history(spark, data_dir, start))
    grid = features.with_ewma(ticks.tick_grid(clean, tick_days))
    last = grid.groupBy("StockCode").agg(
        F.max("tick_start").alias("_last"), F.max_by("EWMA_Target", "tick_idx").alias("_f")
    )
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_steps))))
    return steps.select(
        "StockCode",
        F.col("step").cast("int"),
        F.date_add(F.col("_last"), F.col("step") * F.lit(tick_days)).alias("tick_start"),
        F.col("_f").alias("forecast"),
    )


def forecast_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast request checked against the input rules."""
    return requests.validate_requests(read_forecast_requests(spark, data_dir))


def write_forecast_table(forecast: DataFrame, path: str, rewrite: bool = True) -> None:
    sinks.write_parquet(forecast, path, rewrite=rewrite)
