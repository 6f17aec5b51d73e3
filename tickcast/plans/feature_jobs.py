"""Batch jobs of the feature build, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Every job reads the whole tables and returns a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import config
from tickcast.operators import cleaning, features, quantiles, ticks
from tickcast.session import new_work_dir
from tickcast.sources import sinks
from tickcast.sources.tables import read_holidays, read_retail_lines, typed_transactions


def _clean(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    lines = read_retail_lines(spark, data_dir)
    if cutoff is not None:
        lines = cleaning.history_cutoff(lines, cutoff)
    return cleaning.clean_transactions(lines)


def _grid(spark: SparkSession, data_dir: str, tick_days: int, cutoff: str | None = None) -> DataFrame:
    return ticks.tick_grid(_clean(spark, data_dir, cutoff), tick_days)


def typed_transaction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines under the declared schema (quantity as double, NaN as null)."""
    return typed_transactions(read_retail_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase lines with sale day and line revenue."""
    return _clean(spark, data_dir)


def cleaning_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines rejected per cleaning rule, with rejected and kept totals."""
    return cleaning.cleaning_rejects_by_reason(read_retail_lines(spark, data_dir))


def duplicate_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that landed more than once with identical values, with copy counts."""
    return cleaning.duplicate_transaction_lines(read_retail_lines(spark, data_dir))


def history_cutoff(spark: SparkSession, data_dir: str, start: str = config.DEFAULT_START) -> DataFrame:
    """Sales lines at or before the forecast start moment."""
    return cleaning.history_cutoff(read_retail_lines(spark, data_dir), start)


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units, revenue, lines and distinct customers per product and day."""
    return ticks.daily_product_sales(_clean(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top-k products by clean revenue."""
    return ticks.top_products_by_revenue(_clean(spark, data_dir), k)


def tick_demand(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Gap-free per-product tick demand anchored at each product's first sale day."""
    return ticks.tick_demand(_clean(spark, data_dir), tick_days)


def tick_price_ffill(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Tick unit price, carried forward over empty ticks."""
    return features.with_price(_grid(spark, data_dir, tick_days)).select("StockCode", "tick_start", "Price")


def tick_holiday_flag(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Ticks flagged when their first day is a public holiday."""
    grid = _grid(spark, data_dir, tick_days)
    return features.with_holiday_flag(grid, read_holidays(spark, data_dir)).select(
        "StockCode", "tick_start", "Holiday_flag"
    )


def next_tick_target(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Each tick with the product's quantity in the following tick."""
    return features.with_target(_grid(spark, data_dir, tick_days)).select(
        "StockCode", "tick_start", "Quantity", "target"
    )


def product_target_median(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Median next-tick quantity per product (exact)."""
    t = features.with_target(_grid(spark, data_dir, tick_days))
    return t.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("ticks"), F.median("target").alias("median_target")
    )


def rare_product_filter(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Ticks of products whose median next-tick quantity is above one."""
    t = features.with_median_target(features.with_target(_grid(spark, data_dir, tick_days)))
    return features.keep_frequent_products(t).select("StockCode", "tick_start", "Quantity", "target")


def product_tick_summary(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Span, sale and empty ticks, units and the keep decision per product."""
    t = features.with_target(_grid(spark, data_dir, tick_days))
    s = t.groupBy("StockCode").agg(
        F.min("d0").alias("first_day"),
        F.max("tick_start").alias("last_tick_start"),
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("Quantity") > 0).alias("sale_ticks"),
        F.sum("Quantity").alias("total_quantity"),
        F.median("target").alias("median_target"),
    )
    return s.select(
        "StockCode",
        "first_day",
        "last_tick_start",
        "ticks",
        "sale_ticks",
        (F.col("ticks") - F.col("sale_ticks")).alias("empty_ticks"),
        "total_quantity",
        "median_target",
        F.coalesce(F.col("median_target") > 1, F.lit(False)).alias("kept"),
    )


def demand_lags(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Quantities of the four previous ticks (0 before the first tick)."""
    return features.with_lags(_grid(spark, data_dir, tick_days)).select(
        "StockCode", "tick_start", "lag_1t", "lag_2t", "lag_3t", "lag_4t"
    )


def demand_ewma(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Bias-adjusted EWMA (span 12) of each product's tick quantities."""
    return features.with_ewma(_grid(spark, data_dir, tick_days)).select("StockCode", "tick_start", "EWMA_Target")


def _price_block(spark: SparkSession, data_dir: str, tick_days: int) -> DataFrame:
    return features.with_price_block(features.with_ewma(features.with_price(_grid(spark, data_dir, tick_days))))


def rolling_price_mean(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Mean unit price over the current and seven previous ticks."""
    return _price_block(spark, data_dir, tick_days).select("StockCode", "tick_start", "Price_vs_Avg")


def price_change_flags(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Price fall / rise flags against the previous tick (exact compare)."""
    return _price_block(spark, data_dir, tick_days).select(
        "StockCode", "tick_start", "Price_fall_flag", "Price_rise_flag"
    )


def price_shock_ratio(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Unit price over the previous tick's unit price."""
    return _price_block(spark, data_dir, tick_days).select("StockCode", "tick_start", "Price_Shock")


def price_trend_interaction(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Unit price times demand trend."""
    return _price_block(spark, data_dir, tick_days).select("StockCode", "tick_start", "Price_x_Trend")


def month_cycle_encoding(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Month of the tick start as a point on the unit circle."""
    return features.with_calendar(_grid(spark, data_dir, tick_days)).select(
        "StockCode", "tick_start", "Month_sin", "Month_cos"
    )


def ticks_since_last_sale(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Ticks passed since the product's latest sale tick."""
    return features.with_ticks_since_sale(_grid(spark, data_dir, tick_days)).select(
        "StockCode", "tick_start", "ticks_since_last_sale"
    )


def log_target(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """y = ln(1 + next-tick quantity) where the next tick exists."""
    t = features.with_target(_grid(spark, data_dir, tick_days))
    return t.filter(F.col("target").isNotNull()).select(
        "StockCode", "tick_start", "target", F.log1p("target").alias("y")
    )


def price_change_events(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Ticks whose unit price differs from the previous tick's, with direction."""
    df = _price_block(spark, data_dir, tick_days)
    changed = df.filter(F.col("prev_price_dec").isNotNull() & (F.col("price_dec") != F.col("prev_price_dec")))
    return changed.select(
        "StockCode",
        "tick_start",
        F.col("prev_price_dec").cast("double").alias("old_price"),
        F.col("Price").alias("new_price"),
        F.when(F.col("price_dec") < F.col("prev_price_dec"), F.lit("fall")).otherwise(F.lit("rise")).alias("direction"),
        F.col("Price_Shock").alias("ratio"),
    )


def product_demand_gaps(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Runs of empty ticks per product: count, longest run and empty share."""
    df = features.with_ticks_since_sale(_grid(spark, data_dir, tick_days))
    # A run of empty ticks starts on an empty tick that follows a sale tick.
    starts = (F.col("Quantity") == 0) & (F.col("ticks_since_last_sale") == 1)
    return df.groupBy("StockCode").agg(
        F.count_if(starts).alias("gap_runs"),
        F.max("ticks_since_last_sale").alias("longest_gap"),
        (F.count_if(F.col("Quantity") == 0) / F.count(F.lit(1))).alias("empty_share"),
    )


def holiday_tick_uplift(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Average tick demand on holiday-start ticks against all other ticks."""
    df = features.with_holiday_flag(_grid(spark, data_dir, tick_days), read_holidays(spark, data_dir))
    return df.groupBy("Holiday_flag").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg("Quantity").alias("mean_quantity"),
        F.avg("Unique_Customers").alias("mean_unique_customers"),
    )


def build_feature_matrix(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS,
                         training: bool = True, cutoff: str | None = None) -> DataFrame:
    """Feature matrix (training with label y, or inference without)."""
    grid = _grid(spark, data_dir, tick_days, cutoff)
    return features.feature_matrix(grid, read_holidays(spark, data_dir), training=training)


def feature_matrix_training(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Training feature matrix, written as a table keyed by (StockCode, tick_start)."""
    fm = build_feature_matrix(spark, data_dir, tick_days, training=True)
    path = new_work_dir(spark, "feature_matrix")
    sinks.write_keyed_table(fm, path, ["StockCode"], ["StockCode", "tick_start"])
    return spark.read.parquet(path)


def feature_matrix_inference(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS,
                             cutoff: str | None = None) -> DataFrame:
    """Inference feature matrix: every tick of frequently sold products."""
    return build_feature_matrix(spark, data_dir, tick_days, training=False, cutoff=cutoff)


def approx_tick_unique_customers(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Distinct customers per tick estimated with HyperLogLog++ (1 % relative error)."""
    grid = ticks.tick_grid(_clean(spark, data_dir), tick_days, approx_customers=True)
    return grid.select("StockCode", "tick_start", F.col("Unique_Customers").alias("approx_unique_customers"))


def approx_product_target_median(spark: SparkSession, data_dir: str, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """Median next-tick quantity per product from a bounded-error quantile sketch."""
    t = features.with_target(_grid(spark, data_dir, tick_days))
    s = t.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("target", 0.5, 10000).alias("approx_median"),
    )
    return s.select("StockCode", "ticks", "approx_median", F.coalesce(F.col("approx_median") > 1, F.lit(False)).alias("kept"))


def quantile_cut_date(spark: SparkSession, data_dir: str, q: float | list[float] = 0.8) -> DataFrame:
    """Sale timestamp at the given quantile(s), linear interpolation."""
    return quantiles.quantile_cut(read_retail_lines(spark, data_dir), q)


def approx_quantile_cut_date(spark: SparkSession, data_dir: str, q: float | list[float] = 0.8) -> DataFrame:
    """Sale timestamp at the given quantile(s) with a bounded rank error."""
    return quantiles.approx_quantile_cut(read_retail_lines(spark, data_dir), q)


def quantile_train_split(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Lines tagged train / holdout at the quantile timestamp; both written as tables."""
    tagged = quantiles.quantile_split(read_retail_lines(spark, data_dir), q)
    root = new_work_dir(spark, "quantile_split")
    sinks.write_split_tables(tagged, root)
    return spark.read.parquet(root)
