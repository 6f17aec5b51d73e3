"""Per-product tick features: price, target, lags, trend, price block, calendar.

All features are window expressions over one product's dense tick sequence,
so they share the single shuffle by product opened by the gap fill; the
windows add sorts at most, never another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast import schema as S
from tickcast.functions.columns import (
    ewma_decay,
    ewma_weight,
    month_cos,
    month_sin,
    safe_ratio,
    unit_price,
)
from tickcast.operators.joins import checked_broadcast

# Holiday calendars hold one row per day off; a century of them is a few
# thousand rows, so this bound is never near for a real calendar.
MAX_HOLIDAY_ROWS = 100_000


def _w():
    return Window.partitionBy("StockCode").orderBy("tick_idx")


def _wcum():
    return _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _product():
    return Window.partitionBy("StockCode")


def with_price(grid: DataFrame) -> DataFrame:
    """Tick unit price: exact revenue / units on sale ticks, carried forward.

    ``price_dec`` keeps the exact decimal (equal unit prices from different
    line mixes compare equal); ``Price`` is its double value, 0 before any sale.
    """
    own = unit_price(F.col("rev_dec"), F.col("Quantity"))
    carried = F.last(own, ignorenulls=True).over(_wcum())
    return grid.withColumn("price_dec", F.coalesce(carried, F.lit(0).cast("decimal(37,19)"))).withColumn(
        "Price", F.col("price_dec").cast("double")
    )


def with_target(df: DataFrame) -> DataFrame:
    """target = Quantity of the next tick, null on the product's last tick."""
    return df.withColumn("target", F.lead("Quantity", 1).over(_w()))


def with_median_target(df: DataFrame) -> DataFrame:
    """Exact median of the product's non-null targets (null for one tick)."""
    return df.withColumn("median_target", F.median("target").over(_product()))


def keep_frequent_products(df: DataFrame) -> DataFrame:
    """Keep whole products whose median next-tick quantity is above one."""
    return df.filter(F.col("median_target") > 1)


def with_lags(df: DataFrame, n_lags: int = config.N_LAGS) -> DataFrame:
    for k in range(1, n_lags + 1):
        df = df.withColumn(f"lag_{k}t", F.lag("Quantity", k, 0.0).over(_w()))
    return df


# Segment length of the EWMA sums: weights inside a segment stay below
# (13/11)^1023 (about 1e74), so any series length stays finite.
EWMA_SEGMENT = 1024


def with_ewma(df: DataFrame, span: int = config.EWMA_SPAN) -> DataFrame:
    """Bias-adjusted EWMA of Quantity (current tick included), closed form.

    EWMA_t = sum_i r^(t-i) Q_i / sum_i r^(t-i). Inside a segment of
    ``EWMA_SEGMENT`` ticks the weights are (1/r)^(i - segment start), so two
    running sums give the mean in one window pass; the previous segment's
    totals, scaled by r^EWMA_SEGMENT, carry the older history (a range frame
    over the segment number). Older segments weigh less than 1e-70 and do
    not change a double. Series shorter than one segment take the plain
    closed form.
    """
    r = ewma_decay(span)
    seg = F.floor(F.col("tick_idx") / F.lit(EWMA_SEGMENT))
    df = df.withColumn("_seg", seg)
    w = ewma_weight(F.col("tick_idx") - F.col("_seg") * F.lit(EWMA_SEGMENT), span)
    in_seg = Window.partitionBy("StockCode", "_seg").orderBy("tick_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_seg = Window.partitionBy("StockCode").orderBy("_seg").rangeBetween(-1, -1)
    carry = F.lit(r ** EWMA_SEGMENT)
    num = F.sum(F.col("Quantity") * w).over(in_seg) + carry * F.coalesce(F.sum(F.col("Quantity") * w).over(prev_seg), F.lit(0.0))
    den = F.sum(w).over(in_seg) + carry * F.coalesce(F.sum(w).over(prev_seg), F.lit(0.0))
    return df.withColumn("EWMA_Target", num / den).drop("_seg")


def with_price_block(df: DataFrame, window_ticks: int = config.ROLLING_PRICE_TICKS) -> DataFrame:
    """Rolling mean price, fall / rise flags, price shock and price x trend."""
    prev = F.lag("price_dec", 1).over(_w())
    rolling = F.avg("Price").over(_w().rowsBetween(-(window_ticks - 1), Window.currentRow))
    return (
        df.withColumn("prev_price_dec", prev)
        .withColumn("Price_vs_Avg", rolling)
        .withColumn("Price_fall_flag", F.coalesce((F.col("price_dec") < F.col("prev_price_dec")).cast("int"), F.lit(0)))
        .withColumn("Price_rise_flag", F.coalesce((F.col("price_dec") > F.col("prev_price_dec")).cast("int"), F.lit(0)))
        .withColumn("Price_Shock", safe_ratio(F.col("Price"), F.col("prev_price_dec").cast("double")))
        .withColumn("Price_x_Trend", F.col("Price") * F.col("EWMA_Target"))
    )


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumn("Month_sin", month_sin(F.col("tick_start"))).withColumn(
        "Month_cos", month_cos(F.col("tick_start"))
    )


def with_ticks_since_sale(df: DataFrame) -> DataFrame:
    """tick_idx minus the index of the latest tick at or before it with a sale."""
    last_sale = F.max(F.when(F.col("Quantity") > 0, F.col("tick_idx"))).over(_wcum())
    return df.withColumn("ticks_since_last_sale", (F.col("tick_idx") - last_sale).cast("long"))


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday_flag = 1 when the tick's first day is a holiday (broadcast join)."""
    days = holidays.select(F.col("holiday_date").alias("_hday")).distinct()
    days = checked_broadcast(days, MAX_HOLIDAY_ROWS)
    joined = df.join(days, df["tick_start"] == days["_hday"], "left")
    return joined.withColumn("Holiday_flag", F.col("_hday").isNotNull().cast("int")).drop("_hday")


def tick_features(grid: DataFrame, holidays: DataFrame | None = None, frequent_only: bool = False) -> DataFrame:
    """Every feature column on the dense grid (all products unless filtered).

    With ``frequent_only`` the rare-product filter runs right after the
    target and its median, before the remaining windows, so dropped
    products cost no further work.
    """
    df = with_median_target(with_target(with_price(grid)))
    if frequent_only:
        df = keep_frequent_products(df)
    df = with_ticks_since_sale(with_calendar(with_price_block(with_ewma(with_lags(df)))))
    if holidays is not None:
        df = with_holiday_flag(df, holidays)
    return df


def feature_matrix(grid: DataFrame, holidays: DataFrame, training: bool = True) -> DataFrame:
    """The model's feature matrix over frequently sold products.

    Training keeps ticks with a known next quantity and adds
    y = ln(1 + target); inference keeps every tick and has no label. A
    frame that already holds built features is returned as it is.
    """
    if is_feature_matrix(grid):
        return grid
    df = tick_features(grid, holidays, frequent_only=True)
    cols = [F.col(c) for c in S.FEATURE_MATRIX_COLUMNS]
    if training:
        return df.filter(F.col("target").isNotNull()).select(*cols, F.log1p("target").alias("y"))
    return df.select(*cols)


def is_feature_matrix(df: DataFrame) -> bool:
    """True when ``df`` already holds built features (rebuilding is skipped)."""
    return "ticks_since_last_sale" in df.columns
