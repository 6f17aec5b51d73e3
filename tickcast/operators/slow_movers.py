"""Weekly units of rarely sold products, from the size of a sale and the chance of one.

The demand model leaves these products out. Size and chance are smoothed apart
(Teunter et al., 2011): a tick with sales moves both towards what it shows, an
empty one lowers the chance. Both are weighted sums over the ticks with sales,
so a plain aggregate gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.operators import cleaning, features, ticks


def slow_mover_forecast(history: DataFrame, start: str, alpha: float = 0.1, tick_days: int = config.TICK_DAYS) -> DataFrame:
    """StockCode, last_sale_tick and units_per_tick of products that the rare-product filter drops."""
    grid = features.with_median_target(features.with_target(ticks.tick_grid(cleaning.clean_transactions(history), tick_days)))
    sold = grid.where("Quantity > 0 and not coalesce(median_target > 1, false)")
    product = Window.partitionBy("StockCode")
    last_tick = F.floor(F.datediff(F.to_date(F.lit(start).cast("timestamp_ntz")), "d0") / tick_days)
    sold = sold.withColumn("later_sales", F.row_number().over(product.orderBy(F.desc("tick_idx"))) - 1).withColumn("later_ticks", last_tick - F.col("tick_idx"))
    share = F.when(F.col("tick_idx") == 0, 1.0).otherwise(alpha)
    fading = lambda steps: share * F.pow(F.lit(1 - alpha), F.col(steps))
    return sold.groupBy("StockCode").agg(
        F.max("tick_start").alias("last_sale_tick"), (F.sum(F.col("Quantity") * fading("later_sales")) * F.sum(fading("later_ticks"))).alias("units_per_tick")
    )
