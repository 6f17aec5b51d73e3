"""Fixed-length ticks per product, anchored at each product's first sale day.

A product's ticks are ``tick_days`` long and start at its own first clean
sale day ``d0``; tick ``k`` covers days ``d0 + k*n .. d0 + (k+1)*n - 1``.
Every tick from 0 to the product's last one exists, empty ticks with zeros.

Plan shape: the clean lines meet the (checked, broadcast) first-day table,
are aggregated per (product, tick) with map-side partial aggregation (the
distinct customer count shuffles on (product, tick, customer), so a product
holding a large share of all lines is spread over many tasks), and only
the small tick-level result is shuffled by product to fill gaps and run
the per-product windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.columns import exact_revenue
from tickcast.operators.joins import checked_broadcast


def first_sale_days(clean: DataFrame) -> DataFrame:
    """Earliest clean sale day per product (one row per product)."""
    return clean.groupBy("stock_code").agg(F.min("day").alias("d0"))


def with_tick_index(clean: DataFrame, tick_days: int, max_products: int = config.MAX_BROADCAST_PRODUCTS,
                    first_days: DataFrame | None = None) -> DataFrame:
    """Attach ``d0`` and ``tick_idx`` to every clean line.

    ``first_days`` holds the products' first sale days where they are known
    already; otherwise the lines are read once more to find them.
    """
    first = checked_broadcast(first_sale_days(clean) if first_days is None else first_days, max_products)
    rows = clean.join(first, "stock_code")
    return rows.withColumn("tick_idx", F.floor(F.datediff("day", "d0") / F.lit(tick_days)).cast("int"))


def tick_grid(clean: DataFrame, tick_days: int = config.TICK_DAYS,
              max_products: int = config.MAX_BROADCAST_PRODUCTS, approx_customers: bool = False,
              first_days: DataFrame | None = None) -> DataFrame:
    """Dense tick grid with exact revenue kept as a decimal (``rev_dec``).

    Columns: StockCode, d0, tick_idx, tick_start, Quantity, rev_dec, Revenue,
    Unique_Customers. Gaps are filled without a join: each sale tick expands
    to itself plus the empty ticks up to the next sale tick.
    """
    rows = with_tick_index(clean, tick_days, max_products, first_days)
    sale_ticks = rows.groupBy("stock_code", "d0", "tick_idx").agg(
        F.sum("quantity").alias("qty"),
        F.sum(exact_revenue(F.col("price"), F.col("quantity"))).alias("rev_sum"),
        (F.approx_count_distinct("customer_id", rsd=0.01) if approx_customers
         else F.count_distinct("customer_id")).alias("cust"),
    )
    by_product = Window.partitionBy("stock_code").orderBy("tick_idx")
    with_next = sale_ticks.withColumn("next_idx", F.lead("tick_idx").over(by_product))
    filled = with_next.withColumn(
        "fill_idx",
        F.explode(F.sequence(F.col("tick_idx"), F.coalesce(F.col("next_idx") - 1, F.col("tick_idx")))),
    )
    own = F.col("fill_idx") == F.col("tick_idx")
    return filled.select(
        F.col("stock_code").alias("StockCode"),
        "d0",
        F.col("fill_idx").alias("tick_idx"),
        F.date_add(F.col("d0"), F.col("fill_idx") * F.lit(tick_days)).alias("tick_start"),
        F.when(own, F.col("qty")).otherwise(F.lit(0)).cast("double").alias("Quantity"),
        F.when(own, F.col("rev_sum")).otherwise(F.lit(0).cast("decimal(38,6)")).alias("rev_dec"),
        F.when(own, F.col("rev_sum")).otherwise(F.lit(0)).cast("double").alias("Revenue"),
        F.when(own, F.col("cust")).otherwise(F.lit(0)).cast("long").alias("Unique_Customers"),
    )


def tick_demand(clean: DataFrame, tick_days: int = config.TICK_DAYS, first_days: DataFrame | None = None) -> DataFrame:
    """Units, revenue and distinct customers per product tick, gaps filled."""
    return tick_grid(clean, tick_days, first_days=first_days).select(
        "StockCode", "tick_start", "tick_idx", "Quantity", "Revenue", "Unique_Customers"
    )


def daily_product_sales(clean: DataFrame) -> DataFrame:
    """Units, exact revenue, lines and distinct customers per product and day."""
    return clean.groupBy("stock_code", "day").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(exact_revenue(F.col("price"), F.col("quantity"))).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def top_products_by_revenue(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest clean revenue (ties by code).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a merge of
    k rows per partition, so no single task sorts all products.
    """
    per_product = clean.groupBy("stock_code").agg(
        F.sum(exact_revenue(F.col("price"), F.col("quantity"))).alias("rev_exact"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    top = per_product.orderBy(F.col("rev_exact").desc(), F.col("stock_code").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rev_exact").desc(), F.col("stock_code").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "stock_code",
        F.col("rev_exact").cast("double").alias("revenue"),
        "quantity",
        "unique_customers",
    )
