"""Reshape: daily up-sampling with backward fill, and a product-wide pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A wide table with more product columns than this is refused.
MAX_PIVOT_COLUMNS = 10_000


def daily_bfill(series: DataFrame, key: str, date_col: str, value_cols: list[str]) -> DataFrame:
    """Spread a dated series to every day, each day taking the next known row.

    Days run from the earliest date over all keys (D0) to each key's last
    date; days after a key's last date are absent. Each dated row expands
    to the days since the key's previous date (or D0), so no calendar join
    is needed. D0 is a one-row aggregate cross-joined by broadcast.
    """
    d0 = series.agg(F.min(date_col).alias("_d0"))
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag(date_col).over(w)
    rows = series.crossJoin(F.broadcast(d0)).withColumn("_from", F.coalesce(F.date_add(prev, 1), F.col("_d0")))
    out = rows.withColumn("day", F.explode(F.sequence(F.col("_from"), F.col(date_col))))
    return out.select(key, "day", *value_cols)


def pivot_by_product(df: DataFrame, row_key: str, product_col: str, value_col: str,
                     max_columns: int = MAX_PIVOT_COLUMNS) -> DataFrame:
    """Wide table: one row per ``row_key`` and one column per product.

    The product list is taken from the data (bounded by ``max_columns``);
    Spark's pivot aggregates per (row_key, product) map-side before the
    one shuffle by ``row_key``. Column names ignore letter case, so of codes
    that differ only in case, all but the first (in code order) get a number:
    ``14912Z`` and ``14912z_2``.
    """
    products = [r[0] for r in df.select(product_col).distinct().orderBy(product_col).limit(max_columns + 1).collect()]
    if len(products) > max_columns:
        raise ValueError(f"pivot would exceed {max_columns} product columns; keep the long layout")
    names, taken = [row_key], {row_key.lower()}
    for product in products:
        name, number = str(product), 1
        while name.lower() in taken:
            number += 1
            name = f"{product}_{number}"
        taken.add(name.lower())
        names.append(name)
    return df.groupBy(row_key).pivot(product_col, products).agg(F.first(value_col)).orderBy(row_key).toDF(*names)
