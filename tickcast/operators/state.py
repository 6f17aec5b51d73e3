"""Forecast state: last known values, placeholder rows, write-back, last feature row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast import schema as S
from tickcast.operators.partitions import spread

STATE_COLUMNS = ["invoice", "description", "quantity", "invoice_date", "price", "customer_id", "country"]


def latest_non_null(c: str, order: list[Column]) -> Column:
    """Value of ``c`` on the latest row where ``c`` is not null (nulls skipped)."""
    col = F.col(c)
    return F.max_by(F.when(col.isNotNull(), col), F.when(col.isNotNull(), F.struct(*order, col)))


def last_known_state(history: DataFrame) -> DataFrame:
    """Per product, each column's latest non-null value, column by column.

    Latest means by invoice_date, then loaded_at, then the larger value; the
    columns of one product may come from different rows. Rows are first spread
    by product and moment, and ``max_by`` combines partially in those tasks, so
    a hot product costs one row per task.
    """
    order = [F.col("invoice_date"), F.col("loaded_at")]
    rows = spread(history, "stock_code", "invoice_date", "loaded_at")
    return rows.groupBy("stock_code").agg(*[latest_non_null(c, order).alias(c) for c in STATE_COLUMNS])


def target_timestamp(start: str, step_days: int) -> Column:
    """Midnight of the day ``step_days`` after the start moment."""
    return F.date_add(F.to_date(F.lit(start).cast("timestamp_ntz")), step_days).cast("timestamp_ntz")


def with_placeholders(history: DataFrame, start: str, step_days: int) -> DataFrame:
    """History plus one placeholder row per product at the target date.

    A placeholder carries the product's last known values with quantity
    null; ``is_placeholder`` tells the two kinds apart.
    """
    cols = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
    past = history.select(*cols, F.lit(False).alias("is_placeholder"))
    state = last_known_state(history)
    future = state.select(
        "invoice",
        "stock_code",
        "description",
        F.lit(None).cast("long").alias("quantity"),
        target_timestamp(start, step_days).alias("invoice_date"),
        "price",
        "customer_id",
        "country",
        F.lit(True).alias("is_placeholder"),
    )
    return past.unionByName(future)


def write_back_predictions(placeholders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Placeholder rows with the predicted quantity of their product (else null).

    ``predictions`` has one row per product (StockCode, prediction); the
    equi-join replaces a per-row dictionary lookup.
    """
    ph = placeholders.filter(F.col("is_placeholder"))
    pred = predictions.select(F.col("StockCode").alias("stock_code"), F.col("prediction").cast("double").alias("_p"))
    return ph.join(pred, "stock_code", "left").select(
        "stock_code", "invoice_date", F.col("_p").alias("quantity")
    )


def last_feature_row(fm: DataFrame) -> DataFrame:
    """Per product: latest tick_start and each feature's latest non-null value.

    The feature matrix leaves the windows partitioned by product, so this
    grouping adds no shuffle.
    """
    aggs = [F.max("tick_start").alias("tick_start")]
    for c in S.NUMERIC_FEATURES:
        col = F.col(c)
        aggs.append(F.max_by(F.when(col.isNotNull(), col), F.when(col.isNotNull(), F.col("tick_start"))).alias(c))
    return fm.groupBy("StockCode").agg(*aggs)
