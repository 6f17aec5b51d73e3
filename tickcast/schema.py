"""Declared schemas and the column names the feature build exposes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sales lines as they land.
RETAIL_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
RETAIL_COLUMNS = [f.name for f in RETAIL_LINES.fields]

# Source types accepted for each column; anything else fails the read.
RETAIL_ACCEPTED = {
    "invoice": (T.StringType,),
    "stock_code": (T.StringType,),
    "description": (T.StringType,),
    "quantity": (T.LongType, T.IntegerType, T.ShortType),
    "invoice_date": (T.TimestampNTZType,),
    "price": (T.DoubleType, T.FloatType),
    "customer_id": (T.LongType, T.IntegerType),
    "country": (T.StringType,),
    "loaded_at": (T.TimestampNTZType,),
}

HOLIDAY_DAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("is_substitute", T.BooleanType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("n_ticks", T.IntegerType()),
        T.StructField("tick_size", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("client_ref", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The 19 model features in model order (product code first).
FEATURES = [
    "StockCode",
    "Quantity",
    "Revenue",
    "Unique_Customers",
    "Holiday_flag",
    "Price",
    "lag_1t",
    "lag_2t",
    "lag_3t",
    "lag_4t",
    "EWMA_Target",
    "Price_vs_Avg",
    "Price_x_Trend",
    "Price_fall_flag",
    "Price_rise_flag",
    "Price_Shock",
    "Month_sin",
    "Month_cos",
    "ticks_since_last_sale",
]
NUMERIC_FEATURES = FEATURES[1:]

# Feature matrix layout: key, features, label.
FEATURE_MATRIX_COLUMNS = ["StockCode", "tick_start"] + FEATURES[1:]

FORECAST_COLUMNS = [
    "forecast_from",
    "forecast_to",
    "StockCode",
    "predicted_quantity",
    "optimal_price",
]
