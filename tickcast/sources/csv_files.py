"""CSV files -> parquet under a declared schema (the export format with a header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.sources.files import is_complete_table

# Columns of a sales export file, in file order.
EXPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer ID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales rows from CSV export files, typed like the sales lines table.

    The schema is declared, never inferred; files are split across tasks
    (no single-process chunking). Dates in either export format are parsed;
    rows that do not fit the schema are dropped (DROPMALFORMED).
    """
    raw = (
        spark.read.schema(EXPORT_FILE_SCHEMA)
        .option("header", True)
        .option("mode", "DROPMALFORMED")
        .option("enforceSchema", False)
        .csv(path)
    )
    date = F.coalesce(
        F.try_to_timestamp(F.col("InvoiceDate"), F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(F.col("InvoiceDate"), F.lit("MM/dd/yyyy HH:mm")),
    )
    return raw.select(
        F.col("Invoice").alias("invoice"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").alias("quantity"),
        date.cast("timestamp_ntz").alias("invoice_date"),
        F.col("Price").alias("price"),
        F.col("Customer ID").cast("long").alias("customer_id"),
        F.col("Country").alias("country"),
    )


def csv_to_parquet(spark: SparkSession, src: str, dst: str, rewrite: bool = False) -> bool:
    """Convert CSV export files to one snappy parquet table.

    An existing finished table is kept unless ``rewrite``; returns whether
    it was written.
    """
    if is_complete_table(spark, dst) and not rewrite:
        return False
    read_sales_csv(spark, src).write.mode("overwrite").option("compression", "snappy").parquet(dst)
    return True
