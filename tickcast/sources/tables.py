"""Typed readers for the input tables.

Every reader declares its schema instead of inferring one, and checks the
file's own schema first so that a missing or retyped column fails the job
instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast import schema as S
from tickcast.functions.columns import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType, accepted: dict, where: str) -> None:
    """Raise when a needed column is missing or of another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for name, types in accepted.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif not isinstance(have[name], types):
            problems.append(f"column {name} is {have[name].simpleString()}")
    if problems:
        raise ValueError(f"{where}: " + "; ".join(problems))


def _accepted_of(schema: T.StructType) -> dict:
    return {f.name: (type(f.dataType),) for f in schema.fields}


def read_checked(spark: SparkSession, path: str, schema: T.StructType, accepted: dict | None = None) -> DataFrame:
    """Read parquet under a declared schema after checking the file schema."""
    found = spark.read.parquet(path).schema
    check_columns(found, accepted or _accepted_of(schema), path)
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with the declared types; NaN prices become null."""
    df = read_checked(spark, table_path(data_dir, "retail_lines"), S.RETAIL_LINES, S.RETAIL_ACCEPTED)
    return df.withColumn("price", nan_to_null(F.col("price")))


def typed_transactions(lines: DataFrame) -> DataFrame:
    """The sales lines under the names and types the feature build expects.

    Quantity becomes a double; not-a-number values in double columns become
    null so that comparisons and distinct counts follow SQL null rules.
    """
    return lines.select(
        "invoice",
        "stock_code",
        "description",
        nan_to_null(F.col("quantity").cast("double")).alias("quantity"),
        "invoice_date",
        nan_to_null(F.col("price")).alias("price"),
        "customer_id",
        "country",
        "loaded_at",
    )


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "holiday_days"), S.HOLIDAY_DAYS)


def read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "forecast_requests"), S.FORECAST_REQUESTS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "export_lines"), S.EXPORT_LINES)
