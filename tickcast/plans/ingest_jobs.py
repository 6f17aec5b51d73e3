"""Ingest and table-maintenance jobs: CSV export parsing, landing merge, incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast import config
from tickcast.operators import cleaning, features, incremental, ticks
from tickcast.session import new_work_dir
from tickcast.sources import csv_export
from tickcast.sources.files import is_complete_table
from tickcast.sources.tables import read_export_lines, read_holidays, read_retail_lines


def ingest_csv_export(spark: SparkSession, lines: DataFrame, target: str, rewrite: bool = False) -> None:
    """Parse export lines, write parsed rows (snappy parquet) and the quarantine.

    An existing finished target is kept unless ``rewrite``; a target left
    unfinished by a stopped run is replaced, so a rerun gives the same table
    without duplicates (parsing is deterministic).
    """
    if is_complete_table(spark, f"{target}/rows") and not rewrite:
        return
    parsed = csv_export.parse_export_lines(lines).cache()
    csv_export.parsed_rows(parsed).write.mode("overwrite").option("compression", "snappy").parquet(f"{target}/rows")
    csv_export.quarantined_rows(parsed).write.mode("overwrite").option("compression", "snappy").parquet(
        f"{target}/quarantine"
    )
    parsed.unpersist()


def csv_export_ingest(spark: SparkSession, data_dir: str, target: str | None = None, rewrite: bool = False) -> DataFrame:
    """Typed sales rows parsed from the raw export lines (malformed lines quarantined)."""
    target = target or new_work_dir(spark, "csv_ingest")
    ingest_csv_export(spark, read_export_lines(spark, data_dir), target, rewrite)
    return spark.read.parquet(f"{target}/rows").select(*csv_export.PARSED_COLUMNS)


def csv_export_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export lines that can't be loaded, with their place and the first reason, as kept in quarantine by the ingest."""
    target = target or new_work_dir(spark, "csv_ingest")
    ingest_csv_export(spark, read_export_lines(spark, data_dir), target)
    return spark.read.parquet(f"{target}/quarantine").select("file_name", "line_no", "line", "reason")


def transactions_landing_merge(spark: SparkSession, data_dir: str, table_path: str | None = None,
                               max_days: int | None = None) -> DataFrame:
    """Curated transactions after merging every landed day (one copy of each distinct line)."""
    table_path = table_path or new_work_dir(spark, "curated_lines")
    landed = read_retail_lines(spark, data_dir)
    # Only a full group of days can leave others pending.
    while (days := incremental.merge_landed_lines(spark, landed, table_path, max_days)) and len(days) == max_days:
        pass
    return incremental.read_curated(spark, table_path)


def _ticks_of(tick_days: int):
    def build(lines: DataFrame) -> DataFrame:
        return ticks.tick_demand(cleaning.clean_transactions(lines), tick_days)
    return build


def _features_of(holidays: DataFrame, tick_days: int):
    def build(lines: DataFrame) -> DataFrame:
        grid = ticks.tick_grid(cleaning.clean_transactions(lines), tick_days)
        return features.feature_matrix(grid, holidays, training=True)
    return build


def tick_demand_incremental_merge(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                  tick_days: int = config.TICK_DAYS, max_days: int | None = None) -> DataFrame:
    """Stored tick demand kept current by merging landed days; the table after the last day."""
    table_path = table_path or new_work_dir(spark, "tick_table")
    landed = read_retail_lines(spark, data_dir)
    while incremental.refresh_by_product(spark, landed, table_path, _ticks_of(tick_days), "StockCode", max_days):
        pass
    return incremental.read_product_table(spark, table_path)


def feature_table_incremental_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                      tick_days: int = config.TICK_DAYS, max_days: int | None = None) -> DataFrame:
    """Stored training feature matrix refreshed for products touched by each landed day."""
    table_path = table_path or new_work_dir(spark, "feature_table")
    landed = read_retail_lines(spark, data_dir)
    build = _features_of(read_holidays(spark, data_dir), tick_days)
    while incremental.refresh_by_product(spark, landed, table_path, build, "StockCode", max_days):
        pass
    return incremental.read_product_table(spark, table_path)
