"""Batch-by-batch maintenance of curated tables on plain parquet.

Batches are the landed lines of one calendar day of ``loaded_at``. Each
maintained table records the days it has merged in a commit log, each with its
number of lines and an order-free digest of them. A run merges the days that are
new or no longer match their record, in day order, and appends them to the log.
So lines that land late for a merged day, or for a day before it, are picked up;
a rerun or a restart after a stop continues where the last one ended, and
merging an unchanged day again changes nothing.

Pending days can be merged several at a time: merging days D1..Dk together
gives the same table as merging them one after the other, because

* full-row copies share ``loaded_at`` and so the same day: the curated
  table is partitioned by load day and a day's partition is its distinct
  rows (dynamic partition overwrite replaces just that partition);
* product-level tables (ticks, features) depend only on a product's own
  lines: the products touched by the merged days are recomputed from all
  lines landed up to the last merged day, and the hash buckets holding
  them are rewritten whole, so re-anchored ticks and products that stop
  passing the rare-product filter disappear with the old rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import schema as S
from tickcast.operators.fingerprints import row_digest
from tickcast.operators.partitions import spread
from tickcast.sources.files import exists

N_BUCKETS = 64


def load_day(col: str = "loaded_at") -> F.Column:
    return F.to_date(F.col(col))


def committed_days(spark: SparkSession, log_path: str) -> dict[dt.date, tuple[int, str]]:
    """Lines and digest of each merged day as of its latest merge; one entry per calendar day."""
    if not exists(spark, log_path):
        return {}
    log = spark.read.parquet(log_path).groupBy("load_day").agg(F.max_by(F.struct("lines", "digest"), "committed_at").alias("last"))
    return {r.load_day: tuple(r.last) for r in log.collect()}


def pending_days(spark: SparkSession, landed: DataFrame, log_path: str, max_days: int | None = None) -> dict[dt.date, tuple[int, str]]:
    """Load days whose lines differ from what the log says was merged, in order, with lines and digest."""
    done = committed_days(spark, log_path)
    days = landed.groupBy(load_day().alias("load_day")).agg(F.count("*").alias("lines"), row_digest(landed.columns).alias("digest"))
    found = [(r.load_day, (r.lines, r.digest)) for r in days.orderBy("load_day").collect()]
    return dict([x for x in found if done.get(x[0]) != x[1]][:max_days])


def commit(spark: SparkSession, log_path: str, days: dict[dt.date, tuple[int, str]]) -> None:
    rows = [(day, *seen) for day, seen in days.items()]
    spark.createDataFrame(rows, "load_day date, lines long, digest string").withColumn(
        "committed_at", F.current_timestamp()
    ).write.mode("append").parquet(log_path)


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Rebalance by the partition column: adaptive execution sizes the
        # files of each partition instead of one file per task and partition.
        df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).option(
            "compression", "snappy"
        ).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def distinct_lines(batch: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One copy of each line, with its load day."""
    rows = spread(batch, "invoice", "stock_code", "invoice_date", "loaded_at", n_rows=n_rows)
    return rows.dropDuplicates(S.RETAIL_COLUMNS + ["load_day"])


def merge_landed_lines(spark: SparkSession, landed: DataFrame, table_path: str,
                       max_days: int | None = None) -> list[dt.date]:
    """Merge pending load days into the curated table (one row per distinct line)."""
    log = f"{table_path}/_commits"
    days = pending_days(spark, landed, log, max_days)
    if not days:
        return []
    batch = landed.withColumn("load_day", load_day()).filter(F.col("load_day").isin(list(days)))
    n_rows = sum(lines for lines, _ in days.values())
    _overwrite_partitions(distinct_lines(batch, n_rows), f"{table_path}/data", "load_day")
    commit(spark, log, days)
    return list(days)


def read_curated(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/data").select(*S.RETAIL_COLUMNS)


def bucket_of(code: F.Column, n_buckets: int = N_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(code), F.lit(n_buckets)).cast("int")


def rewrite_buckets(upto: DataFrame, batch: DataFrame, build, key_col: str, data_path: str,
                    n_buckets: int = N_BUCKETS) -> None:
    """Rebuild the product buckets touched by ``batch`` from all lines in ``upto``.

    Lines of touched buckets are picked by a semi-join against the (at most
    ``n_buckets``-row) bucket list; each touched bucket partition is
    overwritten with its rebuilt rows plus one marker row, so a bucket whose
    products all vanished is still replaced (readers skip the markers).
    """
    touched = batch.select(bucket_of(F.col("stock_code"), n_buckets).alias("_bucket")).distinct()
    lines = upto.withColumn("_bucket", bucket_of(F.col("stock_code"), n_buckets)).join(
        F.broadcast(touched), "_bucket", "left_semi"
    ).drop("_bucket")
    table = build(lines).withColumn("_bucket", bucket_of(F.col(key_col), n_buckets)).withColumn("_live", F.lit(True))
    markers = touched.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name not in ("_bucket", "_live")],
        "_bucket",
        F.lit(False).alias("_live"),
    )
    _overwrite_partitions(table.unionByName(markers), data_path, "_bucket")


def refresh_by_product(spark: SparkSession, landed: DataFrame, table_path: str, build, key_col: str,
                       max_days: int | None = None, n_buckets: int = N_BUCKETS) -> list[dt.date]:
    """Recompute a per-product table for the products touched by pending days.

    ``build(lines)`` maps landed lines to the product-level table keyed by
    ``key_col`` (the product code); it is rebuilt from all lines landed up to
    the last merged day, for the touched buckets only.
    """
    log = f"{table_path}/_commits"
    days = pending_days(spark, landed, log, max_days)
    if not days:
        return []
    upto = landed.filter(load_day() <= F.lit(max([*days, *committed_days(spark, log)])))
    batch = landed.filter(load_day().isin(list(days)))
    rewrite_buckets(upto, batch, build, key_col, f"{table_path}/data", n_buckets)
    commit(spark, log, days)
    return list(days)


def read_product_table(spark: SparkSession, table_path: str, data: str | None = None) -> DataFrame:
    data = data or f"{table_path}/data"
    if not exists(spark, data):
        return None
    return spark.read.parquet(data).filter(F.col("_live")).drop("_bucket", "_live")
