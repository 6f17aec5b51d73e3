"""Distributed 0-based ranks without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import cut_lineage


def global_rank(df: DataFrame, order_cols: list[str], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of each row in ``order_cols`` order.

    Rows are range-partitioned and sorted; per-partition row counts (one row
    per partition) give each partition's offset, and a window inside each
    partition gives the local rank. The sorted frame is checkpointed so that
    partition ids stay fixed between the count and the rank.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_ = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    sorted_ = cut_lineage(sorted_.withColumn("_pid", F.spark_partition_id()))
    counts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    local = Window.partitionBy("_pid").orderBy(*order_cols)
    ranked = sorted_.withColumn("_lr", F.row_number().over(local) - 1)
    return ranked.join(F.broadcast(offsets), "_pid").withColumn(out, (F.col("_off") + F.col("_lr")).cast("long")).drop(
        "_pid", "_off", "_lr"
    )
