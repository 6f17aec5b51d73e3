"""Quantile of sale time and the train / holdout split at it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _qs(q: float | list[float]) -> list[float]:
    return [float(x) for x in (q if isinstance(q, (list, tuple)) else [q])]


# Micros since this moment tell wall times apart in any session time zone.
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _per_q(values: DataFrame, qs: list[float], agg) -> DataFrame:
    arr = F.array(*[F.lit(x) for x in qs])
    cuts = values.agg(agg(F.col("m"), arr).alias("cuts"))
    return cuts.select(
        F.explode(F.arrays_zip(arr.alias("q"), F.col("cuts").alias("c"))).alias("z")
    ).select(
        F.col("z.q").alias("q"),
        F.expr(f"timestampadd(MICROSECOND, mod(cast(round(z.c) as bigint), 1000000), timestampadd(SECOND, cast(round(z.c) as bigint) div 1000000, {EPOCH}))").alias("cut_ts"),
    )


def _micros(lines: DataFrame) -> DataFrame:
    return lines.select(F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, cast(invoice_date as timestamp_ntz))").alias("m")).filter(F.col("m").isNotNull())


def quantile_cut(lines: DataFrame, q: float | list[float]) -> DataFrame:
    """Exact q-quantile(s) of invoice_date, linear between order statistics.

    Spark's exact percentile keeps a value -> count map per partition and
    merges them, so its memory follows the number of distinct timestamps
    (minute precision: about half a million per year), not the row count.
    """
    qs = _qs(q)

    def agg(col, arr):
        return F.percentile(col.cast("double"), arr)

    return _per_q(_micros(lines), qs, agg)


def approx_quantile_cut(lines: DataFrame, q: float | list[float], accuracy: int = 10_000) -> DataFrame:
    """q-quantile(s) of invoice_date from a Greenwald-Khanna style sketch.

    The result is one of the input values with rank error at most n / accuracy.
    """
    qs = _qs(q)

    def agg(col, arr):
        return F.percentile_approx(col, arr, accuracy)

    return _per_q(_micros(lines), qs, agg)


def quantile_split(lines: DataFrame, q: float = 0.8) -> DataFrame:
    """Tag each line train (at or before the cut) or holdout; null date -> null."""
    cut = quantile_cut(lines, q).select("cut_ts")
    tagged = lines.crossJoin(F.broadcast(cut))  # one row
    split = (
        F.when(F.col("invoice_date").isNull(), F.lit(None).cast("string"))
        .when(F.col("invoice_date") <= F.col("cut_ts"), F.lit("train"))
        .otherwise(F.lit("holdout"))
    )
    return tagged.withColumn("split", split).drop("cut_ts")
