"""Price-scenario copies of the training matrix and expanding-window folds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.operators.joins import checked_broadcast

# Scenario order of the stacked training set: price down, as is, price up.
SCENARIOS = [("low", 0.8, 1.0), ("base", 1.0, 0.0), ("high", 1.2, -1.0)]
SCALED_COLUMNS = ["Price", "Price_vs_Avg", "Price_x_Trend"]

# Dates of a feature matrix: one row per tick start, bounded by the calendar.
MAX_DATE_ROWS = 1_000_000


def augment_price_elasticity(fm: DataFrame, strength: float = config.AUGMENT_STRENGTH) -> DataFrame:
    """Three rows per training row: low, base and high price scenarios.

    low scales the price columns by 0.8 and raises y by ln(1 + strength);
    high scales them by 1.2 and lowers y by the same amount. Scaling a
    product's whole price series leaves the fall / rise flags and the price
    shock ratio unchanged, so those stay as in the base row. One narrow
    explode, no shuffle.
    """
    shift = math.log1p(strength)
    scen = F.array(
        *[
            F.struct(F.lit(name).alias("scenario"), F.lit(i).alias("scenario_idx"),
                     F.lit(factor).alias("factor"), F.lit(sign).alias("sign"))
            for i, (name, factor, sign) in enumerate(SCENARIOS)
        ]
    )
    rows = fm.withColumn("_s", F.explode(scen))
    out = rows
    for c in SCALED_COLUMNS:
        out = out.withColumn(c, F.when(F.col("_s.scenario") == "base", F.col(c)).otherwise(F.col(c) * F.col("_s.factor")))
    out = out.withColumn("y", F.col("y") + F.col("_s.sign") * F.lit(shift))
    cols = [c for c in fm.columns] + ["scenario"]
    return out.withColumn("scenario", F.col("_s.scenario")).select(*cols)


def _scenario_idx() -> F.Column:
    return (
        F.when(F.col("scenario") == "low", F.lit(0))
        .when(F.col("scenario") == "base", F.lit(1))
        .otherwise(F.lit(2))
    )


def with_positions(stacked: DataFrame) -> DataFrame:
    """0-based row position in stacked order: scenario, tick_start, StockCode.

    No single-partition window over all rows: rows are counted per
    (scenario, tick_start) group, the small group table gets running
    offsets, and each row adds its rank by StockCode inside its group.
    """
    keyed = stacked.withColumn("_si", _scenario_idx())
    groups = keyed.groupBy("_si", "tick_start").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_si", "tick_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.withColumn("_off", F.coalesce(F.sum("_n").over(order), F.lit(0))).select("_si", "tick_start", "_off")
    inner = Window.partitionBy("_si", "tick_start").orderBy("StockCode")
    ranked = keyed.withColumn("_r", F.row_number().over(inner) - 1)
    joined = ranked.join(checked_broadcast(offsets, MAX_DATE_ROWS), ["_si", "tick_start"])
    return joined.withColumn("position", (F.col("_off") + F.col("_r")).cast("long")).drop("_si", "_off", "_r")


def fold_bounds(n: int, n_folds: int = config.N_FOLDS) -> list[tuple[int, int, int]]:
    """(fold, test_start, test_end) of expanding-window folds over n positions."""
    s = n // (n_folds + 1)
    return [(f, n - (n_folds + 1 - f) * s, n - (n_folds - f) * s) for f in range(1, n_folds + 1)]


def with_test_fold(positioned: DataFrame, n_folds: int = config.N_FOLDS) -> DataFrame:
    """test_fold = fold whose test block holds the row's position, else null.

    With s = floor(n / 6), fold f tests [n - (6 - f) s, n - (5 - f) s) and
    trains on every smaller position. n comes from a one-row count that is
    cross-joined (broadcast) instead of collected.
    """
    total = positioned.agg(F.count(F.lit(1)).alias("_total"))
    df = positioned.crossJoin(F.broadcast(total))
    s = F.floor(F.col("_total") / F.lit(n_folds + 1))
    first_test = F.col("_total") - F.lit(n_folds) * s
    fold = F.when(
        (s > 0) & (F.col("position") >= first_test),
        F.floor((F.col("position") - first_test) / s) + 1,
    )
    return (
        df.withColumn("test_fold", F.when(fold <= n_folds, fold).cast("int"))
        .withColumn("_s", s.cast("long"))
        .withColumnRenamed("_total", "_n")
    )


def folds_frame(n_folds: int = config.N_FOLDS) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.range(1, n_folds + 1).select(F.col("id").cast("int").alias("fold"))


def naive_baseline_cv(folded: DataFrame, n_folds: int = config.N_FOLDS) -> DataFrame:
    """Flat-demand baseline per fold: the last training y for the whole test block.

    The last training row of fold f sits at position n - (6 - f) s - 1; the
    five such rows are picked by a filter and broadcast to the test rows.
    """
    base = folded.select("position", "y", "test_fold", "_n", "_s")
    f = folds_frame(n_folds)
    dims = base.select("_n", "_s").limit(1).crossJoin(f)
    dims = dims.withColumn("train_rows", (F.col("_n") - (F.lit(n_folds + 1) - F.col("fold")) * F.col("_s")).cast("long"))
    last_train = base.join(
        F.broadcast(dims.select("fold", (F.col("train_rows") - 1).alias("position"))), "position"
    ).select("fold", F.col("y").alias("naive"))
    tests = base.filter(F.col("test_fold").isNotNull()).join(
        F.broadcast(last_train), F.col("test_fold") == F.col("fold")
    )
    scored = tests.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.expm1("y") - F.expm1("naive"))).alias("mae"),
        F.first("naive").alias("naive"),
    )
    return dims.join(scored, "fold").select(
        "fold", "train_rows", "test_rows", "naive", "mae"
    )


def fold_mae(scored: DataFrame, prediction_col: str = "prediction", n_folds: int = config.N_FOLDS) -> DataFrame:
    """Unit-scale MAE per fold of log-scale predictions (clipped at 0), plus the mean."""
    err = F.abs(F.expm1("y") - F.expm1(F.greatest(F.col(prediction_col), F.lit(0.0))))
    per_fold = scored.filter(F.col("test_fold").isNotNull()).groupBy(F.col("test_fold").alias("fold")).agg(
        F.avg(err).alias("mae")
    )
    mean = per_fold.agg(F.avg("mae").alias("mae")).select(F.lit(None).cast("int").alias("fold"), "mae")
    return per_fold.select(F.col("fold").cast("int"), "mae").unionByName(mean)
