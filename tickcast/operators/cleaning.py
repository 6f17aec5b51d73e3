"""Cleaning rules, rejected-line report, duplicate lines and history cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast import schema as S
from tickcast.functions.columns import nan_to_null
from tickcast.operators.partitions import spread

# Rule names of the cleaning report, in rule order.
REJECT_REASONS = [
    "quantity_not_positive",
    "description_none",
    "price_negative",
    "code_has_capital_c",
    "code_has_two_letters",
]


def reject_flags(df: DataFrame) -> dict[str, Column]:
    """One boolean per cleaning rule, true when the line fails that rule.

    A purchase line is valid when its quantity is positive, its description
    is not the literal text ``None`` (a null description is fine), its price
    is not negative, and its product code holds no capital ``C`` and at most
    one letter. Nulls in quantity, price or code fail the rule.
    """
    q = nan_to_null(F.col("quantity").cast("double"))
    p = nan_to_null(F.col("price").cast("double"))
    code = F.col("stock_code")
    return {
        "quantity_not_positive": F.coalesce(~(q > 0), F.lit(True)),
        "description_none": F.col("description").eqNullSafe(F.lit("None")),
        "price_negative": F.coalesce(~(p >= 0), F.lit(True)),
        "code_has_capital_c": F.coalesce(F.regexp_count(code, F.lit("C")) >= 1, F.lit(True)),
        "code_has_two_letters": F.coalesce(F.regexp_count(code, F.lit("[a-zA-Z]")) > 1, F.lit(True)),
    }


def is_valid_purchase(df: DataFrame) -> Column:
    flags = reject_flags(df)
    bad = flags[REJECT_REASONS[0]]
    for name in REJECT_REASONS[1:]:
        bad = bad | flags[name]
    return ~bad


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Valid purchase lines with their sale day and line revenue.

    Repeated lines all stay; ``loaded_at`` is dropped.
    """
    kept = lines.filter(is_valid_purchase(lines))
    return kept.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "price",
        "customer_id",
        "country",
        F.to_date("invoice_date").alias("day"),
        (F.col("price") * F.col("quantity")).alias("revenue"),
    )


def cleaning_rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Rows rejected by each rule, plus totals of rejected and kept rows.

    One pass with conditional counts; a row failing several rules counts
    under each, and kept + rejected equals the input row count.
    """
    flags = reject_flags(lines)
    any_bad = F.lit(False)
    for name in REJECT_REASONS:
        any_bad = any_bad | flags[name]
    aggs = [F.count_if(flags[n]).alias(n) for n in REJECT_REASONS]
    aggs += [F.count_if(any_bad).alias("rejected"), F.count_if(~any_bad).alias("kept")]
    wide = lines.agg(*aggs)
    names = REJECT_REASONS + ["rejected", "kept"]
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).cast("long").alias("rows")) for n in names])
        ).alias("r")
    ).select("r.reason", "r.rows")


def duplicate_transaction_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in all nine columns (nulls equal) with copies >= 2."""
    return (
        spread(lines, "invoice", "stock_code", "invoice_date", "loaded_at")
        .groupBy(*S.RETAIL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def history_cutoff(lines: DataFrame, start: str) -> DataFrame:
    """Lines sold at or before the start moment (full timestamp compare)."""
    return lines.filter(F.col("invoice_date") <= F.lit(start).cast("timestamp_ntz"))
