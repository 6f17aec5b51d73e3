"""The product list: a readable name for every code, and codes that differ only in letter case as one product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _most_frequent(value: str, lines: str) -> Column:
    """The value with the most lines, the smallest of equal ones."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-F.col(lines), F.col(value))))


def product_master(clean: DataFrame) -> DataFrame:
    """A row per stock_code with its product's main code, most frequent description and numbers of lines.

    Lines are counted per code and description first, so a product with very
    many lines leaves few rows to compare.
    """
    text = F.trim(F.regexp_replace("description", " +", " "))
    counts = clean.groupBy("stock_code", F.when(text != "", text).alias("description")).agg(F.count("*").alias("lines"))
    counts = counts.withColumn("product", F.translate("stock_code", UPPER, LOWER))
    codes = counts.groupBy("product", "stock_code").agg(F.sum("lines").alias("code_lines"))
    names = counts.where("description is not null").groupBy("product", "description").agg(F.sum("lines").alias("lines"))
    names = names.groupBy("product").agg(_most_frequent("description", "lines").alias("description"))
    products = codes.groupBy("product").agg(_most_frequent("stock_code", "code_lines").alias("main_code"), F.sum("code_lines").alias("product_lines"))
    return codes.join(products, "product").join(names, "product", "left").select("stock_code", "main_code", "description", "code_lines", "product_lines")
