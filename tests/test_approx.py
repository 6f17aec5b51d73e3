"""Approximate queries stay within their stated error bounds at sf0.01."""

from pyspark.sql import functions as F

from tickcast.plans import feature_jobs as J
from tickcast.sources.tables import read_retail_lines


def test_approx_distinct_customers_bound(spark, sf001):
    exact = J.tick_demand(spark, sf001).select("StockCode", "tick_start", "Unique_Customers")
    est = J.approx_tick_unique_customers(spark, sf001)
    both = exact.join(est, ["StockCode", "tick_start"], "full")
    assert both.filter(F.col("Unique_Customers").isNull() | F.col("approx_unique_customers").isNull()).count() == 0
    bad = both.filter(
        F.abs(F.col("approx_unique_customers") - F.col("Unique_Customers")) > F.col("Unique_Customers") * 0.05 + 1
    )
    assert bad.count() == 0
    assert both.filter((F.col("Unique_Customers") == 0) & (F.col("approx_unique_customers") != 0)).count() == 0


def test_approx_median_rank_bound(spark, sf001):
    targets = J.next_tick_target(spark, sf001).filter(F.col("target").isNotNull()).toPandas()
    approx = {r["StockCode"]: r for r in J.approx_product_target_median(spark, sf001).collect()}
    for code, grp in targets.groupby("StockCode"):
        vals = sorted(grp["target"])
        n = len(vals)
        a = approx[code]["approx_median"]
        ok = [p for p in range(1, n + 1) if vals[p - 1] == a and abs(p - n / 2) <= 0.01 * n + 1]
        assert ok, (code, a, vals)
        assert approx[code]["kept"] == (a > 1)


def test_approx_quantile_rank_bound(spark, sf001):
    ts = read_retail_lines(spark, sf001).select("invoice_date").filter(F.col("invoice_date").isNotNull())
    n = ts.count()
    for q in (0.1, 0.5, 0.8):
        cut = J.approx_quantile_cut_date(spark, sf001, q).first()["cut_ts"]
        below = ts.filter(F.col("invoice_date") < F.lit(cut)).count()
        at_or_below = ts.filter(F.col("invoice_date") <= F.lit(cut)).count()
        assert ts.filter(F.col("invoice_date") == F.lit(cut)).count() > 0
        assert below <= q * n + 0.001 * n and at_or_below >= q * n - 0.001 * n
