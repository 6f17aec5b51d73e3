"""Operators on small hand-made frames with hand-computed results."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickcast import schema as S
from tickcast.operators import cleaning, features, pricing, state, ticks


def lines(spark, rows):
    """Sales lines made up for these tests.

    Rows: (invoice, code, description, qty, 'yyyy-mm-dd hh:mm', price, customer, loaded 'yyyy-mm-dd').
    """
    out = []
    for inv, code, desc, q, ts, p, c, loaded in rows:
        out.append((inv, code, desc, q, dt.datetime.fromisoformat(ts), p, c, "UK",
                    dt.datetime.fromisoformat(loaded or ts[:10])))
    return spark.createDataFrame(out, S.RETAIL_LINES)


def grid_of(spark, rows, tick_days=7):
    return ticks.tick_grid(cleaning.clean_transactions(lines(spark, rows)), tick_days)


def by_key(df, *cols):
    return {tuple(r[c] for c in ("StockCode", "tick_idx")): r for r in df.collect()}


def test_cleaning_rules(spark):
    df = lines(spark, [
        ("1", "85123A", "CUP", 2, "2010-01-04 10:00", 1.0, 1, None),
        ("2", "85123C", "CUP", 2, "2010-01-04 10:00", 1.0, 1, None),   # capital C
        ("3", "85123c", "CUP", 2, "2010-01-04 10:00", 1.0, 1, None),   # lower-case c kept
        ("4", "85123AB", "CUP", 2, "2010-01-04 10:00", 1.0, 1, None),  # two letters
        ("5", "85123", "None", 2, "2010-01-04 10:00", 1.0, 1, None),   # literal None
        ("6", "85123", None, 2, "2010-01-04 10:00", 1.0, 1, None),     # null description kept
        ("7", "85123", " None", 2, "2010-01-04 10:00", 1.0, 1, None),  # not exactly None
        ("8", "85123", "CUP", 0, "2010-01-04 10:00", 1.0, 1, None),    # zero quantity
        ("9", "85123", "CUP", 2, "2010-01-04 10:00", -0.5, 1, None),   # negative price
        ("10", "85123", "CUP", 2, "2010-01-04 10:00", float("nan"), 1, None),  # NaN price
        ("11", "85123", "CUP", 2, "2010-01-04 10:00", 0.0, None, None),  # free line kept
    ])
    df = df.withColumn("price", F.when(F.isnan("price"), None).otherwise(F.col("price")))
    kept = sorted(r["invoice"] for r in cleaning.clean_transactions(df).collect())
    assert kept == sorted(["1", "3", "6", "7", "11"])
    reasons = {r["reason"]: r["rows"] for r in cleaning.cleaning_rejects_by_reason(df).collect()}
    assert reasons["kept"] + reasons["rejected"] == 11
    assert reasons["code_has_capital_c"] == 1 and reasons["code_has_two_letters"] == 1


def test_one_tick_gap_and_anchor(spark):
    g = grid_of(spark, [
        ("1", "A1", "X", 3, "2010-01-04 10:00", 1.0, 1, None),
        # B2: first day 2010-01-06, a sale again 4 ticks later (three empty ticks)
        ("2", "B2", "X", 5, "2010-01-06 09:00", 2.0, 1, None),
        ("3", "B2", "X", 1, "2010-02-03 09:00", 2.0, 2, None),
        ("4", "B2", "X", 1, "2010-02-09 09:00", 2.0, 2, None),
    ])
    rows = by_key(g)
    assert set(k for k in rows if k[0] == "A1") == {("A1", 0)}
    assert [rows[("B2", i)]["Quantity"] for i in range(5)] == [5.0, 0.0, 0.0, 0.0, 2.0]
    assert rows[("B2", 4)]["tick_start"] == dt.date(2010, 2, 3)
    assert rows[("B2", 4)]["Unique_Customers"] == 1
    f = {(r["StockCode"], r["tick_idx"]): r for r in features.tick_features(g).collect()}
    assert [f[("B2", i)]["ticks_since_last_sale"] for i in range(5)] == [0, 1, 2, 3, 0]
    assert f[("B2", 4)]["lag_4t"] == 5.0 and f[("B2", 3)]["lag_4t"] == 0.0
    assert f[("A1", 0)]["target"] is None and f[("A1", 0)]["median_target"] is None


def test_zero_price_then_positive(spark):
    g = grid_of(spark, [
        ("1", "Z1", "X", 4, "2010-01-04 10:00", 0.0, 1, None),
        ("2", "Z1", "X", 2, "2010-01-12 10:00", 1.5, 1, None),
        ("3", "Z1", "X", 2, "2010-01-19 10:00", 1.5, 1, None),
    ])
    f = sorted(features.tick_features(g).collect(), key=lambda r: r["tick_idx"])
    assert f[0]["Price"] == 0.0 and f[0]["Price_Shock"] is None
    assert f[1]["Price_Shock"] == math.inf and f[1]["Price_rise_flag"] == 1
    assert f[2]["Price_Shock"] == 1.0 and f[2]["Price_rise_flag"] == 0 and f[2]["Price_fall_flag"] == 0


def test_equal_unit_prices_compare_equal(spark):
    # 0.7 / 7 and 0.1 / 1 are the same unit price although doubles disagree.
    g = grid_of(spark, [
        ("1", "P1", "X", 7, "2010-01-04 10:00", 0.1, 1, None),
        ("2", "P1", "X", 1, "2010-01-11 10:00", 0.1, 1, None),
    ])
    f = sorted(features.tick_features(g).collect(), key=lambda r: r["tick_idx"])
    assert f[1]["Price_fall_flag"] == 0 and f[1]["Price_rise_flag"] == 0


def test_ewma_matches_recursive_definition(spark):
    qs = [3, 0, 7, 1, 0, 0, 9]
    rows = [(str(i), "E1", "X", q, f"2010-01-{4 + 7 * i:02d} 10:00" if 4 + 7 * i <= 31 else
             (dt.datetime(2010, 1, 4) + dt.timedelta(days=7 * i)).strftime("%Y-%m-%d 10:00"), 1.0, 1, None)
            for i, q in enumerate(qs) if q > 0]
    g = grid_of(spark, rows)
    f = sorted(features.with_ewma(g).collect(), key=lambda r: r["tick_idx"])
    r = 11 / 13
    for t in range(len(qs)):
        num = sum(r ** (t - i) * qs[i] for i in range(t + 1))
        den = sum(r ** (t - i) for i in range(t + 1))
        assert f[t]["EWMA_Target"] == pytest.approx(num / den, rel=1e-12)


def test_last_known_state_out_of_order(spark):
    df = lines(spark, [
        ("2", "S1", None, 5, "2010-03-01 10:00", 2.0, None, "2010-03-02"),
        ("1", "S1", "MUG", 3, "2010-01-01 10:00", 1.0, 7, "2010-03-05"),
    ])
    r = state.last_known_state(df).collect()[0]
    assert r["invoice"] == "2" and r["quantity"] == 5
    assert r["description"] == "MUG" and r["customer_id"] == 7


def test_best_price_ties_take_lowest_step(spark):
    grid = spark.createDataFrame(
        [("T1", i, float(p), float(rv)) for i, (p, rv) in enumerate([(1, 5), (2, 9), (3, 9), (4, 9), (5, 1)])],
        "StockCode string, step int, Price double, revenue double",
    )
    r = pricing.best_price(grid).collect()[0]
    assert r["best_step"] == 1 and r["optimal_price"] == 2.0 and r["max_revenue"] == 9.0


def test_half_even_rounding(spark):
    from tickcast.functions.columns import half_even
    got = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "x double").select(half_even(F.col("x"))).collect()
    assert [r[0] for r in got] == [2.0, 4.0, -0.0]


def test_empty_input_keeps_schema(spark, sf0001):
    from tickcast.sources.tables import read_holidays
    empty = lines(spark, []).limit(0)
    fm = features.feature_matrix(ticks.tick_grid(cleaning.clean_transactions(empty)), read_holidays(spark, sf0001))
    assert fm.count() == 0 and fm.columns[-1] == "y" and len(fm.columns) == 21


def test_ewma_long_series_stays_finite(spark):
    # A made-up product with 5,000 ticks (beyond where (13/11)^t overflows).
    n = 5000
    qs = [float((i * 7919) % 13) for i in range(n)]
    g = spark.createDataFrame([("L1", i, q) for i, q in enumerate(qs)], "StockCode string, tick_idx int, Quantity double")
    got = {r["tick_idx"]: r["EWMA_Target"] for r in features.with_ewma(g).collect()}
    r = 11 / 13
    num = den = 0.0
    for t, q in enumerate(qs):
        num = r * num + q
        den = r * den + 1.0
        if t in (0, 1023, 1024, 1025, 2047, 2048, 4999):
            assert got[t] == pytest.approx(num / den, rel=1e-12)
