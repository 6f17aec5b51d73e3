"""Product jobs against plain loops over all lines."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickcast.operators import cleaning, quantiles, returns, slow_movers
from tickcast.plans import feature_jobs, forecast_jobs, product_jobs
from tickcast.sources.tables import read_retail_lines


def test_product_master_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(product_jobs.product_master(spark, folder), product_jobs.PRODUCT_MASTER_SQL, folder)


def net_by_loop(lines, clean):
    moves = [(r.invoice_date, 0, r.customer_id, r.stock_code, r.quantity) for r in clean]
    moves += [(r.invoice_date, 1, r.customer_id, r.stock_code, r.quantity) for r in lines if r.quantity < 0 and r.customer_id is not None]
    bought, days = defaultdict(list), defaultdict(lambda: [0, 0])
    for moment, back, customer, code, units in sorted(moves, key=lambda m: m[:2]):
        stack = bought[customer, code]
        if not back:
            days[code, moment.date()][0] += units
            if customer is not None:
                stack.append([moment.date(), units])
            continue
        for own in reversed(stack):
            taken = min(own[1], -units)
            own[1] -= taken
            units += taken
            days[code, own[0]][1] += taken
    return sorted((code, day, a, b, a - b) for (code, day), (a, b) in days.items())


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_returns_equal_a_loop(spark, request, name):
    lines = read_retail_lines(spark, request.getfixturevalue(name))
    want = net_by_loop(lines.collect(), cleaning.clean_transactions(lines).collect())
    assert sorted(tuple(r) for r in returns.net_of_returns(lines).collect()) == want


def test_returns_take_the_last_purchase_first(spark, sf0001):
    """Made-up lines of one customer."""
    row = read_retail_lines(spark, sf0001).first().asDict() | {"stock_code": "12345", "description": "CUP", "price": 1.0, "customer_id": 7}
    at = lambda day, hour=9: dt.datetime(2010, 1, day, hour)
    moves = [(at(1), 5), (at(2), 3), (at(2), -1), (at(3), -4), (at(4), 2), (at(5), -9)]
    lines = spark.createDataFrame([row | {"invoice_date": moment, "quantity": units} for moment, units in moves], read_retail_lines(spark, sf0001).schema)
    got = sorted((r.day.day, r.quantity, r.returned_quantity) for r in returns.net_of_returns(lines).collect())
    assert got == [(1, 5, 5), (2, 3, 3), (4, 2, 2)]


def test_slow_movers_equal_a_loop_and_complete_the_forecast(spark, sf0001):
    start, alpha = "2011-09-08 00:00:00", 0.1
    got = {r.StockCode: (r.last_sale_tick, r.units_per_tick) for r in product_jobs.slow_mover_forecast(spark, sf0001, start, alpha).collect()}
    history = cleaning.history_cutoff(read_retail_lines(spark, sf0001), start)
    sold = defaultdict(lambda: defaultdict(int))
    for r in cleaning.clean_transactions(history).collect():
        sold[r.stock_code][r.day] += r.quantity
    modelled = {r.StockCode for r in forecast_jobs.last_feature_row(spark, sf0001, start).collect()}
    assert not modelled & set(got) and modelled | set(got) == set(sold)
    for code, (last, units) in got.items():
        first, ticks = min(sold[code]), defaultdict(int)
        for day, n in sold[code].items():
            ticks[(day - first).days // 7] += n
        size, chance = ticks[0], 1.0
        for tick in range(1, (dt.date(2011, 9, 8) - first).days // 7 + 1):
            size += alpha * (ticks[tick] - size) if ticks[tick] else 0
            chance = chance + alpha * (1 - chance) if ticks[tick] else chance * (1 - alpha)
        assert last == first + dt.timedelta(days=7 * max(t for t, n in ticks.items() if n)) and units == pytest.approx(size * chance, rel=1e-9)


def test_quantile_is_the_same_in_any_time_zone(spark, sf0001):
    lines = spark.sql("select timestamp_ntz'2011-06-01 01:30:00' as invoice_date")
    want, zone = feature_jobs.quantile_cut_date(spark, sf0001).first(), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        assert quantiles.quantile_cut(lines, 0.5).first().cut_ts == dt.datetime(2011, 6, 1, 1, 30)
        assert feature_jobs.quantile_cut_date(spark, sf0001).first() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert slow_movers.slow_mover_forecast(read_retail_lines(spark, sf0001).where(F.lit(False)), "2011-01-01").count() == 0
