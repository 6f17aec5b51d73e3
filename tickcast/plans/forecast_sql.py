"""Reference SQL (DuckDB) for the forecast-state, pricing and assembly jobs.

Defaults: start 2011-09-08 00:00:00, step 1 day, 7 steps, 7-day feature ticks.
"""

from tickcast.plans.feature_sql import (
    FEATURE_COLUMNS_SQL,
    HISTORY_AT_START,
    TICK_GRID_CTE,
    tick_features_cte,
)

STATE_ORDER = "invoice_date, loaded_at"


def _latest(c: str, cond: str | None = None) -> str:
    cond = cond or f"{c} IS NOT NULL"
    return f"arg_max({c}, row({STATE_ORDER}, {c})) FILTER (WHERE {cond}) AS {c}"


LAST_KNOWN_STATE_SQL = f"""
WITH h AS {HISTORY_AT_START}
SELECT stock_code, {_latest('invoice')}, {_latest('description')}, {_latest('quantity')},
       {_latest('invoice_date')}, {_latest('price', 'price IS NOT NULL AND NOT isnan(price)')},
       {_latest('customer_id')}, {_latest('country')}
FROM h GROUP BY stock_code
"""

FORECAST_PLACEHOLDER_ROWS_SQL = f"""
WITH h AS {HISTORY_AT_START},
st AS ({LAST_KNOWN_STATE_SQL})
SELECT invoice, stock_code, description, quantity, invoice_date,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country,
       false AS is_placeholder FROM h
UNION ALL
SELECT invoice, stock_code, description, CAST(NULL AS BIGINT), TIMESTAMP '2011-09-09 00:00:00',
       price, customer_id, country, true FROM st
"""

# Latest feature row per kept product, from history up to the start.
LAST_FEATURE_ROW_CTE = tick_features_cte(HISTORY_AT_START) + """,
inf AS (SELECT """ + FEATURE_COLUMNS_SQL + """ FROM feat2 WHERE median_target > 1),
lfr AS (
  SELECT StockCode, max(tick_start) AS tick_start, """ + ",\n    ".join(
    f"arg_max({c}, tick_start) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in [
        "Quantity", "Revenue", "Unique_Customers", "Holiday_flag", "Price", "lag_1t", "lag_2t", "lag_3t",
        "lag_4t", "EWMA_Target", "Price_vs_Avg", "Price_x_Trend", "Price_fall_flag", "Price_rise_flag",
        "Price_Shock", "Month_sin", "Month_cos", "ticks_since_last_sale",
    ]
) + """
  FROM inf GROUP BY StockCode
)"""

LAST_FEATURE_ROW_SQL = "WITH " + LAST_FEATURE_ROW_CTE + """
SELECT StockCode, tick_start, Quantity, Revenue, Unique_Customers, CAST(Holiday_flag AS INTEGER) AS Holiday_flag,
       Price, lag_1t, lag_2t, lag_3t, lag_4t, EWMA_Target, Price_vs_Avg, Price_x_Trend,
       CAST(Price_fall_flag AS INTEGER) AS Price_fall_flag, CAST(Price_rise_flag AS INTEGER) AS Price_rise_flag,
       Price_Shock, Month_sin, Month_cos, ticks_since_last_sale
FROM lfr
"""

PREDICTION_WRITEBACK_SQL = "WITH " + LAST_FEATURE_ROW_CTE + f""",
h AS {HISTORY_AT_START},
codes AS (SELECT DISTINCT stock_code FROM h)
SELECT c.stock_code, TIMESTAMP '2011-09-09 00:00:00' AS invoice_date,
       CAST(round_even(l.EWMA_Target, 0) AS DOUBLE) AS quantity
FROM codes c LEFT JOIN lfr l ON l.StockCode = c.stock_code
"""

# 50-point price grid and the linear stand-in demand on it.
GRID_CTE = LAST_FEATURE_ROW_CTE + """,
pgrid AS (
  SELECT StockCode, CAST(step AS INTEGER) AS step,
         8e-1 * Price + (1.2e0 * Price - 8e-1 * Price) * step / 49 AS GridPrice,
         Price AS base_price, EWMA_Target, lag_1t
  FROM lfr CROSS JOIN (SELECT unnest(range(0, 50)) AS step) s
),
rev AS (
  SELECT *, GridPrice * (CASE WHEN base_price = 0 THEN 0e0
                             ELSE round_even(greatest(0e0, EWMA_Target * (2e0 - GridPrice / base_price)), 0) END) AS revenue
  FROM pgrid
),
best AS (
  SELECT StockCode, arg_max(row(step, GridPrice, revenue), row(revenue, -step)) AS b FROM rev GROUP BY StockCode
)"""

PRICE_GRID_SQL = "WITH " + GRID_CTE + """
SELECT StockCode, step, GridPrice AS Price, base_price FROM pgrid
"""

BEST_PRICE_ARGMAX_SQL = "WITH " + GRID_CTE + """
SELECT StockCode, CAST(b[1] AS INTEGER) AS best_step, b[2] AS optimal_price, b[3] AS max_revenue FROM best
"""

FORECAST_ASSEMBLY_SQL = "WITH " + GRID_CTE + """,
steps AS (SELECT unnest(range(1, 8)) AS k)
SELECT strftime(DATE '2011-09-08' + CAST(k - 1 AS INTEGER), '%Y-%m-%d') AS forecast_from,
       strftime(DATE '2011-09-08' + CAST(k AS INTEGER), '%Y-%m-%d') AS forecast_to,
       l.StockCode,
       greatest(0e0, round_even(l.lag_1t - l.EWMA_Target, 0)) AS predicted_quantity,
       greatest(1e-1, best.b[2] - 1e0) AS optimal_price
FROM lfr l JOIN best ON best.StockCode = l.StockCode CROSS JOIN steps
"""

DAILY_UPSAMPLE_BFILL_SQL = "WITH " + TICK_GRID_CTE + """,
d0 AS (SELECT min(tick_start) AS d0 FROM grid),
prev AS (
  SELECT StockCode, tick_start, Quantity,
         lag(tick_start) OVER (PARTITION BY StockCode ORDER BY tick_start) AS prev_start
  FROM grid
),
days AS (
  SELECT StockCode, Quantity AS value,
         unnest(generate_series(coalesce(prev_start + 1, (SELECT d0 FROM d0)), tick_start, INTERVAL 1 DAY)) AS day
  FROM prev
)
SELECT StockCode, CAST(day AS DATE) AS day, value FROM days
"""

RECURSIVE_EWMA_FORECAST_SQL = "WITH RECURSIVE " + tick_features_cte(HISTORY_AT_START) + """,
last AS (
  SELECT StockCode, max(tick_start) AS last_start, max(tick_idx) AS t_last,
         arg_max(EWMA_Target, tick_idx) AS f1
  FROM feat2 GROUP BY StockCode
),
rec AS (
  SELECT StockCode, last_start, 1 AS step,
         f1 * (1 - pow(1.1e1 / 1.3e1, t_last + 1)) / (1 - 1.1e1 / 1.3e1) AS num,
         (1 - pow(1.1e1 / 1.3e1, t_last + 1)) / (1 - 1.1e1 / 1.3e1) AS den
  FROM last
  UNION ALL
  SELECT StockCode, last_start, step + 1, (1.1e1 / 1.3e1) * num + num / den, (1.1e1 / 1.3e1) * den + 1
  FROM rec WHERE step < 7
)
SELECT StockCode, CAST(step AS INTEGER) AS step, CAST(last_start + CAST(7 * step AS INTEGER) AS DATE) AS tick_start,
       num / den AS forecast
FROM rec
"""

FORECAST_REQUEST_VALIDATION_SQL = """
WITH r AS (SELECT *, trim(start_date) AS t FROM forecast_requests),
p AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                 THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM r
),
v AS (
  SELECT *, CASE WHEN d IS NULL THEN 'start_date_unparsed'
                 WHEN d < DATE '2009-12-01' OR d > DATE '2011-12-09' THEN 'start_date_out_of_range'
                 WHEN n_ticks IS NULL OR n_ticks < 1 THEN 'n_ticks_invalid'
                 WHEN tick_size IS NULL OR tick_size < 1 THEN 'tick_size_invalid' END AS reason
  FROM p
)
SELECT request_id, reason IS NULL AS valid, reason, d AS start_day, n_ticks, tick_size FROM v
"""
