"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``retail_lines``, ``holiday_days``), with default
parameters (7-day ticks). Tests run them in DuckDB and compare with the
Spark jobs. Exact price comparisons are done by cross-multiplying exact
decimal revenue and units, the same rule the Spark jobs apply.
"""


def clean_lines_cte(source: str = "retail_lines") -> str:
    """Valid purchase lines with sale day and revenue, from ``source``."""
    return """
clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         CAST(invoice_date AS DATE) AS day, price * quantity AS revenue
  FROM """ + source + """
  WHERE quantity > 0
    AND description IS DISTINCT FROM 'None'
    AND price >= 0 AND NOT isnan(price)
    AND len(regexp_extract_all(stock_code, 'C')) = 0
    AND len(regexp_extract_all(stock_code, '[a-zA-Z]')) <= 1
)"""


CLEAN_LINES_CTE = clean_lines_cte()


def tick_grid_cte(source: str = "retail_lines") -> str:
    """Dense 7-day tick grid per product, anchored at the product's first clean day."""
    return clean_lines_cte(source) + """,
first_day AS (SELECT stock_code, min(day) AS d0 FROM clean GROUP BY stock_code),
sale_ticks AS (
  SELECT c.stock_code, f.d0, CAST((c.day - f.d0) // 7 AS INTEGER) AS tick_idx,
         sum(c.quantity) AS qty,
         sum(CAST(c.price AS DECIMAL(18,6)) * CAST(c.quantity AS DECIMAL(18,0))) AS rev,
         count(DISTINCT c.customer_id) AS cust
  FROM clean c JOIN first_day f ON c.stock_code = f.stock_code
  GROUP BY c.stock_code, f.d0, CAST((c.day - f.d0) // 7 AS INTEGER)
),
spans AS (
  SELECT stock_code, d0, unnest(range(0, max(tick_idx) + 1)) AS tick_idx
  FROM sale_ticks GROUP BY stock_code, d0
),
grid AS (
  SELECT s.stock_code AS StockCode, s.d0, CAST(s.tick_idx AS INTEGER) AS tick_idx,
         CAST(s.d0 + CAST(s.tick_idx * 7 AS INTEGER) AS DATE) AS tick_start,
         CAST(coalesce(t.qty, 0) AS DOUBLE) AS Quantity,
         CAST(coalesce(t.qty, 0) AS DECIMAL(12,0)) AS qty_dec,
         CAST(coalesce(t.rev, 0) AS DECIMAL(20,6)) AS rev_dec,
         CAST(coalesce(t.rev, 0) AS DOUBLE) AS Revenue,
         CAST(coalesce(t.cust, 0) AS BIGINT) AS Unique_Customers
  FROM spans s LEFT JOIN sale_ticks t ON t.stock_code = s.stock_code AND t.tick_idx = s.tick_idx
)"""


TICK_GRID_CTE = tick_grid_cte()


def tick_features_cte(source: str = "retail_lines") -> str:
    """Grid with carried unit price (exact parts kept), target, lags, EWMA, flags."""
    return tick_grid_cte(source) + """,
priced AS (
  SELECT *,
    last_value(CASE WHEN Quantity > 0 THEN rev_dec END IGNORE NULLS) OVER wc AS p_rev,
    last_value(CASE WHEN Quantity > 0 THEN qty_dec END IGNORE NULLS) OVER wc AS p_qty,
    lead(Quantity, 1) OVER w AS target,
    coalesce(lag(Quantity, 1) OVER w, 0) AS lag_1t,
    coalesce(lag(Quantity, 2) OVER w, 0) AS lag_2t,
    coalesce(lag(Quantity, 3) OVER w, 0) AS lag_3t,
    coalesce(lag(Quantity, 4) OVER w, 0) AS lag_4t,
    sum(Quantity * pow(1.3e1 / 1.1e1, tick_idx)) OVER wc / sum(pow(1.3e1 / 1.1e1, tick_idx)) OVER wc AS EWMA_Target,
    CAST(tick_idx - max(CASE WHEN Quantity > 0 THEN tick_idx END) OVER wc AS BIGINT) AS ticks_since_last_sale,
    sin(month(tick_start) * 2 * pi() / 12) AS Month_sin,
    cos(month(tick_start) * 2 * pi() / 12) AS Month_cos,
    CASE WHEN EXISTS (SELECT 1 FROM holiday_days h WHERE h.holiday_date = grid.tick_start) THEN 1 ELSE 0 END AS Holiday_flag
  FROM grid
  WINDOW w AS (PARTITION BY StockCode ORDER BY tick_idx),
         wc AS (PARTITION BY StockCode ORDER BY tick_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
priced2 AS (
  SELECT *,
    CASE WHEN p_qty IS NULL THEN 0.0 ELSE CAST(p_rev AS DOUBLE) / CAST(p_qty AS DOUBLE) END AS Price,
    lag(p_rev, 1) OVER w AS prev_rev,
    lag(p_qty, 1) OVER w AS prev_qty,
    median(target) OVER (PARTITION BY StockCode) AS median_target
  FROM priced
  WINDOW w AS (PARTITION BY StockCode ORDER BY tick_idx)
),
feat AS (
  SELECT *,
    avg(Price) OVER (PARTITION BY StockCode ORDER BY tick_idx ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS Price_vs_Avg,
    lag(Price, 1) OVER (PARTITION BY StockCode ORDER BY tick_idx) AS prev_price,
    CASE WHEN prev_qty IS NULL THEN 0
         WHEN p_rev * prev_qty < prev_rev * p_qty THEN 1 ELSE 0 END AS Price_fall_flag,
    CASE WHEN prev_qty IS NULL THEN 0
         WHEN p_rev * prev_qty > prev_rev * p_qty THEN 1 ELSE 0 END AS Price_rise_flag,
    Price * EWMA_Target AS Price_x_Trend
  FROM priced2
),
feat2 AS (
  SELECT *,
    CASE WHEN prev_price IS NULL THEN NULL
         WHEN prev_price = 0 THEN (CASE WHEN Price > 0 THEN CAST('inf' AS DOUBLE) END)
         ELSE Price / prev_price END AS Price_Shock
  FROM feat
)"""


TICK_FEATURES_CTE = tick_features_cte()

# Sales lines at or before the default forecast start.
HISTORY_AT_START = "(SELECT * FROM retail_lines WHERE invoice_date <= TIMESTAMP '2011-09-08 00:00:00')"

FEATURE_COLUMNS_SQL = """StockCode, tick_start, Quantity, Revenue, Unique_Customers, Holiday_flag, Price,
  lag_1t, lag_2t, lag_3t, lag_4t, EWMA_Target, Price_vs_Avg, Price_x_Trend,
  Price_fall_flag, Price_rise_flag, Price_Shock, Month_sin, Month_cos, ticks_since_last_sale"""

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean"

CLEANING_REJECTS_BY_REASON_SQL = """
WITH f AS (
  SELECT coalesce(NOT (quantity > 0), true) AS quantity_not_positive,
         description IS NOT DISTINCT FROM 'None' AS description_none,
         coalesce(NOT (price >= 0 AND NOT isnan(price)), true) AS price_negative,
         coalesce(len(regexp_extract_all(stock_code, 'C')) >= 1, true) AS code_has_capital_c,
         coalesce(len(regexp_extract_all(stock_code, '[a-zA-Z]')) > 1, true) AS code_has_two_letters
  FROM retail_lines
), g AS (
  SELECT *, (quantity_not_positive OR description_none OR price_negative
             OR code_has_capital_c OR code_has_two_letters) AS bad FROM f
)
SELECT 'quantity_not_positive' AS reason, CAST(count(*) FILTER (WHERE quantity_not_positive) AS BIGINT) AS rows FROM g
UNION ALL SELECT 'description_none', CAST(count(*) FILTER (WHERE description_none) AS BIGINT) FROM g
UNION ALL SELECT 'price_negative', CAST(count(*) FILTER (WHERE price_negative) AS BIGINT) FROM g
UNION ALL SELECT 'code_has_capital_c', CAST(count(*) FILTER (WHERE code_has_capital_c) AS BIGINT) FROM g
UNION ALL SELECT 'code_has_two_letters', CAST(count(*) FILTER (WHERE code_has_two_letters) AS BIGINT) FROM g
UNION ALL SELECT 'rejected', CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM g
UNION ALL SELECT 'kept', CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) FROM g
"""

DUPLICATE_TRANSACTION_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM retail_lines
GROUP BY ALL
HAVING count(*) > 1
"""

HISTORY_CUTOFF_SQL = """
SELECT * FROM retail_lines WHERE invoice_date <= TIMESTAMP '2011-09-08 00:00:00'
"""

DAILY_PRODUCT_SALES_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT stock_code, day, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM clean GROUP BY stock_code, day
"""

TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + CLEAN_LINES_CTE + """,
p AS (
  SELECT stock_code,
         sum(CAST(price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))) AS rev,
         CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM clean GROUP BY stock_code
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY rev DESC, stock_code ASC) AS INTEGER) AS rank,
         stock_code, CAST(rev AS DOUBLE) AS revenue, quantity, unique_customers FROM p
)
SELECT * FROM r WHERE rank <= 20
"""

TICK_DEMAND_SQL = "WITH " + TICK_GRID_CTE + """
SELECT StockCode, tick_start, tick_idx, Quantity, Revenue, Unique_Customers FROM grid
"""

TICK_PRICE_FFILL_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, Price FROM feat2"

TICK_HOLIDAY_FLAG_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, CAST(Holiday_flag AS INTEGER) AS Holiday_flag FROM feat2"

NEXT_TICK_TARGET_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, Quantity, target FROM feat2"

PRODUCT_TARGET_MEDIAN_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT StockCode, CAST(count(*) AS BIGINT) AS ticks, median(target) AS median_target
FROM feat2 GROUP BY StockCode
"""

RARE_PRODUCT_FILTER_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT StockCode, tick_start, Quantity, target FROM feat2 WHERE median_target > 1
"""

PRODUCT_TICK_SUMMARY_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT StockCode, min(d0) AS first_day, max(tick_start) AS last_tick_start,
       CAST(count(*) AS BIGINT) AS ticks,
       CAST(count(*) FILTER (WHERE Quantity > 0) AS BIGINT) AS sale_ticks,
       CAST(count(*) FILTER (WHERE Quantity = 0) AS BIGINT) AS empty_ticks,
       sum(Quantity) AS total_quantity,
       median(target) AS median_target,
       coalesce(median(target) > 1, false) AS kept
FROM feat2 GROUP BY StockCode
"""

DEMAND_LAGS_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, lag_1t, lag_2t, lag_3t, lag_4t FROM feat2"

DEMAND_EWMA_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, EWMA_Target FROM feat2"

ROLLING_PRICE_MEAN_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, Price_vs_Avg FROM feat2"

PRICE_CHANGE_FLAGS_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT StockCode, tick_start, CAST(Price_fall_flag AS INTEGER) AS Price_fall_flag,
       CAST(Price_rise_flag AS INTEGER) AS Price_rise_flag FROM feat2
"""

PRICE_SHOCK_RATIO_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, Price_Shock FROM feat2"

PRICE_TREND_INTERACTION_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, Price_x_Trend FROM feat2"

MONTH_CYCLE_ENCODING_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, Month_sin, Month_cos FROM feat2"

TICKS_SINCE_LAST_SALE_SQL = "WITH " + TICK_FEATURES_CTE + "\nSELECT StockCode, tick_start, ticks_since_last_sale FROM feat2"

LOG_TARGET_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT StockCode, tick_start, target, ln(1 + target) AS y FROM feat2 WHERE target IS NOT NULL
"""

PRICE_CHANGE_EVENTS_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT StockCode, tick_start, prev_price AS old_price, Price AS new_price,
       CASE WHEN Price_fall_flag = 1 THEN 'fall' ELSE 'rise' END AS direction,
       Price_Shock AS ratio
FROM feat2 WHERE Price_fall_flag = 1 OR Price_rise_flag = 1
"""

PRODUCT_DEMAND_GAPS_SQL = "WITH " + TICK_FEATURES_CTE + """,
runs AS (
  SELECT StockCode, Quantity, ticks_since_last_sale,
         CASE WHEN Quantity = 0 AND coalesce(lag(Quantity) OVER (PARTITION BY StockCode ORDER BY tick_idx), 1) > 0
              THEN 1 ELSE 0 END AS run_start
  FROM feat2
)
SELECT StockCode, CAST(sum(run_start) AS BIGINT) AS gap_runs,
       CAST(max(ticks_since_last_sale) AS BIGINT) AS longest_gap,
       count(*) FILTER (WHERE Quantity = 0) / count(*) AS empty_share
FROM runs GROUP BY StockCode
"""

HOLIDAY_TICK_UPLIFT_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT CAST(Holiday_flag AS INTEGER) AS Holiday_flag, CAST(count(*) AS BIGINT) AS ticks,
       avg(Quantity) AS mean_quantity, avg(Unique_Customers) AS mean_unique_customers
FROM feat2 GROUP BY Holiday_flag
"""

FEATURE_MATRIX_TRAINING_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT """ + FEATURE_COLUMNS_SQL + """, ln(1 + target) AS y
FROM feat2 WHERE median_target > 1 AND target IS NOT NULL
"""

FEATURE_MATRIX_INFERENCE_SQL = "WITH " + TICK_FEATURES_CTE + """
SELECT """ + FEATURE_COLUMNS_SQL + """
FROM feat2 WHERE median_target > 1
"""

QUANTILE_CUT_DATE_SQL = """
SELECT 0.8 AS q, CAST(quantile_cont(invoice_date, 0.8) AS TIMESTAMP) AS cut_ts FROM retail_lines
"""

QUANTILE_TRAIN_SPLIT_SQL = """
WITH cut AS (SELECT quantile_cont(invoice_date, 0.8) AS cut_ts FROM retail_lines)
SELECT r.*, CASE WHEN r.invoice_date IS NULL THEN NULL
                 WHEN r.invoice_date <= cut.cut_ts THEN 'train' ELSE 'holdout' END AS split
FROM retail_lines r CROSS JOIN cut
"""
