"""Reference SQL (DuckDB) for the training-set jobs: augmentation, folds, baseline."""

from tickcast.plans.feature_sql import FEATURE_COLUMNS_SQL, TICK_FEATURES_CTE

# Training matrix as a CTE named fm.
TRAINING_MATRIX_CTE = TICK_FEATURES_CTE + """,
fm AS (
  SELECT """ + FEATURE_COLUMNS_SQL + """, ln(1 + target) AS y
  FROM feat2 WHERE median_target > 1 AND target IS NOT NULL
)"""

# Low / base / high scenario rows, stacked.
AUGMENTED_CTE = TRAINING_MATRIX_CTE + """,
scen AS (
  SELECT * FROM (VALUES ('low', 0, 8e-1, 1e0), ('base', 1, 1e0, 0e0), ('high', 2, 1.2e0, -1e0))
    AS v(scenario, scenario_idx, factor, sgn)
),
aug AS (
  SELECT StockCode, tick_start, Quantity, Revenue, Unique_Customers, Holiday_flag,
         CASE WHEN scenario = 'base' THEN Price ELSE Price * factor END AS Price,
         lag_1t, lag_2t, lag_3t, lag_4t, EWMA_Target,
         CASE WHEN scenario = 'base' THEN Price_vs_Avg ELSE Price_vs_Avg * factor END AS Price_vs_Avg,
         CASE WHEN scenario = 'base' THEN Price_x_Trend ELSE Price_x_Trend * factor END AS Price_x_Trend,
         Price_fall_flag, Price_rise_flag, Price_Shock, Month_sin, Month_cos, ticks_since_last_sale,
         y + sgn * ln(1.8e0) AS y, scenario, scenario_idx
  FROM fm CROSS JOIN scen
)"""

# Stacked position and expanding-window fold of every augmented row.
FOLDS_CTE = AUGMENTED_CTE + """,
pos AS (
  SELECT *, row_number() OVER (ORDER BY scenario_idx, tick_start, StockCode) - 1 AS position,
         count(*) OVER () AS n
  FROM aug
),
folded AS (
  SELECT *, n // 6 AS s,
         CASE WHEN n // 6 > 0 AND position >= n - 5 * (n // 6)
              THEN CAST((position - (n - 5 * (n // 6))) // (n // 6) + 1 AS INTEGER) END AS test_fold
  FROM pos
)"""

AUGMENTED_TRAINING_SET_SQL = "WITH " + AUGMENTED_CTE + """
SELECT * EXCLUDE (scenario_idx) FROM aug
"""

TIME_SERIES_FOLDS_SQL = "WITH " + FOLDS_CTE + """
SELECT StockCode, tick_start, scenario, CAST(position AS BIGINT) AS position,
       CAST(CASE WHEN test_fold <= 5 THEN test_fold END AS INTEGER) AS test_fold
FROM folded
"""

NAIVE_BASELINE_CV_SQL = "WITH " + FOLDS_CTE + """,
f AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS fold),
b AS (SELECT f.fold, (SELECT max(n) FROM folded) - (6 - f.fold) * (SELECT max(s) FROM folded) AS train_rows FROM f),
nv AS (SELECT b.fold, b.train_rows, folded.y AS naive FROM b JOIN folded ON folded.position = b.train_rows - 1)
SELECT nv.fold, CAST(nv.train_rows AS BIGINT) AS train_rows, CAST(count(*) AS BIGINT) AS test_rows, nv.naive,
       avg(abs((exp(t.y) - 1) - (exp(nv.naive) - 1))) AS mae
FROM nv JOIN folded t ON t.test_fold = nv.fold
GROUP BY nv.fold, nv.train_rows, nv.naive
"""

FOLD_MAE_SQL = "WITH " + FOLDS_CTE + """,
per AS (
  SELECT test_fold AS fold,
         avg(abs((exp(y) - 1) - (exp(greatest(ln(1 + lag_1t), 0)) - 1))) AS mae
  FROM folded WHERE test_fold BETWEEN 1 AND 5 GROUP BY test_fold
)
SELECT CAST(fold AS INTEGER) AS fold, mae FROM per
UNION ALL SELECT CAST(NULL AS INTEGER), avg(mae) FROM per
"""
