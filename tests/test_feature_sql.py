"""Feature jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest

from tests.compare import assert_same
from tickcast.plans import feature_jobs as J
from tickcast.plans import feature_sql as Q

CASES = [
    ("clean_transactions", Q.CLEAN_TRANSACTIONS_SQL),
    ("cleaning_rejects_by_reason", Q.CLEANING_REJECTS_BY_REASON_SQL),
    ("duplicate_transaction_lines", Q.DUPLICATE_TRANSACTION_LINES_SQL),
    ("history_cutoff", Q.HISTORY_CUTOFF_SQL),
    ("daily_product_sales", Q.DAILY_PRODUCT_SALES_SQL),
    ("top_products_by_revenue", Q.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("tick_demand", Q.TICK_DEMAND_SQL),
    ("tick_price_ffill", Q.TICK_PRICE_FFILL_SQL),
    ("tick_holiday_flag", Q.TICK_HOLIDAY_FLAG_SQL),
    ("next_tick_target", Q.NEXT_TICK_TARGET_SQL),
    ("product_target_median", Q.PRODUCT_TARGET_MEDIAN_SQL),
    ("rare_product_filter", Q.RARE_PRODUCT_FILTER_SQL),
    ("product_tick_summary", Q.PRODUCT_TICK_SUMMARY_SQL),
    ("demand_lags", Q.DEMAND_LAGS_SQL),
    ("demand_ewma", Q.DEMAND_EWMA_SQL),
    ("rolling_price_mean", Q.ROLLING_PRICE_MEAN_SQL),
    ("price_change_flags", Q.PRICE_CHANGE_FLAGS_SQL),
    ("price_shock_ratio", Q.PRICE_SHOCK_RATIO_SQL),
    ("price_trend_interaction", Q.PRICE_TREND_INTERACTION_SQL),
    ("month_cycle_encoding", Q.MONTH_CYCLE_ENCODING_SQL),
    ("ticks_since_last_sale", Q.TICKS_SINCE_LAST_SALE_SQL),
    ("log_target", Q.LOG_TARGET_SQL),
    ("price_change_events", Q.PRICE_CHANGE_EVENTS_SQL),
    ("product_demand_gaps", Q.PRODUCT_DEMAND_GAPS_SQL),
    ("holiday_tick_uplift", Q.HOLIDAY_TICK_UPLIFT_SQL),
    ("feature_matrix_training", Q.FEATURE_MATRIX_TRAINING_SQL),
    ("feature_matrix_inference", Q.FEATURE_MATRIX_INFERENCE_SQL),
    ("quantile_cut_date", Q.QUANTILE_CUT_DATE_SQL),
    ("quantile_train_split", Q.QUANTILE_TRAIN_SPLIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_job_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_job_matches_sql_odd(spark, odd_dir, name, sql):
    assert_same(getattr(J, name)(spark, odd_dir), sql, odd_dir)
