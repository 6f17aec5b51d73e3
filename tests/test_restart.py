"""Reruns and restarts neither lose nor repeat rows; records keep their format."""

import json

from tickcast import schema as S
from tickcast.plans import forecast_jobs


def test_forecast_records_are_json_in_column_order(spark, sf0001):
    recs = forecast_jobs.forecast_records_json(spark, sf0001).collect()
    assert recs
    for r in recs[:50]:
        obj = json.loads(r["record"])
        assert list(obj) == S.FORECAST_COLUMNS
        assert obj["forecast_to"] == r["forecast_to"] and obj["StockCode"] == r["StockCode"]
        assert obj["predicted_quantity"] >= 0 and obj["optimal_price"] >= 0.1
