"""Each job equals its reference SQL (run by DuckDB over the same tables)."""

import pytest

from compare import compare
from ridecast.plans import evaluation, modeling, panels
from ridecast.plans.reference_sql import REFERENCE_SQL

STREAMED = {"hourly_demand_stream", "weather_feed_stream"}
JOBS = {}
for name in REFERENCE_SQL:
    for module in (panels, evaluation, modeling):
        if name not in STREAMED and hasattr(module, name):
            JOBS[name] = getattr(module, name)
            break


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    problems = compare(JOBS[name](spark, tables), tables, REFERENCE_SQL[name])
    assert not problems, problems


@pytest.mark.parametrize("name", ["hourly_demand", "grid_active", "baseline_fallback", "metrics_by_city", "weather_feed_latest", "stable_ids", "repeated_delivery_audit", "station_lifetimes", "late_arrival_profile", "weather_feed_coverage", "latest_rows", "stream_wait_tradeoff", "station_outages", "station_stock_plan", "cold_start_backtest", "model_difference_test", "feature_drift"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    problems = compare(JOBS[name](spark, tables), tables, REFERENCE_SQL[name])
    assert not problems, problems
