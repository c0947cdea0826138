"""Stock plans, outages, cold starts, model differences and drift on small rows made up for the tests."""

from datetime import datetime, timedelta
from math import sqrt

import pytest

from fixtures import ride, rides_frame
from ridecast.operators.cold_start import cold_start_predictions
from ridecast.operators.drift import feature_drift, value_counts
from ridecast.operators.export_quality import station_outages, wait_tradeoff
from ridecast.operators.keys import keyed_rides
from ridecast.operators.panel import grid_training
from ridecast.operators.scoring import model_differences
from ridecast.operators.stock import station_stock_plan
from ridecast.sources.tables import RIDES_SCHEMA

PANEL = "city_key string, station_key string, target_hour_start timestamp_ntz, demand bigint"
MONDAY = datetime(2026, 1, 5)


def panel(spark, rows):
    return spark.createDataFrame([(city, station, MONDAY + timedelta(hours=h), n) for city, station, h, n in rows], PANEL)


def test_stock_plan_follows_the_day_and_counts_repeated_rides_once(spark):
    at = lambda hour, minute=0: datetime(2026, 1, 1, hour, minute)
    rides = rides_frame(
        spark,
        [
            ride(0, "c", "1", 8, 0, end_station_id="2.0", ended_at=at(8, 30)),
            ride(1, "c", "1", 8, 0, end_station_id="2.0", ended_at=at(8, 30)),  # delivered again
            ride(2, "c", " 1", 9, 0, end_station_id="2", ended_at=at(9, 30)),
            ride(3, "c", "2", 10, 0, end_station_id="1", ended_at=at(9, 0)),  # ends before it starts: only the departure counts
            ride(4, "c", "2", 9, 30, end_station_id=None, ended_at=at(11)),
        ],
    )
    got = {r.station_key: tuple(r)[3:] for r in station_stock_plan(rides, [c for c in RIDES_SCHEMA.names if c != "row_seq"]).collect()}
    # Station 2: +1 at 8:30, unchanged at 9:30 (one in, one out), then -1.
    assert got == {"1": (2, 0, 2, 0), "2": (2, 2, 0, 1)}


def test_outages_need_a_busy_station(spark):
    week = 7 * 24
    busy = [("c", "busy", h + week * w, 0 if w == 1 and h in (8, 9) else 9) for w in range(3) for h in range(week)]
    quiet = [("c", "quiet", h, int(h % 24 == 0)) for h in range(week)]
    rows = station_outages(panel(spark, busy + quiet)).collect()
    # Usual demand of both hours is 6, as the empty week counts too.
    assert [tuple(r) for r in rows] == [("c", "busy", MONDAY + timedelta(hours=week + 8), MONDAY + timedelta(hours=week + 9), 2, 12.0)]


def test_cold_start_leaves_out_own_station_and_city(spark):
    fitted = panel(spark, [("a", "1", 8, 10), ("a", "2", 8, 4), ("b", "3", 8, 1), ("b", "3", 9, 5)])
    later = panel(spark, [("a", "1", 8 + 168, 7), ("b", "3", 9 + 168, 7), ("new", "9", 8 + 168, 7)])
    got = {(r.situation, r.city_key): r.prediction for r in cold_start_predictions(fitted, later).collect()}
    assert got == {
        ("new_station", "a"): 4.0,
        ("new_city", "a"): 1.0,
        ("new_station", "b"): 7.0,  # nobody else rides at 9: mean of all other rows
        ("new_city", "b"): 7.0,
        ("new_station", "new"): 5.0,
        ("new_city", "new"): 5.0,
    }
    alone = panel(spark, [("a", "1", 8, 10)])
    assert cold_start_predictions(alone, alone).count() == 0


def test_model_differences_treat_stations_as_clusters(spark):
    errors = {"x": [1.0, 1.0, 2.0, 5.0], "y": [2.0, 2.0, 3.0, 5.0], "z": [float("inf"), 0.0, 0.0, 0.0]}
    stations = ["1", "1", "2", "3"]
    rows = [(m, i, None if i == 3 else "c", stations[i], e) for m, es in errors.items() for i, e in enumerate(es)]
    scored = spark.createDataFrame(rows, "model string, id bigint, city string, start_station_id string, abs_error double")
    got = {(r.model_a, r.model_b, r.city): tuple(r)[3:] for r in model_differences(scored).collect()}
    assert len(got) == 9
    assert got["x", "y", "c"] == (3, 2, -1.0, 0.0, "x")
    assert got["x", "y", None] == (1, 1, 0.0, None, None)
    # Means differ by -0.75; station sums are off by -0.5, -0.25 and 0.75.
    expected = sqrt(3 / 2 * (0.25 + 0.0625 + 0.5625)) / 4
    assert got["x", "y", "OVERALL"][:3] == (4, 3, -0.75)
    assert got["x", "y", "OVERALL"][3] == pytest.approx(expected) and got["x", "y", "OVERALL"][4] == "x"
    assert got["x", "z", "OVERALL"] == (4, 3, None, None, None)
    assert model_differences(scored.filter("model = 'x'")).count() == 0


def test_drift_of_shifted_and_missing_values(spark):
    schema = "a double, b double"
    train = spark.createDataFrame([(1.0, None), (2.0, None), (float("nan"), 1.0), (2.0, 1.0)], schema)
    target = spark.createDataFrame([(2.0, None), (3.0, None)], schema)
    got = {r.feature: tuple(r)[1:] for r in feature_drift(value_counts(train, ["a", "b"]), value_counts(target, ["a", "b"])).collect()}
    assert got["a"] == pytest.approx((0.25, 0.0, 5 / 3, 2.5, 0.5))
    assert got["b"] == (0.5, 1.0, 1.0, None, None)
    same = feature_drift(value_counts(train, ["a"]), value_counts(train, ["a"])).first()
    assert same.ks == 0


def test_wait_tradeoff_has_a_row_for_cities_without_late_rides(spark):
    rides = rides_frame(spark, [ride(0, "a", "1", 8, 0), ride(1, "a", "1", 12, 0), ride(2, "b", "1", 10, 0), ride(3, "b", "1", 9, 0), ride(4, "b", "1", 12, 0)])
    got = sorted(tuple(r) for r in wait_tradeoff(keyed_rides(rides)).collect())
    assert got == [("a", 0, 0, 0, None), ("b", 0, 2, 0, 0.0), ("b", 2, 2, 1, 0.5), ("b", 3, 2, 2, 1.0)]


def test_training_grid_rows_are_not_shuffled(spark):
    demand = panel(spark, [("a", "1", 0, 2), ("a", "2", 5, 1), ("a", "1", 9, 3), ("b", "1", 5, 1)])
    got = sorted((r.city_key, r.station_key, r.target_hour_start.hour, r.demand) for r in grid_training(demand).collect())
    assert got == [("a", "1", 0, 2), ("a", "1", 5, 0), ("a", "1", 9, 3), ("a", "2", 0, 0), ("a", "2", 5, 1), ("a", "2", 9, 0), ("b", "1", 5, 1)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = grid_training(demand)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" in plan and "Exchange" not in plan[: plan.index("Generate explode")]
