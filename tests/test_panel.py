"""Grids, windows, dimensions and the dataset build on six hand-made rides."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fixtures import six_rides
from ridecast.operators import dimensions, keys, panel, sampling
from ridecast.plans.dataset import BuildOptions, build_parts, labelled_panel


def _demand(spark):
    return panel.hourly_demand(keys.keyed_rides(six_rides(spark)))


def test_grid_sizes(spark):
    demand = _demand(spark)
    assert panel.grid_observed(demand).count() == 5
    assert panel.grid_full(demand).count() == 19
    assert [panel.grid_active(demand, 0, 0, m).count() for m in (1, 4, 72)] == [6, 11, 19]
    assert panel.grid_training(demand).count() == 10


def test_training_grid_without_normalisation(spark):
    keyed = keys.keyed_rides(six_rides(spark), normalize_ids=False)
    assert panel.grid_training(panel.hourly_demand(keyed)).count() == 13


def test_active_windows(spark):
    windows = panel.active_windows(_demand(spark), 0, 0, 4).collect()
    got = {r.station_key: (r.window_start.hour, r.window_end.hour) for r in windows}
    assert got == {"101": (8, 11), "9": (9, 12), "20": (12, 13), "station_303": (23, 23)}


def test_first_values(spark):
    keyed = keys.keyed_rides(six_rides(spark))
    first_non_null = {r.station_key: r.start_lat for r in dimensions.station_dimension(keyed).collect()}
    first_row = {r.station_key: r.start_lat for r in dimensions.first_row_dimension(keyed).collect()}
    assert first_non_null["101"] == 32.08
    assert first_row["101"] is None


def test_city_hour_weather_has_no_rows_for_empty_hours(spark):
    keyed = keys.keyed_rides(six_rides(spark))
    weather = {r.target_hour_start.hour: r.temperature_2m for r in dimensions.city_hour_weather(keyed).filter("city_key = 'city 1'").collect()}
    assert weather[8] == 15.0
    assert 9 not in weather and 11 not in weather and 12 not in weather


def test_dataset_build(spark):
    options = BuildOptions(min_hours=4, on_invalid="drop")
    built = labelled_panel(build_parts(six_rides(spark), options)).orderBy("id").collect()
    assert [r.id for r in built] == list(range(10))
    assert [r.station_key for r in built] == ["101"] * 4 + ["20"] * 2 + ["9"] * 4
    assert [r.demand for r in built] == [2, 0, 1, 0, 0, 1, 0, 1, 0, 0]
    assert built[0].start_station_id == "101"
    assert built[1].temperature_2m is None and built[0].temperature_2m == 15.0


@pytest.mark.parametrize("bad", [dict(before=-1), dict(after=-1), dict(min_hours=0)])
def test_bad_window_parameters(spark, bad):
    params = {"before": 0, "after": 0, "min_hours": 72, **bad}
    with pytest.raises(ValueError):
        panel.grid_active(_demand(spark), **params)


def test_bad_hours_and_caps(spark):
    demand = _demand(spark)
    with pytest.raises(ValueError):
        sampling.filter_target_hours(demand, [5, 24])
    with pytest.raises(ValueError):
        sampling.cap_eval_hours(demand, {"city 1": 0})
    with pytest.raises(ValueError):
        panel.build_grid(demand, "weekly")


def test_invalid_hours_stop_the_build(spark):
    bad = six_rides(spark).withColumn("hour_ts", F.when(F.col("row_seq") == 2, F.lit("2026-02-30 08:00:00")).otherwise(F.col("hour_ts")))
    with pytest.raises(keys.InvalidRideHours):
        build_parts(bad, BuildOptions())
    assert keys.count_invalid_hours(bad) == 1


def test_missing_columns_are_rejected(spark):
    rides = six_rides(spark)
    with pytest.raises(ValueError):
        build_parts(rides.drop("start_station_id"))
    with pytest.raises(ValueError):
        build_parts(rides.drop("hour_ts", "started_at"))


def test_cap_keeps_whole_hours(spark):
    demand = _demand(spark)
    grid = panel.grid_full(demand)
    capped = sampling.cap_eval_hours(grid, {"city 1": 2}, 42)
    hours = capped.filter("city_key = 'city 1'").groupBy("target_hour_start").count().collect()
    assert len(hours) == 2 and all(r["count"] == 3 for r in hours)
    assert capped.filter("city_key = 'city 2'").count() == grid.filter("city_key = 'city 2'").count()


def test_latest_rows_breaks_ties_by_city_then_station(spark):
    grid = panel.grid_training(_demand(spark))
    kept = sampling.latest_rows(grid, 3).collect()
    got = sorted((r.target_hour_start, r.city_key, r.station_key) for r in kept)
    assert got[-1] == (datetime(2026, 1, 1, 23), "city 2", "station_303")
    assert [r[2] for r in got if r[0] == datetime(2026, 1, 1, 13)] == ["101", "20"]
    assert len(got) == 3
    assert sampling.latest_rows(grid, 100).count() == grid.count()
