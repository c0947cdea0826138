"""Laws of the panels and ids on the smallest shared tables."""

from pyspark.sql import functions as F

from ridecast.operators import keys, panel, sampling
from ridecast.sources.tables import read_table


def _demand(spark, data_dir):
    return panel.hourly_demand(keys.keyed_rides(read_table(spark, f"{data_dir}/sf0.001", "rides")))


def test_demand_sums_to_valid_rides(spark, data_dir):
    rides = read_table(spark, f"{data_dir}/sf0.001", "rides")
    valid = keys.keyed_rides(rides).count()
    demand = _demand(spark, data_dir)
    for grid in (panel.grid_observed(demand), panel.grid_active(demand), panel.grid_full(demand), panel.grid_training(demand)):
        assert grid.agg(F.sum("demand")).first()[0] == valid


def test_grids_nest(spark, data_dir):
    demand = _demand(spark, data_dir)
    k = ["city_key", "station_key", "target_hour_start"]
    observed, active, full = panel.grid_observed(demand), panel.grid_active(demand), panel.grid_full(demand)
    assert observed.join(active, k, "left_anti").count() == 0
    assert active.join(full, k, "left_anti").count() == 0
    bounds = panel.city_bounds(demand)
    stations = demand.groupBy("city_key").agg(F.count_distinct("station_key").alias("n"))
    expected = bounds.join(stations, "city_key").agg(F.sum(F.col("n") * F.col("span_hours"))).first()[0]
    assert full.count() == expected


def test_ids_are_gap_free_and_partition_independent(spark, data_dir):
    grid = panel.grid_active(_demand(spark, data_dir))
    ids = sampling.stable_ids(grid)
    n = grid.count()
    assert ids.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (0, n - 1, n)
    other = sampling.stable_ids(grid.repartition(7, "target_hour_start"))
    k = ["city_key", "station_key", "target_hour_start", "id"]
    assert ids.select(*k).exceptAll(other.select(*k)).count() == 0
