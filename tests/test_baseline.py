"""Baseline levels and fallback on the training grid of the six hand-made rides."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fixtures import six_rides
from ridecast.operators import keys, panel
from ridecast.operators.baseline import Baseline, fold_of

CASES = [
    ("city 1", "101", 8, 3, "L1", 2.0),
    ("city 1", "9", 8, 3, "L1", 0.0),
    ("city 1", "101", 8, 4, "L2", 2.0),
    ("city 1", "101", 9, 3, "L3", 1.0),
    ("city 1", "999", 8, 3, "L4", 2 / 3),
    ("city 1", "999", 13, 4, "L5", 1 / 3),
    ("city 4", "1", 23, 3, "L6", 1.0),
    ("city 4", "1", 3, 0, "L7", 0.6),
    ("city 4", "1", None, None, "L7", 0.6),
]


def test_fallback_levels(spark):
    grid = panel.grid_training(panel.hourly_demand(keys.keyed_rides(six_rides(spark))))
    baseline = Baseline.fit(grid)
    rows = spark.createDataFrame(
        [(i, c, s, h, w) for i, (c, s, h, w, _, _) in enumerate(CASES)],
        "id long, city_key string, station_key string, hour int, weekday int",
    )
    got = {r.id: (r.level, r.baseline_pred) for r in baseline.predict(rows).collect()}
    for i, (_, _, _, _, level, pred) in enumerate(CASES):
        assert got[i][0] == level
        assert got[i][1] == pytest.approx(pred)


def test_level_laws(spark):
    grid = panel.grid_training(panel.hourly_demand(keys.keyed_rides(six_rides(spark))))
    tables = Baseline.fit(grid).tables
    n = grid.count()
    sums = {r.level: r.total for r in tables.groupBy("level").agg({"n_rows": "sum"}).withColumnRenamed("sum(n_rows)", "total").collect()}
    assert set(sums) == {f"L{k}" for k in range(1, 8)}
    assert all(v == n for v in sums.values())
    assert tables.filter("level = 'L7'").count() == 1


def test_one_pass_gives_the_baseline_of_every_cutoff(spark):
    start = datetime(2026, 1, 5)
    rows = [("a", s, start + timedelta(hours=h * step), h % (step + 2)) for s, step in (("1", 5), ("2", 11)) for h in range(60)]
    panel = spark.createDataFrame(rows, "city_key string, station_key string, target_hour_start timestamp_ntz, demand long")
    cutoffs = [start + timedelta(days=d) for d in (3, 6, 9)]
    asked = spark.createDataFrame([("a", "1", 5, 0), ("a", "2", 22, 3), ("a", "9", 1, 1), ("b", "1", 7, 6)], "city_key string, station_key string, hour int, weekday int")
    together = Baseline.fit_before(panel, cutoffs)
    for fold, cut in enumerate(cutoffs, 1):
        alone = Baseline.fit(panel.filter(F.col("target_hour_start") < F.lit(cut))).predict(asked)
        found = together.predict(asked.withColumn("fold", F.lit(fold))).select(alone.columns)
        assert sorted(found.collect()) == sorted(alone.collect())
    assert [r[0] for r in panel.select(fold_of(cutoffs).alias("fold")).distinct().orderBy("fold").collect()] == [0, 1, 2, 3]


def test_station_means_keep_all_partitions(spark):
    grid = panel.grid_training(panel.hourly_demand(keys.keyed_rides(six_rides(spark))))
    profile = Baseline.fit(grid).station_profile
    assert profile.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
