"""A row's own demand, and any later one, has no part in its history features."""

import random
from datetime import datetime, timedelta

import pytest
from ridecast.operators.baseline import LEVEL_KEYS
from ridecast.operators.history import past_only_baseline
from ridecast.operators.keys import keyed_rides
from ridecast.operators.panel import grid_training, hourly_demand

PANEL = "city_key string, station_key string, target_hour_start timestamp_ntz, demand bigint"


def rows():
    rng = random.Random(1)
    start = datetime(2026, 1, 5)
    hours = [start + timedelta(hours=h) for h in [*range(0, 60, 5), *range(168, 228, 5)]]
    return [(c, s, h, rng.randint(0, 3)) for h in hours for c, s in (("a", "1"), ("a", "2"), ("b", "1")) if rng.random() < 0.7]


def plain(panel):
    out = {}
    for c, s, t, _ in panel:
        own = {"city_key": c, "station_key": s, "hour": t.hour, "weekday": t.weekday()}
        past = [({"city_key": x[0], "station_key": x[1], "hour": x[2].hour, "weekday": x[2].weekday()}, x[3]) for x in panel if x[2] < t]
        means = {}
        for level, keys in LEVEL_KEYS.items():
            found = [d for k, d in past if all(k[x] == own[x] for x in keys)]
            if found:
                means[level] = sum(found) / len(found)
        level = min(means, default=None)
        out[c, s, t] = (means.get("L3"), level, means.get(level))
    return out


def found(spark, panel):
    table = past_only_baseline(spark.createDataFrame(panel, PANEL)).collect()
    return {(r.city_key, r.station_key, r.target_hour_start): (r.station_mean, r.level, r.baseline_pred) for r in table}


def test_means_of_earlier_hours(spark):
    panel = rows()
    expected, got = plain(panel), found(spark, panel)
    assert got.keys() == expected.keys()
    for key, (mean, level, pred) in expected.items():
        assert got[key] == (pytest.approx(mean), level, pytest.approx(pred))


def test_later_demand_changes_nothing(spark):
    panel = rows()
    cut = panel[len(panel) // 2][2]
    changed = [(c, s, t, d + 100 * (t >= cut)) for c, s, t, d in panel]
    before, after = found(spark, panel), found(spark, changed)
    assert all(before[k] == after[k] for k in before if k[2] <= cut) and before != after


def test_station_rows_are_dealt_over_a_fixed_number_of_partitions(spark):
    plan = past_only_baseline(spark.createDataFrame(rows(), PANEL))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
