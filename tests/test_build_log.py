"""The dataset build reports the rides that it leaves out."""

import logging

from fixtures import ride, rides_frame
from ridecast.plans.dataset import BuildOptions, build_parts


def test_invalid_hours_are_counted_while_demand_is_written(spark, caplog):
    rows = [ride(0, "city 1", "1", 8, 5), ride(1, "city 1", "1", 9, 5, hour_ts="24:00"), ride(2, "city 1", "2", 9, 5, hour_ts=None)]
    with caplog.at_level(logging.INFO, logger="ridecast"):
        parts = build_parts(rides_frame(spark, rows), BuildOptions(on_invalid="drop"))
    assert "rides left out for an invalid hour: 2" in caplog.text
    assert parts.demand.count() == 1
