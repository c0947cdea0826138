"""The streaming jobs resume after a stop and end equal to the batch results."""

import os
import tempfile

from fixtures import rides_frame, ride
from ridecast.operators import keys, panel
from ridecast.operators.weather import weather_feed_latest
from ridecast.sources.tables import WEATHER_FEED_SCHEMA
from ridecast.streaming.demand import hourly_demand_table, quarantined_rides, run_hourly_demand_stream
from ridecast.streaming.weather import current_weather, run_weather_stream


def test_demand_stream_resumes_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="ridecast-stream-")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    first = [ride(i, "city 1", "101" if i % 2 else "101.0", 8 + i % 3, 5) for i in range(6)]
    # A late ride for an early hour, a repeated delivery and an unreadable hour arrive in the second file.
    late = [ride(10, "city 1", "101", 8, 30), ride(11, "city 1", "101", 9, 5), {**ride(12, "city 1", "9", 9, 0), "hour_ts": "NaT"}]
    rides_frame(spark, first).coalesce(1).write.parquet(f"{landing}/a")
    run_hourly_demand_stream(spark, f"{landing}/*", sink, checkpoint)
    rides_frame(spark, late).coalesce(1).write.parquet(f"{landing}/b")
    run_hourly_demand_stream(spark, f"{landing}/*", sink, checkpoint)
    run_hourly_demand_stream(spark, f"{landing}/*", sink, checkpoint)
    streamed = hourly_demand_table(spark, sink, checkpoint)
    batch = panel.hourly_demand(keys.keyed_rides(rides_frame(spark, first + late)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert [r.row_seq for r in quarantined_rides(spark, sink, checkpoint).collect()] == [12]
    assert os.path.isdir(f"{checkpoint}/commits")


def test_a_batch_takes_a_file_for_every_core(spark):
    root = tempfile.mkdtemp(prefix="ridecast-stream-")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    rides_frame(spark, [ride(i, "city 1", "101", 8, i) for i in range(3)]).repartition(3, "row_seq").write.parquet(landing)
    run_hourly_demand_stream(spark, landing, sink, checkpoint)
    assert [r.demand for r in hourly_demand_table(spark, sink, checkpoint).collect()] == [3]
    assert [f for f in os.listdir(f"{sink}/counts") if f.startswith("batch=")] == ["batch=0"]


def test_weather_stream_keeps_latest_version(spark):
    from datetime import datetime

    root = tempfile.mkdtemp(prefix="ridecast-weather-")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    h = datetime(2026, 1, 5, 8)

    def row(city, temp, received):
        return (city, h, temp, None, None, None, None, None, None, None, received)

    newer = [row("city 1", 5.0, datetime(2026, 1, 6)), row("city 2", 1.0, datetime(2026, 1, 5, 9))]
    older = [row("city 1", 3.0, datetime(2026, 1, 5, 9)), row("city 1", 3.0, datetime(2026, 1, 5, 9))]
    spark.createDataFrame(newer, WEATHER_FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    run_weather_stream(spark, f"{landing}/*", sink, checkpoint)
    spark.createDataFrame(older, WEATHER_FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    run_weather_stream(spark, f"{landing}/*", sink, checkpoint)
    current = {r.city: r.temperature_2m for r in current_weather(spark, sink).collect()}
    assert current == {"city 1": 5.0, "city 2": 1.0}
    batch = weather_feed_latest(spark.createDataFrame(newer + older, WEATHER_FEED_SCHEMA)).drop("versions")
    assert current_weather(spark, sink).select(*batch.columns).exceptAll(batch).count() == 0


def test_weather_merged_before_a_failure_is_not_lost(spark):
    from datetime import datetime

    from ridecast.streaming.weather import _write_batch

    def rows(*found):
        return spark.createDataFrame([(c, datetime(2026, 1, d), t, *[None] * 7, datetime(2026, 2, r)) for c, d, t, r in found], WEATHER_FEED_SCHEMA)

    sink = tempfile.mkdtemp(prefix="ridecast-weather-")
    _write_batch(sink)(rows(("a", 5, 1.0, 1), ("a", 6, 2.0, 1)), 0)
    # The second batch failed after its merge, while the days were being replaced.
    rows(("a", 7, 3.0, 1), ("a", 6, 4.0, 2)).write.parquet(f"{sink}/merged/batch=1/attempt")
    _write_batch(sink)(rows(("a", 6, 4.0, 2)), 1)
    assert sorted((r.observed_at.day, r.temperature_2m) for r in current_weather(spark, sink).collect()) == [(5, 1.0), (6, 4.0), (7, 3.0)]
