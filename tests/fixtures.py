"""Small hand-built inputs for the tests."""

from __future__ import annotations

from datetime import datetime

from ridecast.sources.tables import RIDES_SCHEMA


def rides_frame(spark, rows: list[dict]):
    """Rides with every declared column; missing values are null."""
    names = [f.name for f in RIDES_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RIDES_SCHEMA)


def ride(row_seq, city, station, hh, mm, **extra):
    ts = datetime(2026, 1, 1, hh, mm)
    out = {
        "row_seq": row_seq,
        "city": city,
        "start_station_id": station,
        "started_at": ts,
        "hour_ts": ts.strftime("%Y-%m-%d %H:%M:%S"),
        "date": ts.date(),
        "weekday": 3,
    }
    out.update(extra)
    return out


def six_rides(spark):
    """Six rides on Thursday 2026-01-01 with mixed station id forms."""
    return rides_frame(
        spark,
        [
            ride(0, "city 1", "101", 8, 5, start_lat=None, temperature_2m=15.0),
            ride(1, "city 1", "101.0", 8, 40, start_lat=32.08, temperature_2m=15.5),
            ride(2, "city 1", "101", 10, 10, start_lat=32.09, temperature_2m=17.0),
            ride(3, "city 1", "9", 10, 30, start_lat=32.10, temperature_2m=17.0),
            ride(4, "city 1", "20", 13, 0, start_lat=32.11, temperature_2m=19.0),
            ride(5, "city 2", "station_303", 23, 15, start_lat=31.78, temperature_2m=10.0),
        ],
    )
