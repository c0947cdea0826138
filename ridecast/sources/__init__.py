"""Sources and sinks: declared-schema readers for rides and evaluation tables, and writers."""

from ridecast.sources.sinks import write_single_file, write_table
from ridecast.sources.tables import (
    FORECASTS_SCHEMA,
    LABELS_SCHEMA,
    RIDES_SCHEMA,
    TARGETS_SCHEMA,
    WEATHER_FEED_SCHEMA,
    read_csv,
    read_parquet,
    read_rides_csv,
    read_table,
    table_path,
)

__all__ = [
    "FORECASTS_SCHEMA",
    "LABELS_SCHEMA",
    "RIDES_SCHEMA",
    "TARGETS_SCHEMA",
    "WEATHER_FEED_SCHEMA",
    "read_csv",
    "read_parquet",
    "read_rides_csv",
    "read_table",
    "table_path",
    "write_single_file",
    "write_table",
]
