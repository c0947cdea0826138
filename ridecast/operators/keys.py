"""Keying of rides: city key, station key and ride hour on every ride.

This is the shared first step of every panel job. It is a pure projection
(no shuffle), so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.columns import CITY_KEY, HOUR_START, STATION_KEY
from ridecast.functions.calendar import hour_of, weekday_of
from ridecast.functions.keys import add_station_key, city_key, floor_hour, ride_hour

STATION_COLUMN_CANDIDATES = ("start_station_id", "station_id")
VALID_MODES = ("error", "drop")


class InvalidRideHours(ValueError):
    """Raised when rides carry hours that cannot be read and the mode is ``error``."""


def _station_column(df: DataFrame, station_col: str | None) -> str:
    if station_col is not None:
        if station_col not in df.columns:
            raise ValueError(f"station column {station_col!r} is missing")
        return station_col
    for name in STATION_COLUMN_CANDIDATES:
        if name in df.columns:
            return name
    raise ValueError("rides need a station column (start_station_id or station_id)")


def hour_expression(df: DataFrame, hour_col: str = "hour_ts", start_col: str = "started_at"):
    """Ride hour of each row: ``hour_ts`` if that column exists, else ``started_at``.

    There is no per-row fallback: when ``hour_ts`` exists, a bad value stays bad.
    """
    if hour_col in df.columns:
        dtype = df.schema[hour_col].dataType
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            return floor_hour(F.col(hour_col).cast("timestamp_ntz"))
        return ride_hour(F.col(hour_col))
    if start_col in df.columns:
        dtype = df.schema[start_col].dataType
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            return floor_hour(F.col(start_col).cast("timestamp_ntz"))
        return ride_hour(F.col(start_col))
    raise ValueError(f"rides need a time column ({hour_col} or {start_col})")


def with_keys(
    rides: DataFrame,
    station_col: str | None = None,
    city_col: str = "city",
    hour_col: str = "hour_ts",
    start_col: str = "started_at",
    normalize_ids: bool = True,
) -> DataFrame:
    """All rides plus ``city_key``, ``station_key`` and ``target_hour_start`` (null when unreadable)."""
    station = _station_column(rides, station_col)
    ckey = city_key(F.col(city_col)) if city_col in rides.columns else F.lit("__all_cities__")
    out = rides.withColumns({CITY_KEY: ckey, HOUR_START: hour_expression(rides, hour_col, start_col)})
    if normalize_ids:
        return add_station_key(out, station, STATION_KEY)
    return out.withColumn(STATION_KEY, F.coalesce(F.col(station).cast("string"), F.lit("__missing_station__")))


def invalid_hour_rides(rides: DataFrame, **kwargs) -> DataFrame:
    """Rides whose hour cannot be read (null, empty, other text, impossible dates)."""
    return with_keys(rides, **kwargs).filter(F.col(HOUR_START).isNull())


def keyed_rides(rides: DataFrame, on_invalid: str = "drop", **kwargs) -> DataFrame:
    """Valid rides with keys and ride hour.

    ``on_invalid="error"`` counts unreadable hours first (one scan that reads
    only the hour column) and stops if there are any; ``"drop"`` leaves them out.
    """
    if on_invalid not in VALID_MODES:
        raise ValueError(f"on_invalid must be one of {VALID_MODES}, not {on_invalid!r}")
    keyed = with_keys(rides, **kwargs)
    if on_invalid == "error":
        bad = count_invalid_hours(rides, **kwargs)
        if bad:
            raise InvalidRideHours(f"{bad} rides have an hour that cannot be read")
    return keyed.filter(F.col(HOUR_START).isNotNull())


def count_invalid_hours(rides: DataFrame, **kwargs) -> int:
    """Number of rides whose hour cannot be read."""
    keyed = with_keys(rides, **kwargs)
    return keyed.select(F.count_if(F.col(HOUR_START).isNull()).alias("n")).first()["n"]


def station_hour_keys(rides: DataFrame, **kwargs) -> DataFrame:
    """One row per valid ride: ``row_seq`` and the three keys."""
    return keyed_rides(rides, **kwargs).select("row_seq", CITY_KEY, STATION_KEY, HOUR_START)


def station_id_map(rides: DataFrame, station_col: str = "start_station_id") -> DataFrame:
    """Each distinct raw station id (null included) with its station key."""
    raw = F.col(station_col).cast("string")
    return add_station_key(rides.select(raw.alias("raw_id")).distinct(), "raw_id", STATION_KEY)


def typed_rides(rides: DataFrame) -> DataFrame:
    """Training scan: valid rides with ``hour_ts`` as the floored ride hour, plus ``hour`` and ``weekday``.

    Unreadable hours are dropped, never repaired from ``started_at``; raw
    station ids stay text and repeated deliveries are kept.
    """
    ts = hour_expression(rides)
    out = rides.withColumn("hour_ts", ts).filter(F.col("hour_ts").isNotNull())
    out = out.withColumns({"weekday": weekday_of("hour_ts"), "hour": hour_of("hour_ts")})
    ordered = [c for c in rides.columns if c != "hour_ts"] + ["hour_ts", "hour"]
    return out.select(*ordered)
