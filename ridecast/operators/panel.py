"""Sparse demand and the zero-filled station-hour grids built from it.

``hourly_demand`` counts valid rides per (city_key, station_key, hour) with a
partial (map-side) aggregate, so the shuffle carries counts, not rides.

The grids are zero-filled without joining a dense key set to the demand:
sparse demand is repartitioned by station, a ``lead`` window finds each
observed hour's successor, and ``explode(sequence(...))`` emits the observed
hour with its count followed by the empty hours up to the next observation
(or to the end of the station's window). Each station's rows stay in one
partition, the dense grid is never shuffled, and its output keeps the
station partitioning, which later station-keyed windows and joins reuse. The
work per station is bounded by the hours in its window, so a hub station
with many rides costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, PANEL_KEYS, STATION_KEY, STATION_KEYS
from ridecast.functions.calendar import date_of, hour_of, weekday_of, weekend_of
from ridecast.session import spread

GRID_MODES = ("active_window", "full", "observed_only", "training")


def _one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def hourly_demand(keyed: DataFrame) -> DataFrame:
    """Rides per station-hour with at least one valid ride; repeated deliveries each count."""
    return keyed.groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("demand"))


def city_bounds(demand: DataFrame) -> DataFrame:
    """First and last ride hour of each city and the hours between them, inclusive."""
    return (
        demand.groupBy(CITY_KEY)
        .agg(F.min(HOUR_START).alias("first_hour"), F.max(HOUR_START).alias("last_hour"))
        .withColumn("span_hours", F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1)
    )


def station_activity(demand: DataFrame) -> DataFrame:
    """Per station: first and last ride hour, number of rides and of distinct hours with rides."""
    return demand.groupBy(*STATION_KEYS).agg(
        F.min(HOUR_START).alias("first_hour"),
        F.max(HOUR_START).alias("last_hour"),
        F.sum("demand").cast("bigint").alias("rides"),
        F.count(F.lit(1)).alias("active_hours"),
    )


def check_window_params(before: int, after: int, min_hours: int) -> None:
    if before < 0 or after < 0:
        raise ValueError("window buffers must not be negative")
    if min_hours < 1:
        raise ValueError("the minimum window must be at least one hour")


def _window_bounds(first: Column, last: Column, city_first: Column, city_last: Column, before: int, after: int, min_hours: int):
    """Buffer a station's observed span, pad it to ``min_hours``, then clip it to its city span."""
    lo = F.timestamp_add("HOUR", F.lit(-before), first)
    hi = F.timestamp_add("HOUR", F.lit(after), last)
    n = F.timestamp_diff("HOUR", lo, hi) + 1
    short = F.greatest(F.lit(0), F.lit(min_hours) - n)
    lo = F.timestamp_add("HOUR", -F.floor(short / 2).cast("int"), lo)
    hi = F.timestamp_add("HOUR", (short - F.floor(short / 2)).cast("int"), hi)
    return F.greatest(lo, city_first), F.least(hi, city_last)


def active_windows(demand: DataFrame, before: int = 0, after: int = 0, min_hours: int = 72) -> DataFrame:
    """Per station, its active hour window (see ``grid_active``)."""
    check_window_params(before, after, min_hours)
    activity = station_activity(demand)
    # One row per city: small by construction.
    bounds = F.broadcast(city_bounds(demand).select(CITY_KEY, "first_hour", "last_hour")
                         .withColumnsRenamed({"first_hour": "city_first", "last_hour": "city_last"}))
    joined = activity.join(bounds, CITY_KEY, "left")
    lo, hi = _window_bounds(F.col("first_hour"), F.col("last_hour"), F.col("city_first"), F.col("city_last"), before, after, min_hours)
    return joined.select(
        CITY_KEY,
        STATION_KEY,
        lo.alias("window_start"),
        hi.alias("window_end"),
    ).withColumn("window_hours", F.timestamp_diff("HOUR", F.col("window_start"), F.col("window_end")) + 1)


def _fill(demand: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Zero-fill each station's hours from ``lo`` to ``hi`` given its sparse demand rows.

    ``lo``/``hi`` may refer to ``_first``/``_last`` (the station's first and last
    observed hour) and ``city_first``/``city_last``. Every observed hour must lie
    in [lo, hi]; that holds for all grids here because windows only grow from
    the observed span and the city span contains every station's span.
    """
    by_station = Window.partitionBy(*STATION_KEYS).orderBy(HOUR_START)
    whole = by_station.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = demand.withColumns(
        {
            "_first": F.min(HOUR_START).over(whole),
            "_last": F.max(HOUR_START).over(whole),
            "_next": F.lead(HOUR_START).over(by_station),
        }
    )
    rows = rows.withColumns({"_lo": lo, "_hi": hi})
    start = F.when(F.col(HOUR_START) == F.col("_first"), F.col("_lo")).otherwise(F.col(HOUR_START))
    stop = F.when(F.col("_next").isNull(), F.col("_hi")).otherwise(F.col("_next") - _one_hour())
    filled = rows.select(
        CITY_KEY,
        STATION_KEY,
        F.col(HOUR_START).alias("_observed"),
        "demand",
        F.explode(F.sequence(start, stop, _one_hour())).alias(HOUR_START),
    )
    return filled.select(
        CITY_KEY,
        STATION_KEY,
        HOUR_START,
        F.when(F.col(HOUR_START) == F.col("_observed"), F.col("demand")).otherwise(F.lit(0)).cast("bigint").alias("demand"),
    )


def _with_city_bounds(demand: DataFrame) -> DataFrame:
    # One row per city: small by construction, so it is broadcast.
    bounds = (
        demand.groupBy(CITY_KEY)
        .agg(F.min(HOUR_START).alias("city_first"), F.max(HOUR_START).alias("city_last"))
    )
    return demand.join(F.broadcast(bounds), CITY_KEY)


def grid_full(demand: DataFrame) -> DataFrame:
    """Every station of a city times every hour of the city's ride span, zero-filled."""
    return _fill(_with_city_bounds(demand), F.col("city_first"), F.col("city_last"))


def grid_active(demand: DataFrame, before: int = 0, after: int = 0, min_hours: int = 72) -> DataFrame:
    """Each station's active-window hours, zero-filled with ride counts."""
    check_window_params(before, after, min_hours)
    lo, hi = _window_bounds(F.col("_first"), F.col("_last"), F.col("city_first"), F.col("city_last"), before, after, min_hours)
    return _fill(_with_city_bounds(demand), lo, hi)


def grid_observed(demand: DataFrame) -> DataFrame:
    """Only station-hours with at least one ride; no zero rows."""
    return demand.select(*PANEL_KEYS, F.col("demand").cast("bigint"))


def grid_training(demand: DataFrame) -> DataFrame:
    """Each station of a city times every hour in which the city had any ride, zero-filled.

    Station lifetimes are ignored and night hours kept. Each observed hour
    emits its part of the city's sorted list of ride hours: from itself up to
    the station's next observed hour. The list has at most one entry per
    calendar hour, and the rows that it makes are never joined or shuffled.
    """
    city_hours = demand.select(CITY_KEY, HOUR_START).distinct()
    places = city_hours.withColumn("_place", F.row_number().over(Window.partitionBy(CITY_KEY).orderBy(HOUR_START)))
    lists = city_hours.groupBy(CITY_KEY).agg(F.sort_array(F.collect_list(HOUR_START)).alias("_hours"))

    by_station = Window.partitionBy(*STATION_KEYS).orderBy(HOUR_START)
    rows = spread(demand.join(places, [CITY_KEY, HOUR_START]), *STATION_KEYS).withColumns(
        {"_start": F.when(F.lag("_place").over(by_station).isNull(), F.lit(1)).otherwise(F.col("_place")), "_next": F.lead("_place").over(by_station)}
    )
    length = F.coalesce("_next", F.size("_hours") + 1) - F.col("_start")
    filled = rows.join(lists, CITY_KEY).select(
        *STATION_KEYS, F.col(HOUR_START).alias("_observed"), "demand", F.explode(F.slice("_hours", F.col("_start"), length)).alias(HOUR_START)
    )
    count = F.when(F.col(HOUR_START) == F.col("_observed"), F.col("demand")).otherwise(F.lit(0))
    return filled.select(*PANEL_KEYS, count.cast("bigint").alias("demand"))


def build_grid(demand: DataFrame, mode: str = "active_window", before: int = 0, after: int = 0, min_hours: int = 72) -> DataFrame:
    """The zero-filled panel of one grid mode."""
    if mode == "active_window":
        return grid_active(demand, before, after, min_hours)
    if mode == "full":
        return grid_full(demand)
    if mode == "observed_only":
        return grid_observed(demand)
    if mode == "training":
        return grid_training(demand)
    raise ValueError(f"unknown grid mode {mode!r}; expected one of {GRID_MODES}")


def with_calendar(panel: DataFrame, keep_existing_weekend: bool = True) -> DataFrame:
    """Add hour, weekday (Monday 0), date and a weekend flag computed from the hour.

    An existing ``weekend`` column is kept as it is (nulls included).
    """
    cols = {"hour": hour_of(HOUR_START), "weekday": weekday_of(HOUR_START), "date": date_of(HOUR_START)}
    out = panel.withColumns(cols)
    if not (keep_existing_weekend and "weekend" in panel.columns):
        out = out.withColumn("weekend", weekend_of(F.col("weekday")))
    return out
