"""Historical means as they stood before each panel row, so that no row sees its own demand.

A mean over all rows of a key contains the very demand that a model is to
learn. Here only earlier hours count. The three station levels are running
sums over the rows of one station, the other four are running sums over far
smaller tables: one row per city and hour, and one per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, PANEL_KEYS, STATION_KEYS
from ridecast.operators.baseline import LEVEL_KEYS, LEVELS, with_hour_weekday
from ridecast.session import spread


def _earlier(total: Column | str, count: Column | str, keys: list[str]) -> Column:
    """Mean over all rows of the same ``keys`` in earlier hours; null if there are none."""
    window = Window.partitionBy(*keys).orderBy(HOUR_START).rowsBetween(Window.unboundedPreceding, -1)
    return F.sum(total).over(window) / F.sum(count).over(window)


def past_only_baseline(panel: DataFrame) -> DataFrame:
    """Panel rows with ``station_mean``, ``level`` and ``baseline_pred`` from earlier hours only.

    ``panel`` has one row per station and hour, with its ``demand``; other
    columns are dropped. ``station_mean`` is the station's mean demand so far.
    ``baseline_pred`` is the mean of the first level (L1 to L7) that has earlier
    rows; a mean of 0 counts as found. Zeros take part in every mean. The first
    hour of all has nulls.
    """
    rows = with_hour_weekday(panel.select(*PANEL_KEYS, "demand"))
    stations = spread(rows, *STATION_KEYS).withColumns({level: _earlier("demand", F.lit(1), LEVEL_KEYS[level]) for level in ("L1", "L2", "L3")})

    # A key of these levels has many rows in one hour, so hours are added up first.
    sums = [F.sum("demand").alias("total"), F.count(F.lit(1)).alias("n")]
    city_hours = with_hour_weekday(panel.groupBy(CITY_KEY, HOUR_START).agg(*sums))
    hours = with_hour_weekday(city_hours.groupBy(HOUR_START).agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    city_hours = city_hours.select(CITY_KEY, HOUR_START, *[_earlier("total", "n", LEVEL_KEYS[level]).alias(level) for level in ("L4", "L5")])
    # One row per hour of the calendar, however many stations and cities there are.
    hours = hours.select(HOUR_START, *[_earlier("total", "n", LEVEL_KEYS[level]).alias(level) for level in ("L6", "L7")])

    found = stations.join(city_hours, [CITY_KEY, HOUR_START]).join(hours, HOUR_START)
    first = F.coalesce(*[F.when(F.col(level).isNotNull(), F.lit(level)) for level in LEVELS])
    return found.select(*PANEL_KEYS, "demand", F.col("L3").alias("station_mean"), first.alias("level"), F.coalesce(*LEVELS).alias("baseline_pred"))


def means_so_far(panel: DataFrame) -> DataFrame:
    """Panel rows with ``station_mean`` and ``city_mean``: mean demand in earlier hours, null in the first."""
    per_hour = panel.groupBy(CITY_KEY, HOUR_START).agg(F.sum("demand").alias("total"), F.count(F.lit(1)).alias("n"))
    cities = per_hour.select(CITY_KEY, HOUR_START, _earlier("total", "n", [CITY_KEY]).alias("city_mean"))
    return spread(panel, *STATION_KEYS).withColumn("station_mean", _earlier("demand", F.lit(1), STATION_KEYS)).join(cities, [CITY_KEY, HOUR_START])
