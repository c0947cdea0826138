"""Baseline forecasts for stations and cities as if they had no history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, STATION_KEYS
from ridecast.operators.baseline import level_one_sums, with_hour_weekday


def cold_start_predictions(fitted: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row twice: predicted without its own station's history, and without its whole city's.

    Both follow the levels of the baseline that are left: the rest of the city at
    the same hour and weekday, the rest at the same hour, then all cities alike.
    No model is fitted again: a mean without a station is the sum over all
    stations minus its own. ``situation`` is ``new_station`` or ``new_city``;
    rows for which nothing is left do not appear.
    """
    sums = level_one_sums(fitted)
    total = F.struct(F.sum("_sum").alias("sum"), F.sum("_n").alias("n"))
    grains = {
        "station_hour_weekday": [*STATION_KEYS, "hour", "weekday"],
        "station_hour": [*STATION_KEYS, "hour"],
        "station": STATION_KEYS,
        "city_hour_weekday": [CITY_KEY, "hour", "weekday"],
        "city_hour": [CITY_KEY, "hour"],
        "city": [CITY_KEY],
        "hour_weekday": ["hour", "weekday"],
    }
    rows = with_hour_weekday(rows)
    for name, keys in grains.items():
        rows = rows.join(sums.groupBy(*keys).agg(total.alias(name)), keys, "left")
    rows = rows.withColumn("everything", sums.select(total).scalar())

    def without(whole: str, part: str) -> Column:
        left = [F.col(whole)[x] - F.coalesce(F.col(part)[x], F.lit(0)) for x in ("sum", "n")]
        return F.try_divide(*left)

    new_station = F.coalesce(
        without("city_hour_weekday", "station_hour_weekday"),
        without("city_hour", "station_hour"),
        without("hour_weekday", "station_hour_weekday"),
        without("everything", "station"),
    )
    new_city = F.coalesce(without("hour_weekday", "city_hour_weekday"), without("everything", "city"))
    situations = {"new_station": new_station, "new_city": new_city}
    both = F.array(*[F.struct(F.lit(name).alias("situation"), made.alias("prediction")) for name, made in situations.items()])
    return rows.select(*STATION_KEYS, "demand", F.inline(both)).filter("prediction IS NOT NULL")
