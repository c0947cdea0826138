"""Bikes and free docks that stations need to get through a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, STATION_KEY, STATION_KEYS
from ridecast.functions.keys import add_station_key, city_key


def station_stock_plan(rides: DataFrame, ride_columns: list[str]) -> DataFrame:
    """Per station and day: departures, arrivals, and the bikes and free docks it needed at midnight.

    Rides equal in all of ``ride_columns`` are one ride. A departure needs a
    start station, an arrival an end station and an end that is not before the
    start; a ride that lacks one still counts for the other. The station's
    stock is followed through the day from 0: its lowest point says how many
    bikes had to be there, its highest how many docks had to be free. Changes at
    one instant are added up first, so a busy station has at most one row an instant.
    """
    once = rides.select(*ride_columns).distinct()
    arrived = F.col("end_station_id").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    departed = F.col("start_station_id").isNotNull()
    both = [(F.when(departed, F.col("started_at")), "start_station_id", 1, 0), (F.when(arrived, F.col("ended_at")), "end_station_id", 0, 1)]
    events = F.array(*[F.struct(at.alias("at"), F.col(station).alias("station"), F.lit(n_out).alias("out"), F.lit(n_in).alias("in")) for at, station, n_out, n_in in both])
    moves = once.select(city_key("city").alias(CITY_KEY), F.inline(events)).filter("at IS NOT NULL")
    # The raw spellings are few, so ids are normalised after counting.
    counted = moves.groupBy(CITY_KEY, "station", "at").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    instants = add_station_key(counted, "station", STATION_KEY).groupBy(*STATION_KEYS, "at").agg(F.sum("out").alias("out"), F.sum("in").alias("in")).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy(*STATION_KEYS, "day").orderBy("at")
    stock = instants.withColumn("_stock", F.sum(F.col("in") - F.col("out")).over(so_far))
    return stock.groupBy(*STATION_KEYS, "day").agg(
        F.sum("out").alias("departures"),
        F.sum("in").alias("arrivals"),
        F.greatest(F.lit(0), -F.min("_stock")).cast("bigint").alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("_stock")).cast("bigint").alias("docks_needed"),
    )
