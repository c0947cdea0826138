"""How sound a ride export is: repeated and late rides, station lifetimes and outages, weather coverage."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, STATION_KEYS, WEATHER
from ridecast.operators.baseline import with_hour_weekday
from ridecast.operators.panel import city_bounds


def repeated_deliveries(keyed: DataFrame, ride_columns: list[str]) -> DataFrame:
    """Per station: its rides, and how many of them equal an earlier one in all of ``ride_columns``."""
    alike = keyed.groupBy(*STATION_KEYS, *ride_columns).agg(F.count(F.lit(1)).alias("_n"))
    out = alike.groupBy(*STATION_KEYS).agg(F.sum("_n").alias("demand"), F.sum(F.col("_n") - 1).alias("repeated_rides"))
    return out.withColumn("repeated_share", F.col("repeated_rides") / F.col("demand"))


def station_lifetimes(demand: DataFrame) -> DataFrame:
    """First and last ride hour per station, and when it opened and closed.

    A station counts as closed before its first or after its last ride if it
    was silent there for longer than it ever was in between.
    """
    before = F.lag(HOUR_START).over(Window.partitionBy(*STATION_KEYS).orderBy(HOUR_START))
    gaps = demand.withColumn("_gap", F.timestamp_diff("HOUR", before, F.col(HOUR_START)))
    stations = gaps.groupBy(*STATION_KEYS).agg(
        F.min(HOUR_START).alias("first_hour"),
        F.max(HOUR_START).alias("last_hour"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap_hours"),
    )
    span = city_bounds(demand).select(CITY_KEY, F.col("first_hour").alias("_from"), F.col("last_hour").alias("_to"))
    opened = F.timestamp_diff("HOUR", F.col("_from"), F.col("first_hour")) > F.col("longest_gap_hours")
    closed = F.timestamp_diff("HOUR", F.col("last_hour"), F.col("_to")) > F.col("longest_gap_hours")
    start, end = F.when(opened, F.col("first_hour")).otherwise(F.col("_from")), F.when(closed, F.col("last_hour")).otherwise(F.col("_to"))
    return stations.join(span, CITY_KEY).select(
        *STATION_KEYS,
        "first_hour",
        "last_hour",
        "longest_gap_hours",
        F.when(opened, F.to_date("first_hour")).alias("opened_on"),
        F.when(closed, F.to_date("last_hour")).alias("closed_on"),
        (F.timestamp_diff("HOUR", start, end) + 1).alias("open_hours"),
    )


def _delays(keyed: DataFrame, order_col: str) -> DataFrame:
    """Rides (``_n``) per city and hours ``_behind`` the latest ride hour before them in the export; 0 if on time.

    The latest hour seen so far only changes where an hour appears for the
    first time. These places, at most one per calendar hour, divide the export
    into steps, so no running maximum over all rides is needed.
    """
    seen = keyed.groupBy(HOUR_START).agg(F.min(order_col).alias("at")).orderBy("at", F.desc(HOUR_START)).collect()
    steps = []
    for row in seen:
        if not steps or row[HOUR_START] > steps[-1][1]:
            steps.append((row["at"], row[HOUR_START]))
    latest = keyed.sparkSession.createDataFrame([(float(i), x) for i, (_, x) in enumerate(steps, 1)], "_step double, _latest timestamp_ntz")
    # The last edge keeps the list long enough for a table without rides.
    edges = [-float("inf"), *[float(at + 1) for at, _ in steps], *([] if steps else [0.0]), float("inf")]
    stepped = Bucketizer(splits=edges, inputCol=order_col, outputCol="_step").transform(keyed)
    counts = stepped.groupBy(CITY_KEY, HOUR_START, "_step").agg(F.count(F.lit(1)).alias("_n"))
    behind = F.greatest(F.lit(0), F.timestamp_diff("HOUR", F.col(HOUR_START), F.col("_latest")))
    return counts.join(latest, "_step", "left").groupBy(CITY_KEY, behind.alias("_behind")).agg(F.sum("_n").alias("_n"))


def late_arrivals(keyed: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Per city: how many rides come after a ride of a later hour, and by how many hours they are behind."""
    by_delay = _delays(keyed, order_col)
    of_city = Window.partitionBy(CITY_KEY)
    late = F.when(F.col("_behind") > 0, F.col("_n")).otherwise(0)
    by_delay = by_delay.withColumns({"_late": late, "_all_late": F.sum(late).over(of_city), "_through": F.sum(late).over(of_city.orderBy("_behind"))})
    reached = lambda percent: F.min(F.when((F.col("_late") > 0) & (100 * F.col("_through") >= percent * F.col("_all_late")), F.col("_behind")))
    return by_delay.groupBy(CITY_KEY).agg(
        F.sum("_n").alias("rides"),
        F.sum("_late").alias("late_rides"),
        (F.sum("_late") / F.sum("_n")).alias("late_share"),
        F.try_divide(F.sum(F.col("_late") * F.col("_behind")), F.sum("_late")).alias("mean_hours"),
        reached(50).alias("median_hours"),
        reached(95).alias("p95_hours"),
        F.max(F.when(F.col("_late") > 0, F.col("_behind"))).alias("max_hours"),
    )


def wait_tradeoff(keyed: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Per city and waiting time: how many of its late rides a stream that waits so long still counts.

    Waiting times are 0 and every delay that occurs in the city; between two of
    them nothing changes. Without late rides the share is null.
    """
    late = F.when(F.col("_behind") > 0, F.col("_n")).otherwise(0)
    # Each delay also adds an empty row at 0, so that every city has one there.
    pairs = [(F.col("_behind"), late), (F.lit(0), F.lit(0))]
    steps = F.inline(F.array(*[F.struct(wait.cast("bigint").alias("wait_hours"), n.cast("bigint").alias("_late")) for wait, n in pairs]))
    by_wait = _delays(keyed, order_col).select(CITY_KEY, steps).groupBy(CITY_KEY, "wait_hours").agg(F.sum("_late").alias("_late"))
    of_city = Window.partitionBy(CITY_KEY)
    counted, all_late = F.sum("_late").over(of_city.orderBy("wait_hours")), F.sum("_late").over(of_city)
    return by_wait.select(CITY_KEY, "wait_hours", all_late.alias("late_rides"), counted.alias("counted_rides")).withColumn("counted_share", F.try_divide("counted_rides", "late_rides"))


def station_outages(panel: DataFrame, chance: float = 0.001) -> DataFrame:
    """Stretches of hours without rides that a station's usual demand makes unlikely.

    ``panel`` has every hour of a station's window. Its usual demand is its mean
    at the same hour and weekday. If rides came independently at that rate, a
    stretch would stay empty with probability ``exp(-expected_rides)``; it is
    reported where this is below ``chance``. All steps keep the panel's
    partitioning by station.
    """
    of_station = Window.partitionBy(*STATION_KEYS)
    hour_of_week = Window.partitionBy(*STATION_KEYS, "hour", "weekday")
    rows = with_hour_weekday(panel).withColumn("_usual", F.avg("demand").over(hour_of_week))
    # Hours without rides between the same two rides form one stretch.
    rows = rows.withColumn("_stretch", F.count_if(F.col("demand") > 0).over(of_station.orderBy(HOUR_START)))
    stretches = rows.filter("demand = 0").groupBy(*STATION_KEYS, "_stretch").agg(
        F.min(HOUR_START).alias("first_hour"),
        F.max(HOUR_START).alias("last_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("_usual").alias("expected_rides"),
    )
    return stretches.filter(F.exp(-F.col("expected_rides")) < chance).drop("_stretch")


def weather_coverage(ride_weather: DataFrame, feed: DataFrame) -> DataFrame:
    """Per city: ride hours that the weather feed has, and those where its values differ from the rides' own."""
    of_feed = feed.select(F.col("city").alias(CITY_KEY), F.col("observed_at").alias(HOUR_START), F.struct(*WEATHER).alias("_feed"))
    both = ride_weather.join(of_feed, [CITY_KEY, HOUR_START], "left")
    pairs = [(F.col(c), F.col("_feed")[c]) for c in WEATHER]
    covered = F.col("_feed").isNotNull()
    differs = reduce(or_, [F.coalesce(a != b, F.lit(False)) for a, b in pairs])
    one_sided = covered & reduce(or_, [a.isNull() != b.isNull() for a, b in pairs])
    out = both.groupBy(CITY_KEY).agg(
        F.count(F.lit(1)).alias("ride_hours"),
        F.count_if(covered).alias("covered_hours"),
        F.count_if(differs).alias("differing_hours"),
        F.count_if(one_sided).alias("one_sided_hours"),
    )
    return out.select(
        CITY_KEY,
        "ride_hours",
        "covered_hours",
        (F.col("covered_hours") / F.col("ride_hours")).alias("covered_share"),
        "differing_hours",
        F.try_divide("differing_hours", "covered_hours").alias("differing_share"),
        "one_sided_hours",
    )
