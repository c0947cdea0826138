"""First-value dimensions taken from rides in export order.

Rides repeat station, weather and calendar attributes on every row. These
operators reduce them to one row per station, per city-hour or per hour.

* ``first_non_null`` dimensions take, per column separately, the value of the
  earliest ride (smallest ``row_seq``) where that column is non-null.
* ``first_row`` dimensions take the whole attribute row of the earliest ride,
  nulls included.

Both are ``min_by`` aggregates, which Spark computes partially on the map side,
so a hub station holding a large share of rides is reduced inside each task
before anything is shuffled. Only values of fixed size go into the aggregation
buffers: with text or structs in them, Spark would have to sort all rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridecast.columns import CALENDAR, CITY_KEY, HOUR_START, STATION_ATTRS, STATION_KEY, WEATHER


def first_non_null(df: DataFrame, keys: list[str], columns: list[str], order_col: str = "row_seq") -> DataFrame:
    """Per key, each column's value from the earliest row where it is non-null."""
    present = [c for c in columns if c in df.columns]
    texts = [c for c in present if isinstance(df.schema[c].dataType, StringType)]
    place = {c: F.when(F.col(c).isNotNull(), F.col(order_col)) for c in present}
    if texts:
        # Texts are grouped by first: few spellings per key are left to choose from.
        values = [F.min_by(c, place[c]).alias(f"_value_{c}") for c in present if c not in texts]
        df = df.groupBy(*keys, *[F.col(c).alias(f"_value_{c}") for c in texts]).agg(*values, *[F.min(place[c]).alias(f"_place_{c}") for c in present])
        aggs = [F.min_by(f"_value_{c}", f"_place_{c}").alias(c) for c in present]
    else:
        aggs = [F.min_by(c, place[c]).alias(c) for c in present]
    out = df.groupBy(*keys).agg(*aggs)
    missing = {c: F.lit(None) for c in columns if c not in present}
    return out.withColumns(missing).select(*keys, *columns) if missing else out.select(*keys, *columns)


def first_row(df: DataFrame, keys: list[str], columns: list[str], order_col: str = "row_seq") -> DataFrame:
    """Per key, the listed columns of the single earliest row, nulls included."""
    present = [c for c in columns if c in df.columns]
    out = df.groupBy(*keys).agg(*[F.min_by(c, order_col).alias(c) for c in present])
    missing = {c: F.lit(None) for c in columns if c not in df.columns}
    return out.withColumns(missing).select(*keys, *columns) if missing else out


def station_dimension(keyed: DataFrame) -> DataFrame:
    """One row per station: first non-null raw city, raw station id and each station attribute."""
    return first_non_null(keyed, [CITY_KEY, STATION_KEY], ["city", "start_station_id", *STATION_ATTRS])


def city_hour_weather(keyed: DataFrame) -> DataFrame:
    """One row per city-hour with rides: first non-null weather and calendar values."""
    return first_non_null(keyed, [CITY_KEY, HOUR_START], [*WEATHER, *CALENDAR])


def first_row_dimension(keyed: DataFrame) -> DataFrame:
    """Training-style station dimension: the station attributes of each station's first ride."""
    return first_row(keyed, [CITY_KEY, STATION_KEY], STATION_ATTRS)


def city_hour_first_weather(keyed: DataFrame) -> DataFrame:
    """Training weather: the weather columns of the first ride in each city-hour, nulls kept."""
    return first_row(keyed, [CITY_KEY, HOUR_START], WEATHER)


def hour_calendar(keyed: DataFrame) -> DataFrame:
    """Training calendar keyed by hour alone: flags of the first ride in that hour in any city."""
    return first_row(keyed, [HOUR_START], ["weekend", "holiday", "working_day"])
