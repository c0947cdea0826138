"""Column expressions: key normalisation, ride hours, calendar and cyclical terms."""

from ridecast.functions.calendar import (
    cyclical_columns,
    date_of,
    hour_of,
    weekday_of,
    weekend_of,
)
from ridecast.functions.keys import add_station_key, city_key, ride_hour

__all__ = [
    "add_station_key",
    "city_key",
    "cyclical_columns",
    "date_of",
    "hour_of",
    "ride_hour",
    "weekday_of",
    "weekend_of",
]
