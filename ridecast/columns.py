"""Column names shared by the operators.

These lists fix the names and the order of the station, weather and calendar
attributes that travel with rides, targets and model inputs.
"""

CITY_KEY = "city_key"
STATION_KEY = "station_key"
HOUR_START = "target_hour_start"
PANEL_KEYS = [CITY_KEY, STATION_KEY, HOUR_START]
STATION_KEYS = [CITY_KEY, STATION_KEY]

MISSING_CITY = "__missing_city__"
MISSING_STATION = "__missing_station__"
ALL_CITIES = "__all_cities__"

# Station location and point-of-interest attributes, in model order.
STATION_DOUBLE_ATTRS = [
    "start_lat",
    "start_lng",
    "bike_lane_length_500m",
    "park_area_500m",
    "distance_to_nearest_rail_station",
    "distance_to_city_center",
]
STATION_COUNT_ATTRS = [
    "university_count_1000m",
    "office_poi_count_1000m",
    "retail_poi_count_1000m",
    "restaurant_cafe_count_500m",
    "transit_stop_count_500m",
]
STATION_ATTRS = STATION_DOUBLE_ATTRS + STATION_COUNT_ATTRS

# Hourly weather of a city, copied onto each ride.
WEATHER = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "wind_speed_10m",
]

# Calendar attributes of a city-hour as carried by rides.
CALENDAR = ["date", "weekday", "weekend", "holiday", "holiday_name", "working_day"]
CALENDAR_FLAGS = ["weekend", "holiday", "working_day"]
RENAMED_FLAGS = {"weekend": "is_weekend", "holiday": "is_holiday", "working_day": "is_working_day"}

# Columns that only a ride has; they must never reach a targets table.
RIDE_ONLY = [
    "started_at",
    "ended_at",
    "end_station_id",
    "user_type",
    "usage_time_minutes",
    "distance_meters",
]

# Columns a public targets table must not carry.
BANNED_TARGET_COLUMNS = [
    "demand",
    "started_at",
    "ended_at",
    "end_station_id",
    "usage_time_minutes",
    "distance_meters",
    "user_type",
    "prediction",
    "predicted_demand",
]
REQUIRED_LABEL_COLUMNS = ["id", "city", "demand"]

CYCLICAL = ["hour_sin", "hour_cos", "weekday_sin", "weekday_cos"]

# Numeric model inputs in the order the tree sees them.
MODEL_NUMERIC_FEATURES = (
    CYCLICAL
    + ["is_weekend", "is_holiday", "is_working_day"]
    + ["start_lat", "start_lng"]
    + WEATHER
    + [c for c in STATION_ATTRS if c not in ("start_lat", "start_lng")]
    + ["stat_baseline_pred"]
)

LEADERBOARD_COLUMNS = [
    "model",
    "city",
    "n_rows",
    "mae",
    "rmse",
    "mean_true_demand",
    "mean_prediction",
    "negative_predictions_before_clipping",
]
OVERALL = "OVERALL"
