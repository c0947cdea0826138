"""Reference SQL (DuckDB dialect) for the deterministic jobs, used by the tests.

Each statement reads the tables as views named ``rides``, ``weather_hours``,
``target_rows``, ``target_labels`` and ``forecasts`` and states what its
job returns in plain joins, window functions and grouping sets, without the
generator and lookup-map techniques the Spark jobs use for scale.
Station ids are normalised through DOUBLE here, which is exact for ids
below 2^53.
"""

from __future__ import annotations

_STATION_KEY = """CASE
      WHEN {raw} IS NULL THEN '__missing_station__'
      WHEN regexp_full_match(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
           AND abs(TRY_CAST(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) < 9.2e18
        THEN CAST(CAST(TRY_CAST(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR)
      ELSE regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')
    END"""

_RIDE_HOUR = """CASE WHEN regexp_full_match(hour_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN date_trunc('hour', try_strptime(replace(hour_ts, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END"""

KEYED = f"""keyed AS (
  SELECT r.*,
    coalesce(city, '__missing_city__') AS city_key,
    {_STATION_KEY.format(raw="start_station_id")} AS station_key,
    {_RIDE_HOUR} AS target_hour_start
  FROM rides r
),
valid AS (SELECT * FROM keyed WHERE target_hour_start IS NOT NULL),
demand AS (
  SELECT city_key, station_key, target_hour_start, count(*) AS demand
  FROM valid GROUP BY ALL
),
bounds AS (
  SELECT city_key, min(target_hour_start) AS city_first, max(target_hour_start) AS city_last
  FROM demand GROUP BY city_key
),
activity AS (
  SELECT city_key, station_key, min(target_hour_start) AS first_hour, max(target_hour_start) AS last_hour,
         sum(demand) AS rides, count(*) AS active_hours
  FROM demand GROUP BY ALL
),
windows_raw AS (
  SELECT a.city_key, a.station_key, b.city_first, b.city_last,
         a.first_hour AS lo0, a.last_hour AS hi0,
         greatest(0, 72 - (CAST(epoch(a.last_hour) - epoch(a.first_hour) AS BIGINT) // 3600 + 1)) AS short
  FROM activity a JOIN bounds b USING (city_key)
),
windows AS (
  SELECT city_key, station_key,
         greatest(lo0 - to_hours(CAST(short // 2 AS BIGINT)), city_first) AS window_start,
         least(hi0 + to_hours(CAST(short - short // 2 AS BIGINT)), city_last) AS window_end
  FROM windows_raw
),
active AS (
  SELECT g.city_key, g.station_key, g.target_hour_start, coalesce(d.demand, 0) AS demand
  FROM (SELECT city_key, station_key, unnest(generate_series(window_start, window_end, INTERVAL 1 HOUR)) AS target_hour_start FROM windows) g
  LEFT JOIN demand d USING (city_key, station_key, target_hour_start)
),
stations AS (SELECT DISTINCT city_key, station_key FROM demand),
city_hours AS (SELECT DISTINCT city_key, target_hour_start FROM demand),
full_grid AS (
  SELECT s.city_key, s.station_key, h.target_hour_start, coalesce(d.demand, 0) AS demand
  FROM stations s
  JOIN (SELECT city_key, unnest(generate_series(city_first, city_last, INTERVAL 1 HOUR)) AS target_hour_start FROM bounds) h USING (city_key)
  LEFT JOIN demand d USING (city_key, station_key, target_hour_start)
),
training AS (
  SELECT s.city_key, s.station_key, h.target_hour_start, coalesce(d.demand, 0) AS demand
  FROM stations s JOIN city_hours h USING (city_key)
  LEFT JOIN demand d USING (city_key, station_key, target_hour_start)
),
daytime AS (SELECT * FROM active WHERE hour(target_hour_start) BETWEEN 6 AND 22),
capped_hours AS (
  SELECT city_key, target_hour_start FROM (
    SELECT city_key, target_hour_start,
           row_number() OVER (PARTITION BY city_key ORDER BY md5('42|' || city_key || '|' || strftime(target_hour_start, '%Y-%m-%d %H:%M:%S')), target_hour_start) AS rk
    FROM (SELECT DISTINCT city_key, target_hour_start FROM daytime WHERE city_key IN ('city 1', 'city 2', 'city 3'))
  ) WHERE rk <= CASE city_key WHEN 'city 1' THEN 300 WHEN 'city 2' THEN 300 WHEN 'city 3' THEN 200 END
),
capped AS (
  SELECT d.* FROM daytime d
  WHERE d.city_key NOT IN ('city 1', 'city 2', 'city 3')
     OR EXISTS (SELECT 1 FROM capped_hours c WHERE c.city_key = d.city_key AND c.target_hour_start = d.target_hour_start)
),
numbered AS (
  SELECT row_number() OVER (ORDER BY city_key, station_key, target_hour_start) - 1 AS id, *
  FROM capped
)"""

_FIRST_NON_NULL = "arg_min({c}, CASE WHEN {c} IS NOT NULL THEN row_seq END) AS {c}"
_STATION_ATTRS = [
    "start_lat", "start_lng", "bike_lane_length_500m", "park_area_500m", "distance_to_nearest_rail_station",
    "distance_to_city_center", "university_count_1000m", "office_poi_count_1000m", "retail_poi_count_1000m",
    "restaurant_cafe_count_500m", "transit_stop_count_500m",
]
_WEATHER = [
    "temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation", "rain", "snowfall",
    "cloud_cover", "wind_speed_10m",
]


def _first_non_null(cols: list[str]) -> str:
    return ",\n  ".join(_FIRST_NON_NULL.format(c=c) for c in cols)


STATION_DIM = f"""station_dim AS (
  SELECT city_key, station_key, {_first_non_null(["city", "start_station_id", *_STATION_ATTRS])}
  FROM valid GROUP BY city_key, station_key
),
city_hour_dim AS (
  SELECT city_key, target_hour_start, {_first_non_null([*_WEATHER, "date", "weekday", "weekend", "holiday", "holiday_name", "working_day"])}
  FROM valid GROUP BY city_key, target_hour_start
)"""

_HW = "CAST(hour(target_hour_start) AS INTEGER) AS hour, CAST(isodow(target_hour_start) - 1 AS INTEGER) AS weekday"

BASELINE = """levels AS (
  SELECT CASE GROUPING(city_key, station_key, hour, weekday)
           WHEN 0 THEN 'L1' WHEN 1 THEN 'L2' WHEN 3 THEN 'L3' WHEN 4 THEN 'L4' WHEN 5 THEN 'L5' WHEN 12 THEN 'L6' ELSE 'L7' END AS level,
         city_key, station_key, hour, weekday, avg(demand) AS mean_demand, count(*) AS n_rows
  FROM fit_rows
  GROUP BY GROUPING SETS ((city_key, station_key, hour, weekday), (city_key, station_key, hour), (city_key, station_key),
                          (city_key, hour, weekday), (city_key, hour), (hour, weekday), ())
)"""


def _fallback(rows: str) -> str:
    """Fallback prediction of ``rows`` (with city_key, station_key, hour, weekday) from ``levels``."""
    return f"""SELECT r.*,
    coalesce(l1.mean_demand, l2.mean_demand, l3.mean_demand, l4.mean_demand, l5.mean_demand, l6.mean_demand,
             (SELECT mean_demand FROM levels WHERE level = 'L7')) AS prediction,
    CASE WHEN l1.mean_demand IS NOT NULL THEN 'L1' WHEN l2.mean_demand IS NOT NULL THEN 'L2'
         WHEN l3.mean_demand IS NOT NULL THEN 'L3' WHEN l4.mean_demand IS NOT NULL THEN 'L4'
         WHEN l5.mean_demand IS NOT NULL THEN 'L5' WHEN l6.mean_demand IS NOT NULL THEN 'L6' ELSE 'L7' END AS level
  FROM {rows} r
  LEFT JOIN (SELECT * FROM levels WHERE level = 'L1') l1 ON l1.city_key = r.city_key AND l1.station_key = r.station_key AND l1.hour = r.hour AND l1.weekday = r.weekday
  LEFT JOIN (SELECT * FROM levels WHERE level = 'L2') l2 ON l2.city_key = r.city_key AND l2.station_key = r.station_key AND l2.hour = r.hour
  LEFT JOIN (SELECT * FROM levels WHERE level = 'L3') l3 ON l3.city_key = r.city_key AND l3.station_key = r.station_key
  LEFT JOIN (SELECT * FROM levels WHERE level = 'L4') l4 ON l4.city_key = r.city_key AND l4.hour = r.hour AND l4.weekday = r.weekday
  LEFT JOIN (SELECT * FROM levels WHERE level = 'L5') l5 ON l5.city_key = r.city_key AND l5.hour = r.hour
  LEFT JOIN (SELECT * FROM levels WHERE level = 'L6') l6 ON l6.hour = r.hour AND l6.weekday = r.weekday"""


TARGETS_KEYED = f"""targets_keyed AS (
  SELECT id, coalesce(city, '__missing_city__') AS city_key, {_STATION_KEY.format(raw="start_station_id")} AS station_key,
         CAST(hour(target_hour_start) AS INTEGER) AS hour, CAST(isodow(target_hour_start) - 1 AS INTEGER) AS weekday
  FROM target_rows
)"""

_TRAINING_FIT = f"fit_rows AS (SELECT city_key, station_key, demand, {_HW} FROM training)"

PASSING = """target_ids AS (SELECT DISTINCT id FROM target_rows WHERE id IS NOT NULL),
per_id AS (
  SELECT f.model, f.id, count(*) AS n, bool_or(t.id IS NOT NULL) AS known,
         count(*) FILTER (WHERE f.prediction IS NULL) AS n_null,
         count(*) FILTER (WHERE isnan(f.prediction)) AS n_nan,
         count(*) FILTER (WHERE isinf(f.prediction)) AS n_inf,
         count(*) FILTER (WHERE isfinite(f.prediction) AND f.prediction < 0) AS n_neg
  FROM forecasts f LEFT JOIN target_ids t ON t.id = f.id GROUP BY f.model, f.id
),
checks AS (
  SELECT model,
         (SELECT count(*) FROM target_ids) AS n_expected,
         CAST(sum(n) AS BIGINT) AS n_rows,
         (SELECT count(*) FROM target_ids) - count(*) FILTER (WHERE known) AS missing_ids,
         CAST(coalesce(sum(n) FILTER (WHERE NOT known), 0) AS BIGINT) AS foreign_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_ids,
         CAST(sum(n_null) AS BIGINT) AS null_predictions, CAST(sum(n_nan) AS BIGINT) AS nan_predictions,
         CAST(sum(n_inf) AS BIGINT) AS infinite_predictions, CAST(sum(n_neg) AS BIGINT) AS negative_predictions
  FROM per_id GROUP BY model
),
passing AS (
  SELECT model FROM checks
  WHERE missing_ids = 0 AND foreign_rows = 0 AND duplicate_ids = 0 AND null_predictions = 0 AND nan_predictions = 0
),
scored AS (
  SELECT f.model, l.id, l.city, l.start_station_id, l.target_hour_start, l.demand, f.prediction,
         greatest(0.0, f.prediction) AS prediction_clipped,
         abs(l.demand - greatest(0.0, f.prediction)) AS abs_error,
         (l.demand - greatest(0.0, f.prediction)) * (l.demand - greatest(0.0, f.prediction)) AS squared_error
  FROM target_labels l JOIN forecasts f ON f.id = l.id
  WHERE f.model IN (SELECT model FROM passing)
),
metrics AS (
  SELECT model, CASE WHEN GROUPING(city) = 1 THEN 'OVERALL' ELSE city END AS city,
         count(*) AS n_rows, avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse,
         avg(demand) AS mean_true_demand, avg(prediction_clipped) AS mean_prediction,
         CASE WHEN GROUPING(city) = 1 THEN count(*) FILTER (WHERE prediction < 0) END AS negative_predictions_before_clipping
  FROM scored GROUP BY GROUPING SETS ((model, city), (model))
)"""


_LATEST_FEED_BODY = """latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, observed_at ORDER BY received_at DESC) AS rk FROM weather_hours) WHERE rk = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = _with(KEYED)

REFERENCE_SQL: dict[str, str] = {
    "station_hour_keys": _BASE + "SELECT row_seq, city_key, station_key, target_hour_start FROM valid",
    "station_id_normalize": f"SELECT raw_id, {_STATION_KEY.format(raw='raw_id')} AS station_key FROM (SELECT DISTINCT start_station_id AS raw_id FROM rides)",
    "rides_time_quarantine": _BASE + "SELECT row_seq, hour_ts, started_at FROM keyed WHERE target_hour_start IS NULL",
    "hourly_demand": _BASE + "SELECT * FROM demand",
    "hourly_demand_stream": _BASE + "SELECT * FROM demand",
    "grid_observed": _BASE + "SELECT * FROM demand",
    "calendar_columns": _BASE
    + "SELECT city_key, station_key, target_hour_start, CAST(hour(target_hour_start) AS INTEGER) AS hour, "
    "CAST(isodow(target_hour_start) - 1 AS INTEGER) AS weekday, CAST(target_hour_start AS DATE) AS date, "
    "CAST(CASE WHEN isodow(target_hour_start) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend FROM demand",
    "station_dimension": _with(KEYED, STATION_DIM) + "SELECT * FROM station_dim",
    "city_hour_weather": _with(KEYED, STATION_DIM) + "SELECT * FROM city_hour_dim",
    "first_row_dimension": _BASE
    + "SELECT city_key, station_key, "
    + ", ".join(_STATION_ATTRS)
    + " FROM (SELECT *, row_number() OVER (PARTITION BY city_key, station_key ORDER BY row_seq) AS rk FROM valid) WHERE rk = 1",
    "city_bounds": _BASE
    + "SELECT city_key, city_first AS first_hour, city_last AS last_hour, "
    "CAST(epoch(city_last) - epoch(city_first) AS BIGINT) // 3600 + 1 AS span_hours FROM bounds",
    "station_activity": _BASE + "SELECT * FROM activity",
    "active_windows": _BASE
    + "SELECT city_key, station_key, window_start, window_end, "
    "CAST(epoch(window_end) - epoch(window_start) AS BIGINT) // 3600 + 1 AS window_hours FROM windows",
    "grid_full": _BASE + "SELECT * FROM full_grid",
    "grid_active": _BASE + "SELECT * FROM active",
    "grid_training": _BASE + "SELECT * FROM training",
    "daytime_target_hours": _BASE + "SELECT * FROM daytime",
    "cap_eval_hours": _BASE + "SELECT * FROM capped",
    "stable_ids": _BASE + "SELECT id, city_key, station_key, target_hour_start FROM numbered",
    "latest_rows": _BASE
    + "SELECT city_key, station_key, target_hour_start, demand FROM ("
    "SELECT *, row_number() OVER (ORDER BY target_hour_start DESC, city_key, station_key) AS rk FROM training) WHERE rk <= 2000000",
    "panel_profile": _BASE
    + f"""SELECT count(*) AS panel_rows, count(*) FILTER (WHERE demand = 0) AS zero_rows, count(*) FILTER (WHERE demand > 0) AS nonzero_rows,
  CAST(sum(demand) AS BIGINT) AS total_demand,
  count(DISTINCT (city_key, station_key, hour, weekday)) AS l1_entries, count(DISTINCT (city_key, station_key, hour)) AS l2_entries,
  count(DISTINCT (city_key, station_key)) AS l3_entries, count(DISTINCT (city_key, hour, weekday)) AS l4_entries,
  count(DISTINCT (city_key, hour)) AS l5_entries, count(DISTINCT (hour, weekday)) AS l6_entries
FROM (SELECT city_key, station_key, demand, {_HW} FROM training)""",
    "baseline_tables": _with(KEYED, _TRAINING_FIT, BASELINE) + "SELECT * FROM levels",
    "baseline_fallback": _with(KEYED, _TRAINING_FIT, BASELINE, TARGETS_KEYED)
    + f"SELECT id, level, prediction AS baseline_pred FROM ({_fallback('targets_keyed')})",
    "fallback_level_mix": _with(KEYED, _TRAINING_FIT, BASELINE, TARGETS_KEYED)
    + f"SELECT city_key, level, count(*) AS n_rows FROM ({_fallback('targets_keyed')}) GROUP BY ALL",
    "monthly_demand_shift": _BASE
    + "SELECT city_key, strftime(target_hour_start, '%Y-%m') AS month, count(*) AS n_rows, count(DISTINCT station_key) AS stations, "
    "avg(demand) AS mean_demand, avg(CASE WHEN demand = 0 THEN 1.0 ELSE 0.0 END) AS zero_share FROM active GROUP BY ALL",
    "holiday_calendar_conflicts": _with(KEYED, STATION_DIM)
    + """SELECT h.target_hour_start, h.holiday_cities, h.other_cities, c.training_holiday FROM (
  SELECT target_hour_start,
         coalesce(array_to_string(list_sort(list(DISTINCT city_key) FILTER (WHERE holiday = 1)), ','), '') AS holiday_cities,
         coalesce(array_to_string(list_sort(list(DISTINCT city_key) FILTER (WHERE holiday = 0)), ','), '') AS other_cities
  FROM city_hour_dim WHERE holiday IS NOT NULL GROUP BY target_hour_start HAVING count(DISTINCT holiday) > 1
) h LEFT JOIN (SELECT target_hour_start, holiday AS training_holiday FROM (SELECT *, row_number() OVER (PARTITION BY target_hour_start ORDER BY row_seq) AS rk FROM valid) WHERE rk = 1) c USING (target_hour_start)""",
    "cyclical_features": "SELECT id, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos, "
    "sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos FROM target_rows",
    "constant_forecast": "SELECT id, 100.0::DOUBLE AS prediction FROM target_rows",
    "scored_rows": _with(PASSING) + "SELECT * FROM scored",
    "metrics_by_city": _with(PASSING) + "SELECT * FROM metrics",
    "error_by_hour": _with(PASSING)
    + "SELECT model, CAST(hour(target_hour_start) AS INTEGER) AS hour, count(*) AS n_rows, avg(abs_error) AS mae, "
    "avg(demand) AS mean_true_demand, avg(prediction_clipped) AS mean_prediction FROM scored GROUP BY ALL",
    "station_errors": _with(PASSING)
    + "SELECT model, city, start_station_id, count(*) AS n_rows, CAST(sum(demand) AS BIGINT) AS total_demand, avg(abs_error) AS mae, "
    "avg(prediction_clipped - demand) AS bias FROM scored GROUP BY ALL",
    "best_model_per_city": _with(PASSING)
    + "SELECT city, arg_min(model, (mae, model)) AS model, min(mae) AS mae, count(*) AS n_models FROM metrics GROUP BY city",
    "submission_check": _with(PASSING)
    + """SELECT *, (missing_ids = 0 AND foreign_rows = 0 AND duplicate_ids = 0 AND null_predictions = 0 AND nan_predictions = 0) AS passes_lenient,
  (missing_ids = 0 AND foreign_rows = 0 AND duplicate_ids = 0 AND null_predictions = 0 AND nan_predictions = 0
   AND infinite_predictions = 0 AND negative_predictions = 0) AS passes_strict FROM checks""",
    "model_failure_report": _with(PASSING)
    + """SELECT model,
  CASE WHEN missing_ids > 0 THEN 'missing ids' WHEN foreign_rows > 0 THEN 'foreign ids' WHEN duplicate_ids > 0 THEN 'duplicate ids'
       WHEN null_predictions > 0 THEN 'null predictions' ELSE 'nan predictions' END AS reason,
  CASE WHEN missing_ids > 0 THEN missing_ids WHEN foreign_rows > 0 THEN foreign_rows WHEN duplicate_ids > 0 THEN duplicate_ids
       WHEN null_predictions > 0 THEN null_predictions ELSE nan_predictions END AS n_bad
FROM checks WHERE model NOT IN (SELECT model FROM passing)""",
    "model_evaluation": _with(PASSING)
    + """SELECT CAST(row_number() OVER (ORDER BY overall_mae, model, CASE WHEN city = 'OVERALL' THEN 'ZZZ_OVERALL' ELSE city END NULLS LAST) AS INTEGER) AS rank,
  model, city, n_rows, round_even(mae, 6) AS mae, round_even(rmse, 6) AS rmse, round_even(mean_true_demand, 6) AS mean_true_demand,
  round_even(mean_prediction, 6) AS mean_prediction, negative_predictions_before_clipping
FROM (SELECT *, max(CASE WHEN city = 'OVERALL' THEN mae END) OVER (PARTITION BY model) AS overall_mae FROM metrics)""",
    "id_audit": """WITH t AS (SELECT id, count(*) AS n FROM target_rows GROUP BY id), l AS (SELECT id, count(*) AS n FROM target_labels GROUP BY id)
SELECT *, (duplicate_target_ids = 0 AND duplicate_label_ids = 0 AND ids_only_in_targets = 0 AND ids_only_in_labels = 0) AS passes FROM (
SELECT (SELECT count(*) FROM target_rows) AS target_rows, (SELECT count(*) FROM target_labels) AS label_rows,
  (SELECT count(*) FROM t WHERE n > 1) AS duplicate_target_ids, (SELECT count(*) FROM l WHERE n > 1) AS duplicate_label_ids,
  (SELECT count(*) FROM t WHERE id IS NULL OR id NOT IN (SELECT id FROM l WHERE id IS NOT NULL)) AS ids_only_in_targets,
  (SELECT count(*) FROM l WHERE id IS NULL OR id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)) AS ids_only_in_labels)""",
    "tune_alpha": """WITH one AS (
  SELECT id, model, count(*) AS n, any_value(prediction) AS p FROM forecasts WHERE model IN ('gbt_blend_v3', 'hist_mean_v1') GROUP BY id, model
), rows AS (
  SELECT l.id, l.demand, t.p AS tree, b.p AS baseline FROM target_labels l
  JOIN one t ON t.id = l.id AND t.model = 'gbt_blend_v3' AND t.n = 1 AND isfinite(t.p)
  JOIN one b ON b.id = l.id AND b.model = 'hist_mean_v1' AND b.n = 1 AND isfinite(b.p)
), alphas AS (SELECT k / 20.0 AS alpha FROM range(21) r(k))
SELECT alpha, mae FROM (
  SELECT a.alpha, avg(abs(r.demand - greatest(0.0, a.alpha * r.tree + (1 - a.alpha) * r.baseline))) AS mae
  FROM alphas a, rows r GROUP BY a.alpha
) ORDER BY mae, alpha LIMIT 1""",
    "forecast_blend": _with(KEYED, _TRAINING_FIT, BASELINE, TARGETS_KEYED)
    + f"""SELECT t.id, CASE WHEN t.p IS NULL THEN NULL ELSE greatest(0.0, 1.0 * t.p + 0.0 * b.prediction) END AS prediction
FROM (SELECT id, any_value(prediction) AS p FROM forecasts WHERE model = 'gbt_blend_v3' GROUP BY id HAVING count(*) = 1) t
JOIN ({_fallback('targets_keyed')}) b ON b.id = t.id""",
    "eval_set_build": _with(KEYED, STATION_DIM)
    + """SELECT n.id, s.city, s.start_station_id, n.target_hour_start, n.demand FROM numbered n
LEFT JOIN station_dim s USING (city_key, station_key)""",
    "eval_targets": _with(KEYED, STATION_DIM)
    + f"""SELECT n.id, n.target_hour_start, s.city, s.start_station_id, {', '.join('s.' + c for c in _STATION_ATTRS)},
  {', '.join('w.' + c for c in _WEATHER)}, CAST(n.target_hour_start AS DATE) AS date,
  CAST(isodow(n.target_hour_start) - 1 AS INTEGER) AS weekday, w.weekend, w.holiday, w.holiday_name, w.working_day,
  n.target_hour_start AS hour_ts, CAST(hour(n.target_hour_start) AS INTEGER) AS hour
FROM numbered n LEFT JOIN station_dim s USING (city_key, station_key) LEFT JOIN city_hour_dim w USING (city_key, target_hour_start)""",
    "null_weather_leak_audit": _with(KEYED, STATION_DIM)
    + """SELECT w.temperature_2m IS NULL AS weather_missing, count(*) AS n_rows, avg(n.demand) AS mean_demand,
  avg(CASE WHEN n.demand = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM numbered n LEFT JOIN city_hour_dim w USING (city_key, target_hour_start) GROUP BY ALL""",
    "baseline_backtest": _with(
        KEYED,
        f"fit_rows AS (SELECT city_key, station_key, demand, {_HW} FROM active WHERE target_hour_start < TIMESTAMP '2026-02-09 00:00:00')",
        BASELINE,
        f"later AS (SELECT city_key, station_key, demand, {_HW} FROM active WHERE target_hour_start >= TIMESTAMP '2026-02-09 00:00:00')",
    )
    + f"""SELECT CASE WHEN GROUPING(city_key) = 1 THEN 'OVERALL' ELSE city_key END AS city, count(*) AS n_rows,
  avg(abs(demand - prediction)) AS mae, sqrt(avg((demand - prediction) * (demand - prediction))) AS rmse,
  avg(demand) AS mean_true_demand, avg(prediction) AS mean_prediction
FROM ({_fallback('later')}) GROUP BY GROUPING SETS ((city_key), ())""",
    "weather_feed_latest": "WITH " + _LATEST_FEED_BODY + """
SELECT l.city, l.observed_at, """ + ", ".join("l." + c for c in _WEATHER) + """, l.received_at, v.versions
FROM latest l JOIN (SELECT city, observed_at, count(DISTINCT received_at) AS versions FROM weather_hours GROUP BY ALL) v USING (city, observed_at)""",
}

_LATEST_FEED = _LATEST_FEED_BODY

REFERENCE_SQL["weather_feed_stream"] = (
    _with(_LATEST_FEED)
    + "SELECT city, observed_at, " + ", ".join(_WEATHER) + ", received_at FROM latest"
)
REFERENCE_SQL["targets_weather_backfill"] = (
    _with(_LATEST_FEED)
    + "SELECT t.id, "
    + ", ".join(f"coalesce(t.{c}, f.{c}) AS {c}" for c in _WEATHER)
    + ", CAST("
    + " + ".join(f"(CASE WHEN t.{c} IS NULL AND f.{c} IS NOT NULL THEN 1 ELSE 0 END)" for c in _WEATHER)
    + " AS INTEGER) AS filled_columns FROM target_rows t LEFT JOIN latest f ON f.city = t.city AND f.observed_at = t.target_hour_start"
)
REFERENCE_SQL["weekly_backtest"] = "\nUNION ALL\n".join(
    _with(
        KEYED,
        f"fit_rows AS (SELECT city_key, station_key, demand, {_HW} FROM active WHERE target_hour_start < TIMESTAMP '{cut}')",
        BASELINE,
        f"later AS (SELECT city_key, station_key, demand, {_HW} FROM active WHERE target_hour_start >= TIMESTAMP '{cut}' "
        f"AND target_hour_start < TIMESTAMP '{cut}' + INTERVAL 7 DAY)",
    ).replace("WITH ", "(WITH ", 1)
    + f"""SELECT TIMESTAMP '{cut}' AS fold_start, city_key, count(*) AS n_rows, avg(abs(demand - prediction)) AS mae,
  sqrt(avg((demand - prediction) * (demand - prediction))) AS rmse, avg(demand) AS mean_true_demand, avg(prediction) AS mean_prediction
FROM ({_fallback('later')}) GROUP BY city_key)"""
    for cut in ["2026-01-19 00:00:00", "2026-01-26 00:00:00", "2026-02-02 00:00:00", "2026-02-09 00:00:00", "2026-02-16 00:00:00"]
)

_EARLIER = "avg(demand) OVER (PARTITION BY {keys} ORDER BY target_hour_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS {level}"
_LEVEL_KEYS = {
    "L1": "city_key, station_key, hour, weekday",
    "L2": "city_key, station_key, hour",
    "L3": "city_key, station_key",
    "L4": "city_key, hour, weekday",
    "L5": "city_key, hour",
    "L6": "hour, weekday",
    "L7": "1",
}
REFERENCE_SQL["past_only_baseline"] = (
    _BASE
    + "SELECT city_key, station_key, target_hour_start, demand, L3 AS station_mean, CASE "
    + " ".join(f"WHEN {level} IS NOT NULL THEN '{level}'" for level in _LEVEL_KEYS)
    + f" END AS level, coalesce({', '.join(_LEVEL_KEYS)}) AS baseline_pred FROM (SELECT *, "
    + ", ".join(_EARLIER.format(keys=keys, level=level) for level, keys in _LEVEL_KEYS.items())
    + f" FROM (SELECT *, {_HW} FROM training))"
)

_RIDE_COLUMNS = [
    "row_seq", "city", "start_station_id", "started_at", "ended_at", "end_station_id", "user_type", "usage_time_minutes",
    "distance_meters", *_WEATHER, "date", "weekday", "weekend", "holiday", "holiday_name", "working_day", *_STATION_ATTRS,
]
_TEXT_HOUR = "strftime(target_hour_start, '%Y-%m-%d %H:%M:%S')"

REFERENCE_SQL["rides_typed_load"] = (
    _BASE
    + "SELECT "
    + ", ".join("CAST(isodow(target_hour_start) - 1 AS INTEGER) AS weekday" if c == "weekday" else c for c in _RIDE_COLUMNS)
    + ", target_hour_start AS hour_ts, CAST(hour(target_hour_start) AS INTEGER) AS hour FROM valid"
)

REFERENCE_SQL["probe_table"] = (
    _BASE
    + f"""SELECT id, city, start_station_id, {_TEXT_HOUR} AS target_hour_start, {', '.join(_STATION_ATTRS)}, {', '.join(_WEATHER)},
  holiday, holiday_name, working_day, {_TEXT_HOUR} AS hour_ts, CAST(hour(target_hour_start) AS INTEGER) AS hour,
  CAST(isodow(target_hour_start) - 1 AS INTEGER) AS weekday, strftime(target_hour_start, '%Y-%m-%d') AS date,
  CAST(CASE WHEN isodow(target_hour_start) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend
FROM (
  SELECT *, row_number() OVER (ORDER BY city NULLS LAST, start_station_id NULLS LAST, target_hour_start) - 1 AS id
  FROM (SELECT city, start_station_id, target_hour_start, {_first_non_null([*_STATION_ATTRS, *_WEATHER, "holiday", "holiday_name", "working_day"])}
        FROM valid GROUP BY city, start_station_id, target_hour_start)
) WHERE id < 128"""
)

REFERENCE_SQL["join_cardinality_audit"] = (
    _with(KEYED, STATION_DIM)
    + """, parts AS (
  SELECT 'station' AS join_name,
    (SELECT count(*) FROM (SELECT 1 FROM station_dim GROUP BY city_key, station_key HAVING count(*) > 1)) AS duplicate_right_keys,
    (SELECT count(*) FROM capped c LEFT JOIN station_dim s USING (city_key, station_key)) AS output_rows
  UNION ALL
  SELECT 'city_hour',
    (SELECT count(*) FROM (SELECT 1 FROM city_hour_dim GROUP BY city_key, target_hour_start HAVING count(*) > 1)),
    (SELECT count(*) FROM capped c LEFT JOIN city_hour_dim w USING (city_key, target_hour_start))
  UNION ALL
  SELECT 'demand',
    (SELECT count(*) FROM (SELECT 1 FROM demand GROUP BY city_key, station_key, target_hour_start HAVING count(*) > 1)),
    (SELECT count(*) FROM capped c LEFT JOIN demand d USING (city_key, station_key, target_hour_start))
)
SELECT join_name, (SELECT count(*) FROM capped) AS grid_rows, duplicate_right_keys, output_rows,
  duplicate_right_keys = 0 AND output_rows = (SELECT count(*) FROM capped) AS passes FROM parts"""
)

_HOURS_BETWEEN = "CAST(epoch({b}) - epoch({a}) AS BIGINT) // 3600"
_DIFFERS = " OR ".join(f"coalesce(r.{c} <> f.{c}, false)" for c in _WEATHER)
_ONE_SIDED = " OR ".join(f"(r.{c} IS NULL) <> (f.{c} IS NULL)" for c in _WEATHER)

REFERENCE_SQL |= {
    "repeated_delivery_audit": _BASE
    + f""", copies AS (
  SELECT city_key, station_key, row_number() OVER (PARTITION BY {", ".join(c for c in _RIDE_COLUMNS if c != "row_seq")} ORDER BY row_seq) > 1 AS again FROM valid
)
SELECT city_key, station_key, count(*) AS demand, count(*) FILTER (again) AS repeated_rides,
  count(*) FILTER (again) / count(*) AS repeated_share FROM copies GROUP BY ALL""",
    "station_lifetimes": _BASE
    + f""", gaps AS (
  SELECT *, {_HOURS_BETWEEN.format(a="lag(target_hour_start) OVER (PARTITION BY city_key, station_key ORDER BY target_hour_start)", b="target_hour_start")} AS gap FROM demand
), silent AS (
  SELECT a.city_key, a.station_key, a.first_hour, a.last_hour, b.city_first, b.city_last, coalesce(max(gap), 0) AS longest
  FROM gaps JOIN activity a USING (city_key, station_key) JOIN bounds b USING (city_key) GROUP BY ALL
), judged AS (
  SELECT *, {_HOURS_BETWEEN.format(a="city_first", b="first_hour")} > longest AS opened, {_HOURS_BETWEEN.format(a="last_hour", b="city_last")} > longest AS closed FROM silent
)
SELECT city_key, station_key, first_hour, last_hour, longest AS longest_gap_hours,
  CASE WHEN opened THEN CAST(first_hour AS DATE) END AS opened_on, CASE WHEN closed THEN CAST(last_hour AS DATE) END AS closed_on,
  {_HOURS_BETWEEN.format(a="CASE WHEN opened THEN first_hour ELSE city_first END", b="CASE WHEN closed THEN last_hour ELSE city_last END")} + 1 AS open_hours
FROM judged""",
    "late_arrival_profile": _BASE
    + f""", so_far AS (
  SELECT city_key, target_hour_start, max(target_hour_start) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM valid
), delays AS (SELECT city_key, {_HOURS_BETWEEN.format(a="target_hour_start", b="latest")} AS behind FROM so_far),
late AS (
  SELECT city_key, behind, row_number() OVER (PARTITION BY city_key ORDER BY behind) AS nth, count(*) OVER (PARTITION BY city_key) AS n FROM delays WHERE behind > 0
), late_by_city AS (
  SELECT city_key, count(*) AS late_rides, avg(behind) AS mean_hours, min(behind) FILTER (100 * nth >= 50 * n) AS median_hours,
    min(behind) FILTER (100 * nth >= 95 * n) AS p95_hours, max(behind) AS max_hours FROM late GROUP BY ALL
)
SELECT city_key, r.rides, coalesce(late_rides, 0) AS late_rides, coalesce(late_rides, 0) / r.rides AS late_share, mean_hours, median_hours, p95_hours, max_hours
FROM (SELECT city_key, count(*) AS rides FROM valid GROUP BY ALL) r LEFT JOIN late_by_city USING (city_key)""",
    "weather_feed_coverage": _with(KEYED, STATION_DIM, _LATEST_FEED_BODY)
    + f"""SELECT r.city_key, count(*) AS ride_hours, count(f.observed_at) AS covered_hours, count(f.observed_at) / count(*) AS covered_share,
  count(*) FILTER ({_DIFFERS}) AS differing_hours, count(*) FILTER ({_DIFFERS}) / nullif(count(f.observed_at), 0) AS differing_share,
  count(*) FILTER (f.observed_at IS NOT NULL AND ({_ONE_SIDED})) AS one_sided_hours
FROM city_hour_dim r LEFT JOIN latest f ON f.city = r.city_key AND f.observed_at = r.target_hour_start GROUP BY ALL""",
}

_EXPORT_DELAYS = """so_far AS (
  SELECT city_key, target_hour_start, max(target_hour_start) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM valid
), late AS (
  SELECT city_key, CAST(epoch(latest) - epoch(target_hour_start) AS BIGINT) // 3600 AS behind FROM so_far WHERE latest > target_hour_start
)"""
_FLAGS = {"is_weekend": "weekend", "is_holiday": "holiday", "is_working_day": "working_day"}
_TRAINING_ATTRS = f"""first_rides AS (
  SELECT city_key, station_key, {", ".join(f"arg_min({{'v': {c}}}, row_seq).v AS {c}" for c in _STATION_ATTRS)} FROM valid GROUP BY ALL
), first_weather AS (
  SELECT city_key, target_hour_start, {", ".join(f"arg_min({{'v': {c}}}, row_seq).v AS {c}" for c in _WEATHER)} FROM valid GROUP BY ALL
), first_calendar AS (
  SELECT target_hour_start, {", ".join(f"arg_min({{'v': {c}}}, row_seq).v AS {flag}" for flag, c in _FLAGS.items())} FROM valid GROUP BY ALL
), learned AS (
  SELECT * FROM training LEFT JOIN first_rides USING (city_key, station_key) LEFT JOIN first_weather USING (city_key, target_hour_start)
    LEFT JOIN first_calendar USING (target_hour_start)
)"""


def _long(feature: str) -> str:
    column = _FLAGS.get(feature, feature)
    return (
        f"SELECT '{feature}' AS feature, CAST({feature} AS DOUBLE) AS value, 1 AS train, 0 AS target FROM learned"
        f" UNION ALL SELECT '{feature}', CAST({column} AS DOUBLE), 0, 1 FROM target_rows"
    )


REFERENCE_SQL |= {
    "stream_wait_tradeoff": _BASE
    + f""", {_EXPORT_DELAYS}, waits AS (SELECT DISTINCT city_key, 0 AS wait_hours FROM valid UNION SELECT city_key, behind FROM late)
SELECT w.city_key, w.wait_hours, count(l.behind) AS late_rides, count(*) FILTER (l.behind <= w.wait_hours) AS counted_rides,
  count(*) FILTER (l.behind <= w.wait_hours) / nullif(count(l.behind), 0) AS counted_share
FROM waits w LEFT JOIN late l USING (city_key) GROUP BY ALL""",
    "station_outages": _BASE
    + f""", usual AS (
  SELECT *, avg(demand) OVER (PARTITION BY city_key, station_key, hour, weekday) AS usual FROM (SELECT *, {_HW} FROM active)
), numbered_hours AS (
  SELECT *, target_hour_start - to_hours(row_number() OVER (PARTITION BY city_key, station_key ORDER BY target_hour_start)) AS stretch FROM usual WHERE demand = 0
)
SELECT city_key, station_key, min(target_hour_start) AS first_hour, max(target_hour_start) AS last_hour, count(*) AS hours, sum(usual) AS expected_rides
FROM numbered_hours GROUP BY city_key, station_key, stretch HAVING exp(-sum(usual)) < 0.001""",
    "station_stock_plan": f"""WITH once AS (SELECT DISTINCT {", ".join(["hour_ts", *(c for c in _RIDE_COLUMNS if c != "row_seq")])} FROM rides),
moves AS (
  SELECT coalesce(city, '__missing_city__') AS city_key, {_STATION_KEY.format(raw="start_station_id")} AS station_key, started_at AS moment, 1 AS departed, 0 AS arrived
  FROM once WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT coalesce(city, '__missing_city__'), {_STATION_KEY.format(raw="end_station_id")}, ended_at, 0, 1
  FROM once WHERE end_station_id IS NOT NULL AND ended_at >= started_at
), stock AS (
  SELECT *, sum(arrived - departed) OVER (PARTITION BY city_key, station_key, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS bikes FROM moves
)
SELECT city_key, station_key, CAST(moment AS DATE) AS day, sum(departed) AS departures, sum(arrived) AS arrivals,
  greatest(0, max(-bikes)) AS bikes_needed, greatest(0, max(bikes)) AS docks_needed
FROM stock GROUP BY ALL""",
    # Leaves a station's or city's rows out one scored key at a time, by comparing names instead of subtracting sums.
    "cold_start_backtest": _BASE
    + f""", fit AS (SELECT city_key, station_key, {_HW}, sum(demand) AS total, count(*) AS n FROM active WHERE target_hour_start < TIMESTAMP '2026-02-09' GROUP BY ALL),
later AS (SELECT city_key, station_key, demand, {_HW} FROM active WHERE target_hour_start >= TIMESTAMP '2026-02-09'),
unseen AS (
  SELECT k.*, s.situation,
    sum(total) FILTER (f.city_key = k.city_key AND f.hour = k.hour AND f.weekday = k.weekday) / sum(n) FILTER (f.city_key = k.city_key AND f.hour = k.hour AND f.weekday = k.weekday) AS l4,
    sum(total) FILTER (f.city_key = k.city_key AND f.hour = k.hour) / sum(n) FILTER (f.city_key = k.city_key AND f.hour = k.hour) AS l5,
    sum(total) FILTER (f.hour = k.hour AND f.weekday = k.weekday) / sum(n) FILTER (f.hour = k.hour AND f.weekday = k.weekday) AS l6,
    sum(total) / sum(n) AS l7
  FROM (SELECT DISTINCT city_key, station_key, hour, weekday FROM later) k
  CROSS JOIN (VALUES ('new_station'), ('new_city')) s(situation)
  JOIN fit f ON f.city_key <> k.city_key OR (s.situation = 'new_station' AND f.station_key <> k.station_key)
  GROUP BY ALL
)
SELECT situation, city_key, count(*) AS n_rows, avg(abs(demand - p)) AS mae, sqrt(avg((demand - p) * (demand - p))) AS rmse, avg(demand) AS mean_true_demand, avg(p) AS mean_prediction
FROM (SELECT *, coalesce(l4, l5, l6, l7) AS p FROM later JOIN unseen USING (city_key, station_key, hour, weekday)) GROUP BY ALL""",
    "model_difference_test": _with(PASSING)
    + """, pairs AS (
  SELECT a.model AS model_a, b.model AS model_b, a.city AS label_city, a.start_station_id, a.abs_error - b.abs_error AS d, isinf(a.abs_error) OR isinf(b.abs_error) AS infinite
  FROM scored a JOIN scored b ON a.id = b.id AND a.model < b.model
), scoped AS (SELECT *, label_city AS city, false AS total FROM pairs UNION ALL SELECT *, 'OVERALL', true FROM pairs),
centred AS (SELECT *, avg(d) OVER w AS mean_d, count(*) OVER w AS n, bool_or(infinite) OVER w AS unusable FROM scoped WINDOW w AS (PARTITION BY model_a, model_b, city, total)),
stations_off AS (
  SELECT model_a, model_b, city, total, n, mean_d, unusable, sum(d - mean_d) AS s FROM centred
  GROUP BY model_a, model_b, city, total, n, mean_d, unusable, label_city, start_station_id
), summary AS (
  SELECT model_a, model_b, city, n AS n_rows, count(*) AS stations, CASE WHEN NOT unusable THEN mean_d END AS mae_difference,
    CASE WHEN NOT unusable AND count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(s * s)) / n END AS standard_error
  FROM stations_off GROUP BY model_a, model_b, city, total, n, mean_d, unusable
)
SELECT *, CASE WHEN abs(mae_difference) > 1.96 * standard_error THEN CASE WHEN mae_difference < 0 THEN model_a ELSE model_b END END AS better_model FROM summary""",
    "feature_drift": _BASE
    + f""", {_TRAINING_ATTRS}, long AS ({" UNION ALL ".join(map(_long, [*_STATION_ATTRS, *_WEATHER, *_FLAGS]))}),
reached AS (
  SELECT feature, sum(train) OVER upto / sum(train) OVER whole - sum(target) OVER upto / sum(target) OVER whole AS gap FROM long WHERE value IS NOT NULL
  WINDOW upto AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY feature)
)
SELECT feature, sum(CASE WHEN value IS NULL THEN train ELSE 0 END) / sum(train) AS train_null_share, sum(CASE WHEN value IS NULL THEN target ELSE 0 END) / sum(target) AS target_null_share,
  avg(value) FILTER (train = 1) AS train_mean, avg(value) FILTER (target = 1) AS target_mean, (SELECT max(abs(gap)) FROM reached r WHERE r.feature = long.feature) AS ks
FROM long GROUP BY feature""",
}
