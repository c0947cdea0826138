"""Panel jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``rides.parquet`` and the evaluation tables. Every job
reads the rides with the declared schema and drops rides whose hour cannot be
read, unless its description says otherwise.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, PANEL_KEYS, STATION_KEY
from ridecast.functions.calendar import hour_of, weekday_of
from ridecast.functions.keys import add_station_key, city_key
from ridecast.operators import dimensions, export_quality, history, keys, panel, sampling, stock
from ridecast.operators.baseline import Baseline, with_hour_weekday
from ridecast.operators.baseline import baseline_tables as fit_tables
from ridecast.operators.weather import weather_feed_latest as latest_of
from ridecast.sources.tables import SCHEMAS, read_table
from ridecast.sources.sinks import write_table
from ridecast.session import materialize, work_path

# Active-window grid parameters of the standard build: no buffers, 72-hour minimum.
BEFORE, AFTER, MIN_HOURS = 0, 0, 72

log = logging.getLogger(__name__)


def rides(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rides")


def valid_rides(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rides with a readable hour."""
    return keys.keyed_rides(rides(spark, root), on_invalid="drop")


def demand_of(spark: SparkSession, root: str) -> DataFrame:
    return panel.hourly_demand(valid_rides(spark, root))


def active_grid(spark: SparkSession, root: str) -> DataFrame:
    return panel.grid_active(demand_of(spark, root), BEFORE, AFTER, MIN_HOURS)


def training_grid(spark: SparkSession, root: str) -> DataFrame:
    return panel.grid_training(demand_of(spark, root))


def station_hour_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys and floored ride hour of every ride with a readable hour."""
    return keys.station_hour_keys(rides(spark, root), on_invalid="drop")


def station_id_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw start station id with its canonical key."""
    return keys.station_id_map(rides(spark, root))


def rides_time_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Rides whose hour cannot be read, written to their own table and returned from it."""
    bad = keys.invalid_hour_rides(rides(spark, root)).select("row_seq", "hour_ts", "started_at")
    path = quarantine_path or work_path(spark, "quarantined-rides")
    write_table(bad, path)
    written = spark.read.parquet(path)
    log.info("rides with an invalid hour: %d", written.count())
    return written


def rides_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Declared-schema scan of rides with the floored hour, weekday and hour of day."""
    return keys.typed_rides(rides(spark, root))


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rides per station-hour with at least one ride."""
    return demand_of(spark, root)


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Hourly demand keys with hour, weekday, date and weekend flag."""
    out = panel.with_calendar(demand_of(spark, root))
    return out.select(*PANEL_KEYS, "hour", "weekday", "date", "weekend")


def station_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.station_dimension(valid_rides(spark, root))


def city_hour_weather(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.city_hour_weather(valid_rides(spark, root))


def first_row_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.first_row_dimension(valid_rides(spark, root))


def city_bounds(spark: SparkSession, root: str) -> DataFrame:
    return panel.city_bounds(demand_of(spark, root))


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    return panel.station_activity(demand_of(spark, root))


def active_windows(spark: SparkSession, root: str) -> DataFrame:
    return panel.active_windows(demand_of(spark, root), BEFORE, AFTER, MIN_HOURS)


def grid_full(spark: SparkSession, root: str) -> DataFrame:
    return panel.grid_full(demand_of(spark, root))


def grid_active(spark: SparkSession, root: str) -> DataFrame:
    return active_grid(spark, root)


def grid_observed(spark: SparkSession, root: str) -> DataFrame:
    return panel.grid_observed(demand_of(spark, root))


def grid_training(spark: SparkSession, root: str) -> DataFrame:
    return training_grid(spark, root)


def daytime_target_hours(spark: SparkSession, root: str) -> DataFrame:
    return sampling.filter_target_hours(active_grid(spark, root), sampling.DAYTIME_HOURS)


def cap_eval_hours(spark: SparkSession, root: str) -> DataFrame:
    # The daytime grid is read twice by the cap (its distinct hours, then its rows).
    daytime = materialize(sampling.filter_target_hours(active_grid(spark, root), sampling.DAYTIME_HOURS), "daytime-grid")
    return sampling.cap_eval_hours(daytime, sampling.DEFAULT_HOUR_CAPS, sampling.DEFAULT_SEED)


def stable_ids(spark: SparkSession, root: str) -> DataFrame:
    capped = cap_eval_hours(spark, root)
    return sampling.stable_ids(capped).select("id", *PANEL_KEYS)


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    # The panel is read for per-hour counts and again for the kept rows.
    return sampling.latest_rows(materialize(training_grid(spark, root), "training-grid"), sampling.LATEST_ROWS)


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and sparsity of the training panel and the number of keys at levels L1-L6."""
    p = with_hour_weekday(training_grid(spark, root))
    # Pre-aggregate to L1 keys; the coarser key counts then run over that small table.
    l1 = p.groupBy(CITY_KEY, STATION_KEY, "hour", "weekday").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("demand") == 0).alias("_zero"),
        F.sum("demand").alias("_demand"),
    )
    return l1.agg(
        F.sum("_rows").cast("bigint").alias("panel_rows"),
        F.sum("_zero").cast("bigint").alias("zero_rows"),
        (F.sum("_rows") - F.sum("_zero")).cast("bigint").alias("nonzero_rows"),
        F.coalesce(F.sum("_demand"), F.lit(0)).cast("bigint").alias("total_demand"),
        F.count(F.lit(1)).alias("l1_entries"),
        F.count_distinct(CITY_KEY, STATION_KEY, "hour").alias("l2_entries"),
        F.count_distinct(CITY_KEY, STATION_KEY).alias("l3_entries"),
        F.count_distinct(CITY_KEY, "hour", "weekday").alias("l4_entries"),
        F.count_distinct(CITY_KEY, "hour").alias("l5_entries"),
        F.count_distinct("hour", "weekday").alias("l6_entries"),
    )


def baseline_tables(spark: SparkSession, root: str) -> DataFrame:
    """Seven-level mean demand of the training panel."""
    return fit_tables(training_grid(spark, root))


def target_keys(targets: DataFrame, hour_from: str = "target_hour_start") -> DataFrame:
    """Targets with city_key, station_key, and hour and weekday from their hour column."""
    keyed = targets.withColumns(
        {CITY_KEY: city_key("city"), "hour": hour_of(hour_from), "weekday": weekday_of(hour_from)}
    )
    return add_station_key(keyed, "start_station_id", STATION_KEY)


def fitted_baseline(spark: SparkSession, root: str) -> Baseline:
    return Baseline.fit(training_grid(spark, root))


def past_only_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The training panel with history features that never contain a row's own demand."""
    return history.past_only_baseline(materialize(training_grid(spark, root), "training-grid"))


def baseline_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Baseline forecast per target row and the level that served it."""
    targets = target_keys(read_table(spark, root, "target_rows")).select("id", CITY_KEY, STATION_KEY, "hour", "weekday")
    scored = fitted_baseline(spark, root).predict(targets)
    return scored.select("id", "level", "baseline_pred")


def fallback_level_mix(spark: SparkSession, root: str) -> DataFrame:
    """Target rows served by each baseline level, per city."""
    targets = target_keys(read_table(spark, root, "target_rows")).select("id", CITY_KEY, STATION_KEY, "hour", "weekday")
    scored = fitted_baseline(spark, root).predict(targets)
    return scored.groupBy(CITY_KEY, "level").agg(F.count(F.lit(1)).alias("n_rows"))


def monthly_demand_shift(spark: SparkSession, root: str) -> DataFrame:
    """Demand level per city and calendar month of the active-window panel."""
    p = active_grid(spark, root).withColumn("month", F.date_format(HOUR_START, "yyyy-MM"))
    return p.groupBy(CITY_KEY, "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(STATION_KEY).alias("stations"),
        F.avg("demand").alias("mean_demand"),
        F.avg((F.col("demand") == 0).cast("double")).alias("zero_share"),
    )


def holiday_calendar_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ride hours where cities disagree on the holiday flag, with the flag an hour-only calendar would copy."""
    keyed = valid_rides(spark, root)
    flags = dimensions.city_hour_weather(keyed).select(CITY_KEY, HOUR_START, "holiday").filter(F.col("holiday").isNotNull())
    per_hour = flags.groupBy(HOUR_START).agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("holiday") == 1, F.col(CITY_KEY)))), ",").alias("holiday_cities"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("holiday") == 0, F.col(CITY_KEY)))), ",").alias("other_cities"),
        F.count_distinct("holiday").alias("_values"),
    ).filter(F.col("_values") > 1)
    calendar = dimensions.hour_calendar(keyed).select(HOUR_START, F.col("holiday").alias("training_holiday"))
    return per_hour.join(calendar, HOUR_START, "left").select(HOUR_START, "holiday_cities", "other_cities", "training_holiday")



def repeated_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rides delivered more than once, per station, and their share of its demand."""
    columns = [c for c in SCHEMAS["rides"].names if c != "row_seq"]
    return export_quality.repeated_deliveries(valid_rides(spark, root), columns)


def station_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """When each station opened and closed, judged by its rides."""
    return export_quality.station_lifetimes(materialize(demand_of(spark, root), "hourly-demand"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How far behind late rides arrive in the export, per city: how long a stream must wait."""
    return export_quality.late_arrivals(valid_rides(spark, root))


def stream_wait_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """The share of late rides that a stream still counts, for each time that it may wait."""
    return export_quality.wait_tradeoff(valid_rides(spark, root))


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Likely closures: stretches in which a normally busy station had no ride."""
    return export_quality.station_outages(active_grid(spark, root))


def station_stock_plan(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks that each station needed at midnight, to plan overnight rebalancing."""
    return stock.station_stock_plan(rides(spark, root), [c for c in SCHEMAS["rides"].names if c != "row_seq"])


def weather_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the rides' weather the external feed has, and how often the two differ."""
    return export_quality.weather_coverage(city_hour_weather(spark, root), latest_of(read_table(spark, root, "weather_hours")))
