"""Scoring, audit, dataset-build and weather jobs over a folder of tables.

Each job takes (spark, tables_dir) and returns a DataFrame. The scoring jobs
validate all submitted models in one pass and score only the passing ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, STATION_ATTRS, STATION_KEY, WEATHER
from ridecast.functions.calendar import weekend_of
from ridecast.operators import audits, scoring
from ridecast.operators.baseline import Baseline, fold_of, with_hour_weekday
from ridecast.operators.cold_start import cold_start_predictions
from ridecast.operators.dimensions import first_non_null
from ridecast.operators.features import cyclical_features as cyclical_of
from ridecast.operators.features import inference_features as inference_of
from ridecast.operators.features import keyed_targets
from ridecast.operators.keys import keyed_rides
from ridecast.operators.panel import grid_active, hourly_demand
from ridecast.operators.weather import backfill_weather, weather_feed_latest as latest_of
from ridecast.plans.dataset import BuildOptions, build_eval_set, build_parts, join_cardinality, write_eval_set
from ridecast.plans.panels import fitted_baseline, target_keys
from ridecast.session import materialize, work_path
from ridecast.sources.sinks import write_single_file, write_table
from ridecast.sources.tables import read_stored, read_table

CONSTANT_PREDICTION = 100.0
TREE_MODEL, BASELINE_MODEL = "gbt_blend_v3", "hist_mean_v1"
BLEND_ALPHA = 1.0
PROBE_ROWS = 128
# Backtest cut-offs: the last day of fitting data is the day before each.
BACKTEST_CUTOFF = datetime(2026, 2, 9)
WEEKLY_CUTOFFS = [datetime(2026, 1, 19) + timedelta(days=7 * k) for k in range(5)]


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "target_rows"), read_table(spark, root, "target_labels"), read_table(spark, root, "forecasts"))


def scored(spark: SparkSession, root: str) -> DataFrame:
    targets, labels, forecasts = _tables(spark, root)
    return scoring.scored_rows(labels, scoring.passing_forecasts(forecasts, targets))


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root)


def metrics_by_city(spark: SparkSession, root: str) -> DataFrame:
    return scoring.metrics_by_city(scored(spark, root))


def error_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return scoring.error_by_hour(scored(spark, root))


def station_errors(spark: SparkSession, root: str) -> DataFrame:
    return scoring.station_errors(scored(spark, root))


def best_model_per_city(spark: SparkSession, root: str) -> DataFrame:
    return scoring.best_model_per_city(scoring.metrics_by_city(scored(spark, root)))


def model_difference_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether one submitted model is really more accurate than another, per city and overall."""
    return scoring.model_differences(scored(spark, root))


def submission_check(spark: SparkSession, root: str) -> DataFrame:
    targets, _, forecasts = _tables(spark, root)
    return scoring.forecast_checks(forecasts, targets)


def model_failure_report(spark: SparkSession, root: str) -> DataFrame:
    targets, _, forecasts = _tables(spark, root)
    return scoring.failure_report(scoring.forecast_checks(forecasts, targets))


def model_evaluation(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Validate, score and rank all submitted models; write the leaderboard, scored rows and failures.

    The schema guard and the id audit run first; failing models are listed
    in the failures table and left out; the job stops if every model fails.
    """
    targets, labels, forecasts = _tables(spark, root)
    audits.require_safe_targets(spark, read_stored(spark, root, "target_rows"), read_stored(spark, root, "target_labels"))
    audits.require_same_ids(targets, labels)
    checks = materialize(scoring.forecast_checks(forecasts, targets), "forecast-checks")
    if checks.filter("passes_lenient").limit(1).count() == 0:
        raise audits.AuditFailed("every submitted model failed validation")
    # One row per model.
    passing = forecasts.join(F.broadcast(checks.filter("passes_lenient").select("model")), "model", "left_semi")
    out = output_dir or work_path(spark, "evaluation")
    scored = scoring.scored_rows(labels, passing)
    write_table(scored, f"{out}/scored_rows", partition_by=["model"])
    # Folder names would be read as numbers where they look like some.
    rows = spark.read.schema(scored.schema).parquet(f"{out}/scored_rows")
    board = scoring.leaderboard(scoring.metrics_by_city(rows))
    write_single_file(scoring.failure_report(checks), f"{out}/failures")
    write_single_file(board, f"{out}/leaderboard", fmt="parquet")
    write_single_file(board, f"{out}/leaderboard_csv", fmt="csv")
    return spark.read.parquet(f"{out}/leaderboard")


def id_audit(spark: SparkSession, root: str) -> DataFrame:
    targets, labels, _ = _tables(spark, root)
    return audits.id_audit(targets, labels)


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.leakage_audit(spark, read_stored(spark, root, "target_rows"), read_stored(spark, root, "target_labels"))


def tune_alpha(spark: SparkSession, root: str) -> DataFrame:
    """Best blend weight of the submitted tree and baseline forecasts on the labelled rows."""
    _, labels, forecasts = _tables(spark, root)
    finite = forecasts.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction") & (F.abs("prediction") != F.lit(float("inf"))))
    tree = scoring.one_model(forecasts, TREE_MODEL, "tree").join(finite.filter(F.col("model") == TREE_MODEL).select("id"), "id", "left_semi")
    base = scoring.one_model(forecasts, BASELINE_MODEL, "baseline").join(finite.filter(F.col("model") == BASELINE_MODEL).select("id"), "id", "left_semi")
    rows = labels.select("id", "demand").join(tree, "id").join(base, "id")
    return scoring.tune_alpha(rows)


def constant_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The control model: the stored constant for every target row."""
    from ridecast.ml.constant import ConstantForecaster

    return ConstantForecaster(CONSTANT_PREDICTION).predict(read_table(spark, root, "target_rows"))


def forecast_blend(spark: SparkSession, root: str) -> DataFrame:
    """Blend the submitted tree forecasts with the fitted baseline at the trained weight."""
    targets = read_table(spark, root, "target_rows")
    forecasts = read_table(spark, root, "forecasts")
    keyed = target_keys(targets).select("id", CITY_KEY, STATION_KEY, "hour", "weekday")
    base = fitted_baseline(spark, root).predict(keyed, level_col=None).select("id", "baseline_pred")
    tree = scoring.one_model(forecasts, TREE_MODEL, "tree")
    rows = tree.join(base, "id")
    return rows.select("id", scoring.blend(F.col("tree"), F.col("baseline_pred"), BLEND_ALPHA).alias("prediction"))


def cyclical_features(spark: SparkSession, root: str) -> DataFrame:
    return cyclical_of(read_stored(spark, root, "target_rows"))


def inference_features(spark: SparkSession, root: str) -> DataFrame:
    return inference_of(read_table(spark, root, "target_rows"), fitted_baseline(spark, root))


def stability_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeat and shuffle check of the baseline forecaster on the target rows."""
    baseline = fitted_baseline(spark, root)
    baseline = Baseline(materialize(baseline.tables, "baseline-tables"))

    def predict(rows: DataFrame) -> DataFrame:
        keyed = target_keys(rows).select("id", CITY_KEY, STATION_KEY, "hour", "weekday")
        return baseline.predict(keyed, pred_col="prediction", level_col=None).select("id", "prediction")

    return audits.stability_audit(read_table(spark, root, "target_rows"), predict)


# Dataset build -------------------------------------------------------------------------


def _drop_mode(mode: str = "active_window") -> BuildOptions:
    return BuildOptions(grid_mode=mode, on_invalid="drop")


def eval_set_build(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Whole build in drop mode; writes targets and labels and returns the labels."""
    rides = read_table(spark, root, "rides")
    out = output_dir or work_path(spark, "eval-set")
    eval_set = build_eval_set(rides, _drop_mode(), panel_path=f"{out}/labelled_panel")
    write_eval_set(eval_set, f"{out}/targets", f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def eval_targets(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The label-free targets table of the build."""
    rides = read_table(spark, root, "rides")
    out = output_dir or work_path(spark, "eval-set")
    eval_set = build_eval_set(rides, _drop_mode(), panel_path=f"{out}/labelled_panel")
    write_eval_set(eval_set, f"{out}/targets", f"{out}/labels")
    return spark.read.parquet(f"{out}/targets")


def join_cardinality_audit(spark: SparkSession, root: str) -> DataFrame:
    return join_cardinality(build_parts(read_table(spark, root, "rides"), _drop_mode()))


def null_weather_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Demand of built rows with and without weather: how far a null reveals an empty hour."""
    eval_set = build_eval_set(read_table(spark, root, "rides"), _drop_mode())
    rows = eval_set.panel.select(F.col("temperature_2m").isNull().alias("weather_missing"), "demand")
    return rows.groupBy("weather_missing").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("demand").alias("mean_demand"),
        F.avg((F.col("demand") == 0).cast("double")).alias("zero_share"),
    )


def probe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up to 128 observed (raw city, raw station, hour) groups with first non-null features, numbered."""
    rides = read_table(spark, root, "rides")
    keyed = keyed_rides(rides, on_invalid="drop")
    cols = [*STATION_ATTRS, *WEATHER, "holiday", "holiday_name", "working_day"]
    keys = ["city", "start_station_id", HOUR_START]
    order = [F.col("city").asc_nulls_last(), F.col("start_station_id").asc_nulls_last(), F.col(HOUR_START).asc()]
    # The probe is at most 128 rows by definition. Its keys come first, so that only their rides are aggregated.
    first = F.broadcast(keyed.select(*keys).distinct().orderBy(*order).limit(PROBE_ROWS)).alias("f")
    same = F.lit(True)
    for c in keys:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}"))
    top = first_non_null(keyed.alias("r").join(first, same, "left_semi"), keys, cols)
    numbered = top.withColumn("id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    text = F.date_format(HOUR_START, "yyyy-MM-dd HH:mm:ss")
    wd = F.weekday(HOUR_START).cast("int")
    return numbered.select(
        "id",
        "city",
        "start_station_id",
        text.alias("target_hour_start"),
        *STATION_ATTRS,
        *WEATHER,
        "holiday",
        "holiday_name",
        "working_day",
        text.alias("hour_ts"),
        F.hour(HOUR_START).cast("int").alias("hour"),
        wd.alias("weekday"),
        F.date_format(HOUR_START, "yyyy-MM-dd").alias("date"),
        weekend_of(wd).alias("weekend"),
    )


def probe_table(spark: SparkSession, root: str) -> DataFrame:
    return probe_rows(spark, root)


def probe_smoke_check(spark: SparkSession, root: str) -> DataFrame:
    """Strict check of the baseline forecaster on the probe table."""
    probe = materialize(probe_rows(spark, root), "probe-table")
    # Keys are normalised as for target rows; hour and weekday are the probe's own columns.
    keyed = keyed_targets(probe).select("id", CITY_KEY, STATION_KEY, "hour", "weekday")
    preds = fitted_baseline(spark, root).predict(keyed, pred_col="prediction", level_col=None)
    return audits.prediction_check(probe, preds)


# Backtests --------------------------------------------------------------------------------


def _error_summary() -> list:
    err = F.col("demand") - F.col("prediction")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("demand").alias("mean_true_demand"),
        F.avg("prediction").alias("mean_prediction"),
    ]


def _active_panel(spark: SparkSession, root: str) -> DataFrame:
    keyed = keyed_rides(read_table(spark, root, "rides"), on_invalid="drop")
    return materialize(grid_active(hourly_demand(keyed)), "active-grid")


def baseline_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the baseline on active-window rows before the cut-off and score the rows after, by city and overall."""
    panel = _active_panel(spark, root)
    cut = F.lit(BACKTEST_CUTOFF)
    baseline = Baseline.fit(panel.filter(F.col(HOUR_START) < cut))
    later = with_hour_weekday(panel.filter(F.col(HOUR_START) >= cut))
    scored_rows_ = baseline.predict(later, pred_col="prediction", level_col=None)
    agg = scored_rows_.groupingSets([[CITY_KEY], []], CITY_KEY).agg(*_error_summary(), F.grouping(CITY_KEY).alias("_total"))
    city = F.when(F.col("_total") == 1, F.lit("OVERALL")).otherwise(F.col(CITY_KEY))
    return agg.select(city.alias("city"), F.col("n_rows").cast("bigint"), "mae", "rmse", "mean_true_demand", "mean_prediction")


def cold_start_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The error to expect at a new station or in a new city, from stations scored as if they were one."""
    panel = _active_panel(spark, root)
    cut = F.lit(BACKTEST_CUTOFF)
    predicted = cold_start_predictions(panel.filter(F.col(HOUR_START) < cut), panel.filter(F.col(HOUR_START) >= cut))
    return predicted.groupBy("situation", CITY_KEY).agg(*_error_summary())


def weekly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin backtest: for each cut-off, fit on earlier rows and score the next seven days."""
    panel = _active_panel(spark, root)
    baselines = Baseline.fit_before(panel, WEEKLY_CUTOFFS)
    # Cut-offs are a week apart, so every scored row belongs to the last one that it has reached.
    end = F.lit(WEEKLY_CUTOFFS[-1] + timedelta(days=7))
    weeks = with_hour_weekday(panel.withColumn("fold", fold_of(WEEKLY_CUTOFFS))).filter((F.col("fold") > 0) & (F.col(HOUR_START) < end))
    rows = baselines.predict(weeks, pred_col="prediction", level_col=None)
    start = F.element_at(F.array(*map(F.lit, WEEKLY_CUTOFFS)), F.col("fold"))
    out = rows.groupBy("fold", CITY_KEY).agg(*_error_summary()).withColumn("fold_start", start)
    return out.select("fold_start", CITY_KEY, F.col("n_rows").cast("bigint"), "mae", "rmse", "mean_true_demand", "mean_prediction")


# Weather feed -----------------------------------------------------------------------------


def weather_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_of(read_table(spark, root, "weather_hours"))


def targets_weather_backfill(spark: SparkSession, root: str) -> DataFrame:
    targets = read_table(spark, root, "target_rows")
    return backfill_weather(targets, latest_of(read_table(spark, root, "weather_hours")))

