"""Training and forecasting jobs over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, PANEL_KEYS, RENAMED_FLAGS, STATION_ATTRS, STATION_KEY, STATION_KEYS, WEATHER
from ridecast.ml.comparison import compare_forecasters as compare
from ridecast.ml.estimators import BoostedTrees, ConstantModel, HistoricalMean
from ridecast.ml.forecaster import Forecaster, TreeParams, fit_on_rides, learning_curve as curve_of
from ridecast.operators.dimensions import city_hour_first_weather, first_row_dimension, hour_calendar
from ridecast.operators.drift import feature_drift as drift_of, value_counts
from ridecast.operators.features import inference_features, training_features as features_of
from ridecast.operators.keys import keyed_rides
from ridecast.operators.panel import grid_active, grid_training, hourly_demand
from ridecast.operators.sampling import DAYTIME_HOURS, filter_target_hours
from ridecast.operators.audits import mismatch
from ridecast.session import materialize, work_path
from ridecast.sources.sinks import write_table
from ridecast.sources.tables import read_table

# First hour of the held-out weeks in the backtests.
HOLDOUT_START = datetime(2026, 2, 9)
CONSTANT_PREDICTION = 100.0


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return keyed_rides(read_table(spark, root, "rides"), on_invalid="drop")


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """The training panel with first-ride station, weather and calendar attributes."""
    keyed = _keyed(spark, root)
    return features_of(grid_training(hourly_demand(keyed)), keyed)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each model feature differs between the training panel and the rows to forecast.

    Station attributes are the same in all rows of a station, and weather and
    calendar in all rows of a city-hour, so panel rows are counted by these first.
    """
    keyed = _keyed(spark, root)
    panel = materialize(grid_training(hourly_demand(keyed)), "training-grid")
    rows = F.count(F.lit(1)).alias("_rows")
    stations = panel.groupBy(*STATION_KEYS).agg(rows).join(first_row_dimension(keyed), STATION_KEYS, "left")
    hours = panel.groupBy(CITY_KEY, HOUR_START).agg(rows).join(city_hour_first_weather(keyed), [CITY_KEY, HOUR_START], "left")
    hours = hours.join(hour_calendar(keyed).withColumnsRenamed(RENAMED_FLAGS), HOUR_START, "left")
    of_hour = [*WEATHER, *RENAMED_FLAGS.values()]
    train = value_counts(stations, STATION_ATTRS, "_rows").unionByName(value_counts(hours, of_hour, "_rows"))
    targets = read_table(spark, root, "target_rows").withColumnsRenamed(RENAMED_FLAGS)
    return drift_of(train, value_counts(targets, [*STATION_ATTRS, *of_hour]))


def train(spark: SparkSession, root: str, params: TreeParams = TreeParams(), before: datetime | None = None) -> Forecaster:
    """Fit the forecaster on rides; ``before`` keeps only training hours earlier than it."""
    return fit_on_rides(read_table(spark, root, "rides"), params, before)


def model_fit(spark: SparkSession, root: str, artifact_path: str | None = None, params: TreeParams = TreeParams()) -> DataFrame:
    """Whole training job: rides to a saved forecaster; returns a summary of the saved artifact."""
    forecaster = train(spark, root, params)
    path = artifact_path or work_path(spark, "forecaster")
    forecaster.save(path)
    loaded = Forecaster.load(spark, path)
    tables = loaded.baseline.tables
    summary = tables.groupBy("level").agg(F.count(F.lit(1)).alias("entries"), F.sum("n_rows").cast("bigint").alias("panel_rows"))
    return summary.select(
        F.lit(path).alias("artifact_path"),
        F.lit(float(loaded.alpha)).alias("alpha"),
        F.lit(len(loaded.tree.trees)).alias("trees"),
        "level",
        "entries",
        "panel_rows",
    )


def demand_forecast(spark: SparkSession, root: str, artifact_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Train on rides, save and reload the artifact, and forecast every target row."""
    forecaster = train(spark, root)
    path = artifact_path or work_path(spark, "forecaster")
    forecaster.save(path)
    loaded = Forecaster.load(spark, path)
    targets = read_table(spark, root, "target_rows")
    predictions = loaded.predict(inference_features(targets, loaded.baseline))
    out = output_path or work_path(spark, "predictions")
    write_table(predictions, out)
    return spark.read.parquet(out)


def tree_forecast(spark: SparkSession, root: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Learn from weeks before the hold-out start and forecast later daytime active-window station-hours."""
    forecaster = train(spark, root, params, before=HOLDOUT_START)
    keyed = _keyed(spark, root)
    later = grid_active(hourly_demand(keyed)).filter(F.col(HOUR_START) >= F.lit(HOLDOUT_START))
    later = filter_target_hours(later, DAYTIME_HOURS)
    rows = _panel_as_targets(later, keyed)
    features = inference_features(rows, forecaster.baseline, carry=[HOUR_START])
    return forecaster.predict(features, keys=PANEL_KEYS)


def _panel_as_targets(panel: DataFrame, keyed: DataFrame) -> DataFrame:
    """Panel rows shaped as target rows: keys as raw ids plus first-ride attributes."""
    rows = (
        panel.join(first_row_dimension(keyed), [CITY_KEY, STATION_KEY], "left")
        .join(city_hour_first_weather(keyed), [CITY_KEY, HOUR_START], "left")
        .join(hour_calendar(keyed), HOUR_START, "left")
    )
    return rows.withColumns({"city": F.col(CITY_KEY), "start_station_id": F.col(STATION_KEY)}).drop(CITY_KEY, STATION_KEY)


def learning_curve(spark: SparkSession, root: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Training and hold-out MAE after each boosting round."""
    forecaster = train(spark, root, params, before=HOLDOUT_START)
    keyed = _keyed(spark, root)
    panel = grid_training(hourly_demand(keyed))
    feats = features_of(panel, keyed)
    with_base = forecaster.baseline.predict(feats, pred_col="stat_baseline_pred", level_col=None)
    train_rows = with_base.filter(F.col(HOUR_START) < F.lit(HOLDOUT_START))
    test_rows = with_base.filter(F.col(HOUR_START) >= F.lit(HOLDOUT_START))
    train_curve = curve_of(forecaster, train_rows)
    test_curve = curve_of(forecaster, test_rows) if test_rows.limit(1).count() else [None] * len(train_curve)
    rows = [(i + 1, float(a), None if b is None else float(b)) for i, (a, b) in enumerate(zip(train_curve, test_curve))]
    return spark.createDataFrame(rows, "iteration int, training_mae double, holdout_mae double")


def model_save_load_roundtrip(spark: SparkSession, root: str, artifact_path: str | None = None, params: TreeParams = TreeParams()) -> DataFrame:
    """Predict, save, load in a fresh session and predict again; count ids whose predictions differ."""
    forecaster = train(spark, root, params)
    targets = read_table(spark, root, "target_rows")
    before_path = work_path(spark, "predictions-before-save")
    forecaster.predict(inference_features(targets, forecaster.baseline)).write.parquet(before_path)
    path = artifact_path or work_path(spark, "forecaster")
    forecaster.save(path)
    fresh = spark.newSession()
    loaded = Forecaster.load(fresh, path)
    after_path = work_path(spark, "predictions-after-load")
    loaded.predict(inference_features(read_table(fresh, root, "target_rows"), loaded.baseline)).write.parquet(after_path)
    first = spark.read.parquet(before_path).select("id", F.col("prediction").alias("_first"))
    second = spark.read.parquet(after_path).select("id", F.col("prediction").alias("_second"))
    joined = first.join(second, "id", "full_outer")
    n_rows = targets.select(F.count(F.lit(1))).scalar()
    return joined.agg(F.count_if(mismatch(F.col("_second"), F.col("_first"))).alias("n_mismatch")).select(
        n_rows.alias("n_rows"), F.col("n_mismatch").cast("bigint")
    )


def compare_forecasters(spark: SparkSession, root: str, params: TreeParams = TreeParams(), failures_path: str | None = None) -> DataFrame:
    """The constant, the historical means and the boosted trees, fitted and scored side by side on the target rows."""
    forecasters = {
        "constant": ConstantModel(CONSTANT_PREDICTION),
        "baseline": HistoricalMean(),
        "exact_mean": HistoricalMean(fallback=False),
        "tree": BoostedTrees(params),
    }
    rides, targets, labels = (read_table(spark, root, name) for name in ("rides", "target_rows", "target_labels"))
    return compare(forecasters, rides, targets, labels, failures_path or work_path(spark, "forecaster-failures"))
