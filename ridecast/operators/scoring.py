"""Validation, scoring and ranking of submitted forecasts.

Forecasts arrive as (model, id, prediction) rows for many models at once.
Every check is one grouped aggregate over all models together, so the
forecast table is scanned once however many models it holds.

A model *passes* when it has exactly one row per target id, no foreign ids
and no null or NaN prediction; infinite and negative values are allowed
here and counted by the strict check. Errors use the prediction clipped at
zero, and clipping happens only after validation because ``greatest(0, NULL)``
is 0 in Spark, which would hide a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import LEADERBOARD_COLUMNS, OVERALL

FAILURE_RULES = ["missing ids", "foreign ids", "duplicate ids", "null predictions", "nan predictions"]
ALPHA_STEPS = 21


def _is_nan(c: Column) -> Column:
    return c.isNotNull() & F.isnan(c)


def _is_inf(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) == F.lit(float("inf")))


def forecast_checks(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per model: coverage, duplicates and every kind of invalid value.

    Columns: model, n_expected, n_rows, missing_ids, foreign_rows,
    duplicate_ids, null/nan/infinite/negative prediction counts and the
    lenient and strict verdicts.
    """
    target_ids = targets.select("id").filter(F.col("id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    n_expected = target_ids.select(F.count(F.lit(1))).scalar()
    p = F.col("prediction")
    per_id = (
        forecasts.join(target_ids, "id", "left")
        .groupBy("model", "id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.col("_known").isNotNull()).alias("_known"),
            F.count_if(p.isNull()).alias("_null"),
            F.count_if(_is_nan(p)).alias("_nan"),
            F.count_if(_is_inf(p)).alias("_inf"),
            F.count_if(p.isNotNull() & ~F.isnan(p) & ~_is_inf(p) & (p < 0)).alias("_neg"),
        )
    )
    per_model = per_id.groupBy("model").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count_if(F.col("_known")).alias("_matched"),
        F.sum(F.when(~F.col("_known"), F.col("_rows")).otherwise(0)).cast("bigint").alias("foreign_rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_ids"),
        F.sum("_null").cast("bigint").alias("null_predictions"),
        F.sum("_nan").cast("bigint").alias("nan_predictions"),
        F.sum("_inf").cast("bigint").alias("infinite_predictions"),
        F.sum("_neg").cast("bigint").alias("negative_predictions"),
    )
    out = per_model.withColumns({"n_expected": n_expected, "missing_ids": n_expected - F.col("_matched")})
    lenient = (
        (F.col("missing_ids") == 0)
        & (F.col("foreign_rows") == 0)
        & (F.col("duplicate_ids") == 0)
        & (F.col("null_predictions") == 0)
        & (F.col("nan_predictions") == 0)
    )
    strict = lenient & (F.col("infinite_predictions") == 0) & (F.col("negative_predictions") == 0)
    return out.select(
        "model",
        F.col("n_expected").cast("bigint"),
        "n_rows",
        F.col("missing_ids").cast("bigint"),
        "foreign_rows",
        F.col("duplicate_ids").cast("bigint"),
        "null_predictions",
        "nan_predictions",
        "infinite_predictions",
        "negative_predictions",
        lenient.alias("passes_lenient"),
        strict.alias("passes_strict"),
    )


def failure_report(checks: DataFrame) -> DataFrame:
    """Models breaking a lenient rule, with the first rule broken and its count."""
    counts = {
        "missing ids": "missing_ids",
        "foreign ids": "foreign_rows",
        "duplicate ids": "duplicate_ids",
        "null predictions": "null_predictions",
        "nan predictions": "nan_predictions",
    }
    reason = F.lit(None).cast("string")
    n_bad = F.lit(None).cast("bigint")
    for rule in reversed(FAILURE_RULES):
        broken = F.col(counts[rule]) > 0
        reason = F.when(broken, F.lit(rule)).otherwise(reason)
        n_bad = F.when(broken, F.col(counts[rule])).otherwise(n_bad)
    return checks.filter(~F.col("passes_lenient")).select("model", reason.alias("reason"), n_bad.alias("n_bad"))


def passing_forecasts(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Forecast rows of the models that pass the lenient check."""
    # One row per model.
    passing = forecast_checks(forecasts, targets).filter("passes_lenient").select("model")
    return forecasts.join(F.broadcast(passing), "model", "left_semi")


def scored_rows(labels: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Row-level errors of passing-model forecasts against labels, joined by id."""
    p = F.col("prediction")
    clipped = F.greatest(F.lit(0.0), p)
    error = F.col("demand") - F.col("prediction_clipped")
    joined = labels.join(forecasts.select("model", "id", "prediction"), "id")
    return joined.withColumn("prediction_clipped", clipped).select(
        "model",
        "id",
        "city",
        "start_station_id",
        "target_hour_start",
        F.col("demand").cast("bigint"),
        "prediction",
        "prediction_clipped",
        F.abs(error).alias("abs_error"),
        (error * error).alias("squared_error"),
    )


def metrics_by_city(scored: DataFrame) -> DataFrame:
    """Per model and labels city, plus an ``OVERALL`` row per model, in one grouping-sets aggregate.

    A null city is its own group, told apart from the total by ``grouping()``.
    """
    agg = scored.groupingSets([["model", "city"], ["model"]], "model", "city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        F.avg("demand").alias("mean_true_demand"),
        F.avg("prediction_clipped").alias("mean_prediction"),
        F.count_if(F.col("prediction") < 0).alias("_neg"),
        F.grouping("city").alias("_total"),
    )
    is_total = F.col("_total") == 1
    return agg.select(
        "model",
        F.when(is_total, F.lit(OVERALL)).otherwise(F.col("city")).alias("city"),
        F.col("n_rows").cast("bigint"),
        "mae",
        "rmse",
        "mean_true_demand",
        "mean_prediction",
        F.when(is_total, F.col("_neg")).cast("bigint").alias("negative_predictions_before_clipping"),
    )


def leaderboard(metrics: DataFrame, digits: int = 6) -> DataFrame:
    """Rank rows by each model's unrounded overall MAE, then model, then city; round half to even.

    ``OVERALL`` sorts as ``ZZZ_OVERALL``. The leaderboard has one row per
    model and city, so the global rank runs over a small table.
    """
    overall = F.max(F.when(F.col("city") == OVERALL, F.col("mae"))).over(Window.partitionBy("model"))
    city_order = F.when(F.col("city") == OVERALL, F.lit("ZZZ_OVERALL")).otherwise(F.col("city"))
    ranked = metrics.withColumns({"_overall": overall, "_city_order": city_order})
    ranked = ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("_overall").asc_nulls_last(), "model", F.col("_city_order").asc_nulls_last()))
    )
    rounded = {c: F.bround(F.col(c), digits) for c in ("mae", "rmse", "mean_true_demand", "mean_prediction")}
    return ranked.withColumns(rounded).select(F.col("rank").cast("int"), *LEADERBOARD_COLUMNS)


def error_by_hour(scored: DataFrame) -> DataFrame:
    """Mean absolute error per model and hour of day."""
    return (
        scored.withColumn("hour", F.hour("target_hour_start").cast("int"))
        .groupBy("model", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("abs_error").alias("mae"),
            F.avg("demand").alias("mean_true_demand"),
            F.avg("prediction_clipped").alias("mean_prediction"),
        )
    )


def station_errors(scored: DataFrame) -> DataFrame:
    """Accuracy per model and raw (city, start_station_id) of the labels."""
    return scored.groupBy("model", "city", "start_station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("demand").cast("bigint").alias("total_demand"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.col("prediction_clipped") - F.col("demand")).alias("bias"),
    )


def model_differences(scored: DataFrame) -> DataFrame:
    """Each pair of models compared on the same rows, per labels city and ``OVERALL``.

    The hours of one station are not independent, so the standard error treats
    stations as clusters. ``better_model`` is null while the gap may be chance
    (at most 1.96 standard errors). An infinite error leaves no figures.
    """
    errors = scored.groupBy("id", "city", "start_station_id").agg(F.sort_array(F.collect_list(F.struct("model", "abs_error"))).alias("_errors"))
    # One entry per model and row, so pairs stay as few as the models allow.
    first = errors.select("*", F.posexplode("_errors").alias("_at", "_a"))
    pairs = first.select("city", "start_station_id", "_a", F.explode(F.slice("_errors", F.col("_at") + 2, F.size("_errors"))).alias("_b"))
    a, b = F.col("_a.abs_error"), F.col("_b.abs_error")
    infinite = F.greatest(a, b) == float("inf")
    by_station = pairs.groupBy(F.col("_a.model").alias("model_a"), F.col("_b.model").alias("model_b"), "city", "start_station_id").agg(
        F.sum(a - b).alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max(infinite).alias("_infinite")
    )
    scopes = F.inline(F.array(*[F.struct(F.lit(total).alias("_total"), city.alias("_city")) for total, city in ((False, F.col("city")), (True, F.lit(OVERALL)))]))
    stations = by_station.select("*", scopes)
    keys = ["model_a", "model_b", "_total", "_city"]
    means = stations.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("stations"),
        F.when(~F.max("_infinite"), F.sum("_sum") / F.sum("_n")).alias("mae_difference"),
    )
    left, right = stations.alias("l"), means.alias("r")
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    off = F.col("_sum") - F.col("_n") * F.col("mae_difference")
    n, gap = F.col("stations"), F.col("mae_difference")
    figures = ["n_rows", "stations", "mae_difference"]
    spread = left.join(right, same).groupBy(*[F.col(f"r.{k}") for k in keys], *figures).agg(F.sum(off * off).alias("_squares"))
    out = spread.withColumn("standard_error", F.when(n > 1, F.sqrt(n / (n - 1) * F.col("_squares")) / F.col("n_rows")))
    better = F.when(F.abs(gap) > 1.96 * F.col("standard_error"), F.when(gap < 0, F.col("model_a")).otherwise(F.col("model_b")))
    return out.select("model_a", "model_b", F.col("_city").alias("city"), *figures, "standard_error", better.alias("better_model"))


def best_model_per_city(metrics: DataFrame) -> DataFrame:
    """Per city (OVERALL included): the passing model with the lowest MAE, name order breaking ties."""
    return metrics.groupBy("city").agg(
        F.min_by(F.col("model"), F.struct(F.col("mae"), F.col("model"))).alias("model"),
        F.min("mae").alias("mae"),
        F.count(F.lit(1)).alias("n_models"),
    )


def blend(tree: Column, baseline: Column, alpha: float) -> Column:
    """max(0, alpha * tree + (1 - alpha) * baseline); a null tree or baseline gives null."""
    mixed = F.lit(float(alpha)) * tree + F.lit(1.0 - float(alpha)) * baseline
    return F.when(mixed.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), mixed))


def tune_alpha(rows: DataFrame, tree_col: str = "tree", baseline_col: str = "baseline", truth_col: str = "demand", steps: int = ALPHA_STEPS) -> DataFrame:
    """The blend weight in {0, 1/(steps-1), ..., 1} with the lowest clipped MAE; the smallest weight wins ties.

    All weights are scored in one aggregate over the rows (one column per
    weight), then unpivoted into a table of ``steps`` rows.
    """
    if steps < 2:
        raise ValueError("steps must be at least 2")
    alphas = [k / (steps - 1) for k in range(steps)]
    truth = F.col(truth_col).cast("double")
    maes = [
        F.avg(F.abs(truth - F.greatest(F.lit(0.0), F.lit(a) * F.col(tree_col) + F.lit(1.0 - a) * F.col(baseline_col)))).alias(f"a{k}")
        for k, a in enumerate(alphas)
    ]
    wide = rows.agg(*maes)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(a).alias("alpha"), F.col(f"a{k}").alias("mae")) for k, a in enumerate(alphas)])
    )
    long = wide.select(stacked)
    return long.select(F.min_by(F.struct("alpha", "mae"), F.struct("mae", "alpha")).alias("_best")).select("_best.alpha", "_best.mae")


def one_model(forecasts: DataFrame, model: str, name: str) -> DataFrame:
    """Ids with exactly one row of ``model``, and that row's prediction as column ``name``."""
    rows = forecasts.filter(F.col("model") == model)
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.first("prediction").alias(name)).filter("_n = 1").drop("_n")
