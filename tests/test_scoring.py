"""Scoring, blending and forecast validation on hand-made rows."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridecast.operators import audits, scoring

H = datetime(2026, 2, 23, 8)


def _labels(spark):
    rows = [(0, "city 1", "1", H, 2), (1, "city 1", "1", H, 0), (2, "city 2", "2", H, 1), (3, "city 2", "2", H, 0)]
    return spark.createDataFrame(rows, "id long, city string, start_station_id string, target_hour_start timestamp_ntz, demand long")


def test_metrics_by_city(spark):
    forecasts = spark.createDataFrame([("m", 0, 1.5), ("m", 1, -1.0), ("m", 2, 3.0), ("m", 3, 0.0)], "model string, id long, prediction double")
    metrics = {r.city: r for r in scoring.metrics_by_city(scoring.scored_rows(_labels(spark), forecasts)).collect()}
    overall, c1, c2 = metrics["OVERALL"], metrics["city 1"], metrics["city 2"]
    assert (overall.n_rows, overall.mae, overall.mean_true_demand, overall.mean_prediction) == (4, 0.625, 0.75, 1.125)
    assert overall.rmse == pytest.approx(1.030776, abs=1e-6)
    assert overall.negative_predictions_before_clipping == 1
    assert (c1.mae, c1.mean_prediction, c1.negative_predictions_before_clipping) == (0.25, 0.75, None)
    assert c2.rmse == pytest.approx(math.sqrt(2))
    assert overall.mae == pytest.approx((c1.mae * c1.n_rows + c2.mae * c2.n_rows) / overall.n_rows)


def test_tune_alpha(spark):
    rows = spark.createDataFrame([(2.0, 0.0, 1), (0.0, 2.0, 1)], "tree double, baseline double, demand long")
    best = scoring.tune_alpha(rows).first()
    assert best.alpha == 0.5 and best.mae == 0.0
    ties = spark.createDataFrame([(0.0, 0.0, 1), (0.0, 0.0, 1)], "tree double, baseline double, demand long")
    assert scoring.tune_alpha(ties).first().alpha == 0.0


def test_blend_keeps_null_and_clips(spark):
    df = spark.createDataFrame([(None, 1.0), (-2.0, 1.0), (3.0, 1.0)], "tree double, base double")
    got = [r[0] for r in df.select(scoring.blend(F.col("tree"), F.col("base"), 1.0)).collect()]
    assert got == [None, 0.0, 3.0]


def test_forecast_checks_and_failure_reasons(spark):
    targets = spark.createDataFrame([(i,) for i in range(4)], "id long")
    # Made-up submissions: one clean, one with a missing id, one with NaN, one with a foreign and a repeated id.
    rows = [("good", i, float(i)) for i in range(4)]
    rows += [("short", i, 1.0) for i in range(3)]
    rows += [("nan", 0, float("nan"))] + [("nan", i, 1.0) for i in range(1, 4)]
    rows += [("messy", i, 1.0) for i in range(4)] + [("messy", 9, 1.0), ("messy", 1, 2.0)]
    rows += [("edgy", 0, float("inf")), ("edgy", 1, -1.0), ("edgy", 2, 0.0), ("edgy", 3, 1.0)]
    forecasts = spark.createDataFrame(rows, "model string, id long, prediction double")
    checks = {r.model: r for r in scoring.forecast_checks(forecasts, targets).collect()}
    assert checks["good"].passes_strict and checks["good"].passes_lenient
    assert checks["edgy"].passes_lenient and not checks["edgy"].passes_strict
    assert checks["edgy"].infinite_predictions == 1 and checks["edgy"].negative_predictions == 1
    assert checks["short"].missing_ids == 1
    assert (checks["messy"].foreign_rows, checks["messy"].duplicate_ids) == (1, 1)
    report = {r.model: (r.reason, r.n_bad) for r in scoring.failure_report(scoring.forecast_checks(forecasts, targets)).collect()}
    assert report == {"short": ("missing ids", 1), "nan": ("nan predictions", 1), "messy": ("foreign ids", 1)}


def test_leaderboard_order(spark):
    forecasts = spark.createDataFrame(
        [("b", i, 0.0) for i in range(4)] + [("a", i, 5.0) for i in range(4)], "model string, id long, prediction double"
    )
    board = scoring.leaderboard(scoring.metrics_by_city(scoring.scored_rows(_labels(spark), forecasts))).orderBy("rank").collect()
    assert [(r.model, r.city) for r in board] == [("b", "OVERALL"), ("b", "city 1"), ("b", "city 2"), ("a", "OVERALL"), ("a", "city 1"), ("a", "city 2")]


def test_id_and_leakage_audits(spark):
    targets = spark.createDataFrame([(0,), (1,), (1,), (None,)], "id long")
    labels = spark.createDataFrame([(0,), (2,), (None,)], "id long")
    row = audits.id_audit(targets, labels).first()
    assert (row.target_rows, row.label_rows, row.duplicate_target_ids, row.duplicate_label_ids) == (4, 3, 1, 0)
    assert (row.ids_only_in_targets, row.ids_only_in_labels, row.passes) == (2, 2, False)
    with pytest.raises(audits.AuditFailed):
        audits.require_same_ids(targets, labels)
    leaky = spark.createDataFrame([(0, "1", 3)], "id long, start_station_id string, demand long")
    guard = audits.leakage_audit(spark, leaky, spark.createDataFrame([(0, 1)], "id long, demand long")).first()
    assert guard.banned_columns == "demand" and not guard.has_time and guard.label_columns_missing == "city"
    assert not guard.passes
