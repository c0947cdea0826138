"""Run many forecasters on the same rows and score those that work."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import OVERALL
from ridecast.operators import scoring
from ridecast.operators.audits import AuditFailed
from ridecast.session import materialize
from ridecast.sources.sinks import write_single_file

log = logging.getLogger(__name__)


def compare_forecasters(
    forecasters: Mapping[str, Estimator | Transformer], rides: DataFrame, targets: DataFrame, labels: DataFrame, failures_path: str
) -> DataFrame:
    """Fit, run and score each forecaster; one that fails does not stop the others.

    Estimators are fitted on ``rides`` first. A forecaster fails if it raises
    an error, or if it does not give every id of ``targets`` exactly one
    prediction that is neither null nor NaN. ``failures_path`` gets a table of
    ``forecaster`` and ``error``. Returns errors per forecaster and city of the
    labels, and overall; a failed forecaster has one row, ``OVERALL``, without
    figures. Stops with ``AuditFailed`` if every forecaster fails.
    """
    spark = targets.sparkSession
    predictions, errors = [], {}
    for name, forecaster in forecasters.items():
        try:
            model = forecaster.fit(rides) if isinstance(forecaster, Estimator) else forecaster
            made = model.transform(targets).select(F.lit(name).alias("model"), F.col("id").cast("bigint").alias("id"), F.col("prediction").cast("double").alias("prediction"))
            # Written here, so that an error shows up in the turn of the forecaster that makes it.
            predictions.append(materialize(made, "forecaster-predictions"))
        except Exception as error:
            log.warning("forecaster %s failed", name, exc_info=True)
            errors[name] = f"{type(error).__name__}: {error}"

    passing = []
    if predictions:
        together = predictions[0]
        for more in predictions[1:]:
            together = together.unionByName(more)
        # One row per forecaster.
        checks = scoring.forecast_checks(together, targets)
        reasons = {row["model"]: row for row in checks.join(scoring.failure_report(checks), "model", "left").select("model", "reason", "n_bad").collect()}
        for name in forecasters.keys() - errors.keys():
            if name not in reasons:
                errors[name] = "no predictions"
            elif reasons[name]["reason"]:
                errors[name] = f"{reasons[name]['reason']}: {reasons[name]['n_bad']}"
            else:
                passing.append(name)
    write_single_file(spark.createDataFrame(sorted(errors.items()), "forecaster string, error string"), failures_path, fmt="parquet")
    if not passing:
        raise AuditFailed(f"every forecaster failed: {errors}")

    metrics = scoring.metrics_by_city(scoring.scored_rows(labels, together.filter(F.col("model").isin(passing))))
    figures = ["n_rows", "mae", "rmse", "mean_true_demand", "mean_prediction"]
    scored = metrics.select(F.col("model").alias("forecaster"), "city", F.lit(False).alias("failed"), *figures)
    failed = spark.createDataFrame([(name, OVERALL, True) for name in sorted(errors)], "forecaster string, city string, failed boolean")
    return scored.unionByName(failed, allowMissingColumns=True)
