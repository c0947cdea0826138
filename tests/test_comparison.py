"""Several forecasters in one run: scores of those that work, a record of those that do not."""

import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from fixtures import six_rides
from ridecast.ml.comparison import compare_forecasters
from ridecast.ml.estimators import ConstantModel, HistoricalMean
from ridecast.operators.audits import AuditFailed
from ridecast.sources.tables import LABELS_SCHEMA, TARGETS_SCHEMA


class Broken(Transformer):
    def _transform(self, dataset):
        return dataset.select("id", F.raise_error(F.lit("no weather today")).cast("double").alias("prediction"))


class Half(Transformer):
    def _transform(self, dataset):
        return dataset.filter("id = 0").select("id", F.lit(1).alias("prediction"))


class Silent(Transformer):
    def _transform(self, dataset):
        return dataset.filter("false").select("id", F.lit(1.0).alias("prediction"))


@pytest.fixture
def rows(spark):
    """Two Thursdays after the rides: a known station at 8 and 9, and an unknown one in a city without rides."""
    from datetime import datetime

    keys = [(0, "city 1", "101.0", datetime(2026, 1, 8, 8)), (1, "city 1", "20", datetime(2026, 1, 8, 10)), (2, "city 9", "x", datetime(2026, 1, 8, 9))]
    names = TARGETS_SCHEMA.names
    targets = [{"id": i, "city": c, "start_station_id": s, "target_hour_start": t, "hour": t.hour, "weekday": 3} for i, c, s, t in keys]
    labels = [(i, c, s, t, demand) for (i, c, s, t), demand in zip(keys, (3, 0, 1), strict=True)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in targets], TARGETS_SCHEMA), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_failing_forecasters_do_not_stop_the_others(spark, rows, tmp_path):
    targets, labels = rows
    forecasters = {
        "broken": Broken(), "constant": ConstantModel(2.0), "half": Half(), "silent": Silent(),
        "means": HistoricalMean(), "exact": HistoricalMean(fallback=False),
    }
    found = {(r.forecaster, r.city): r for r in compare_forecasters(forecasters, six_rides(spark), targets, labels, str(tmp_path / "failures")).collect()}
    failed = {name for (name, city), r in found.items() if r.failed}
    assert failed == {"broken", "half", "silent", "exact"}
    assert all(found[name, "OVERALL"].mae is None for name in failed)
    assert found["constant", "OVERALL"].mae == pytest.approx((1 + 2 + 1) / 3)
    # Two rides at station 101 at 8; none at station 20 at 10; the unknown station gets the mean of all
    # rows in an hour that no ride has: 6 rides over 3 stations times 3 hours and one station with one hour.
    assert found["means", "city 1"].mae == pytest.approx((1 + 0) / 2)
    assert found["means", "city 9"].mae == pytest.approx(1 - 6 / 10)
    errors = {r.forecaster: r.error for r in spark.read.parquet(str(tmp_path / "failures")).collect()}
    assert "no weather today" in errors["broken"] and errors["half"] == "missing ids: 2" and errors["silent"] == "no predictions"
    assert errors["exact"] == "null predictions: 1"


def test_stops_when_all_fail(spark, rows, tmp_path):
    with pytest.raises(AuditFailed, match="no weather today"):
        compare_forecasters({"broken": Broken()}, six_rides(spark), *rows, str(tmp_path / "failures"))
    assert spark.read.parquet(str(tmp_path / "failures")).count() == 1
