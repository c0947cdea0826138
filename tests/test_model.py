"""The blended forecaster on the smallest shared tables, with few boosting rounds."""

import tempfile

from pyspark.sql import functions as F

from ridecast.ml.constant import ConstantForecaster
from ridecast.sources.tables import read_table


def test_constant_forecaster_roundtrip(spark, data_dir):
    targets = read_table(spark, f"{data_dir}/sf0.001", "target_rows")
    path = tempfile.mkdtemp(prefix="ridecast-const-") + "/c"
    ConstantForecaster(100.0).save(spark, path)
    preds = ConstantForecaster.load(spark, path).predict(targets)
    assert preds.agg(F.min("prediction"), F.max("prediction")).first() == (100.0, 100.0)
