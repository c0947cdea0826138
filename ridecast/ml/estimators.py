"""Every forecaster behind Spark ML's own interface.

An ``Estimator`` is fitted on rides and gives a ``Transformer``; that maps
target rows to ``id`` and ``prediction``. Any other transformer that adds these
columns, such as a fitted ML pipeline, can stand beside the ones here.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.ml.constant import ConstantForecaster
from ridecast.ml.forecaster import Forecaster, TreeParams, fit_on_rides
from ridecast.operators.baseline import LEVEL_KEYS, Baseline
from ridecast.operators.features import inference_features, keyed_targets, with_time_columns
from ridecast.operators.keys import keyed_rides
from ridecast.operators.panel import grid_training, hourly_demand
from ridecast.session import materialize


class ConstantModel(Transformer):
    """The same value for every row."""

    def __init__(self, value: float):
        super().__init__()
        self.forecaster = ConstantForecaster(value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.forecaster.predict(dataset)


class HistoricalMean(Estimator):
    """Mean demand of past hours like the target's.

    With ``fallback`` the most specific of the seven levels that was seen
    decides; without it only the station's own hour and weekday count, and a
    row without them gets null.
    """

    def __init__(self, fallback: bool = True):
        super().__init__()
        self.fallback = fallback

    def _fit(self, dataset: DataFrame) -> Transformer:
        panel = grid_training(hourly_demand(keyed_rides(dataset)))
        return HistoricalMeanModel(Baseline(materialize(Baseline.fit(panel).tables, "baseline-tables")), self.fallback)


class HistoricalMeanModel(Transformer):
    def __init__(self, baseline: Baseline, fallback: bool):
        super().__init__()
        self.baseline, self.fallback = baseline, fallback

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = with_time_columns(keyed_targets(dataset)).select("id", *LEVEL_KEYS["L1"])
        if self.fallback:
            return self.baseline.predict(rows, pred_col="prediction", level_col=None).select("id", "prediction")
        means = self.baseline.tables.filter("level = 'L1'").select(*LEVEL_KEYS["L1"], F.col("mean_demand").alias("prediction"))
        return rows.join(means, LEVEL_KEYS["L1"], "left").select("id", "prediction")


class BoostedTrees(Estimator):
    """The blended forecaster of baseline and boosted trees."""

    def __init__(self, params: TreeParams | None = None):
        super().__init__()
        self.settings = params or TreeParams()

    def _fit(self, dataset: DataFrame) -> Transformer:
        return BoostedTreesModel(fit_on_rides(dataset, self.settings))


class BoostedTreesModel(Transformer):
    def __init__(self, forecaster: Forecaster):
        super().__init__()
        self.forecaster = forecaster

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.forecaster.predict(inference_features(dataset, self.forecaster.baseline))
