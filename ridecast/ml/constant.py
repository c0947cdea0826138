"""The control forecaster: one stored constant for every row."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ConstantForecaster:
    """Predicts ``value`` for every target row; it reads nothing else in the row."""

    value: float = 100.0

    def predict(self, targets: DataFrame) -> DataFrame:
        return targets.select("id", F.lit(float(self.value)).alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> str:
        spark.createDataFrame([(json.dumps({"value": self.value}),)], "params string").coalesce(1).write.mode("overwrite").text(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConstantForecaster:
        return cls(float(json.loads(spark.read.text(path).first()[0])["value"]))
