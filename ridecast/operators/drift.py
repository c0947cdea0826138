"""How far the rows to forecast differ from the rows that a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, features: list[str], weight: str | None = None) -> DataFrame:
    """Rows per feature and value, NaN as null; each row counts ``weight`` times (once by default)."""
    times = F.col(weight) if weight else F.lit(1)
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in features]))
    return rows.select(times.alias("_times"), pairs).groupBy("feature", "value").agg(F.sum("_times").alias("n"))


def feature_drift(train: DataFrame, target: DataFrame) -> DataFrame:
    """Per feature: null shares, means, and the largest gap between the two cumulative distributions.

    Both sides are ``value_counts``, so the running sums go over distinct
    values, not over rows.
    """
    sides = {"train": train, "target": target}
    both = None
    for side, counts in sides.items():
        part = counts.select("feature", "value", *[(F.col("n") if s == side else F.lit(0)).cast("bigint").alias(s) for s in sides])
        both = part if both is None else both.unionByName(part)
    both = both.groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in sides])

    known = F.col("value").isNotNull()
    upto = Window.partitionBy("feature", known).orderBy("value")
    whole = Window.partitionBy("feature", known)
    reached = {s: F.try_divide(F.sum(s).over(upto), F.sum(s).over(whole)) for s in sides}
    both = both.withColumn("_gap", F.when(known, F.abs(reached["train"] - reached["target"])))
    null_share = {s: F.try_divide(F.sum(F.when(~known, F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_null_share") for s in sides}
    mean = {s: F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(F.when(known, F.col(s)))).alias(f"{s}_mean") for s in sides}
    return both.groupBy("feature").agg(*null_share.values(), *mean.values(), F.max("_gap").alias("ks"))
