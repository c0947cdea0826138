"""Checks run before scoring and on a forecaster's behaviour.

Each returns a small table of counts and a verdict; ``require_*`` variants
raise instead. Schema checks read only column names; data checks are single
aggregates over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.columns import BANNED_TARGET_COLUMNS, REQUIRED_LABEL_COLUMNS
from ridecast.session import materialize

STATION_COLUMNS = ("start_station_id", "station_id", "station_key")
SHUFFLE_SEED = 123
RTOL, ATOL = 1e-5, 1e-8


class AuditFailed(ValueError):
    """Raised by the ``require_*`` checks."""


def leakage_audit(spark: SparkSession, targets: DataFrame, labels: DataFrame) -> DataFrame:
    """Schema guard for the targets and labels; column names compared exactly."""
    cols = set(targets.columns)
    banned = sorted(c for c in BANNED_TARGET_COLUMNS if c in cols)
    has_id = "id" in cols
    has_station = any(c in cols for c in STATION_COLUMNS)
    has_time = "target_hour_start" in cols or "hour_ts" in cols or ("date" in cols and "hour" in cols)
    missing = [c for c in REQUIRED_LABEL_COLUMNS if c not in labels.columns]
    passes = not banned and not missing and has_id and has_station and has_time
    schema = T.StructType(
        [
            T.StructField("banned_columns", T.StringType()),
            T.StructField("has_id", T.BooleanType()),
            T.StructField("has_station", T.BooleanType()),
            T.StructField("has_time", T.BooleanType()),
            T.StructField("label_columns_missing", T.StringType()),
            T.StructField("passes", T.BooleanType()),
        ]
    )
    return spark.createDataFrame([(",".join(banned), has_id, has_station, has_time, ",".join(missing), passes)], schema)


def require_safe_targets(spark: SparkSession, targets: DataFrame, labels: DataFrame) -> None:
    row = leakage_audit(spark, targets, labels).first()
    if not row["passes"]:
        raise AuditFailed(f"targets or labels fail the schema guard: {row.asDict()}")


def id_audit(targets: DataFrame, labels: DataFrame) -> DataFrame:
    """Row counts, duplicate ids in each table and ids missing from the other; one row.

    Both tables are counted per id and the two count tables are full-outer
    joined on id (both are partitioned by id, so the join adds no shuffle).
    Null ids never match, so they count as absent from the other table.
    """
    t = targets.groupBy("id").agg(F.count(F.lit(1)).alias("_t"))
    lab = labels.groupBy("id").agg(F.count(F.lit(1)).alias("_l"))
    both = t.join(lab, t["id"] == lab["id"], "full_outer")
    out = both.agg(
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("label_rows"),
        F.count_if(F.col("_t") > 1).alias("duplicate_target_ids"),
        F.count_if(F.col("_l") > 1).alias("duplicate_label_ids"),
        F.count_if(F.col("_t").isNotNull() & F.col("_l").isNull()).alias("ids_only_in_targets"),
        F.count_if(F.col("_l").isNotNull() & F.col("_t").isNull()).alias("ids_only_in_labels"),
    )
    counts = ["duplicate_target_ids", "duplicate_label_ids", "ids_only_in_targets", "ids_only_in_labels"]
    passes = F.lit(True)
    for c in counts:
        passes = passes & (F.col(c) == 0)
    return out.withColumn("passes", passes)


def require_same_ids(targets: DataFrame, labels: DataFrame) -> None:
    row = id_audit(targets, labels).first()
    if not row["passes"]:
        raise AuditFailed(f"targets and labels ids disagree: {row.asDict()}")


def strict_failure(c) -> F.Column:
    """A prediction that is null, NaN, infinite or negative."""
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))) | (c < 0)


def mismatch(a, b) -> F.Column:
    """Predictions differ beyond allclose tolerance, or exactly one side is null or NaN."""
    a_bad = a.isNull() | F.isnan(a)
    b_bad = b.isNull() | F.isnan(b)
    far = F.abs(a - b) > F.lit(ATOL) + F.lit(RTOL) * F.abs(b)
    return F.when(a_bad | b_bad, a_bad != b_bad).otherwise(F.coalesce(far, F.lit(False)))


def content_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-free checksum of all columns (one aggregate)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h"))


def shuffled(df: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """The same rows in a seeded pseudo-random order, spread over new partitions."""
    key = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    return df.repartition(F.pmod(key, F.lit(97))).sortWithinPartitions(key)


def stability_audit(
    targets: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Score the targets as given, again, and shuffled; compare by id.

    ``predict`` maps a targets frame to (id, prediction). One row: n_rows,
    repeat and shuffle mismatches, strict failures in any run, and whether
    the targets' content is unchanged afterwards.
    """
    before = content_checksum(targets).first()
    # Each run is written before the next starts, so that none is taken from another's results.
    first, again, mixed = (
        materialize(predict(rows).select("id", F.col("prediction").alias(name)), "stability-run")
        for rows, name in ((targets, "_a"), (targets, "_b"), (shuffled(targets, seed), "_c"))
    )
    after = content_checksum(targets).first()
    runs = first.join(again, "id", "full_outer").join(mixed, "id", "full_outer")
    return runs.agg(
        F.lit(before["n"]).cast("bigint").alias("n_rows"),
        F.count_if(mismatch(F.col("_a"), F.col("_b"))).cast("bigint").alias("n_repeat_mismatch"),
        F.count_if(mismatch(F.col("_a"), F.col("_c"))).cast("bigint").alias("n_shuffle_mismatch"),
        F.count_if(strict_failure(F.col("_a")) | strict_failure(F.col("_b")) | strict_failure(F.col("_c"))).cast("bigint").alias("strict_failures"),
        F.lit(before == after).alias("input_unchanged"),
    )


def prediction_check(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Strict check of one forecaster's output on ``rows``: coverage and invalid values; one row."""
    matched = rows.select("id").join(predictions.select("id", "prediction", F.lit(True).alias("found")), "id", "left")
    out = matched.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("found").alias("n_predictions"),
        F.count_if(F.col("found") & strict_failure(F.col("prediction"))).alias("strict_failures"),
    )
    return out.withColumn(
        "passes", (F.col("n_predictions") == F.col("n_rows")) & (F.col("strict_failures") == 0)
    ).select(F.col("n_rows").cast("bigint"), F.col("n_predictions").cast("bigint"), F.col("strict_failures").cast("bigint"), "passes")
