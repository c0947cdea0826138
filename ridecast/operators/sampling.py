"""Thinning and numbering of station-hour panels.

* ``filter_target_hours`` keeps chosen hours of day.
* ``cap_eval_hours`` keeps, per city, a fixed number of distinct hours chosen
  by a seeded MD5 hash (a cluster sample: a kept hour keeps all its stations).
* ``stable_ids`` numbers rows 0..n-1 in key order without a global sort in
  one task: per-station row counts get distributed prefix offsets, then rows
  are numbered within their station.
* ``latest_rows`` keeps the most recent N rows using per-hour counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import CITY_KEY, HOUR_START, STATION_KEY, STATION_KEYS
from ridecast.session import checkpoint_root

DAYTIME_HOURS = tuple(range(6, 23))
# Hours kept per city in the evaluation sample, and the seed of the hash that picks them.
DEFAULT_HOUR_CAPS = {"city 1": 300, "city 2": 300, "city 3": 200}
DEFAULT_SEED = 42
LATEST_ROWS = 2_000_000


def filter_target_hours(panel: DataFrame, keep_hours: Iterable[int] | str | None = DAYTIME_HOURS) -> DataFrame:
    """Rows whose hour of day is listed; ``None`` or ``"all"`` keeps every row."""
    if keep_hours is None or keep_hours == "all":
        return panel
    hours = sorted({int(h) for h in keep_hours})
    bad = [h for h in hours if h < 0 or h > 23]
    if bad:
        raise ValueError(f"hours of day must be within 0-23, got {bad}")
    return panel.filter(F.hour(HOUR_START).isin(hours))


def hour_rank_key(city: str | F.Column, hour: str | F.Column, seed: int) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>|<city>|<yyyy-MM-dd HH:mm:ss>'``; the same text in any engine."""
    c = F.col(city) if isinstance(city, str) else city
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.md5(F.concat(F.lit(f"{seed}|"), c, F.lit("|"), F.date_format(h, "yyyy-MM-dd HH:mm:ss")))


def cap_eval_hours(panel: DataFrame, caps: Mapping[str, int] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep min(cap, available) distinct hours per capped city, all stations of a kept hour.

    Cities without a cap keep all rows. The distinct city-hours are ranked
    within each city by the seeded hash; the kept set has at most sum(caps)
    rows, so it is broadcast to filter the panel without a shuffle.
    """
    caps = dict(DEFAULT_HOUR_CAPS if caps is None else caps)
    if not caps:
        return panel
    bad = {c: v for c, v in caps.items() if int(v) < 1}
    if bad:
        raise ValueError(f"hour caps must be at least 1, got {bad}")
    cap_of = F.create_map(*[x for city, cap in caps.items() for x in (F.lit(city), F.lit(int(cap)))])
    hours = panel.filter(F.col(CITY_KEY).isin(list(caps))).select(CITY_KEY, HOUR_START).distinct()
    ranked = hours.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy(CITY_KEY).orderBy(hour_rank_key(CITY_KEY, HOUR_START, seed), HOUR_START)),
    )
    kept = ranked.filter(F.col("_rank") <= cap_of[F.col(CITY_KEY)]).select(CITY_KEY, HOUR_START, F.lit(True).alias("_kept"))
    joined = panel.join(F.broadcast(kept), [CITY_KEY, HOUR_START], "left")
    keep = (~F.col(CITY_KEY).isin(list(caps))) | F.col("_kept").isNotNull()
    return joined.filter(keep).select(*panel.columns)


def prefix_offsets(df: DataFrame, order_cols: list[str], size_col: str | None = None, offset_col: str = "offset") -> DataFrame:
    """Add the sum of ``size_col`` (1 per row when None) over all rows before each row in ``order_cols`` order.

    The rows are range-partitioned, sorted and checkpointed (which fixes the
    partition of every row), each partition's total is computed, and a
    running sum over the partition totals (one row per partition) gives each
    partition's base. Rows are then offset within their partition. No step
    holds more than one partition's rows, and the result does not depend on
    how the input was partitioned.
    """
    checkpoint_root(df.sparkSession)
    size = F.col(size_col) if size_col else F.lit(1)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    ordered = ordered.withColumns({"_part": F.spark_partition_id(), "_size": size.cast("bigint")})
    totals = ordered.groupBy("_part").agg(F.sum("_size").alias("_total"))
    bases = totals.withColumn(
        "_base",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_base")
    within = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the checkpoint: bounded by the partition count.
    out = ordered.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(F.broadcast(bases), "_part")
    return out.withColumn(offset_col, (F.col("_base") + F.col("_within")).cast("bigint")).drop("_part", "_size", "_within", "_base")


def stable_ids(panel: DataFrame) -> DataFrame:
    """Gap-free ``id`` from 0 in (city_key, station_key, target_hour_start) order.

    Strings compare by code point ('101' < '20' < '9'). The same rows always
    get the same ids, whatever the partitioning.
    """
    counts = panel.groupBy(*STATION_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = prefix_offsets(counts, STATION_KEYS, "_rows", "_offset").select(*STATION_KEYS, "_offset")
    numbered = panel.join(offsets, STATION_KEYS).withColumn(
        "id",
        F.col("_offset") + F.row_number().over(Window.partitionBy(*STATION_KEYS).orderBy(HOUR_START)) - 1,
    )
    return numbered.drop("_offset")


def latest_rows(panel: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """The ``n`` most recent rows by hour, ties in the boundary hour broken by city then station.

    Rows are counted per hour (one row per hour), a running total from the
    latest hour finds the boundary hour. Later hours are a plain filter on the
    panel; only the boundary hour's rows are numbered, with prefix offsets.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    per_hour = panel.groupBy(HOUR_START).agg(F.count(F.lit(1)).alias("_count"))
    # One row per hour of the panel's calendar span.
    newest_first = Window.orderBy(F.col(HOUR_START).desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = per_hour.withColumn("_through", F.sum("_count").over(newest_first)).withColumn(
        "_before", F.col("_through") - F.col("_count")
    )
    # The oldest hour of which rows are taken, and how many of them.
    oldest = totals.filter(F.col("_before") < n).orderBy(HOUR_START).select(F.col(HOUR_START).cast("string"), F.lit(n) - F.col("_before"), "_count").first()
    if oldest is None:
        return panel.filter(F.lit(False))
    hour, take, available = F.lit(oldest[0]).cast("timestamp_ntz"), oldest[1], oldest[2]
    if take >= available:
        return panel.filter(F.col(HOUR_START) >= hour)
    ranked = prefix_offsets(panel.filter(F.col(HOUR_START) == hour), [CITY_KEY, STATION_KEY], None, "_pos")
    return panel.filter(F.col(HOUR_START) > hour).unionByName(ranked.filter(F.col("_pos") < take).drop("_pos"))
