"""Mixing document sources to target amounts of words by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridecast.session import materialize

MOST_COPIES = 2
BUCKET_ROWS = 1000


def weighted_targets(sources: DataFrame, share: float = 1.5, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: ``share`` of all words, split by ``weight``, none above ``most`` times its ``source_size``.

    What a source cannot take goes to the others by weight. In the end every
    source below its limit gets ``level * weight``; each step drops the
    sources over their limit from the split, until none is left over it.
    """
    limit = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        before = level
        over = F.col("weight") * before >= limit if before else F.lit(False)
        taken, weight = sources.agg(F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(~over, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", limit.cast("double"))
        level = (share * total - taken) / weight
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))


def tilt(size: np.ndarray, count: np.ndarray, target: float, most: float = MOST_COPIES, steps: int = 100) -> np.ndarray:
    """Document rates of one source, by size, that take ``target`` words and stay closest to 1 in relative entropy.

    The rates are ``min(most, exp(x * size))``. Newton's method on the convex
    dual finds ``x``; a bracket halves the step where the limit bends the curve.
    """
    words = size * count
    if target <= 0 or not words.sum():
        return np.zeros(len(size))
    if target >= most * words.sum() * (1 - 1e-12):
        return np.full(len(size), float(most))
    z = size / size.max()
    low, high, x = -np.inf, np.inf, 0.0
    for _ in range(steps):
        rate = np.minimum(most, np.exp(np.minimum(x * z, 700)))
        gap = target - (words * rate).sum()
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (x, high) if gap > 0 else (low, x)
        slope = (words * z * rate)[rate < most].sum()
        step = x + gap / slope if slope > 0 else np.inf
        if not low < step < high:
            step = (low + high) / 2 if np.isfinite(low + high) else (2 * low + 1 if np.isfinite(low) else 2 * high - 1)
        x = step
    return rate


def round_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray, most: int = MOST_COPIES) -> np.ndarray:
    """Whole copies for all documents of each size, largest first; what rounding adds or leaves is made up by smaller ones."""
    copies = np.zeros(len(size), dtype=np.int64)
    carried = 0.0
    for i in np.argsort(-size, kind="stable"):
        if size[i]:
            wanted = carried + size[i] * count[i] * rate[i]
            copies[i] = min(most * count[i], max(0, round(wanted / size[i])))
            carried = wanted - copies[i] * size[i]
    return copies


def mix(docs: DataFrame, targets: DataFrame, key_cols: list[str], most: int = MOST_COPIES) -> DataFrame:
    """Add ``copies`` (0 to ``most``): how often the mix takes each document.

    ``docs`` has ``source``, ``size`` and ``key_cols``; ``targets`` has one row
    per source (null is one too) with ``target`` words. Documents of one source
    and size are interchangeable, so the balance is solved over their counts: a
    source's table has one row per distinct size, however many documents it
    has. Which of equal documents get the extra copy is drawn by a hash of
    ``key_cols``, the same in every run. Documents without words get no copy.
    """
    cells = docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    wanted = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.*", "t.target")
    kind = docs.schema["source"].dataType.simpleString()

    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        size, count = rows["size"].to_numpy(), rows["n"].to_numpy()
        rates = tilt(size, count, float(rows["target"].iloc[0]), most)
        return rows.drop(columns="target").assign(copies=round_copies(size, count, rates, most))

    solved = wanted.groupBy("source").applyInPandas(balance, f"source {kind}, size bigint, n bigint, copies bigint")
    solved = materialize(solved, "mix-copies")

    # A size shared by many documents is split over buckets, each with its part of the extra copies.
    of_cell = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.size") == F.col("s.size"))
    spread = docs.alias("d").join(solved.alias("s"), of_cell).select("d.*", "s.n", "s.copies")
    draw = F.xxhash64(*key_cols)
    spread = spread.withColumns({"_draw": draw, "_bucket": F.pmod(F.xxhash64(draw), F.ceil(F.col("n") / BUCKET_ROWS))})
    buckets = spread.groupBy("source", "size", "_bucket").agg(F.count(F.lit(1)).alias("_rows"), F.first("n").alias("n"), F.first("copies").alias("copies"))
    through = F.sum("_rows").over(Window.partitionBy("source", "size").orderBy("_bucket"))
    extra = F.col("copies") % F.col("n")
    upto = lambda rows: F.floor(extra * rows / F.col("n"))
    buckets = buckets.withColumn("_through", through).withColumn("_extra", upto(F.col("_through")) - upto(F.col("_through") - F.col("_rows")))
    of_bucket = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.size") == F.col("b.size")) & (F.col("d._bucket") == F.col("b._bucket"))
    ranked = spread.alias("d").join(buckets.alias("b"), of_bucket).select("d.*", "b._extra")
    ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy("source", "size", "_bucket").orderBy("_draw", *key_cols)))
    copies = F.floor(F.col("copies") / F.col("n")) + (F.col("_rank") <= F.col("_extra")).cast("int")
    return ranked.withColumn("copies", copies.cast("int")).drop("n", "_draw", "_bucket", "_extra", "_rank")
