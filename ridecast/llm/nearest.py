"""Approximate nearest neighbours by counting collisions on random projections.

Every vector is projected on a few dozen random lines, each kept as a sorted
array. A query opens a window around its own place on every line and widens
all of them together until enough vectors lie in the windows of many lines;
these are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridecast.session import materialize

LINES = 96
NEEDED_SHARE = 0.7
VERIFIED_SHARE = 0.14
GROWTH = 1.1
BLOCK_ROWS = 8192
QUERY_ROWS = 16384


def search_block(base: np.ndarray, queries: np.ndarray, k: int, seed: int = 7) -> list[np.ndarray]:
    """For each query, rows of ``base`` that collide with it on enough lines: at least ``k`` and the set share of the block."""
    n, width = base.shape
    enough = min(n, k + 1 + math.ceil(VERIFIED_SHARE * n))
    lines = np.random.default_rng(seed).standard_normal((width, LINES))
    places = np.ascontiguousarray((base @ lines).T)
    order, ranked = np.argsort(places, axis=1, kind="stable"), np.sort(places, axis=1)
    centres = queries @ lines
    needed = math.ceil(NEEDED_SHARE * LINES)

    def widened(centre: np.ndarray, radius: float) -> tuple[np.ndarray, float]:
        while True:
            spans = [
                ids[np.searchsorted(line, x - radius) : np.searchsorted(line, x + radius, side="right")]
                for ids, line, x in zip(order, ranked, centre, strict=True)
            ]
            hits = np.flatnonzero(np.bincount(np.concatenate(spans), minlength=n) >= needed)
            if len(hits) >= enough:
                return hits, radius
            radius *= GROWTH

    # Windows of a few pilot queries show where to start, which saves the others most of the widening.
    narrow = places.std() / 20 + 1e-12
    start = float(np.median([widened(x, narrow)[1] for x in centres[:9]])) / GROWTH
    return [widened(x, start)[0] for x in centres]


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query row: ``query_id``, ``rank`` from 1, the id and ``score``.

    ``is_query`` is a condition on the rows; all rows but the query's own are
    candidates. Scores are exact cosines in double precision, ties go to the
    smaller id. Vectors that are null, zero, or hold a null or non-finite
    component take no part; all others must have one length. Rows are dealt over
    blocks of about ``BLOCK_ROWS``, each indexed by one task, and queries visit
    every block in batches. With ``VERIFIED_SHARE`` of the rows compared exactly,
    recall is above 0.9 for 64 dimensions.
    """
    usable = F.col(vector_col).isNotNull() & F.exists(vector_col, lambda x: x != 0)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(usable & F.coalesce(finite, F.lit(False)))
    rows = materialize(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")), "vectors")
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    batches = max(1, math.ceil(rows.filter("asks").count() / QUERY_ROWS))
    part = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = rows.select("id", "vector", part(blocks, 1).alias("block"), every(batches).alias("batch"))
    asked = rows.filter("asks").select("id", "vector", every(blocks).alias("block"), part(batches, 2).alias("batch"))

    def search(base: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(base) and len(asked):
            base = base.sort_values("id")
            ids, own = base["id"].to_numpy(), np.stack(base["vector"].to_numpy()).astype(np.float64)
            other = np.stack(asked["vector"].to_numpy()).astype(np.float64)
            own_size, other_size = np.sqrt((own * own).sum(axis=1)), np.sqrt((other * other).sum(axis=1))
            hits = search_block(own / own_size[:, None], other / other_size[:, None], k)
            for query, vector, size, near in zip(asked["id"], other, other_size, hits, strict=True):
                near = near[ids[near] != query]
                score = (own[near] * vector).sum(axis=1) / (own_size[near] * size)
                best = np.lexsort((ids[near], -score))[:k]
                found += [(query, ids[near[i]], score[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    key = ["block", "batch"]
    near = base.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, "query_id bigint, id bigint, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = near.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
