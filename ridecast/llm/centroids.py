"""Clustering of integer vectors around centroids, decided by linear sign tests.

The points nearer to one centroid than to another lie on one side of the plane
halfway between them. The planes of all pairs are worked out once for every
set of centroids. A vector then runs through a knockout: the winner so far
meets the next centroid, one product and one comparison each, and only the
last winner's distance is worked out. Everything is exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.session import materialize


class Knockout:
    """Finds the nearest of a few centroids; of equally near ones the one with the smaller number."""

    def __init__(self, centroids: list[list[int]], largest: int):
        """``largest`` bounds the size of every component that will be met; it selects a number type that cannot overflow."""
        dims = max(1, len(centroids[0]))
        largest = max(largest, 1, *(abs(x) for c in centroids for x in c))
        self._kind = np.int64 if 4 * largest * largest * dims < 2**62 else object
        self.centroids = np.array(centroids, dtype=self._kind)
        squares = (self.centroids * self.centroids).sum(axis=1)
        # Centroid j beats i where the product with normal [i, j] is above threshold [i, j].
        self._normals = 2 * (self.centroids[None, :, :] - self.centroids[:, None, :])
        self._thresholds = squares[None, :] - squares[:, None]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each vector, and the squared distance to it."""
        vectors = vectors.astype(self._kind)
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = (vectors * self._normals[best, rival]).sum(axis=1) - self._thresholds[best, rival]
            best[(side > 0).astype(bool)] = rival
        apart = vectors - self.centroids[best]
        return best, (apart * apart).sum(axis=1)


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    return ((batch, np.stack(batch["vector"].to_numpy())) for batch in batches if len(batch))


def cluster(vectors: DataFrame, centroids: list[list[int]], rounds: int, id_col: str = "id") -> tuple[DataFrame, list[list[int]]]:
    """Move the centroids ``rounds`` times to the middle of their vectors, then assign every vector.

    ``vectors`` has an id of any type and ``vector``, an array of bigint as
    long as each centroid, without nulls; further columns are ignored. The middle is the exact floor of
    sum / count per component; a centroid without vectors stays where it is.
    Returns the id, ``cluster`` (number of the centroid) and ``distance``
    (squared; null if it is beyond a bigint) of every row, repeated rows and
    ids included, and the final centroids. Without centroids there are no rows.

    Each task adds up its vectors per centroid, so a shuffle carries a few
    sums per task, and the driver gets one sum per centroid and component.
    """
    vectors = vectors.select(id_col, "vector")
    if not centroids:
        return vectors.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).filter("false"), []
    ends = vectors.select(F.array_max("vector").alias("high"), F.array_min("vector").alias("low")).agg(F.max("high"), F.min("low")).first()
    largest = max(abs(x) for x in (*ends, 0) if x is not None)

    for _ in range(rounds):
        knockout = Knockout(centroids, largest)

        def add_up(batches: Iterator[pd.DataFrame], knockout: Knockout = knockout) -> Iterator[pd.DataFrame]:
            k, dims = knockout.centroids.shape
            sums, counts = np.zeros((k, dims), dtype=object), np.zeros(k, dtype=np.int64)
            for _, rows in _batches(batches):
                best, _ = knockout.assign(rows)
                for number in np.unique(best):
                    # Halves of 32 bits cannot overflow in a batch.
                    members = rows[best == number]
                    sums[number] += (members >> 32).sum(axis=0).astype(object) * 2**32 + (members & 0xFFFFFFFF).sum(axis=0).astype(object)
                    counts[number] += len(members)
            used = np.flatnonzero(counts)
            place = {"cluster": np.repeat(used, dims), "component": np.tile(np.arange(dims), len(used))}
            yield pd.DataFrame({**place, "total": [Decimal(int(x)) for x in sums[used].ravel()], "n": np.repeat(counts[used], dims)})

        parts = vectors.select("vector").mapInPandas(add_up, "cluster int, component int, total decimal(38,0), n bigint")
        moved = [list(x) for x in centroids]
        for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            moved[row["cluster"]][row["component"]] = int(row["total"]) // row["n"]
        centroids = moved

    knockout = Knockout(centroids, largest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, rows in _batches(batches):
            best, apart = knockout.assign(rows)
            distance = pd.array([x if x < 2**63 else None for x in apart.tolist()], dtype="Int64")
            yield pd.DataFrame({id_col: batch[id_col], "cluster": best, "distance": distance})

    kind = vectors.schema[id_col].dataType.simpleString()
    return materialize(vectors.mapInPandas(place, f"`{id_col}` {kind}, cluster int, distance bigint"), "clusters"), centroids


def whole_vectors(embeddings: DataFrame, dims: int, scale: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors of ``dims`` components as integers: ``id_col`` and ``vector``, each component floor(scale * x).

    Vectors that are null, have another length or hold a null, NaN or infinite
    component are left out. Components beyond a bigint become the nearest one.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.filter((F.size(vector_col) == dims) & finite)
    return kept.select(id_col, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def first_by_hash(vectors: DataFrame, k: int, seed: int, id_col: str = "vec_id") -> list[list[int]]:
    """The ``k`` vectors whose id hashes lowest (SHA-256 of ``<seed>:<id>``), in that order: starting centroids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    return [list(row["vector"]) for row in vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()]
