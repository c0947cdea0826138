"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node can reach: ``id``, ``component`` for every node of ``edges`` (``a``, ``b``).

    In each step a node takes the smallest label among its neighbours and then
    that label's own label, so long chains shrink quickly. Labels are written
    after each step; a lost executor repeats one step at most.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = materialize(both, "edges")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        stepped = materialize(lower.join(jump, "to").select("id", "old", F.least("to", "further").alias("component")), "labels")
        labels = stepped.select("id", "component")
        if stepped.filter(F.col("old") != F.col("component")).isEmpty():
            return labels
