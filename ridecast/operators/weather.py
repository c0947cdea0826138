"""The external hourly weather feed: latest version per city-hour and target backfill.

Feed rows arrive late and are sometimes corrected by a later row; the
current value of an observation is the row with the largest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import WEATHER

FEED_KEYS = ["city", "observed_at"]


def weather_feed_latest(feed: DataFrame) -> DataFrame:
    """One row per (city, observed_at): the latest received row and the number of versions.

    ``max_by`` is computed partially on the map side, so repeated rows
    collapse before the shuffle. Nulls in the latest row stay null.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in WEATHER], F.col("received_at")), F.col("received_at"))
    out = feed.groupBy(*FEED_KEYS).agg(latest.alias("_latest"), F.count_distinct("received_at").alias("versions"))
    return out.select(*FEED_KEYS, *[F.col(f"_latest.{c}").alias(c) for c in WEATHER], F.col("_latest.received_at").alias("received_at"), "versions")


def backfill_weather(targets: DataFrame, latest: DataFrame) -> DataFrame:
    """Target weather filled from the feed where the target's value is null.

    Joined on (city, observed_at = target_hour_start); the feed has one row
    per city-hour, so the join is many-to-one. ``filled_columns`` counts
    the columns taken from the feed.
    """
    feed = latest.select(
        F.col("city").alias("_feed_city"),
        F.col("observed_at").alias("_feed_hour"),
        *[F.col(c).alias(f"_feed_{c}") for c in WEATHER],
    )
    joined = targets.join(
        feed, (targets["city"] == feed["_feed_city"]) & (targets["target_hour_start"] == feed["_feed_hour"]), "left"
    )
    filled = [F.when(F.col(c).isNull() & F.col(f"_feed_{c}").isNotNull(), 1).otherwise(0) for c in WEATHER]
    total = filled[0]
    for f in filled[1:]:
        total = total + f
    return joined.select(
        "id",
        *[F.coalesce(F.col(c), F.col(f"_feed_{c}")).alias(c) for c in WEATHER],
        total.cast("int").alias("filled_columns"),
    )
