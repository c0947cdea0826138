"""A city-hour weather table kept current as feed rows stream in.

The table is stored by day. Each micro-batch is merged with the days that it
touches: the version with the largest ``received_at`` stays, so rows arriving
in any order, days late, give the same result, and exact repeats change
nothing. Other days are neither read nor written.

The merged days are complete in a folder of their own before they replace
the old ones. A batch that failed midway is run again after a restart and
takes them from there, so no row is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import WEATHER
from ridecast.operators.weather import FEED_KEYS
from ridecast.sources.tables import WEATHER_FEED_SCHEMA


def _latest_per_key(df: DataFrame) -> DataFrame:
    out = df.groupBy(*FEED_KEYS).agg(F.max_by(F.struct(*[F.col(c) for c in WEATHER], F.col("received_at")), F.col("received_at")).alias("_latest"))
    return out.select(*FEED_KEYS, *[F.col(f"_latest.{c}").alias(c) for c in WEATHER], F.col("_latest.received_at").alias("received_at"))


def _write_batch(sink: str):
    current = f"{sink}/current"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path
        files = path(sink).getFileSystem(spark._jsc.hadoopConfiguration())
        rows = _latest_per_key(batch)
        # What an attempt that failed midway had merged; taking it in twice changes nothing.
        for done in files.globStatus(path(f"{sink}/merged/batch={batch_id}/*/_SUCCESS")) or []:
            rows = rows.unionByName(spark.read.parquet(done.getPath().getParent().toString()))
        if files.exists(path(current)):
            new, old = rows.select(F.to_date("observed_at").alias("day")).distinct().alias("new"), spark.read.parquet(current).alias("old")
            touched = old.join(new, F.col("old.day").eqNullSafe(F.col("new.day")), "left_semi")
            rows = rows.unionByName(touched.select(*rows.columns))
        merged = f"{sink}/merged/batch={batch_id}/{uuid.uuid4().hex}"
        _latest_per_key(rows).write.parquet(merged)
        days = spark.read.parquet(merged).withColumn("day", F.to_date("observed_at")).repartition("day")
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(current)
        files.delete(path(merged), True)

    return write


def start_weather_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1):
    feed = spark.readStream.schema(WEATHER_FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    return (
        feed.writeStream.foreachBatch(_write_batch(sink_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_weather_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Process every feed file present now and stop."""
    query = start_weather_stream(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def current_weather(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current city-hour weather table: the latest received version per key."""
    return spark.read.parquet(f"{sink_dir}/current").drop("day")
