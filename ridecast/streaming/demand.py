"""Hourly station demand kept current while ride files stream in.

The stream reads ride files from a landing folder. Each micro-batch is keyed
like the batch jobs; rides with unreadable hours go to a quarantine table and
the rest are counted per (city_key, station_key, hour) inside the batch.
Those partial counts are written under the batch id, replacing any earlier
attempt of the same batch, so a batch replayed after a failure is written
exactly once. The demand table is the sum of all partial counts, so there
is no watermark: a ride is counted however late it arrives, and no state
store grows with the key space. ``compact_demand`` folds the partial counts
into one base table.

Offsets live in the checkpoint folder, so a restarted query resumes after
the last committed batch without losing or double-counting rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import HOUR_START, PANEL_KEYS
from ridecast.operators.keys import with_keys
from ridecast.sources.tables import RIDES_SCHEMA


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = with_keys(batch)
        bad = keyed.filter(F.col(HOUR_START).isNull()).select("row_seq", "hour_ts", "started_at")
        counts = keyed.filter(F.col(HOUR_START).isNotNull()).groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("demand"))
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")

    return write


def start_hourly_demand_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over ride files in ``source_dir``; returns the ``StreamingQuery``.

    A batch takes one file per core of the cluster unless ``max_files_per_trigger``
    says otherwise: with fewer files than cores, most of them would wait.
    """
    rides = (
        spark.readStream.schema(RIDES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger or spark.sparkContext.defaultParallelism)
        .parquet(source_dir)
    )
    writer = rides.writeStream.foreachBatch(_write_batch(sink_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_hourly_demand_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file present now and stop."""
    query = start_hourly_demand_stream(spark, source_dir, sink_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _committed_batches(spark: SparkSession, sink_dir: str, table: str, checkpoint_dir: str | None) -> DataFrame:
    df = spark.read.parquet(f"{sink_dir}/{table}")
    if checkpoint_dir is None:
        return df
    committed = _last_commit(spark, checkpoint_dir)
    return df.filter(F.col("batch") <= F.lit(committed))


def _last_commit(spark: SparkSession, checkpoint_dir: str) -> int:
    """The highest committed batch id recorded in the query's checkpoint folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir}/commits")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return -1
    ids = [int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit()]
    return max(ids) if ids else -1


def hourly_demand_table(spark: SparkSession, sink_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Current demand: the sum of the committed partial counts per station-hour.

    With ``checkpoint_dir``, only batches the query has committed are read,
    so output of a batch that failed midway is never counted.
    """
    counts = _committed_batches(spark, sink_dir, "counts", checkpoint_dir)
    return counts.groupBy(*PANEL_KEYS).agg(F.sum("demand").cast("bigint").alias("demand"))


def quarantined_rides(spark: SparkSession, sink_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    return _committed_batches(spark, sink_dir, "quarantine", checkpoint_dir).drop("batch")


def compact_demand(spark: SparkSession, sink_dir: str, out_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Write the summed demand as one base table at ``out_dir``."""
    hourly_demand_table(spark, sink_dir, checkpoint_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
