"""Spark session helpers and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where the tables of ``materialize`` lie.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ridecast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a private
    folder is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ridecast-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ridecast/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str) -> str:
    """The same path in every session that names the same ``spark.checkpoint.dir``, for what later runs use again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/ridecast/{name}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys`` over all shuffle partitions.

    Adaptive execution merges partitions by their compressed size. Where rows
    grow many times larger after the shuffle, merged ones would fill a task's
    memory; these stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Used where a plan feeds several consumers, so the upstream scan and
    shuffles run once; the written table also cuts the lineage, so a lost
    executor does not force a recomputation from the raw input. The shuffle
    files behind it are removed as soon as the table is complete.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` returned, once nothing will read them again."""
    for table in tables:
        remove_written(table.sparkSession, _written.pop(table))


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written in this run, wherever Spark keeps it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
