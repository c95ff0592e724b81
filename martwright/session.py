"""Session settings the jobs rely on and the shared folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
#: Sessions with open ``freeing_shuffles`` blocks: how many, and the setting before the first.
_freeing: dict[SparkSession, tuple[int, str | None]] = {}


def build_session(master: str | None = None, app_name: str = "martwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for the mart: UTC clock, AQE with skew handling, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A hot product (a tenth of all lines) or a guest customer must not stay in one task.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
        "spark.ui.enabled": "false",
        # Checkpoint files of frames that are no longer referenced are removed by Spark itself.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Order days, date keys and hashed timestamps are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and warehouse tables go there. Only a local-mode session without the
    setting gets a private temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and tables")
    folder = tempfile.mkdtemp(prefix="martwright-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that start in this block give up their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect garbage, and a job of many steps fills the disks.
    Blocks may overlap in several threads; the last one restores the session's own setting.
    """
    with _lock:
        users, before = _freeing.get(spark, (0, None))
        if not users:
            before = spark.conf.get(FREE_SHUFFLES, None)
            spark.conf.set(FREE_SHUFFLES, "true")
        _freeing[spark] = (users + 1, before)
    try:
        yield
    finally:
        with _lock:
            users, before = _freeing.pop(spark)
            if users > 1:
                _freeing[spark] = (users - 1, before)
            elif before is None:
                spark.conf.unset(FREE_SHUFFLES)
            else:
                spark.conf.set(FREE_SHUFFLES, before)


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """The path of a new shared folder for results that only this block reads; the folder goes when the block ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/passing-{uuid.uuid4().hex}")
    try:
        yield path.toString()
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to a new folder and read it from there; its shuffle files go at once."""
    spark = frame.sparkSession
    with freeing_shuffles(spark):
        frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
