"""Spark session settings and the shared folder for lineage cuts.

Iterative jobs (connected components, streaming state) cut their lineage by
writing each step to a folder under the cluster's checkpoint directory
(``spark.checkpoint.dir``).  On a cluster that setting names shared storage;
only when it is unset (local runs, tests) do we pick a folder ourselves.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job in the library.  Adaptive execution
# coalesces small shuffle partitions and splits those that one key fills.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "linkgraph", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC.

    Stored times carry no zone and are UTC; parsing zone-less text, casting
    zone-less timestamps and cutting days or hours all follow the session
    zone, so every read of the library's tables pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the SparkContext or from ``spark.checkpoint.dir``; when neither
    is set a fresh local folder is made and registered, which is only right
    for local runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to shared storage: iterative and streaming "
                           "jobs write their rounds and state there")
    local = tempfile.mkdtemp(prefix="linkgraph-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return join_path(root, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for both local paths and URIs."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing files and folders that match a pattern, on the file system that it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return sorted(status.getPath().toString() for status in found or [])


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that run inside, put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query inside as soon as it has ended.

    Otherwise those of all rounds of a job stay until the driver collects its garbage.
    """
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        yield


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such path.

    A table that is there but cannot be read raises an error.
    """
    return spark.read.parquet(path) if find_paths(spark, path) else None


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the scratch folder and read back, so that later uses don't compute it again."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Rows that a task groups at most, about, and the size of as many after a shuffle.
TASK_ROWS = 1 << 19
TASK_BYTES = 1 << 23


def saved_in_shares(df: DataFrame, name: str, rows: int) -> DataFrame:
    """:func:`saved` for a small result of ``rows`` rows that are grouped by very many keys.

    A task keeps all its groups in memory, and without this the number of
    tasks stays the same however many rows there are.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS + 1)
    with freed_shuffles(spark), settings(spark, {"spark.sql.shuffle.partitions": str(tasks),
                                                 "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES)}):
        return saved(df, name)
