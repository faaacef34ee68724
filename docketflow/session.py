"""Session settings and shared storage locations.

All times in this library are UTC.  Jobs set the session time zone to UTC
before they build plans, so that dates, formatting and parsing of zone-less
text never depend on the machine's zone.

Intermediate and job-owned tables live under the folder the cluster names in
``spark.checkpoint.dir``: a shared, fault-tolerant location that survives the
loss of any executor.  Only when that setting is absent (a laptop or a test)
is a private temporary folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on; returns the session.

    UTC is the session time zone.  Case mapping uses the JVM's rules rather
    than ICU: the results for source names are the same, and it avoids
    loading ICU's break-iterator data on the first non-ASCII string.
    JSON objects may repeat a key; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.icu.caseMappings.enabled", "false")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "docketflow") -> SparkSession:
    """A local session with the settings the library expects (UTC, adaptive
    execution with skew handling, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.icu.caseMappings.enabled", "false")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  If none is configured, a local run registers a
    private temporary folder, and a cluster, whose executors would each write
    to their own disk, gets an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketflow-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint
    folder, so that lost executors do not cost a recomputation."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder on the cluster's file system if it is missing."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty if it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
