"""Where jobs keep their intermediate tables.

Jobs that must cut lineage or write side tables use the cluster's shared
checkpoint folder, read from the session (``spark.checkpoint.dir``). Only when
a session has none, as in a local test session, a private folder is created
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="clickcast-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/clickcast-work/{name}-{uuid.uuid4().hex[:12]}"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a pattern with ``*``, asked for at once."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hpath) or ()]


def versions(spark: SparkSession, base: str, marker: str) -> list[str]:
    """The finished versions under ``base``, oldest first: those that have the file ``marker``."""
    names = sorted(name for name in child_names(spark, base) if name.startswith("version="))
    return [path for path in (f"{base}/{name}" for name in names) if path_exists(spark, f"{path}/{marker}")]


def new_version(spark: SparkSession, base: str) -> str:
    """A folder name under ``base`` that sorts after all that are there.

    A job that writes the same output again writes a new version, which readers prefer to the
    earlier ones; nothing is removed.
    """
    taken = [int(name[8:16]) for name in child_names(spark, base) if name.startswith("version=")]
    return f"{base}/version={max(taken, default=-1) + 1:08d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
