"""Small helpers around the caller's SparkSession: storage paths and settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and streaming progress are kept
    there, so that a lost executor never forces a recomputation whose result
    could differ.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its checkpoints in a private temporary folder.
        found = tempfile.mkdtemp(prefix="clickcast-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, path: str, what: str) -> None:
    """Fail when ``path`` already exists, so that nothing is overwritten."""
    if path_exists(spark, path):
        raise FileExistsError(f"{what} already exists: {path}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
