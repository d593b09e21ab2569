"""Where jobs keep the tables and checkpoints they write.

On a cluster every intermediate table must live on storage that all executors see.
The shared folder is the one the cluster names in ``spark.checkpoint.dir``; jobs only
read that setting and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as configured in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/locusflow/{job}/{uuid.uuid4().hex}"


def dir_for_input(spark: SparkSession, job: str, path: str) -> str:
    """The folder under the shared folder for what ``job`` derives from the present files at ``path``.

    Files that are added, removed or replaced lead to another folder.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return f"{shared_dir(spark)}/locusflow/{job}/{hashlib.sha256(chr(10).join(sorted(found)).encode()).hexdigest()}"


# Target bytes per task for scans and shuffles: large enough to amortise task start-up,
# small enough to sort and aggregate without heavy spilling.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def scale_settings(spark: SparkSession, total_bytes: int) -> dict[str, str]:
    """SQL settings sized for jobs reading ``total_bytes``.

    Shuffles start with about one partition per ``TARGET_PARTITION_BYTES`` of input (at
    least one per core) and adaptive execution coalesces small ones and splits skewed
    ones; scans read splits of the same size. Broadcasts stay behind Spark's size check.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, -(-total_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }


def apply_scale_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Size the session's shuffle and scan partitions for the tables under ``data_dir``."""
    settings = scale_settings(spark, input_bytes(spark, data_dir))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
