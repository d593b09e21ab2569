"""Landed files: listing them as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landed_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file in ``folder``: ``file_name`` (base name) and ``length`` in bytes.

    The binary-file source only lists the files here: the ``content`` column is not
    selected, so no file is read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(
        F.regexp_extract("path", r"[^/]+$", 0).alias("file_name"),
        F.col("length").cast("bigint").alias("length"),
    )
