"""Keyed tables that a stream keeps as immutable folders, one per micro-batch.

A batch adds a folder with its own rows only. Once there are enough folders of one level, their
rows are reduced into one folder of the next level, which takes their place. So a row is written
a few times however long the stream runs, and the number of folders that a batch or a reader
meets hardly grows. Nothing is ever overwritten: a crash at any point leaves the table as the
last complete batch left it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from locusflow.sources.versions import Version, complete_versions, write_version

Reduce = Callable[[DataFrame], DataFrame]


def _label(level: int, batch_id: int) -> str:
    return f"level-{level}.batch-{batch_id}"


def _level(version: Version) -> int:
    return int(version.label.split(".")[0].removeprefix("level-"))


def last_batch(spark: SparkSession, root: str) -> int:
    """The greatest id of a stored batch, -1 before the first."""
    return max((int(v.label.rsplit("-", 1)[1]) for v in complete_versions(spark, root)), default=-1)


def read_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of all stored folders (none before the first batch)."""
    paths = [v.path for v in complete_versions(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, root: str, schema: StructType, newest: Reduce) -> DataFrame:
    """The newest row of every key, as ``newest`` picks it from the rows of all batches."""
    return newest(read_rows(spark, root, schema))


def add_batch(rows: DataFrame, root: str, batch_id: int, reduced: Reduce, fan_in: int = 16) -> None:
    """Add the rows of one batch; then reduce each level that has ``fan_in`` folders to one folder.

    ``reduced`` may meet any of the batches together, so it must give the same result whether
    rows are reduced at once or in groups first.
    """
    spark, schema, level = rows.sparkSession, rows.schema, 0
    write_version(rows, root, _label(0, batch_id))
    while len(full := [v for v in complete_versions(spark, root) if _level(v) == level]) >= fan_in:
        together = spark.read.schema(schema).parquet(*[v.path for v in full])
        level += 1
        write_version(reduced(together), root, _label(level, batch_id), replaces=full)
