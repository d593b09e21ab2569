"""Reading input tables and publishing results.

Published tables are replaced by writing the new contents to a new folder and only
then pointing the catalog entry at it, so a failed build leaves the previous table
readable and a reader never sees a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a (session) view named ``name`` and return a read of it.

    A view keeps no data: every read re-runs the plan over its inputs, so it always
    reflects the current raw tables.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def replace_table(df: DataFrame, name: str, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Fully replace table ``name`` with ``df``.

    The rows go to a new folder under ``root``; the catalog entry is created or moved
    to it only after the write has committed. Returns a read of the stored table.
    """
    return point_table(df.sparkSession, name, write_rows(df, name, root, partition_by), df.schema, partition_by)


def write_rows(df: DataFrame, name: str, root: str, partition_by: list[str] | None = None) -> str:
    """Write the next contents of table ``name`` to a new folder under ``root``; return it."""
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location


def replace_split_tables(df: DataFrame, part: Column, tables: dict[str, str], root: str) -> list[DataFrame]:
    """Fully replace several tables with the parts of ``df``, which is computed once.

    ``part`` names each row's part and ``tables`` the table of every part.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{'-'.join(tables.values())}/v-{uuid.uuid4().hex}"
    df.withColumn("_part", part).write.mode("errorifexists").partitionBy("_part").parquet(location)
    return [point_table(spark, name, f"{location}/_part={value}", df.schema) for value, name in tables.items()]


def point_table(
    spark: SparkSession, name: str, location: str, schema: StructType, partition_by: list[str] | None = None
) -> DataFrame:
    """Make the catalog entry ``name`` show the files at ``location``."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    exists = spark.catalog.tableExists(name)
    if exists and (partition_by or [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]):
        # Other columns, or partitions that must all switch at once: a new catalog entry.
        # The table's files lie outside the catalog and stay.
        spark.sql(f"DROP TABLE {_quote(name)}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {_quote(name)} ({schema_ddl}) USING parquet{parts} LOCATION '{location}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
    return spark.table(name)


def count_rows(spark: SparkSession, name: str) -> int:
    """Rows returned by a full read of the stored table or view ``name``."""
    return spark.table(name).count()


def reset_table(spark: SparkSession, name: str, ddl: str, location: str) -> DataFrame:
    """Drop ``name`` if it exists and create it empty with columns ``ddl`` at ``location``.

    Parquet tables cannot be created with ``OR REPLACE``, so the table is dropped first.
    Length-bounded strings (``varchar(n)``) are kept in the schema and enforced on
    insert: a longer value fails the insert.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def append_frame(spark: SparkSession, frame, name: str) -> DataFrame:
    """Append a small local pandas frame to ``name``, creating the table if absent.

    Columns are matched by name when the table exists. Meant for lookup rows typed in
    by hand, not for data that grows: those belong in files that Spark reads.
    """
    spark.createDataFrame(frame).write.mode("append").saveAsTable(name)
    return spark.table(name)


def head_frame(df: DataFrame, n: int = 5):
    """The first ``n`` rows as a pandas frame; only those rows reach the driver."""
    return df.limit(n).toPandas()
