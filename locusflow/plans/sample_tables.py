"""Typed sample log tables: creating them, appending change rows, and appending with
surrogate ids.

Appends never rewrite existing rows: each append adds new files to the table.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.ordering import ntz_literal
from locusflow.operators.ids import with_consecutive_ids
from locusflow.session import new_run_dir
from locusflow.sources.tables import read_table

SAMPLE_TABLE_DDL = (
    "sample_id string, analysis_id string, disease string, sample_type string, status string, "
    "updated_at timestamp_ntz"
)
LOG_COLUMNS = ["sample_id", "analysis_id", "disease", "sample_type", "status", "updated_at", "loaded_at"]

# The run-control change appended by position after a load: sample, analysis, disease,
# sample type and status; the clock supplies the time.
CONTROL_CHANGE = ("SMP-1000", "ANL-QC-0", "Normal", "blood", "ready")
CLOCK_READING = datetime.datetime(2025, 1, 1, 0, 0, 0)

# Order in which appended log rows are numbered (each ascending, NULL last).
ID_ORDER = ["loaded_at", "sample_id", "updated_at", "status", "analysis_id", "disease", "sample_type"]
ID_SPLIT = datetime.datetime(2024, 4, 1)


def create_table_if_absent(spark: SparkSession, table: str, ddl: str, location: str) -> None:
    """Create a Parquet table with columns ``ddl`` unless ``table`` already exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")


def append_by_name(df: DataFrame, table: str) -> None:
    """Append the columns of ``df`` that the table has, matched by name."""
    fields = df.sparkSession.table(table).schema.fields
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    df.select(*cols).write.insertInto(table)


def append_stamped(spark: SparkSession, table: str, values: tuple, clock: datetime.datetime) -> None:
    """Append one row by position, its last column stamped with the clock reading."""
    schema = spark.table(table).schema
    row = spark.createDataFrame([(*values, clock)], schema)
    row.write.insertInto(table)


def append_sample_changes(
    spark: SparkSession, log: DataFrame, table: str, location: str, clock: datetime.datetime | None = None
) -> DataFrame:
    """Create the typed sample table if absent, append the log rows by column name,
    then append the run-control change stamped with ``clock``, by default the current UTC time. Returns the table."""
    create_table_if_absent(spark, table, SAMPLE_TABLE_DDL, location)
    append_by_name(log, table)
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    append_stamped(spark, table, CONTROL_CHANGE, clock or now)
    return spark.table(table)


def max_id(spark: SparkSession, table: str, id_col: str = "id") -> int:
    """The table's greatest id, 0 when the table is empty."""
    return spark.table(table).agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def append_with_ids(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append ``rows`` numbered from the table's current maximum id + 1 in ``ID_ORDER``."""
    order = [F.asc_nulls_last(c) for c in ID_ORDER]
    numbered = with_consecutive_ids(rows.select(*LOG_COLUMNS), order, max_id(spark, table) + 1)
    numbered.write.insertInto(table)


def load_log_with_ids(spark: SparkSession, log: DataFrame, table: str, location: str) -> DataFrame:
    """Fill an empty id-keyed log table in two appends: rows loaded before 2024-04-01,
    then the rest. Returns the table."""
    create_table_if_absent(spark, table, "id bigint, " + SAMPLE_TABLE_DDL + ", loaded_at timestamp_ntz", location)
    split = ntz_literal(ID_SPLIT)
    append_with_ids(spark, log.where(F.col("loaded_at") < split), table)
    append_with_ids(spark, log.where(~(F.col("loaded_at") < split)), table)
    return spark.table(table)


def _fresh_table(spark: SparkSession, job: str) -> tuple[str, str]:
    return f"{job}_{uuid.uuid4().hex[:12]}", new_run_dir(spark, job)


def run_append_sample_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    table, location = _fresh_table(spark, "sample_changes")
    return append_sample_changes(spark, read_table(spark, data_dir, "sample_log"), table, location, CLOCK_READING)


def run_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    table, location = _fresh_table(spark, "sample_log_ids")
    return load_log_with_ids(spark, read_table(spark, data_dir, "sample_log"), table, location)


# Reference SQL (DuckDB) over the log table.
APPEND_SAMPLE_CHANGES_SQL = """
SELECT sample_id, analysis_id, disease, sample_type, status, updated_at FROM sample_log
UNION ALL
SELECT 'SMP-1000', 'ANL-QC-0', 'Normal', 'blood', 'ready', TIMESTAMP '2025-01-01 00:00:00'
"""

APPEND_WITH_IDS_SQL = """
SELECT row_number() OVER (ORDER BY loaded_at >= TIMESTAMP '2024-04-01', loaded_at ASC NULLS LAST,
         sample_id ASC NULLS LAST, updated_at ASC NULLS LAST, status ASC NULLS LAST,
         analysis_id ASC NULLS LAST, disease ASC NULLS LAST, sample_type ASC NULLS LAST) AS id,
       sample_id, analysis_id, disease, sample_type, status, updated_at, loaded_at
FROM sample_log
"""
