"""Structured Streaming versions of the sample jobs.

The sample log arrives as Parquet files in a landing folder. Every stream keeps its
progress (and, for the stateful ones, its per-sample state) in a checkpoint folder, so
after a stop it resumes where it left off without losing or double-applying rows.

* ``start_current_state`` keeps the latest row of every sample (the rules of
  ``latest_samples``) in a streaming aggregation. Each micro-batch emits only the
  samples whose latest row changed and adds them to a keyed table.
* ``start_log_validation`` tags every row with its quarantine reasons and appends it
  to a clean or a quarantine lane of an exactly-once file sink.
* ``start_history`` applies one type-2 snapshot run per micro-batch to the stored
  history.

The aggregation is partial per task before its state shuffle, so a sample holding a
large share of a batch costs one row per task. Large state should use the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), set by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from locusflow.functions.ordering import latest_first_key
from locusflow.operators.history import run_changes
from locusflow.plans.samples import LOG_COLUMNS, SAMPLE_COLUMNS, latest_samples, validate_log
from locusflow.streaming.batches import add_batch, last_batch, read_newest, read_rows

LOG_SCHEMA = (
    "sample_id string, analysis_id string, disease string, sample_type string, status string, "
    "updated_at timestamp_ntz, loaded_at timestamp_ntz"
)
HISTORY_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SAMPLE_COLUMNS[:5]]
    + [StructField("updated_at", TimestampNTZType()), StructField("scd_id", StringType())]
    + [StructField(c, TimestampNTZType()) for c in ("scd_updated_at", "valid_from", "valid_to")]
)
STATE_SCHEMA = StructType([f for f in HISTORY_SCHEMA.fields if f.name in SAMPLE_COLUMNS])
_TIES = ["analysis_id", "disease", "sample_type", "status"]


def log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sample log files landing in ``landing_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def latest_changes(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest row of every sample seen so far.

    In update mode each micro-batch emits the samples whose latest row changed.
    """
    order = latest_first_key(F.col("updated_at"), *[F.col(t) for t in _TIES])
    payload = F.struct(*[F.col(c) for c in SAMPLE_COLUMNS if c != "sample_id"])
    best = stream.groupBy("sample_id").agg(F.min_by(payload, order).alias("b"))
    return best.select("sample_id", *[F.col(f"b.{c}").alias(c) for c in SAMPLE_COLUMNS if c != "sample_id"])


def _start(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "update"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_current_state(
    spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``<out_root>/state``, the latest row of every sample, up to date with the log.

    A batch replayed after a failure adds rows that the table already holds, which
    changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.select(*SAMPLE_COLUMNS), f"{out_root}/state", batch_id, latest_samples)

    stream = latest_changes(log_stream(spark, landing_dir, max_files_per_trigger))
    return _start(stream, checkpoint, available_now).foreachBatch(apply).start()


def read_current_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The stream-maintained current state, one row per sample (none before the first batch)."""
    return read_newest(spark, f"{out_root}/state", STATE_SCHEMA, latest_samples)


def read_status_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Samples per status of the stream-maintained current state."""
    return read_current_state(spark, out_root).groupBy("status").agg(F.count(F.lit(1)).alias("samples"))


def start_log_validation(
    spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving row, with its reasons, to the ``clean`` or ``quarantined``
    lane of ``<out_root>/lanes``; the file sink commits each batch exactly once."""
    checked = validate_log(log_stream(spark, landing_dir, max_files_per_trigger))
    lanes = checked.withColumn("lane", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
    writer = _start(lanes, checkpoint, available_now, mode="append")
    return writer.format("parquet").partitionBy("lane").option("path", f"{out_root}/lanes").start()


def read_validated(spark: SparkSession, out_root: str, lane: str | None = None) -> DataFrame:
    """Rows written by the validation stream, one lane or both."""
    rows = spark.read.parquet(f"{out_root}/lanes")
    if lane is not None:
        rows = rows.where(F.col("lane") == lane)
    return rows.select(*LOG_COLUMNS, "reasons")


def _newest_open(versions: DataFrame) -> DataFrame:
    """The open version of each sample: a later batch's replaces that of an earlier one."""
    opened = versions.where(F.col("valid_to").isNull()).groupBy("sample_id")
    return opened.agg(F.max_by(F.struct(*HISTORY_SCHEMA.names), "valid_from").alias("v")).select("v.*")


def start_history(
    spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply one snapshot run per micro-batch to the history under ``<out_root>/history``.

    The batch's current rows are the samples whose latest row changed (with a sample id
    and an event time); unchanged samples would change nothing, as in a full run. Only
    these samples' open versions meet the batch. The versions it opens and those it closes
    are kept apart, so a batch never reads closed history. A batch replayed after it was
    stored adds nothing; so the output and the checkpoint belong together.
    """
    opened_root, closed_root = f"{out_root}/history/open", f"{out_root}/history/closed"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if last_batch(spark, opened_root) >= batch_id:
            # The batch still has to run, so that its state stores commit.
            batch.write.format("noop").mode("overwrite").save()
            return
        usable = batch.where(F.col("sample_id").isNotNull() & F.col("updated_at").isNotNull())
        opened = read_newest(spark, opened_root, HISTORY_SCHEMA, _newest_open)
        changes = run_changes(opened, usable.select(*SAMPLE_COLUMNS), "sample_id", "updated_at", only_current=True)
        # Kept for the two tables that the batch adds to.
        changes = changes.select(*HISTORY_SCHEMA.names).persist()
        try:
            # The open versions are stored last: until then, the batch counts as not applied.
            if last_batch(spark, closed_root) < batch_id:
                add_batch(changes.where(F.col("valid_to").isNotNull()), closed_root, batch_id, lambda closed: closed)
            add_batch(changes.where(F.col("valid_to").isNull()), opened_root, batch_id, _newest_open)
        finally:
            changes.unpersist()

    stream = latest_changes(log_stream(spark, landing_dir, max_files_per_trigger))
    return _start(stream, checkpoint, available_now).foreachBatch(apply).start()


def read_stream_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The stream-maintained type-2 history: the open version of every sample and the
    versions that the batches closed."""
    opened_root, closed_root = f"{out_root}/history/open", f"{out_root}/history/closed"
    closed = read_rows(spark, closed_root, HISTORY_SCHEMA)
    opened = read_newest(spark, opened_root, HISTORY_SCHEMA, _newest_open)
    if last_batch(spark, closed_root) > last_batch(spark, opened_root):
        # A batch is half stored: the versions it closed are still open.
        closed = closed.join(opened.select("scd_id"), "scd_id", "left_anti").select(*HISTORY_SCHEMA.names)
    return closed.unionByName(opened)


__all__ = [
    "latest_changes",
    "log_stream",
    "read_current_state",
    "read_status_counts",
    "read_stream_history",
    "read_validated",
    "start_current_state",
    "start_history",
    "start_log_validation",
]
