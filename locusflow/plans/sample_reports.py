"""Reports over the sample log and its history: readings with sample states, deliveries by
load day, and how long samples stay unfinished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.functions.ordering import epoch_micros, ntz_literal
from locusflow.operators.asof import attach_versions
from locusflow.plans.sample_history import backfill_by_load_day
from locusflow.plans.samples import SAMPLE_COLUMNS, latest_samples, sample_root, turnaround_to_ready, with_event_dates
from locusflow.session import new_run_dir
from locusflow.sources.history_store import OPEN, read_parts
from locusflow.sources.tables import read_table, replace_split_tables
from locusflow.sources.versions import complete_versions, write_version

_DAY_MICROS = 86_400_000_000

TURNAROUND_SURVIVAL_SQL = """
WITH l AS (SELECT * FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL),
s AS (SELECT sample_id, min(updated_at) AS started_at FROM l WHERE status = 'dna_extraction' GROUP BY sample_id),
r AS (SELECT l.sample_id, min(l.updated_at) AS ready_at FROM l JOIN s USING (sample_id)
      WHERE l.status = 'ready' AND l.updated_at >= s.started_at GROUP BY l.sample_id),
c AS (SELECT sample_id, disease, status, updated_at FROM l QUALIFY row_number() OVER (
        PARTITION BY sample_id ORDER BY updated_at DESC, analysis_id NULLS LAST, disease NULLS LAST, sample_type NULLS LAST, status NULLS LAST) = 1),
o AS (SELECT disease, ready_at IS NOT NULL AS is_ready,
             epoch_us(coalesce(ready_at, CASE WHEN status = 'failed' THEN updated_at ELSE (SELECT max(updated_at) FROM l) END))
             - epoch_us(started_at) AS us
      FROM s JOIN c USING (sample_id) LEFT JOIN r USING (sample_id)),
d AS (SELECT disease, us // 86400000000 AS days, count(*) AS n, count(*) FILTER (WHERE is_ready) AS ready FROM o GROUP BY ALL),
a AS (SELECT disease, days, ready, sum(n) OVER (PARTITION BY disease ORDER BY days DESC)::BIGINT AS at_risk FROM d)
SELECT disease, days, at_risk, ready,
       product(1 - ready / at_risk) OVER (PARTITION BY disease ORDER BY days) AS share_unfinished
FROM a WHERE ready > 0
"""


def turnaround_survival(log: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per disease of the share of samples not ready after each number of days.

    A sample is observed from its DNA extraction until it is ready; one that isn't, until it failed
    or the log ends. Only counts per disease and day are ordered in one task.
    """
    rows = with_event_dates(log)
    started = rows.where(F.col("status") == "dna_extraction").groupBy("sample_id").agg(F.min("updated_at").alias("started_at"))
    ready = turnaround_to_ready(log).select("sample_id", "ready_at")
    current = latest_samples(rows).select("sample_id", "disease", "status", "updated_at")
    observed = started.join(current, "sample_id").join(ready, "sample_id", "left")
    end = F.coalesce("ready_at", F.when(F.col("status") == "failed", F.col("updated_at")).otherwise(rows.agg(F.max("updated_at")).scalar()))
    days = F.floor((epoch_micros(end) - epoch_micros(F.col("started_at"))) / _DAY_MICROS)
    counts = observed.groupBy("disease", days.alias("days")).agg(F.count(F.lit(1)).alias("samples"), F.count("ready_at").alias("ready"))
    by_days = Window.partitionBy("disease").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("samples").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(1 - F.col("ready") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("share_unfinished", left).where("ready > 0").select("disease", "days", "at_risk", "ready", "share_unfinished")


def record_reading_states(readings: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Readings (``sample_id``, ``read_at``) with the state of their sample at that time.

    They are stored as the table ``reading_states``, those without a state apart as
    ``readings_without_state``.
    """
    carried = {c: c for c in ("analysis_id", "disease", "sample_type", "status")} | {"valid_from": "state_since"}
    states = attach_versions(readings, history, "sample_id", "read_at", carried)
    part = F.when(F.col("state_since").isNull(), "without").otherwise("with")
    found, missing = replace_split_tables(states, part, {"with": "reading_states", "without": "readings_without_state"}, root)
    return found.unionByName(missing)


def _day_summaries(log: DataFrame) -> DataFrame:
    """Row count, and null count and sketch of distinct values per column, for each load day."""
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.xxhash64(c).alias("value"), F.col(c).isNull().alias("empty")) for c in SAMPLE_COLUMNS])
    values = log.select(F.to_date("loaded_at").alias("day"), F.inline(columns))
    return values.groupBy("day", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("empty").alias("null_count"),
        # 2^14 registers: a standard error of 0.8 %.
        F.hll_sketch_agg(F.when(~F.col("empty"), F.col("value")), 14).alias("sketch"),
    )


def profile_load_days(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """``(day, column_name, row_count, null_count, approx_distinct)``: the log as it was after each load day.

    A summary of every load day is kept under ``root``; a run reads only log rows loaded since the
    last day it holds, which may have received more rows, and merges the days' sketches.
    """
    stored = complete_versions(spark, root)
    if stored:
        days = spark.read.parquet(stored[-1].path)
        last = days.agg(F.max("day")).first()[0]
        new = _day_summaries(log if last is None else log.where(F.col("loaded_at") >= ntz_literal(last)))
        summaries = new if last is None else days.where(F.col("day") < F.lit(last)).unionByName(new)
    else:
        summaries = _day_summaries(log)
    summaries = spark.read.parquet(write_version(summaries, root, "days", replaces=stored))
    so_far = Window.partitionBy("column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(
        "day", "column_name", F.sum("row_count").over(so_far).alias("row_count"), F.sum("null_count").over(so_far).alias("null_count"),
        F.hll_union_agg("sketch").over(so_far).alias("sketch"),
    )
    return merged.select("day", "column_name", "row_count", "null_count", F.hll_sketch_estimate("sketch").alias("approx_distinct"))


def history_parts(spark: SparkSession, root: str) -> DataFrame:
    """The size and reach of each part of a stored sample history, by the month its versions ended in."""
    out = spark.createDataFrame([], "ended_in date, versions bigint, samples bigint, first_from timestamp_ntz, last_from timestamp_ntz")
    for part, rows in read_parts(spark, root).items():
        out = out.unionByName(rows.agg(
            F.to_date(F.lit(None if part == OPEN else f"{part}-01")).alias("ended_in"), F.count(F.lit(1)).alias("versions"),
            F.count_distinct("sample_id").alias("samples"), F.min("valid_from").alias("first_from"), F.max("valid_from").alias("last_from"),
        ).where("versions > 0"))
    return out


def run_turnaround_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnaround_survival(read_table(spark, data_dir, "sample_log"))


def run_log_profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_load_days(spark, read_table(spark, data_dir, "sample_log"), new_run_dir(spark, "log_profile"))


def run_archive_sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts of the daily history after runs of a month each."""
    root = new_run_dir(spark, "sample_archive")
    backfill_by_load_day(spark, read_table(spark, data_dir, "sample_log"), root, days_per_version=31)
    return history_parts(spark, root)


def run_reading_sample_states(spark: SparkSession, readings: DataFrame, log: DataFrame) -> DataFrame:
    """States of readings by the daily history of the log."""
    history = backfill_by_load_day(spark, log, new_run_dir(spark, "sample_history_daily"))
    return record_reading_states(readings, history, sample_root(spark))
