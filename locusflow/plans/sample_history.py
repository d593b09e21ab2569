"""Type-2 history of samples and the analyses built on it.

The history is kept as one immutable folder per snapshot run under a root folder (see
``locusflow.sources.history_store``): a run stores the open versions after it and the
versions it closed, so it never rewrites what earlier runs closed. A failed run leaves
the previous history readable and a rerun is safe.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.functions.ordering import epoch_micros, ntz_literal
from locusflow.operators.asof import versions_by_day
from locusflow.operators.history import VERSION_COLUMNS, replay_snapshots, run_changes
from locusflow.plans.samples import (
    SAMPLE_COLUMNS,
    check_accepted_values,
    check_not_null,
    check_unique,
    latest_samples,
    snapshot_preconditions,
)
from locusflow.session import dir_for_input, new_run_dir
from locusflow.sources.tables import publish_view, read_table
from locusflow.sources.history_store import latest_run_label, read_full_history, read_open, write_run
from locusflow.sources.manifest import current_manifest, switch
from locusflow.sources.versions import complete_versions, write_version

HISTORY_COLUMNS = [*SAMPLE_COLUMNS, *VERSION_COLUMNS]

# Load cutoffs of the three scheduled runs; None means "after all rows".
SCHEDULED_CUTOFFS = [datetime.datetime(2024, 3, 1), datetime.datetime(2024, 5, 1), None]
AS_OF = datetime.datetime(2024, 4, 15)
_CUTOFF_LABEL = "%Y%m%dT%H%M%S%f"


def _history_sql(cutoffs: str) -> str:
    """Reference history after one run per ``(run, cutoff)`` row of ``cutoffs``.

    Each run's current rows are computed independently from the log, by brute force.
    """
    return f"""
WITH cut AS ({cutoffs}),
c AS (
  SELECT * FROM (
    SELECT cut.run, l.sample_id, l.analysis_id, l.disease, l.sample_type, l.status, l.updated_at,
           row_number() OVER (PARTITION BY cut.run, l.sample_id
             ORDER BY l.updated_at DESC NULLS FIRST, l.analysis_id NULLS LAST, l.disease NULLS LAST,
                      l.sample_type NULLS LAST, l.status NULLS LAST) AS rn
    FROM cut JOIN sample_log l ON l.loaded_at < cut.cutoff) x
  WHERE rn = 1 AND sample_id IS NOT NULL AND updated_at IS NOT NULL),
v AS (SELECT *, max(updated_at) OVER (PARTITION BY sample_id ORDER BY run
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c)
SELECT sample_id, analysis_id, disease, sample_type, status, updated_at,
       md5(sample_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       updated_at AS scd_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY sample_id ORDER BY run) AS valid_to
FROM v WHERE prev IS NULL OR updated_at > prev
"""


SNAPSHOT_INITIAL_SQL = _history_sql("SELECT 1 AS run, TIMESTAMP '2024-03-01 00:00:00' AS cutoff")
SNAPSHOT_INCREMENTAL_SQL = _history_sql(
    "SELECT * FROM (VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP '9999-12-31'))"
    " t(run, cutoff)"
)
SAMPLE_MART_REFRESH_SQL = _history_sql(
    "SELECT * FROM (VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '9999-12-31')) t(run, cutoff)"
)
SNAPSHOT_BY_LOAD_DAY_SQL = _history_sql(
    "SELECT row_number() OVER (ORDER BY d) AS run, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS cutoff FROM ("
    " SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY)) AS d"
    " FROM sample_log) s"
)
HISTORY_LISTING_SQL = f"SELECT * FROM ({SNAPSHOT_INCREMENTAL_SQL}) h ORDER BY sample_id, valid_from"
SAMPLE_STATUS_ASOF_SQL = f"""
SELECT sample_id, analysis_id, disease, sample_type, status, valid_from FROM ({SNAPSHOT_INCREMENTAL_SQL}) h
WHERE valid_from <= TIMESTAMP '2024-04-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-04-15 00:00:00' < valid_to)
"""
STATUS_DWELL_TIMES_SQL = f"""
SELECT status, count(*) AS versions,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000.0) AS avg_hours,
       max((epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000.0) AS max_hours
FROM ({SNAPSHOT_BY_LOAD_DAY_SQL}) h WHERE valid_to IS NOT NULL GROUP BY status
"""
STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT status AS from_status, lead(status) OVER (PARTITION BY sample_id ORDER BY valid_from) AS to_status,
         row_number() OVER (PARTITION BY sample_id ORDER BY valid_from DESC) AS from_end
  FROM ({SNAPSHOT_BY_LOAD_DAY_SQL}) h) t
WHERE from_end > 1
GROUP BY from_status, to_status
"""
MISSED_SAMPLE_STATES_SQL = f"""
WITH h AS ({SNAPSHOT_BY_LOAD_DAY_SQL}),
s AS (SELECT DISTINCT sample_id, updated_at, status FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT s.*, h.status AS recorded_status
FROM s LEFT JOIN h ON h.sample_id = s.sample_id AND h.valid_from <= s.updated_at
                  AND (h.valid_to IS NULL OR s.updated_at < h.valid_to)
WHERE NOT EXISTS (SELECT 1 FROM h r WHERE r.sample_id = s.sample_id AND r.valid_from = s.updated_at
                                      AND r.status IS NOT DISTINCT FROM s.status)
"""
HISTORY_INTEGRITY_SQL = f"""
WITH h AS ({SNAPSHOT_INCREMENTAL_SQL})
SELECT sample_id, 'several_open' AS problem FROM h WHERE valid_to IS NULL GROUP BY sample_id HAVING count(*) > 1
UNION
SELECT a.sample_id, 'overlap' FROM h a JOIN h b ON a.sample_id = b.sample_id AND a.scd_id < b.scd_id
 AND (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
 AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
UNION
SELECT sample_id, 'empty_interval' FROM h WHERE valid_to IS NOT NULL AND valid_to <= valid_from
UNION
SELECT sample_id, 'repeated_scd_id' FROM h WHERE scd_id IN (SELECT scd_id FROM h GROUP BY scd_id HAVING count(*) > 1)
"""


def current_rows(log: DataFrame, cutoff: datetime.datetime | None) -> DataFrame:
    """Latest state over rows loaded before ``cutoff`` (all rows when None)."""
    seen = log if cutoff is None else log.where(F.col("loaded_at") < ntz_literal(cutoff))
    return latest_samples(seen)


def snapshot_input(current: DataFrame) -> DataFrame:
    """Current rows that can be snapshotted: a sample id and an event time."""
    return current.where(F.col("sample_id").isNotNull() & F.col("updated_at").isNotNull())


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The current stored history under ``root``, or None before the first run."""
    return read_full_history(spark, root)


def apply_snapshot_run(spark: SparkSession, root: str, current: DataFrame, label: str) -> DataFrame:
    """One scheduled snapshot run: check the input, store the run, return the history.

    Precondition counts (NULL keys, repeated keys, NULL times) are stored next to the
    history before anything is written; rows failing them are left out. The current
    rows are kept for the run's two uses (one row per sample). Only the open versions
    meet them; the run's folder becomes current once complete.
    """
    current = current.persist()
    try:
        write_version(snapshot_preconditions(current).coalesce(1), f"{root}/_preconditions", label)
        changes = run_changes(read_open(spark, root), snapshot_input(current), "sample_id", "updated_at")
        write_run(changes.select(*HISTORY_COLUMNS), root, label)
    finally:
        current.unpersist()
    return read_full_history(spark, root)


def carried_rows(spark: SparkSession, log: DataFrame, root: str, cutoff: datetime.datetime | None) -> DataFrame:
    """``current_rows``, computed from the rows loaded since an earlier run.

    The state at every cutoff is stored next to the history, one row per sample, so a run
    reads the log only from the last stored cutoff on. A cutoff must lie in the past: rows
    that are later given an older load time are not seen. Without a cutoff nothing is
    stored, as more rows may follow.
    """
    stored = complete_versions(spark, f"{root}/_latest")
    states = [(datetime.datetime.strptime(v.label, _CUTOFF_LABEL), v.path) for v in stored]
    states = [s for s in states if cutoff is None or s[0] <= cutoff]
    rows = log if cutoff is None else log.where(F.col("loaded_at") < ntz_literal(cutoff))
    if states:
        since, path = max(states)
        new = rows.where((F.col("loaded_at") >= ntz_literal(since)) | F.col("loaded_at").isNull())
        rows = new.select(*SAMPLE_COLUMNS).unionByName(spark.read.parquet(path))
    current = latest_samples(rows)
    if cutoff is None:
        return current
    return spark.read.parquet(write_version(current, f"{root}/_latest", cutoff.strftime(_CUTOFF_LABEL), replaces=stored[:-1]))


def scheduled_history(spark: SparkSession, log: DataFrame, root: str, cutoffs) -> DataFrame:
    """History after one run per cutoff, in order, each applied to the stored history."""
    out = None
    for i, cutoff in enumerate(cutoffs):
        out = apply_snapshot_run(spark, root, carried_rows(spark, log, root, cutoff), f"run-{i:05d}")
    return out


def _day_start(day: datetime.date):
    return ntz_literal(day)


def backfill_by_load_day(spark: SparkSession, log: DataFrame, root: str, days_per_version: int = 366) -> DataFrame:
    """History after one snapshot run per load day, from the first to the last load day.

    Days are replayed set-wise in chunks of ``days_per_version``; each chunk's history
    is a run labelled with its last day, which stores the open versions after it and the
    versions it closed. Each run has a fixed cost (a few jobs), so runs are kept coarse
    (a year by default): the chunk size only sets how much work a restart repeats,
    not the result. A chunk reads only the log rows loaded in its own days (a load-time
    range that Parquet statistics can skip to) and the open versions, which tell the latest
    time of every sample. Only samples with a row without a time, which stays their latest one,
    are kept apart (``_state``). The newest load day may still receive rows, so its
    run is provisional: the next job replays that day. After a stop the job resumes from
    the newest settled day, so no day is applied twice or skipped.
    """
    ties = ["analysis_id", "disease", "sample_type", "status"]
    keyed = log.where(F.col("sample_id").isNotNull()).select(*SAMPLE_COLUMNS, "loaded_at")
    bounds = keyed.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds.lo is None:
        return spark.createDataFrame([], log.select(*SAMPLE_COLUMNS).schema).transform(
            lambda d: d.select(*SAMPLE_COLUMNS, *[F.lit(None).cast("string" if c == "scd_id" else "timestamp_ntz").alias(c) for c in VERSION_COLUMNS])
        )
    first_day, last_day = bounds.lo.date(), bounds.hi.date()
    state_root = f"{root}/_state"
    latest = latest_run_label(spark, root)
    done = datetime.date.fromisoformat(latest) if latest else None
    opened = read_open(spark, root, settled=True)
    state = None
    if done is not None:
        state_path = {v.label: v.path for v in complete_versions(spark, state_root)}.get(latest)
        state = spark.read.parquet(state_path) if state_path else None
    start = first_day if done is None else done + datetime.timedelta(days=1)
    while start <= last_day:
        newest = start == last_day
        end = start if newest else min(start + datetime.timedelta(days=days_per_version), last_day) - datetime.timedelta(days=1)
        loaded = F.col("loaded_at") < _day_start(end + datetime.timedelta(days=1))
        if done is not None:
            loaded = loaded & (F.col("loaded_at") >= _day_start(start))
        chunk = keyed.where(loaded).select(*SAMPLE_COLUMNS, F.to_date("loaded_at").alias("_day"))
        if done is not None:
            seen = state if state is not None else keyed.where(F.col("loaded_at") < _day_start(start))
            chunk = chunk.unionByName(seen.where(F.col("updated_at").isNull()).select(*SAMPLE_COLUMNS, F.lit(done).alias("_day")))
        changes = replay_snapshots(
            opened, chunk, "sample_id", "updated_at", ties, "_day", SAMPLE_COLUMNS, done_through=done, changes_only=True
        )
        if not newest:
            undated = latest_samples(chunk.where(F.col("updated_at").isNull()))
            # The state before it stays, should this run stop before its history is stored.
            earlier = complete_versions(spark, state_root)[:-1]
            state = spark.read.parquet(write_version(undated, state_root, end.isoformat(), replaces=earlier))
        write_run(changes.select(*HISTORY_COLUMNS), root, end.isoformat(), provisional=newest)
        opened = read_open(spark, root)
        done, start = end, end + datetime.timedelta(days=1)
    return read_full_history(spark, root)


def history_integrity(history: DataFrame) -> DataFrame:
    """Problems that make a history invalid, one row per sample and problem."""
    per = Window.partitionBy("sample_id").orderBy("valid_from", F.asc_nulls_last("valid_to"), "scd_id")
    end = F.coalesce(F.col("valid_to"), ntz_literal(datetime.datetime(9999, 12, 31)))
    # An empty interval shares no moment with another.
    flagged = history.where(end > F.col("valid_from")).select(
        "sample_id",
        "valid_from",
        "valid_to",
        F.max(end).over(per.rowsBetween(Window.unboundedPreceding, -1)).alias("_reach"),
    )
    overlap = flagged.where(F.col("_reach") > F.col("valid_from")).select("sample_id", F.lit("overlap").alias("problem"))
    several = history.where(F.col("valid_to").isNull()).groupBy("sample_id").count().where("count > 1").select(
        "sample_id", F.lit("several_open").alias("problem")
    )
    empty = history.where(F.col("valid_to") <= F.col("valid_from")).select("sample_id", F.lit("empty_interval").alias("problem"))
    repeated_ids = history.groupBy("scd_id").count().where("count > 1").select("scd_id")
    repeated = history.join(repeated_ids, "scd_id", "left_semi").select("sample_id", F.lit("repeated_scd_id").alias("problem"))
    return several.unionByName(overlap).unionByName(empty).unionByName(repeated).distinct()


def status_as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The version of each sample that was current at ``moment``."""
    t = ntz_literal(moment)
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(live).select("sample_id", "analysis_id", "disease", "sample_type", "status", "valid_from")


def status_dwell_times(history: DataFrame) -> DataFrame:
    """Count, mean and longest duration in hours of closed versions per status."""
    hours = (epoch_micros(F.col("valid_to")) - epoch_micros(F.col("valid_from"))).cast("double") / 3.6e9
    closed = history.where(F.col("valid_to").isNotNull()).withColumn("h", hours)
    return closed.groupBy("status").agg(
        F.count(F.lit(1)).alias("versions"), F.avg("h").alias("avg_hours"), F.max("h").alias("max_hours")
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of consecutive version pairs (from_status, to_status) over all samples.

    A sample has at most one version per snapshot run, so each window partition is
    bounded by the number of runs, whatever the sample's share of the log.
    """
    nxt = F.lead("status").over(Window.partitionBy("sample_id").orderBy("valid_from"))
    has_next = F.lead("valid_from").over(Window.partitionBy("sample_id").orderBy("valid_from")).isNotNull()
    pairs = history.select(F.col("status").alias("from_status"), nxt.alias("to_status"), has_next.alias("_n"))
    return pairs.where("_n").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def missed_states(log: DataFrame, history: DataFrame) -> DataFrame:
    """Logged states that no version records, with the status recorded at their time.

    States meet versions by sample and day: a day's versions are those that begin on it and
    the last one before it. No task gets all rows of a sample that holds much of the log.
    """
    states = log.where(F.col("sample_id").isNotNull() & F.col("updated_at").isNotNull())
    states = states.select("sample_id", F.to_date("updated_at").alias("day"), "updated_at", "status")
    days = states.select(F.col("sample_id").alias("_key"), F.col("day").alias("_day"))
    per_day = versions_by_day(days, history, "sample_id", F.struct("valid_from", "valid_to", "status"))
    per_day = per_day.select(F.col("_key").alias("sample_id"), F.col("_day").alias("day"), F.col("_versions").alias("versions"))
    at = F.col("updated_at")
    holding = lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at < v["valid_to"]))
    recorded = F.exists("versions", lambda v: v.isNotNull() & (v["valid_from"] == at) & v["status"].eqNullSafe(F.col("status")))
    missed = states.join(per_day, ["sample_id", "day"]).where(~F.coalesce(recorded, F.lit(False)))
    held = F.get(F.filter("versions", holding), F.lit(0))["status"].alias("recorded_status")
    # Most states are recorded, so repeats are only removed from the others.
    return missed.select("sample_id", "updated_at", "status", held).distinct()


def sample_checks(current: DataFrame) -> DataFrame:
    """The ten current-state rules as ``(check_name, failures)``."""
    model = "source_mrt_samples"
    nn = check_not_null(current).select(F.concat(F.lit(f"not_null_{model}_"), "column_name").alias("check_name"),
                                         F.col("null_rows").alias("failures"))
    uq = check_unique(current).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(f"unique_{model}_sample_id").alias("check_name"), "failures")
    av = check_accepted_values(current)
    acc = current.sparkSession.createDataFrame(
        [(f"accepted_values_{model}_{c}", c) for c in ("disease", "sample_type", "status")], "check_name string, c string"
    )
    counts = av.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
    accepted = acc.join(counts, acc.c == counts.column_name, "left").select(
        "check_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    return nn.unionByName(uq).unionByName(accepted)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def run_snapshot_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run at the 2024-03-01 load cutoff into a new history root."""
    root = new_run_dir(spark, "sample_history")
    log = read_table(spark, data_dir, "sample_log")
    return scheduled_history(spark, log, root, SCHEDULED_CUTOFFS[:1])


def _incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "sample_history")
    return scheduled_history(spark, read_table(spark, data_dir, "sample_log"), root, SCHEDULED_CUTOFFS)


def run_snapshot_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three scheduled runs: 2024-03-01, 2024-05-01 and after all rows."""
    return _incremental(spark, data_dir)


def run_history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir).orderBy("sample_id", "valid_from")


def run_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_integrity(_incremental(spark, data_dir))


def run_sample_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_as_of(_incremental(spark, data_dir), AS_OF)


def _build_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily history anew and store it for analyses of the same log."""
    root = dir_for_input(spark, "sample_history_daily", f"{data_dir}/sample_log.parquet")
    before, name = current_manifest(spark, root), f"history-{uuid.uuid4().hex[:12]}"
    history = backfill_by_load_day(spark, read_table(spark, data_dir, "sample_log"), f"{root}/{name}")
    # Jobs may build it at the same time; analyses read the first one stored.
    if before.number < 0 and current_manifest(spark, root).number < 0 and read_full_history(spark, f"{root}/{name}") is not None:
        switch(spark, root, before, {"history": f"{root}/{name}"})
    return history


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of one run per load day, as stored for the present log; built where none is."""
    root = dir_for_input(spark, "sample_history_daily", f"{data_dir}/sample_log.parquet")
    stored = current_manifest(spark, root).parts.get("history")
    return read_full_history(spark, stored) if stored else _build_by_load_day(spark, data_dir)


def run_snapshot_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_by_load_day(spark, data_dir)


def run_status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_dwell_times(daily_history(spark, data_dir))


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions(daily_history(spark, data_dir))


def run_missed_sample_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged states that the daily history never recorded."""
    return missed_states(read_table(spark, data_dir, "sample_log"), daily_history(spark, data_dir))


def refresh_sample_mart(spark: SparkSession, log: DataFrame, root: str, label: str) -> DataFrame:
    """The scheduled sample job over the whole log.

    Publishes the current state as a view, reads the rows loaded since the last stored
    state, stores the results of its ten checks,
    then applies one snapshot run to the stored history (preconditions are stored
    before the history is written). Rerunning on the same log leaves the history
    unchanged, and a stopped run can simply be started again.
    """
    publish_view(latest_samples(log), "source_mrt_samples")
    current = carried_rows(spark, log, root, None)
    write_version(sample_checks(current).coalesce(1), f"{root}/_checks", label)
    return apply_snapshot_run(spark, root, current, label)


def run_sample_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """History stored by a first run at 2024-03-01, then one scheduled refresh."""
    root = new_run_dir(spark, "sample_history")
    log = read_table(spark, data_dir, "sample_log")
    scheduled_history(spark, log, root, SCHEDULED_CUTOFFS[:1])
    return refresh_sample_mart(spark, log, root, "run-00001")
