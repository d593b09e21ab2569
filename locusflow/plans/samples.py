"""Sample change-log jobs: current state, checks, validation and log analysis.

``sample_log`` is append-only: one row per recorded state change. One control sample
can hold a large share of all rows, so per-sample reductions are grouped
aggregations (combined on the map side) rather than windows over the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.functions.ordering import epoch_micros
from locusflow.operators.dedup import latest_per_key
from locusflow.operators.quality import null_counts, repeated_values, unaccepted_values
from locusflow.operators.scans import max_before
from locusflow.session import shared_dir
from locusflow.sources.tables import publish_view, read_table, replace_split_tables

SAMPLE_COLUMNS = ["sample_id", "analysis_id", "disease", "sample_type", "status", "updated_at"]
LOG_COLUMNS = [*SAMPLE_COLUMNS, "loaded_at"]

# Accepted values of the current-state rules.
ACCEPTED_DISEASES = [
    "Colorectal Cancer", "Normal", "Breast Cancer", "Lung Cancer", "Glioblastoma", "Leukemia", "Melanoma",
    "Pancreatic Cancer",
]
ACCEPTED_SAMPLE_TYPES = ["blood", "tissue", "FFPE"]
ACCEPTED_STATUSES = ["dna_extraction", "in_progress", "analysis", "ready"]
ACCEPTED_VALUES = {"disease": ACCEPTED_DISEASES, "sample_type": ACCEPTED_SAMPLE_TYPES, "status": ACCEPTED_STATUSES}

FINISHED_STATUSES = ["ready", "failed"]

_TIES = ["analysis_id", "disease", "sample_type", "status"]


def _in_list_sql(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


LATEST_SAMPLES_SQL = """
SELECT sample_id, analysis_id, disease, sample_type, status, updated_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY sample_id
      ORDER BY updated_at DESC NULLS FIRST, analysis_id ASC NULLS LAST, disease ASC NULLS LAST,
               sample_type ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM sample_log) t
WHERE rn = 1
"""

CHECK_SAMPLE_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM ({LATEST_SAMPLES_SQL}) l"
    for c in SAMPLE_COLUMNS
)

CHECK_SAMPLE_UNIQUE_SQL = f"""
SELECT sample_id, count(*) AS n_records FROM ({LATEST_SAMPLES_SQL}) l
WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1
"""

CHECK_SAMPLE_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_records FROM ({LATEST_SAMPLES_SQL}) l
WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list_sql(v)}) GROUP BY {c}"""
    for c, v in ACCEPTED_VALUES.items()
)

_REASONS_SQL = "list_sort(list_filter([" + ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'null_{c}' END" for c in SAMPLE_COLUMNS]
    + [f"CASE WHEN {c} NOT IN ({_in_list_sql(v)}) THEN 'bad_{c}' END" for c, v in ACCEPTED_VALUES.items()]
) + "], lambda x: x IS NOT NULL))"

SAMPLE_LOG_QUARANTINE_SQL = f"""
SELECT sample_id, analysis_id, disease, sample_type, status, updated_at, loaded_at,
       {_REASONS_SQL} AS reasons
FROM sample_log
"""

LOG_DUPLICATE_ROWS_SQL = """
SELECT sample_id, analysis_id, disease, sample_type, status, updated_at, loaded_at, count(*) AS copies
FROM sample_log GROUP BY ALL HAVING count(*) > 1
"""

LOG_TIMESTAMP_TIES_SQL = """
SELECT sample_id, updated_at,
       count(DISTINCT struct_pack(a := analysis_id, d := disease, t := sample_type, s := status)) AS variants,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY sample_id, updated_at
HAVING count(DISTINCT struct_pack(a := analysis_id, d := disease, t := sample_type, s := status)) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH l AS (SELECT * FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT r.sample_id, r.status, r.updated_at, r.loaded_at, max(s.updated_at) AS newest_seen
FROM l r JOIN l s ON s.sample_id = r.sample_id AND s.loaded_at < r.loaded_at AND s.updated_at > r.updated_at
GROUP BY r.sample_id, r.status, r.updated_at, r.loaded_at
"""

DISEASES_SQL = "SELECT DISTINCT disease FROM sample_log"

SAMPLE_REANALYSES_SQL = """
SELECT sample_id, count(DISTINCT analysis_id) AS analyses,
       arg_min(analysis_id, (updated_at, analysis_id)) AS first_analysis_id, min(updated_at) AS first_seen,
       arg_min(analysis_id, (-epoch_us(updated_at), analysis_id)) AS latest_analysis_id, max(updated_at) AS last_seen
FROM sample_log
WHERE sample_id IS NOT NULL AND analysis_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY sample_id HAVING count(DISTINCT analysis_id) >= 2
"""

STALE_SAMPLES_SQL = f"""
WITH r AS (SELECT max(updated_at) AS ref FROM sample_log)
SELECT sample_id, status, updated_at, (epoch_us(r.ref) - epoch_us(updated_at)) / 86400000000.0 AS idle_days
FROM ({LATEST_SAMPLES_SQL}) l, r
WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL
  AND (status IS NULL OR status NOT IN ('ready', 'failed'))
  AND updated_at < r.ref - INTERVAL 14 DAY
"""

DISEASE_STATUS_MATRIX_SQL = f"""
SELECT disease,
       count(*) FILTER (WHERE status = 'dna_extraction') AS dna_extraction,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status = 'analysis') AS analysis,
       count(*) FILTER (WHERE status = 'ready') AS ready,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('dna_extraction', 'in_progress', 'analysis', 'ready'))
         AS other,
       count(*) AS total
FROM ({LATEST_SAMPLES_SQL}) l GROUP BY disease
"""

TURNAROUND_TO_READY_SQL = """
WITH l AS (SELECT * FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL),
s AS (SELECT sample_id, min(updated_at) AS started_at FROM l WHERE status = 'dna_extraction' GROUP BY sample_id),
r AS (SELECT s.sample_id, s.started_at, min(l.updated_at) AS ready_at
      FROM s JOIN l ON l.sample_id = s.sample_id AND l.status = 'ready' AND l.updated_at >= s.started_at
      GROUP BY s.sample_id, s.started_at)
SELECT sample_id, started_at, ready_at, (epoch_us(ready_at) - epoch_us(started_at)) / 3600000000.0 AS hours FROM r
"""

STATUS_COUNTS_DAILY_SQL = """
WITH l AS (SELECT * FROM sample_log WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY)) AS DATE)
         AS day FROM l),
st AS (SELECT d.day, l.sample_id, l.status, row_number() OVER (
         PARTITION BY d.day, l.sample_id
         ORDER BY l.updated_at DESC, l.analysis_id NULLS LAST, l.disease NULLS LAST, l.sample_type NULLS LAST,
                  l.status NULLS LAST) AS rn
       FROM days d JOIN l ON l.updated_at < d.day + INTERVAL 1 DAY)
SELECT day, status, count(*) AS samples FROM st WHERE rn = 1 GROUP BY day, status
"""

SNAPSHOT_PRECONDITIONS_SQL = f"""
WITH l AS ({LATEST_SAMPLES_SQL})
SELECT 'null_sample_id' AS problem, count(*) FILTER (WHERE sample_id IS NULL) AS n_rows FROM l
UNION ALL
SELECT 'repeated_sample_id', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM l WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1) r
UNION ALL
SELECT 'null_updated_at', count(*) FILTER (WHERE sample_id IS NOT NULL AND updated_at IS NULL) FROM l
"""


def latest_samples(log: DataFrame) -> DataFrame:
    """Current state of each sample: its latest row.

    Rows with a NULL ``sample_id`` form one group. The greatest ``updated_at`` wins,
    NULL counting as the latest; ties go to the smallest analysis_id, disease,
    sample_type, then status (NULL last). Values are copied unchanged.
    """
    best = latest_per_key(log, ["sample_id"], "updated_at", _TIES)
    return best.select(*SAMPLE_COLUMNS)


def with_event_dates(log: DataFrame) -> DataFrame:
    """Log rows that have a sample id and an event time."""
    return log.where(F.col("sample_id").isNotNull() & F.col("updated_at").isNotNull())


def check_not_null(current: DataFrame) -> DataFrame:
    """Null rows per column of the current state; six rows."""
    return null_counts(current, SAMPLE_COLUMNS)


def check_unique(current: DataFrame) -> DataFrame:
    """Sample ids held by two or more current rows."""
    return repeated_values(current, "sample_id")


def check_accepted_values(current: DataFrame) -> DataFrame:
    """Current values outside the accepted lists, per column."""
    parts = [
        unaccepted_values(current, c, v).select(F.lit(c).alias("column_name"), F.col(c).alias("value"), "n_records")
        for c, v in ACCEPTED_VALUES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reasons() -> Column:
    """Sorted codes of every rule a log row breaks; empty for a valid row."""
    codes = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in SAMPLE_COLUMNS] + [
        F.when(~F.col(c).isin(v), F.lit(f"bad_{c}")) for c, v in ACCEPTED_VALUES.items()
    ]
    return F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))


def validate_log(log: DataFrame) -> DataFrame:
    """Every log row, unchanged, with its ``reasons``."""
    return log.select(*LOG_COLUMNS, quarantine_reasons().alias("reasons"))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows delivered more than once (all seven columns equal, NULL equal to NULL)."""
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def timestamp_ties(log: DataFrame) -> DataFrame:
    """(sample, time) pairs with two or more different recorded states."""
    grouped = with_event_dates(log).groupBy("sample_id", "updated_at").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in _TIES])).alias("variants"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return grouped.where(F.col("variants") >= 2)


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows loaded after a newer state of the same sample had already been loaded.

    ``newest_seen`` is the greatest event time among the sample's rows loaded
    strictly earlier. It is a running maximum by load time, computed per hour of
    load time so that a hot sample is scanned by many tasks.
    """
    rows = with_event_dates(log).select("sample_id", "status", "updated_at", "loaded_at")
    seen = max_before(rows, ["sample_id"], "loaded_at", "updated_at", "newest_seen")
    late = seen.where(F.col("newest_seen") > F.col("updated_at"))
    return late.groupBy("sample_id", "status", "updated_at", "loaded_at").agg(F.max("newest_seen").alias("newest_seen"))


def diseases(log: DataFrame) -> DataFrame:
    """Distinct disease values of the whole log."""
    return log.select("disease").distinct()


def reanalysed_samples(log: DataFrame) -> DataFrame:
    """Samples recorded under two or more analysis ids.

    One row per such sample: the number of distinct analysis ids, the analysis of its
    earliest and of its latest row (ties to the smallest id), and those two times. Only
    rows with a sample id, an analysis id and an event time count. Every step is a
    grouped aggregate combined before its shuffle, so a sample re-analysed on every
    row costs one row per task, not one task holding all of its rows.
    """
    rows = log.where(F.col("sample_id").isNotNull() & F.col("analysis_id").isNotNull() & F.col("updated_at").isNotNull())
    first = F.struct(F.col("updated_at"), F.col("analysis_id"))
    last = F.struct(-epoch_micros(F.col("updated_at")), F.col("analysis_id"))
    per_sample = rows.groupBy("sample_id").agg(
        F.count_distinct("analysis_id").alias("analyses"),
        F.min_by("analysis_id", first).alias("first_analysis_id"),
        F.min("updated_at").alias("first_seen"),
        F.min_by("analysis_id", last).alias("latest_analysis_id"),
        F.max("updated_at").alias("last_seen"),
    )
    return per_sample.where(F.col("analyses") >= 2)


def _hours_between(start: Column, end: Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 3.6e9


def stale_samples(log: DataFrame, current: DataFrame, idle_days: int = 14) -> DataFrame:
    """Unfinished current states unchanged for ``idle_days`` before the newest event."""
    ref = log.agg(F.max("updated_at")).scalar()
    unfinished = ~F.coalesce(F.col("status").isin(FINISHED_STATUSES), F.lit(False))
    rows = with_event_dates(current).where(unfinished)
    stale = rows.where(F.col("updated_at") < ref - F.make_dt_interval(F.lit(idle_days)))
    idle = (epoch_micros(ref) - epoch_micros(F.col("updated_at"))).cast("double") / 8.64e10
    return stale.select("sample_id", "status", "updated_at", idle.alias("idle_days"))


def disease_status_matrix(current: DataFrame) -> DataFrame:
    """Current samples per disease and status."""
    status = F.col("status")
    return current.groupBy("disease").agg(
        *[F.count_if(status == s).alias(s) for s in ACCEPTED_STATUSES],
        F.count_if(~F.coalesce(status.isin(ACCEPTED_STATUSES), F.lit(False))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def turnaround_to_ready(log: DataFrame) -> DataFrame:
    """Per sample: first DNA extraction, first ready at or after it, and the hours between.

    Ready times are reduced to the earliest of each sample and day before they meet the
    start times. Only on the day of the start do single times matter; these are joined by
    sample and day, so no task gets all rows of a sample that holds much of the log.
    """
    rows = with_event_dates(log)
    started = rows.where(F.col("status") == "dna_extraction").groupBy("sample_id").agg(
        F.min("updated_at").alias("started_at")
    )
    started = started.withColumn("day", F.to_date("started_at"))
    ready = rows.where(F.col("status") == "ready").select(
        "sample_id", F.to_date("updated_at").alias("day"), F.col("updated_at").alias("ready_at")
    )
    daily = ready.groupBy("sample_id", F.col("day").alias("ready_day")).agg(F.min("ready_at").alias("ready_at"))
    later = daily.join(started, "sample_id").where(F.col("ready_day") > F.col("day"))
    same_day = ready.join(started, ["sample_id", "day"]).where(F.col("ready_at") >= F.col("started_at"))
    found = ["sample_id", "started_at", "ready_at"]
    after = later.select(*found).unionByName(same_day.select(*found))
    first = after.groupBy("sample_id", "started_at").agg(F.min("ready_at").alias("ready_at"))
    return first.select("sample_id", "started_at", "ready_at", _hours_between(F.col("started_at"), F.col("ready_at")).alias("hours"))


def approx_quantiles(values: DataFrame, column: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Rows ``(q, <column>)`` from ``percentile_approx`` (rank error about 1/accuracy)."""
    est = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    empty = F.array(*[F.lit(None).cast("double") for _ in qs])
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.coalesce(F.col("v"), empty).alias(column))
    return est.select(F.inline(zipped)).select(F.col("q").cast("double"), F.col(column).cast("double"))


def approx_daily_active(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct samples with a row on each event day."""
    rows = with_event_dates(log)
    return rows.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sample_id", lg_k)), F.lit(0)).alias("approx_samples")
    )


def status_counts_daily(log: DataFrame) -> DataFrame:
    """Samples in each status at the end of every day, by event time.

    Each sample's state changes only on days it has rows, so the state of the last
    row of each (sample, day) holds until its next day with rows. Those intervals
    become +1/-1 deltas per (day, status), whose running sums give the counts; no
    sample is repeated once per day.
    """
    rows = with_event_dates(log).withColumn("day", F.to_date("updated_at"))
    last_day = rows.agg(F.max("day")).scalar()
    per_day = latest_per_key(rows, ["sample_id", "day"], "updated_at", _TIES)
    nxt = Window.partitionBy("sample_id").orderBy("day")
    spans = per_day.select("status", "day", F.lead("day").over(nxt).alias("until"))
    deltas = spans.select("status", "day", F.lit(1).alias("d")).unionByName(
        spans.where(F.col("until").isNotNull()).select("status", F.col("until").alias("day"), F.lit(-1).alias("d"))
    )
    net = deltas.groupBy("status", "day").agg(F.sum("d").alias("d"))
    by_status = Window.partitionBy("status").orderBy("day")
    running = net.select(
        "status",
        "day",
        F.sum("d").over(by_status.rowsBetween(Window.unboundedPreceding, 0)).alias("samples"),
        F.coalesce(F.lead("day").over(by_status), F.date_add(last_day, 1)).alias("next_day"),
    ).where(F.col("samples") > 0)
    days = F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))
    return running.select(F.explode(days).alias("day"), "status", F.col("samples").cast("bigint"))


def snapshot_preconditions(current: DataFrame) -> DataFrame:
    """Counts of current rows that cannot be snapshotted: NULL key, repeated key, NULL time."""
    per_key = current.where(F.col("sample_id").isNotNull()).groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n")).scalar()
    counts = current.agg(
        F.count_if(F.col("sample_id").isNull()).alias("null_sample_id"),
        F.count_if(F.col("sample_id").isNotNull() & F.col("updated_at").isNull()).alias("null_updated_at"),
    )
    pairs = F.array(
        F.struct(F.lit("null_sample_id").alias("problem"), F.col("null_sample_id").alias("n_rows")),
        F.struct(F.lit("repeated_sample_id").alias("problem"), repeated.cast("bigint").alias("n_rows")),
        F.struct(F.lit("null_updated_at").alias("problem"), F.col("null_updated_at").alias("n_rows")),
    )
    return counts.select(F.inline(pairs))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def sample_root(spark: SparkSession) -> str:
    """The shared folder under which sample tables are stored."""
    return f"{shared_dir(spark)}/locusflow/warehouse"


def current_samples_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_samples(read_table(spark, data_dir, "sample_log"))


def run_latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current state as the view ``source_mrt_samples`` over the log."""
    log = publish_view(read_table(spark, data_dir, "sample_log"), "sample_log")
    return publish_view(latest_samples(log), "source_mrt_samples")


def run_check_sample_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(current_samples_from(spark, data_dir))


def run_check_sample_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique(current_samples_from(spark, data_dir))


def run_check_sample_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_accepted_values(current_samples_from(spark, data_dir))


def run_sample_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows to the table ``sample_log_clean`` and the rest, with reasons, to
    ``sample_log_quarantined``; return both.

    The log is validated and written once, split into two folders; each table points at
    its own.
    """
    checked = validate_log(read_table(spark, data_dir, "sample_log"))
    lane = F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")
    tables = {"clean": "sample_log_clean", "quarantined": "sample_log_quarantined"}
    clean, held = replace_split_tables(checked, lane, tables, sample_root(spark))
    return clean.unionByName(held)


def run_log_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(read_table(spark, data_dir, "sample_log"))


def run_log_timestamp_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return timestamp_ties(read_table(spark, data_dir, "sample_log"))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, data_dir, "sample_log"))


def run_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return diseases(read_table(spark, data_dir, "sample_log"))


def run_sample_reanalyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reanalysed_samples(read_table(spark, data_dir, "sample_log"))


def run_stale_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "sample_log")
    return stale_samples(log, latest_samples(log))


def run_disease_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return disease_status_matrix(current_samples_from(spark, data_dir))


def run_turnaround_to_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnaround_to_ready(read_table(spark, data_dir, "sample_log"))


def run_approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(turnaround_to_ready(read_table(spark, data_dir, "sample_log")), "hours")


def run_approx_daily_active_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active(read_table(spark, data_dir, "sample_log"))


def run_status_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts_daily(read_table(spark, data_dir, "sample_log"))


def run_snapshot_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_preconditions(current_samples_from(spark, data_dir))
