import datetime

import pytest
from pyspark.sql import functions as F

from locusflow.plans import samples as sm
from locusflow.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (lambda log: sm.latest_samples(log), sm.LATEST_SAMPLES_SQL),
    (lambda log: sm.check_not_null(sm.latest_samples(log)), sm.CHECK_SAMPLE_NOT_NULL_SQL),
    (lambda log: sm.check_unique(sm.latest_samples(log)), sm.CHECK_SAMPLE_UNIQUE_SQL),
    (lambda log: sm.check_accepted_values(sm.latest_samples(log)), sm.CHECK_SAMPLE_ACCEPTED_VALUES_SQL),
    (sm.validate_log, sm.SAMPLE_LOG_QUARANTINE_SQL),
    (sm.duplicate_rows, sm.LOG_DUPLICATE_ROWS_SQL),
    (sm.timestamp_ties, sm.LOG_TIMESTAMP_TIES_SQL),
    (sm.late_arrivals, sm.LATE_ARRIVALS_SQL),
    (sm.diseases, sm.DISEASES_SQL),
    (sm.reanalysed_samples, sm.SAMPLE_REANALYSES_SQL),
    (lambda log: sm.stale_samples(log, sm.latest_samples(log)), sm.STALE_SAMPLES_SQL),
    (lambda log: sm.disease_status_matrix(sm.latest_samples(log)), sm.DISEASE_STATUS_MATRIX_SQL),
    (sm.turnaround_to_ready, sm.TURNAROUND_TO_READY_SQL),
    (sm.status_counts_daily, sm.STATUS_COUNTS_DAILY_SQL),
    (lambda log: sm.snapshot_preconditions(sm.latest_samples(log)), sm.SNAPSHOT_PRECONDITIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_queries_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    log = read_table(spark, d, "sample_log")
    for fn, sql in CASES:
        assert_same_rows(fn(log), d, sql)


def test_latest_tie_rules(spark):
    # made-up rows: a NULL time wins, ties go to the smallest analysis id, NULL last
    rows = [
        ("A", "ANL-2", "Normal", "blood", "ready", "2024-01-02 00:00:00"),
        ("A", "ANL-1", "Normal", "blood", "analysis", "2024-01-02 00:00:00"),
        ("A", None, "Normal", "blood", "in_progress", "2024-01-02 00:00:00"),
        ("B", "ANL-9", "Normal", "blood", "ready", "2024-01-05 00:00:00"),
        ("B", "ANL-9", "Normal", "blood", "analysis", None),
        (None, "x", None, None, None, "2024-01-01 00:00:00"),
        (None, "y", None, None, None, "2024-01-03 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "sample_id string, analysis_id string, disease string, sample_type string, status string, updated_at string")
    df = df.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    got = {r.sample_id: (r.analysis_id, r.status) for r in sm.latest_samples(df).collect()}
    assert got == {"A": ("ANL-1", "analysis"), "B": ("ANL-9", "analysis"), None: ("y", None)}


def test_quantiles_rank_bounds(spark, sf001):
    log = read_table(spark, sf001, "sample_log")
    hours = sorted(r.hours for r in sm.turnaround_to_ready(log).collect())
    n = len(hours)
    import math
    for r in sm.approx_quantiles(sm.turnaround_to_ready(log), "hours").collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, h in enumerate(hours) if h == r.hours]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_quantiles_empty_input(spark):
    empty = spark.createDataFrame([], "hours double")
    got = sorted(tuple(r) for r in sm.approx_quantiles(empty, "hours").collect())
    assert got == [(0.5, None), (0.9, None), (0.99, None)]


def test_daily_active_within_bound(spark, odd):
    log = read_table(spark, odd, "sample_log")
    exact = {r.day: r.n for r in sm.with_event_dates(log).groupBy(F.to_date("updated_at").alias("day")).agg(F.count_distinct("sample_id").alias("n")).collect()}
    approx = {r.day: r.approx_samples for r in sm.approx_daily_active(log).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_reanalysis_ties_and_hot_sample(spark):
    # made-up log: H is re-analysed on every row, T has two analyses at the same time
    t = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("H", f"A{i}", t[i]) for i in range(5)] + [("T", "B2", t[0]), ("T", "B1", t[0]), ("U", "C", t[1]),
                                                       ("U", "C", t[2]), (None, "X", t[0]), ("V", None, t[0])]
    log = spark.createDataFrame(rows, "sample_id string, analysis_id string, updated_at timestamp_ntz")
    got = {r[0]: tuple(r[1:]) for r in sm.reanalysed_samples(log).collect()}
    assert got == {"H": (5, "A0", t[0], "A4", t[4]), "T": (2, "B1", t[0], "B1", t[0])}
