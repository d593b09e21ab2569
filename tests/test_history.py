import datetime

import pytest
from pyspark.sql import functions as F

from locusflow.operators.history import open_versions, replay_snapshots, run_changes, snapshot
from locusflow.plans import sample_history as sh
from locusflow.plans.samples import SAMPLE_COLUMNS
from locusflow.session import new_run_dir
from locusflow.sources.history_store import MONTH_FOLDERS, read_full_history, read_parts, write_run
from locusflow.sources.manifest import current_manifest
from locusflow.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scheduled_runs_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    log = read_table(spark, d, "sample_log")
    root = new_run_dir(spark, "t_hist")
    first = sh.scheduled_history(spark, log, root, sh.SCHEDULED_CUTOFFS[:1])
    assert_same_rows(first, d, sh.SNAPSHOT_INITIAL_SQL)
    mart = sh.refresh_sample_mart(spark, log, root, "run-00001")
    assert_same_rows(mart, d, sh.SAMPLE_MART_REFRESH_SQL)
    again = sh.refresh_sample_mart(spark, log, root, "run-00002")
    assert sorted(spark_rows(again), key=str) == sorted(spark_rows(mart), key=str)

    hist = sh.scheduled_history(spark, log, new_run_dir(spark, "t_hist"), sh.SCHEDULED_CUTOFFS)
    assert_same_rows(hist, d, sh.SNAPSHOT_INCREMENTAL_SQL)
    assert_same_rows(sh.status_as_of(hist, sh.AS_OF), d, sh.SAMPLE_STATUS_ASOF_SQL)
    assert sh.history_integrity(hist).count() == 0
    assert_same_rows(sh.history_integrity(hist), d, sh.HISTORY_INTEGRITY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_backfill_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    log = read_table(spark, d, "sample_log")
    hist = sh.backfill_by_load_day(spark, log, new_run_dir(spark, "t_daily"))
    assert_same_rows(hist, d, sh.SNAPSHOT_BY_LOAD_DAY_SQL)
    assert_same_rows(sh.status_dwell_times(hist), d, sh.STATUS_DWELL_TIMES_SQL)
    assert_same_rows(sh.status_transitions(hist), d, sh.STATUS_TRANSITIONS_SQL)
    assert_same_rows(sh.missed_states(log, hist), d, sh.MISSED_SAMPLE_STATES_SQL)


def test_backfill_resumes_without_repeating(spark, odd):
    log = read_table(spark, odd, "sample_log")
    whole = sh.backfill_by_load_day(spark, log, new_run_dir(spark, "t_daily"), days_per_version=400)
    root = new_run_dir(spark, "t_daily")
    # a first job that stopped after the data loaded by 2024-04-10
    sh.backfill_by_load_day(spark, log.where(F.to_date("loaded_at") <= "2024-04-10"), root, days_per_version=20)
    resumed = sh.backfill_by_load_day(spark, log, root, days_per_version=45)
    assert sorted(spark_rows(resumed), key=str) == sorted(spark_rows(whole), key=str)


def _log(spark, rows):
    return spark.createDataFrame(
        [(s, "a", "Normal", "blood", st, ts, ld) for s, st, ts, ld in rows],
        "sample_id string, analysis_id string, disease string, sample_type string, status string, "
        "updated_at timestamp_ntz, loaded_at timestamp_ntz",
    )


def test_rows_loaded_later_on_the_last_day_are_seen_on_resume(spark):
    # made-up log: A turns ready in a second load of the last day
    early, late = datetime.datetime(2024, 1, 3, 8), datetime.datetime(2024, 1, 3, 20)
    first = [("A", "analysis", _ts(1), _ts(1)), ("B", "ready", _ts(2), early)]
    more = first + [("A", "ready", _ts(3), late)]
    root = new_run_dir(spark, "t_daily")
    sh.backfill_by_load_day(spark, _log(spark, first), root)
    got = sh.backfill_by_load_day(spark, _log(spark, more), root)
    assert sorted((r.sample_id, r.status, r.valid_to is None) for r in got.collect()) == [
        ("A", "analysis", False), ("A", "ready", True), ("B", "ready", True)]


def test_analyses_share_one_stored_history_until_the_log_changes(spark, monkeypatch):
    builds, build = [], sh.backfill_by_load_day
    monkeypatch.setattr(sh, "backfill_by_load_day", lambda *args: builds.append(args[-1]) or build(*args))
    data = new_run_dir(spark, "t_shared")
    # made-up log: A passes through three states, the last of which is logged later
    rows = [("A", "analysis", _ts(1), _ts(1)), ("A", "in_progress", _ts(2), _ts(2)), ("A", "ready", _ts(3), _ts(3))]
    _log(spark, rows[:2]).write.parquet(f"{data}/sample_log.parquet")
    transitions = lambda: [tuple(r) for r in sh.run_status_transitions(spark, data).collect()]
    assert transitions() == transitions() == [("analysis", "in_progress", 1)]
    assert sh.run_status_dwell_times(spark, data).count() == 1 and sh.run_missed_sample_states(spark, data).count() == 0
    assert len(builds) == 1
    _log(spark, rows[2:]).write.mode("append").parquet(f"{data}/sample_log.parquet")
    assert sorted(transitions()) == [("analysis", "in_progress", 1), ("in_progress", "ready", 1)]
    assert len(builds) == 2


def test_a_label_used_again_on_a_grown_log(spark, odd):
    log = read_table(spark, odd, "sample_log")
    part = log.where(F.col("loaded_at") < "2024-05-01")
    for _ in range(3):
        root = new_run_dir(spark, "t_hist")
        sh.scheduled_history(spark, log, root, sh.SCHEDULED_CUTOFFS[:1])
        sh.refresh_sample_mart(spark, part, root, "nightly")
        assert_same_rows(sh.refresh_sample_mart(spark, log, root, "nightly"), odd, sh.SNAPSHOT_INCREMENTAL_SQL)


def test_integrity_names_every_problem(spark):
    # made-up broken histories, one problem or pair of problems per sample
    rows = [("open2", "1", 1, None), ("open2", "2", 5, None), ("over", "3", 1, 4), ("over", "4", 3, None),
            ("empty", "5", 1, 9), ("empty", "6", 2, 2), ("twice", "7", 1, 2), ("twice", "7", 2, None), ("good", "8", 1, 2)]
    history = spark.createDataFrame(
        [(s, i, _ts(a), _ts(b) if b else None) for s, i, a, b in rows],
        "sample_id string, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    assert sorted(map(tuple, sh.history_integrity(history).collect())) == [
        ("empty", "empty_interval"), ("open2", "overlap"), ("open2", "several_open"), ("over", "overlap"),
        ("twice", "repeated_scd_id")]


def _ts(day):
    return datetime.datetime(2024, 1, day)


def test_replay_shuffles_rows_twice_and_open_versions_once(spark, odd, capsys):
    log = read_table(spark, odd, "sample_log").where("sample_id IS NOT NULL").withColumn("day", F.to_date("loaded_at"))
    opened = sh.scheduled_history(spark, log, new_run_dir(spark, "t_hist"), sh.SCHEDULED_CUTOFFS[:1])
    ties = ["analysis_id", "disease", "sample_type", "status"]
    changes = replay_snapshots(opened, log, "sample_id", "updated_at", ties, "day", SAMPLE_COLUMNS, datetime.date(2024, 2, 29), changes_only=True)
    capsys.readouterr()
    changes.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_a_run_over_changed_keys_leaves_out_the_others(spark):
    rows = lambda *r: spark.createDataFrame([(k, _ts(day), v) for k, day, v in r], "k string, ts timestamp_ntz, v string")
    opened = open_versions(rows(("a", 1, "old"), ("b", 1, "same"), ("c", 1, "other")), "k", "ts")
    current = rows(("a", 2, "new"), ("b", 1, "same"), ("d", 2, "first"))
    found = lambda **how: sorted((r.k, r.v, r.valid_from, r.valid_to) for r in run_changes(opened, current, "k", "ts", **how).collect())
    changed = [("a", "new", _ts(2), None), ("a", "old", _ts(1), _ts(2)), ("b", "same", _ts(1), None), ("d", "first", _ts(2), None)]
    assert found(only_current=True) == changed
    assert found() == sorted([*changed, ("c", "other", _ts(1), None)])


def test_replay_equals_run_by_run(spark):
    # made-up log: A moves on, an older row arrives late, B gets a NULL time, C ties
    rows = [
        ("A", "a1", "dna_extraction", _ts(1), 1), ("A", "a1", "analysis", _ts(2), 2), ("A", "a1", "ready", _ts(3), 2),
        ("A", "a1", "in_progress", _ts(2), 4), ("B", "b1", "ready", _ts(1), 1), ("B", "b1", "analysis", None, 3),
        ("B", "b1", "ready", _ts(5), 5), ("C", "c2", "analysis", _ts(2), 2), ("C", "c1", "ready", _ts(2), 3),
        ("C", "c1", "failed", _ts(6), 6),
    ]
    log = spark.createDataFrame(
        [(s, a, "Normal", "blood", st, ts, _ts(ld)) for s, a, st, ts, ld in rows],
        "sample_id string, analysis_id string, disease string, sample_type string, status string, "
        "updated_at timestamp_ntz, loaded_at timestamp_ntz",
    )
    hist = None
    for day in range(1, 7):
        cur = sh.snapshot_input(sh.current_rows(log, _ts(day) + datetime.timedelta(days=1)))
        hist = snapshot(hist, cur, "sample_id", "updated_at")
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    tagged = log.withColumn("_day", F.to_date("loaded_at"))
    replayed = replay_snapshots(None, tagged, "sample_id", "updated_at",
                                ["analysis_id", "disease", "sample_type", "status"], "_day", SAMPLE_COLUMNS)
    key = lambda r: (r.sample_id, r.valid_from)
    assert sorted(replayed.collect(), key=key) == sorted(hist.collect(), key=key)
    got = sorted((r.sample_id, r.status, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in hist.collect())
    # A's day-2 state falls between runs and is never recorded; B is blocked by its NULL time
    assert got == [("A", "dna_extraction", 1, 3), ("A", "ready", 3, None),
                   ("B", "ready", 1, None), ("C", "analysis", 2, 6), ("C", "failed", 6, None)]


def test_runs_store_only_what_they_touch(spark, odd):
    log = read_table(spark, odd, "sample_log")
    root = new_run_dir(spark, "t_hist")
    hist = sh.scheduled_history(spark, log, root, sh.SCHEDULED_CUTOFFS)
    assert all(file.endswith(".zstd.parquet") for file in hist.inputFiles())
    # every version is in the part of the month it ended in, or in that of the open ones
    parts = read_parts(spark, root)
    assert sum(rows.count() for rows in parts.values()) == hist.count() and len(parts) > 3
    for part, rows in parts.items():
        assert {str(r.valid_to)[:7] if r.valid_to else "open" for r in rows.collect()} == {part}
    before = current_manifest(spark, root).parts
    again = sh.apply_snapshot_run(spark, root, sh.current_rows(log, None), "run-00003")
    assert sorted(spark_rows(again), key=str) == sorted(spark_rows(hist), key=str)
    after = current_manifest(spark, root).parts
    months = lambda found: {n: p for n, p in found.items() if not n.startswith("open")}
    assert months(after) == months(before) and after != before


def test_many_runs_leave_few_folders_and_a_failed_run_changes_nothing(spark):
    root = new_run_dir(spark, "t_hist")
    start, rows = datetime.datetime(2024, 1, 1), []
    for day in range(25):
        rows = [(f"S{i}", "A", "d", "t", "s", start + datetime.timedelta(days=day)) for i in range(3)]
        current = spark.createDataFrame(rows, "sample_id string, analysis_id string, disease string, sample_type string, status string, updated_at timestamp_ntz")
        sh.apply_snapshot_run(spark, root, current, f"run-{day:05d}")
    assert len(current_manifest(spark, root).parts) <= MONTH_FOLDERS
    history = read_full_history(spark, root)
    assert history.count() == 75 and history.where("valid_to IS NULL").count() == 3
    with pytest.raises(Exception):
        write_run(history.withColumn("status", F.raise_error(F.lit("made to fail"))), root, "run-00025")
    assert read_full_history(spark, root).count() == 75
