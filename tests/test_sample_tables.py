import datetime

from pyspark.sql import functions as F

from locusflow.operators.ids import with_consecutive_ids
from locusflow.plans import sample_tables as st
from locusflow.session import new_run_dir
from locusflow.sources.tables import read_table
from tests.compare import assert_same_rows


def test_ids_do_not_depend_on_partitioning(spark):
    # made-up rows: ties on the first key, NULLs, and an exact repeat
    rows = [(k % 7, None if k % 5 == 0 else f"v{k % 3}") for k in range(200)] + [(3, "v1"), (3, "v1")]
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.asc_nulls_last("a"), F.asc_nulls_last("b")]
    results = []
    for parts in (1, 3, 17):
        got = with_consecutive_ids(df.repartition(parts), order, 11).orderBy("id").collect()
        results.append([tuple(r) for r in got])
    assert results[0] == results[1] == results[2]
    ids = [r[0] for r in results[0]]
    assert ids == list(range(11, 11 + len(rows)))
    keys = [(r[1], (r[2] is None, r[2])) for r in results[0]]
    assert keys == sorted(keys)


def test_two_appends_continue_numbering(spark, odd):
    log = read_table(spark, odd, "sample_log")
    table = st.load_log_with_ids(spark, log, "t_log_ids", new_run_dir(spark, "t_log_ids"))
    assert_same_rows(table, odd, st.APPEND_WITH_IDS_SQL)


def test_append_keeps_existing_table_and_rows(spark, odd):
    log = read_table(spark, odd, "sample_log")
    loc = new_run_dir(spark, "t_changes")
    first = st.append_sample_changes(spark, log, "t_changes", loc).count()
    clock = datetime.datetime(2025, 2, 2)
    again = st.append_sample_changes(spark, log.limit(0), "t_changes", loc, clock)
    assert again.count() == first + 1
    assert again.where(F.col("updated_at") == F.lit(clock).cast("timestamp_ntz")).count() == 1
    fresh = st.append_sample_changes(spark, log, "t_changes_2", new_run_dir(spark, "t_changes"), clock=st.CLOCK_READING)
    assert_same_rows(fresh, odd, st.APPEND_SAMPLE_CHANGES_SQL)
