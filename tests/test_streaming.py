import datetime
import os

import pytest
from pyspark.sql import functions as F

from locusflow.functions.ordering import ntz_literal
from locusflow.plans import sample_history as sh
from locusflow.plans.samples import latest_samples, validate_log
from locusflow.session import new_run_dir
from locusflow.sources.manifest import KEPT_CHANGES, current_manifest, switch, unused_folders, write_folder
from locusflow.sources.tables import read_table
from locusflow.sources.versions import complete_versions
from locusflow.streaming import samples as streams
from locusflow.streaming.batches import add_batch, read_newest
from tests.compare import spark_rows

CUTS = [datetime.datetime(2024, 3, 1), datetime.datetime(2024, 5, 1), None]


def _chunks(log):
    lower = None
    for cut in CUTS:
        cond = F.lit(True)
        if lower is not None:
            cond &= F.col("loaded_at") >= ntz_literal(lower)
        if cut is not None:
            cond &= F.col("loaded_at") < ntz_literal(cut)
        yield log.where(cond)
        lower = cut


def _run(spark, log, start, root, **kw):
    """Land the log chunk by chunk, restarting the stream from its checkpoint each time,
    then run once more with nothing new."""
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    for chunk in _chunks(log):
        chunk.write.mode("append").parquet(landing)
        q = start(spark, landing, out, ck, **kw)
        q.awaitTermination()
        assert q.exception() is None
    q = start(spark, landing, out, ck, **kw)
    q.awaitTermination()
    return out


def _same(a, b):
    assert sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


@pytest.fixture(scope="module")
def odd_log(spark, odd):
    return read_table(spark, odd, "sample_log")


def test_current_state_and_counts(spark, odd_log):
    out = _run(spark, odd_log, streams.start_current_state, new_run_dir(spark, "t_stream"))
    want = latest_samples(odd_log)
    _same(streams.read_current_state(spark, out), want)
    _same(streams.read_status_counts(spark, out), want.groupBy("status").agg(F.count(F.lit(1)).alias("samples")))


def test_small_batches_give_the_same_state(spark, odd_log):
    out = _run(spark, odd_log, streams.start_current_state, new_run_dir(spark, "t_stream"),
               max_files_per_trigger=1)
    _same(streams.read_current_state(spark, out), latest_samples(odd_log))


def test_validation_lanes(spark, odd_log):
    out = _run(spark, odd_log, streams.start_log_validation, new_run_dir(spark, "t_stream"))
    _same(streams.read_validated(spark, out), validate_log(odd_log))
    assert streams.read_validated(spark, out, "clean").where(F.size("reasons") > 0).count() == 0


def test_history_matches_scheduled_runs(spark, odd_log):
    out = _run(spark, odd_log, streams.start_history, new_run_dir(spark, "t_stream"))
    want = sh.scheduled_history(spark, odd_log, new_run_dir(spark, "t_hist"), CUTS)
    _same(streams.read_stream_history(spark, out), want)
    assert sh.history_integrity(streams.read_stream_history(spark, out)).count() == 0


def _crash_in_last_batch(root, table, stored):
    """Take back the last batch's commit, as after a crash before it; unless ``stored``,
    its folder doesn't count yet either."""
    local = root[len("file:"):] if root.startswith("file:") else root
    last = max(int(n) for n in os.listdir(f"{local}/ck/commits") if n.isdigit())
    gone = [f"{local}/ck/commits/{last}", f"{local}/ck/commits/.{last}.crc"]
    if not stored:
        newest = max(n for n in os.listdir(f"{local}/{table}/_manifest") if n.endswith(".json"))
        assert f"batch-{last}" in open(f"{local}/{table}/_manifest/{newest}").read()
        gone += [f"{local}/{table}/_manifest/{newest}", f"{local}/{table}/_manifest/.{newest}.crc"]
    for f in gone:
        if os.path.exists(f):
            os.remove(f)


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize(
    "start, read, table",
    [(streams.start_history, streams.read_stream_history, "out/history/open"),
     (streams.start_current_state, streams.read_current_state, "out/state")],
)
def test_a_crash_loses_and_repeats_nothing(spark, odd_log, start, read, table, stored):
    root = new_run_dir(spark, "t_stream")
    out = _run(spark, odd_log, start, root)
    before = sorted(spark_rows(read(spark, out)), key=str)
    _crash_in_last_batch(root, table, stored)
    q = start(spark, f"{root}/landing", out, f"{root}/ck")
    q.awaitTermination()
    assert q.exception() is None
    assert sorted(spark_rows(read(spark, out)), key=str) == before


def test_a_hundred_batches_leave_few_folders(spark):
    root = new_run_dir(spark, "t_batches")
    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    add_batch(frame([(f"k{i}", 0) for i in range(50)]), root, 0, newest, fan_in=5)
    assert [spark.read.parquet(v.path).count() for v in complete_versions(spark, root)] == [50]
    for batch in range(1, 100):
        add_batch(frame([("k7", batch), (None, batch)]), root, batch, newest, fan_in=5)
        # Fewer than five folders a level, and each batch adds its own rows only.
        assert len(complete_versions(spark, root)) <= 4 * 3
    assert [v.label for v in complete_versions(spark, root)] == [f"level-2.batch-{b}" for b in (24, 49, 74, 99)]
    got = {r.k: r.v for r in read_newest(spark, root, frame([]).schema, newest).collect()}
    assert got == {f"k{i}": 0 for i in range(50)} | {"k7": 99, None: 99}
    # What was reduced is removed, but for what readers may still use.
    assert len(unused_folders(spark, root)) <= 5 * KEPT_CHANGES
    assert len(os.listdir(f"{root.removeprefix('file:')}/_manifest")) <= 2 * (KEPT_CHANGES + 1)


def test_two_writers_do_not_overwrite_each_other(spark):
    root, rows = new_run_dir(spark, "t_manifest"), spark.range(3)
    before = current_manifest(spark, root)
    switch(spark, root, before, {"a": write_folder(rows, root, "a")})
    with pytest.raises(RuntimeError):
        switch(spark, root, before, {"b": write_folder(rows, root, "b")})
    assert list(current_manifest(spark, root).parts) == ["a"] and len(unused_folders(spark, root)) == 1
    # A manifest that its writer didn't finish doesn't count, and the next one goes past it.
    with open(f"{root.removeprefix('file:')}/_manifest/0000000001.json", "w") as out:
        out.write('{"parts": {"half')
    before = current_manifest(spark, root)
    assert list(before.parts) == ["a"]
    switch(spark, root, before, {**before.parts, "c": write_folder(rows, root, "c")})
    assert list(current_manifest(spark, root).parts) == ["a", "c"]


def test_reads_before_the_first_batch_are_empty(spark):
    out = new_run_dir(spark, "t_stream")
    assert streams.read_current_state(spark, out).count() == 0
    assert streams.read_status_counts(spark, out).count() == 0
    assert streams.read_stream_history(spark, out).count() == 0
    assert streams.read_current_state(spark, out).columns == ["sample_id", "analysis_id", "disease", "sample_type",
                                                               "status", "updated_at"]
