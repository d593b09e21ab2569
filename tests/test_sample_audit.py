"""The audit history of samples, compared with the timeline at every load time."""

import datetime
import random

import pytest

from locusflow.functions.ordering import epoch_micros, from_epoch_micros
from locusflow.operators.nearest import nearest_not_above
from locusflow.plans import sample_audit
from locusflow.plans.sample_audit import SAMPLE_AUDIT_HISTORY_SQL, audit_history, run_sample_audit_history
from locusflow.plans.samples import LOG_COLUMNS
from locusflow.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_nearest_row_matches_a_plain_search(spark, width):
    rng = random.Random(width)
    rows = [(key, pos, rng.randint(0, spread)) for key, spread in (("a", 500), ("b", 3), ("c", 0)) for pos in rng.sample(range(-300, 300), 200)]
    rows += [("up", i, i) for i in range(50)] + [("down", i, -i) for i in range(50)]
    got = nearest_not_above(spark.createDataFrame(rows, "key string, pos bigint, value int"), ["key"], "pos", "value", "near", width)
    want = [(*r, max((p for k, p, v in rows if k == r[0] and p < r[1] and v <= r[2]), default=None)) for r in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_audit_history_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    for _ in range(2):  # the second run replaces the table
        assert_same_rows(run_sample_audit_history(spark, d), d, SAMPLE_AUDIT_HISTORY_SQL)


def test_audit_history_of_shuffled_loads(spark, tmp_path):
    rng = random.Random(5)
    at = lambda hours: datetime.datetime(1969, 12, 30) + datetime.timedelta(hours=hours, microseconds=hours)
    rows = [(rng.choice("ab"), rng.choice(["1", None]), None, "", rng.choice("xyz"), at(rng.randint(0, 90) / 2), at(rng.randint(0, 60))) for _ in range(400)]
    rows += [(None, "1", "d", "t", "x", at(1), at(2)), ("a", "1", "d", "t", "x", None, at(2))]
    schema = ", ".join(f"{c} {'timestamp_ntz' if c.endswith('_at') else 'string'}" for c in LOG_COLUMNS)
    log = spark.createDataFrame(rows, schema)
    log.coalesce(1).write.parquet(f"{tmp_path}/log")
    (part,) = (tmp_path / "log").glob("*.parquet")
    part.rename(tmp_path / "sample_log.parquet")
    for small in (300, 195, 0):  # both samples whole, perhaps one of them, none
        assert_same_rows(audit_history(log, small), str(tmp_path), SAMPLE_AUDIT_HISTORY_SQL)
    assert audit_history(log.limit(0)).count() == 0
    same = log.where("updated_at IS NOT NULL").select("updated_at", from_epoch_micros(epoch_micros(log.updated_at)).alias("back"))
    assert same.where("NOT updated_at <=> back").count() == 0


def test_samples_with_few_rows_are_shuffled_once(spark, odd, capsys):
    periods = sample_audit._periods(sample_audit._changes_of_small_samples(read_table(spark, odd, "sample_log")))
    capsys.readouterr()
    periods.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
