"""Sample reports and gene lists, compared with plain Python or reference SQL."""

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from locusflow.operators.asof import attach_versions
from locusflow.plans import gene_lists, sample_reports
from locusflow.plans import sample_history as sh
from locusflow.plans.samples import SAMPLE_COLUMNS
from locusflow.session import new_run_dir
from locusflow.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_survival_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(sample_reports.run_turnaround_survival(spark, d), d, sample_reports.TURNAROUND_SURVIVAL_SQL)


def test_profile_reads_new_days_only_and_stays_close(spark, odd):
    log, root = read_table(spark, odd, "sample_log"), new_run_dir(spark, "t_profile")
    cut = log.agg(F.expr("percentile_approx(to_date(loaded_at), 0.5)")).first()[0]
    # The first run sees the day of the cut only in part.
    sample_reports.profile_load_days(spark, log.where(F.col("loaded_at") < F.lit(f"{cut} 12:00:00").cast("timestamp_ntz")), root)
    older = F.raise_error(F.lit("an earlier day was read")).cast("string")
    guarded = log.withColumn("status", F.when(F.to_date("loaded_at") < F.lit(cut), older).otherwise(F.col("status")))
    got = {(r.day, r.column_name): r for r in sample_reports.profile_load_days(spark, guarded, root).collect()}
    rows = sorted(log.collect(), key=lambda r: r.loaded_at)
    assert {day for day, _ in got} == {r.loaded_at.date() for r in rows}
    for name in SAMPLE_COLUMNS:
        seen, count, nulls = set(), 0, 0
        for i, r in enumerate(rows):
            seen, count, nulls = seen | {r[name]} - {None}, count + 1, nulls + (r[name] is None)
            if i + 1 == len(rows) or rows[i + 1].loaded_at.date() != r.loaded_at.date():
                found = got[r.loaded_at.date(), name]
                assert (found.row_count, found.null_count) == (count, nulls)
                assert abs(found.approx_distinct - len(seen)) <= 0.05 * len(seen)


def test_history_parts_add_up(spark, odd):
    log, root = read_table(spark, odd, "sample_log"), new_run_dir(spark, "t_archive")
    history = sh.backfill_by_load_day(spark, log, root, days_per_version=40)
    want = defaultdict(list)
    for r in sh.backfill_by_load_day(spark, log, new_run_dir(spark, "t_archive")).collect():
        want[r.valid_to and r.valid_to.date().replace(day=1)].append(r)
    want = {m: (len(v), len({r.sample_id for r in v}), min(r.valid_from for r in v), max(r.valid_from for r in v)) for m, v in want.items()}
    for _ in range(2):
        assert {r[0]: tuple(r)[1:] for r in sample_reports.history_parts(spark, root).collect()} == want
        # The last day once more.
        history = sh.backfill_by_load_day(spark, log, root, days_per_version=40)
    assert history.count() == sum(v[0] for v in want.values())


def test_versions_are_attached_by_time(spark):
    at = lambda hour: datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hour)
    versions = [("a", "s1", at(5), at(7)), ("a", "s2", at(7), at(60)), ("a", None, at(100), None), ("b", "s3", at(30), None)]
    rows = [(i, key, at(hour)) for i, (key, hour) in enumerate((k, h) for k in "abc" for h in range(0, 140, 1))] * 2
    rows += [(900, None, at(1)), (901, "a", None)]
    got = attach_versions(
        spark.createDataFrame(rows, "id int, key string, at timestamp_ntz"),
        spark.createDataFrame(versions, "key string, state string, valid_from timestamp_ntz, valid_to timestamp_ntz"),
        "key", "at", {"state": "state", "valid_from": "since"},
    )
    holds = lambda key, t: next(((s, a) for k, s, a, b in versions if k == key and t and a <= t and (b is None or t < b)), (None, None))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*r, *holds(*r[1:])) for r in rows), key=str)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_are_all_symbols_within_one_character(spark):
    known = ["ABC1", "ABC2", " abc1", "AB1", "A", "B", "", " ", "ÄBC1", "BAC1", "ABCC11", "ß", "LONG-AS1"]
    asked = ["abc1 ", "ABC", "C", "", None, "  ", "äBC1", "😀", "LONGAS1", "LONG-SA1", "abc1 ", "ABC11"]
    lookup = spark.createDataFrame([(s, "primary", [i]) for i, s in enumerate(known)], "gene_symbol string, best_source string, best_hgnc_ids array<bigint>")
    upper = lambda s: "".join(c.upper() if c.isascii() else c for c in s.strip(" "))
    want = {
        (s, k, _distance(upper(s), upper(k)), "primary", (i,))
        for s in asked if s and upper(s) for i, k in enumerate(known) if upper(k) and _distance(upper(s), upper(k)) <= 1
    }
    got = spark_rows(gene_lists.suggest_symbols(spark.createDataFrame([(s,) for s in asked], "symbol string"), lookup))
    assert len(got) == len(want) and set(got) == want


def test_enrichment_matches_exact_fractions(spark):
    groups = {1: "g1|g2", 2: "g1", 3: " g1 |g1", 4: "g2|", 5: "g3", 6: "g3|g2", 7: None, 8: "g4"}
    staged = spark.createDataFrame([*groups.items(), (1, "g1")], "hgnc_id bigint, gene_group string")
    got = {r.gene_group: r for r in gene_lists.enriched_groups(staged, spark.createDataFrame([(1,), (2,), (2,), (7,), (4,), (None,)], "hgnc_id bigint")).collect()}
    members = {"g1": {1, 2, 3}, "g2": {1, 4, 6}, "g3": {5, 6}, "g4": {8}}
    chance = {}
    for name, genes in members.items():
        k = len(genes & {1, 2, 4})
        chance[name] = sum(math.comb(len(genes), i) * math.comb(7 - len(genes), 3 - i) for i in range(k, 4)) / math.comb(7, 3)
        assert (got[name].group_genes, got[name].listed_genes) == (len(genes), k)
        assert got[name].expected == pytest.approx(3 * len(genes) / 7) and got[name].p_value == pytest.approx(chance[name])
    for name, p in chance.items():
        rank = lambda q: sum(x <= q + 1e-12 for x in chance.values())
        assert got[name].adjusted_p == pytest.approx(min(q * 4 / rank(q) for q in chance.values() if q >= p - 1e-12))
    assert gene_lists.chance_of_hits(20000, 3000, 800, 200) == pytest.approx(
        sum(math.comb(800, i) * math.comb(19200, 3000 - i) for i in range(200, 801)) / math.comb(20000, 3000), rel=1e-6)
