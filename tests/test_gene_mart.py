import datetime

import pytest
from pyspark.sql import functions as F

from locusflow.plans import gene_analytics, gene_mart, genes
from locusflow.plans.gene_publishing import MODELS, publish_releases, read_model
from locusflow.plans.release_history import apply_releases, resolve_dated_symbols, version_differences
from locusflow.plans.releases import RELEASE_COLUMNS
from locusflow.session import new_run_dir
from locusflow.sources.history_store import read_full_history
from tests.compare import assert_same_rows
from tests.test_releases import _land


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_symbol_lists_are_resolved(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(gene_mart.run_symbol_resolution(spark, d), d, gene_mart.SYMBOL_RESOLUTION_SQL.format(symbols=genes.GENE_SYMBOLS_SQL))
    stored = spark.table("ambiguous_symbol_genes")
    assert stored.count() == stored.select("gene_symbol", "hgnc_id").distinct().count()


def test_mart_agrees_with_the_single_models(spark, odd):
    staged = genes.staged_genes_from(spark, odd)
    report = spark.createDataFrame(
        [("assembled-molecule", "1", 10, "NC_1", "chr1"), ("unlocalized-scaffold", "1", 5, "NT_1", "na")],
        "Sequence_role string, Assigned_molecule string, Sequence_length bigint, RefSeq_name string, UCSC_name string",
    )
    mart = gene_mart.publish_gene_mart(spark, staged, report)
    assert mart.count() == staged.select("hgnc_id").distinct().count()
    lists = ["hgnc_id", "primary_symbols", "synonyms", "outdated_symbols"]
    named = mart.where(F.size("primary_symbols") + F.size("synonyms") + F.size("outdated_symbols") > 0)
    want = gene_analytics.gene_symbol_lists(genes.gene_symbols(staged))
    assert sorted(map(tuple, named.select(*lists).collect())) == sorted(map(tuple, want.select(*lists).collect()))
    groups = mart.select(F.explode("gene_groups").alias("gene_group")).groupBy("gene_group").count()
    want = gene_analytics.genes_per_list_token(staged, "gene_group", "gene_group")
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, want.collect()))
    assert mart.where(F.array_contains("chromosomes", "1") != F.array_contains("refseq_names", "NC_1")).count() == 0


def test_bounded_labels_reject_long_text(spark):
    # made-up genes: the second name is one character too long, by its last space
    rows = [(1, "A", "x" * 50), (2, "B", "x" * 50 + " "), (3, None, None), (1, "A", "x" * 50)]
    staged = spark.createDataFrame(rows, "hgnc_id bigint, gene_symbol string, gene_name string")
    root, times = new_run_dir(spark, "t_labels"), []
    for _ in range(2):
        got = gene_mart.load_gene_labels(spark, staged, "t_gene_labels", root).collect()
        assert sorted(r.hgnc_id for r in got) == [1, 1, 3]
        times.append({r.loaded_at for r in got})
    assert len(times[0]) == len(times[1]) == 1 and times[0].pop() < times[1].pop()
    assert [tuple(r) for r in spark.table("t_gene_labels_rejected").collect()] == [rows[1]]
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO t_gene_labels VALUES (4, '{'y' * 51}', '', NULL)")


def _release(*rows):
    head = "\t".join(RELEASE_COLUMNS)
    return "\n".join([head, *["\t".join([gene, symbol, *[""] * 18, status]) for gene, symbol, status in rows]]) + "\n"


def test_releases_become_versions_and_date_symbols(spark):
    # made-up releases: gene 1 is renamed, gene 2 takes its old symbol, gene 3 is withdrawn
    a = _release(("H:1", "OLD", "Approved"), ("H:3", "C", "Approved"), ("H:3", "B", "Approved"))
    b = _release(("H:1", "NEW", "Approved"), ("H:2", "OLD", "Approved"), ("H:3", "B", "Entry Withdrawn"))
    root = new_run_dir(spark, "t_releases")
    apply_releases(spark, _land(spark, {"r_2024-01-01.tsv": a}), root)
    both = _land(spark, {"r_2024-01-01.tsv": a, "r_2024-02-01.tsv": b})
    for _ in range(2):
        history = apply_releases(spark, both, root)
        got = sorted((r.hgnc_id, r.symbol, r.valid_from.month, r.valid_to and r.valid_to.month) for r in history.collect())
        assert got == [("H:1", "NEW", 2, None), ("H:1", "OLD", 1, 2), ("H:2", "OLD", 2, None), ("H:3", "B", 1, 2), ("H:3", "B", 2, None)]
    with pytest.raises(Exception):
        apply_releases(spark, _land(spark, {"r_2024-03-01.tsv": b + "H:9\tshort\n"}), root)
    day = datetime.date
    asked = [(1, "OLD", day(2024, 1, 5)), (2, "OLD", day(2024, 2, 1)), (3, "B", day(2024, 1, 1)), (4, None, None), (5, "NEW", None)]
    listed = spark.createDataFrame(asked, "query_id bigint, symbol string, used_on date")
    got = {r.query_id: tuple(r)[3:] for r in resolve_dated_symbols(listed, apply_releases(spark, both, root)).collect()}
    assert got == {1: (1, "H:1", "NEW", 1, "H:2"), 2: (1, "H:2", "OLD", 1, "H:2"), 3: (1, "H:3", None, 0, None),
                   4: (0, None, None, 0, None), 5: (0, None, None, 1, "H:1")}


def test_a_late_release_corrects_the_history(spark):
    # made-up releases: the late one renames gene 1 for a while, and brings gene 4 before its first row
    files = {
        "r_2024-01-01.tsv": _release(("H:1", "A", "Approved"), ("H:2", "B", "Approved")),
        "r_2024-02-01.tsv": _release(("H:1", "LATE", "Approved"), ("H:4", "D0", "Approved"), ("H:2", "B", "Approved")),
        "r_2024-03-01.tsv": _release(("H:1", "A", "Approved"), ("H:4", "D", "Approved")),
        "r_2024-04-01.tsv": _release(("H:1", "A2", "Approved"), ("H:3", "C", "Approved")),
        "s_2024-04-01.tsv": _release(("H:3", "BETTER", "Approved")),
    }
    rows = lambda history: sorted(map(str, history.collect()))
    whole = rows(apply_releases(spark, _land(spark, files), new_run_dir(spark, "t_releases")))
    for late in ("r_2024-01-01.tsv", "r_2024-02-01.tsv", "s_2024-04-01.tsv"):
        root = new_run_dir(spark, "t_releases")
        before = apply_releases(spark, _land(spark, {n: t for n, t in files.items() if n != late}), root)
        kept = before.collect()
        # A malformed late file changes nothing.
        with pytest.raises(Exception):
            apply_releases(spark, _land(spark, {late: files[late] + "H:9\tshort\n"}), root)
        assert rows(read_full_history(spark, root)) == sorted(map(str, kept))
        after = apply_releases(spark, _land(spark, files), root)
        assert rows(after) == whole
        changes = {(r.hgnc_id, r.valid_from.month): (r.change, r.old_valid_to and r.old_valid_to.month, r.new_valid_to and r.new_valid_to.month)
                   for r in version_differences(before, after).collect()}
        if late == "r_2024-02-01.tsv":
            assert changes == {("H:1", 1): ("end_moved", 4, 2), ("H:1", 2): ("added", None, 3), ("H:1", 3): ("added", None, 4),
                               ("H:4", 2): ("added", None, 3)}
        assert rows(apply_releases(spark, _land(spark, files), root)) == whole


def test_models_of_a_release_are_published_together(spark):
    # made-up releases; in the last one an approved gene has an id that another one has too
    files = {
        "r_2024-01-01.tsv": _release(("H:1", "A", "Approved"), ("H:2", "B", "Approved"), ("H:x", "W", "Entry Withdrawn")),
        "r_2024-02-01.tsv": _release(("H:1", "A2", "Approved"), ("H:2", "B", "Entry Withdrawn"), ("H:3", "C", "Approved")),
    }
    root = new_run_dir(spark, "t_published")
    history = apply_releases(spark, _land(spark, files), new_run_dir(spark, "t_releases"))
    want = [(1, 1, "A", "added"), (1, 2, "B", "added"), (2, 1, "A", "removed"), (2, 1, "A2", "added"), (2, 2, "B", "removed"), (2, 3, "C", "added")]
    for _ in range(2):
        changes = publish_releases(spark, history, root)
        assert sorted((r.release.month, r.hgnc_id, r.gene_symbol, r.change) for r in changes.collect()) == want
    full = genes.stage_genes(history.where("valid_to IS NULL"))
    for name, model in MODELS.items():
        assert sorted(map(str, read_model(spark, root, name).collect())) == sorted(map(str, model(full).collect()))
    files["r_2024-03-01.tsv"] = _release(("H:1", "A3", "Approved"), ("I:3", "C3", "Approved"))
    with pytest.raises(ValueError, match="unique"):
        publish_releases(spark, apply_releases(spark, _land(spark, files), new_run_dir(spark, "t_releases")), root)
    assert sorted(r.gene_symbol for r in read_model(spark, root, "int_parsed_gene_names").collect()) == ["A2", "C"]


@pytest.mark.parametrize("dated", [False, True])
def test_unknown_symbols_are_spread_over_tasks(spark, dated):
    # made-up list: no gene has any of its symbols but one
    day = datetime.date(2024, 1, 5)
    listed = spark.createDataFrame([(i, f"S{i}", day) for i in range(1000)], "query_id bigint, symbol string, used_on date")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        if dated:
            versions = "hgnc_id string, symbol string, status string, valid_from date, valid_to date"
            got = resolve_dated_symbols(listed, spark.createDataFrame([("H:1", "S1", "Approved", day, None)], versions))
        else:
            got = gene_mart.resolve_symbols(listed, spark.createDataFrame([(1, "S1", "primary")], "hgnc_id bigint, gene_symbol string, source string"))
        tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert got.where("hgnc_id IS NOT NULL").count() == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 1000 and max(tasks) < 500
