import re

import pytest

from locusflow.operators.asof import attach_versions
from locusflow.plans import gene_analytics, genes, sample_history, samples
from locusflow.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan):
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("model", [genes.stage_genes, genes.with_chromosome, genes.gene_proteins,
                                   genes.gene_proteins_inner])
def test_row_level_gene_models_do_not_shuffle(spark, tiny, model):
    raw = read_table(spark, tiny, "gene_raw")
    df = genes.stage_genes(raw) if model is genes.stage_genes else model(genes.stage_genes(raw))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "EqualTo(status,Approved)" in plan


def _scanned(plan):
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    return {c.split("#")[0] for c in cols.split(",")}


def test_scans_read_only_used_columns(spark, tiny):
    proteins = _plan(genes.gene_proteins(genes.staged_genes_from(spark, tiny)))
    assert _scanned(proteins) == {"hgnc_id", "status", "locus_group", "ensembl_gene_id", "uniprot_ids"}
    latest = _plan(samples.latest_samples(read_table(spark, tiny, "sample_log")))
    assert _scanned(latest) == {"sample_id", "analysis_id", "disease", "sample_type", "status", "updated_at"}


def test_one_exchange_for_keyed_reductions(spark, tiny):
    assert _hash_exchanges(_plan(genes.gene_symbols(genes.staged_genes_from(spark, tiny)))) == 1
    assert _hash_exchanges(_plan(samples.latest_samples(read_table(spark, tiny, "sample_log")))) == 1


def test_versions_are_shuffled_once_before_they_meet_rows(spark):
    rows = spark.createDataFrame([], "sample_id string, updated_at timestamp_ntz, status string")
    history = spark.createDataFrame([], "sample_id string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    # The days asked for, the versions by key, and both sides of the join.
    attached = attach_versions(rows.select("sample_id", "updated_at"), history, "sample_id", "updated_at", {"status": "status"})
    assert _hash_exchanges(_plan(attached)) == 4
    # One more for states that are logged twice.
    assert _hash_exchanges(_plan(sample_history.missed_states(rows, history))) == 5


def test_no_python_evaluation(spark, tiny):
    staged = genes.staged_genes_from(spark, tiny)
    log = read_table(spark, tiny, "sample_log")
    frames = [
        genes.gene_symbols(staged), gene_analytics.symbol_lookup(genes.gene_symbols(staged)),
        samples.late_arrivals(log), samples.status_counts_daily(log), samples.validate_log(log),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_no_window_over_a_whole_sample_of_raw_rows(spark, tiny):
    plan = _plan(samples.late_arrivals(read_table(spark, tiny, "sample_log")))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows
    # every window over raw rows is keyed by sample and time bucket; the one keyed by
    # sample alone runs over per-bucket maxima
    raw_row_windows = [w for w in windows if "_bucket" in w]
    assert raw_row_windows and len(raw_row_windows) == len(windows) - 1


def test_reanalyses_use_grouped_aggregates_only(spark, tiny):
    plan = _plan(samples.reanalysed_samples(read_table(spark, tiny, "sample_log")))
    assert "Window" not in plan
    assert "partial_" in plan
