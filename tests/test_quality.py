import pytest

from locusflow.plans import quality as qa
from locusflow.plans.genes import gene_proteins, gene_symbols, stage_genes
from locusflow.sources.tables import publish_view, read_table
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gene_checks_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    staged = stage_genes(read_table(spark, d, "gene_raw"))
    proteins, symbols = gene_proteins(staged), gene_symbols(staged)
    assert_same_rows(qa.check_gene_id_unique(staged), d, qa.CHECK_GENE_ID_UNIQUE_SQL)
    assert_same_rows(qa.check_gene_not_null(staged, proteins, symbols), d, qa.CHECK_GENE_NOT_NULL_SQL)
    assert_same_rows(qa.reconcile_proteins(staged, proteins), d, qa.RECONCILE_PROTEINS_SQL)
    assert_same_rows(qa.reconcile_symbols(staged, symbols), d, qa.RECONCILE_SYMBOLS_SQL)
    assert_same_rows(qa.reconcile_raw_symbols(staged, symbols), d, qa.RECONCILE_RAW_SYMBOLS_SQL)


def _staged(spark, rows):
    schema = "hgnc_id bigint, gene_symbol string, alias_symbol string, prev_symbol string, uniprot_id string, ensembl_id string, locus_group string"
    return spark.createDataFrame([(*r, None, "g") for r in rows], schema)


EDGE_ROWS = [
    (1, "AA", "BB|CC|BB", "CC|DD|AA", "P1|P2"),
    (2, "EE", None, None, None),
    (3, "FF", "GG||", None, "P3|P3"),
    (4, "HH", " HH| ", None, ""),
    (5, "", "AA", None, " P4"),
    (6, " II", "II", None, None),
]


def test_reconciliations_on_edge_cases(spark):
    staged = _staged(spark, EDGE_ROWS)
    proteins, symbols = gene_proteins(staged), gene_symbols(staged)
    assert qa.reconcile_proteins(staged, proteins).count() == 0
    assert [tuple(r) for r in qa.reconcile_symbols(staged, symbols).collect()] == [(13, 12)]
    assert [tuple(r) for r in qa.reconcile_raw_symbols(staged, symbols).collect()] == [(18, 12)]
    # a protein model that lost rows makes the check fire
    lost = proteins.where("hgnc_id <> 1")
    assert [tuple(r) for r in qa.reconcile_proteins(staged, lost).collect()] == [(6, 4)]


def test_reconciliation_on_empty_input_passes(spark):
    staged = _staged(spark, [])
    proteins = gene_proteins(_staged(spark, EDGE_ROWS))
    assert qa.reconcile_proteins(staged, proteins).count() == 0


def test_quality_report_matches_reference_sql(spark, odd):
    publish_view(read_table(spark, odd, "gene_raw"), "gene_raw")
    publish_view(read_table(spark, odd, "sample_log"), "sample_log")
    from locusflow.session import new_run_dir
    report = qa.quality_report(spark, "gene_raw", "sample_log", new_run_dir(spark, "t_models"))
    assert report.count() == 17
    assert_same_rows(report, odd, qa.QUALITY_REPORT_SQL)
    counts = {r.model: r.row_count for r in qa.build_gene_models(spark, "gene_raw", new_run_dir(spark, "t_models")).collect()}
    assert counts["stg_hgnc"] == duckdb_rows(odd, "SELECT count(*) FROM gene_raw WHERE status = 'Approved'")[0][0]
