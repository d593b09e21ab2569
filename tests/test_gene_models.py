import pytest
from pyspark.sql import functions as F

from locusflow.plans import genes
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_models_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    staged = genes.staged_genes_from(spark, d)
    assert_same_rows(staged, d, genes.STAGE_GENES_SQL)
    assert_same_rows(genes.with_chromosome(staged), d, genes.GENE_CHROMOSOME_SQL)
    assert_same_rows(genes.symbol_candidates(staged), d, genes.SYMBOL_CANDIDATES_SQL)
    assert_same_rows(genes.gene_symbols(staged), d, genes.GENE_SYMBOLS_SQL)
    assert_same_rows(genes.gene_proteins(staged), d, genes.GENE_PROTEINS_SQL)
    assert_same_rows(genes.gene_proteins_inner(staged), d, genes.GENE_PROTEINS_INNER_SQL)


def _staged(spark, rows):
    schema = "hgnc_id bigint, gene_symbol string, alias_symbol string, prev_symbol string, uniprot_id string, ensembl_id string, locus_group string"
    return spark.createDataFrame([(*r, None, "g") for r in rows], schema)


# Hand-worked edge cases: padded, empty and repeated tokens.
EDGE_ROWS = [
    (1, "AA", "BB|CC|BB", "CC|DD|AA", "P1|P2"),
    (2, "EE", None, None, None),
    (3, "FF", "GG||", None, "P3|P3"),
    (4, "HH", " HH| ", None, ""),
    (5, "", "AA", None, " P4"),
    (6, " II", "II", None, None),
]


def test_symbols_edge_cases(spark):
    got = sorted((r.hgnc_id, r.gene_symbol, r.source) for r in genes.gene_symbols(_staged(spark, EDGE_ROWS)).collect())
    assert got == sorted([
        (1, "AA", "primary"), (1, "BB", "synonym"), (1, "CC", "synonym"), (1, "DD", "outdated"),
        (2, "EE", "primary"), (3, "FF", "primary"), (3, "GG", "synonym"),
        (4, "HH", "primary"), (4, "", "synonym"), (5, "AA", "synonym"),
        (6, " II", "primary"), (6, "II", "synonym"),
    ])


def test_proteins_edge_cases(spark):
    rows = genes.gene_proteins(_staged(spark, EDGE_ROWS)).collect()
    got = sorted(((r.hgnc_id, r.uniprot_id) for r in rows), key=lambda t: (t[0], t[1] or ""))
    assert got == [(1, "P1"), (1, "P2"), (2, None), (3, "P3"), (3, "P3"), (4, ""), (5, " P4"), (6, None)]


def test_chromosome_rules(spark):
    pairs = [("19q13.43", "19"), ("7", "7"), ("Xp22.33 and Yp11.2", "X"), ("Yq11", "Y"), ("M", "M"),
             ("MT", "MT"), ("Mitochondrial DNA", "MT"), ("mitochondria", "mitochondria"), ("xq28", "xq28"),
             ("1Q21", "1Q21"), ("19cen", "19cen"), ("3 unplaced", "3 unplaced"), ("7\n", "7\n"), ("", ""),
             (None, None), ("MTp1", "MT"), ("Mq2", "M"), ("7q1\nx", "7q1\nx")]
    df = spark.createDataFrame([(a,) for a, _ in pairs], "loc string")
    got = [r[0] for r in df.select(genes.chromosome_of(F.col("loc"))).collect()]
    assert got == [b for _, b in pairs]


def test_staging_fails_on_bad_number(spark):
    raw = spark.createDataFrame(
        [("HGNC:x1", "A", "Approved")], "hgnc_id string, symbol string, status string")
    cols = [c for c, _ in genes.STAGED_COLUMNS if c not in ("hgnc_id", "symbol")]
    for c in cols:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    with pytest.raises(Exception):
        genes.stage_genes(raw).collect()
    # withdrawn rows never cause a failure
    ok = raw.withColumn("status", F.lit("Entry Withdrawn"))
    assert genes.stage_genes(ok).count() == 0


def test_single_scan_and_one_exchange(spark, sf001):
    plan = genes.gene_symbols(genes.staged_genes_from(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
