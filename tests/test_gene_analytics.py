from collections import Counter

import pytest
from pyspark.sql import functions as F

from locusflow.plans import gene_analytics as ga
from locusflow.plans import genes
from locusflow.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (ga.locus_groups, "staged", ga.LOCUS_GROUPS_SQL),
    (ga.noncoding_proteins, "staged", ga.NONCODING_PROTEINS_SQL),
    (ga.genes_without_protein, "staged", ga.GENES_WITHOUT_PROTEIN_SQL),
    (ga.empty_symbols, "staged", ga.EMPTY_SYMBOLS_SQL),
    (ga.distinct_symbols, "staged", ga.DISTINCT_SYMBOLS_SQL),
    (lambda s: ga.location_prefixes(s, "[0-9]+"), "staged", ga.NUMERIC_LOCATION_PREFIXES_SQL),
    (lambda s: ga.location_prefixes(s, "[A-Za-z]+"), "staged", ga.ALPHA_LOCATION_PREFIXES_SQL),
    (ga.genes_per_chromosome, "staged", ga.GENES_PER_CHROMOSOME_SQL),
    (ga.ambiguous_symbols, "symbols", ga.AMBIGUOUS_SYMBOLS_SQL),
    (ga.symbol_lookup, "symbols", ga.SYMBOL_LOOKUP_SQL),
    (ga.gene_symbol_lists, "symbols", ga.GENE_SYMBOL_LISTS_SQL),
    (ga.shared_proteins, "proteins", ga.SHARED_PROTEINS_SQL),
    (lambda s: ga.genes_per_list_token(s, "gene_group", "gene_group"), "staged", ga.GENE_GROUP_SIZES_SQL),
    (lambda s: ga.genes_per_list_token(s, "pubmed_accession", "pubmed_id"), "staged", ga.PUBLICATION_GENE_COUNTS_SQL),
    (ga.outdated_symbol_successors, "symbols", ga.OUTDATED_SYMBOL_SUCCESSORS_SQL),
    (ga.excluded_gene_rows, "raw", ga.EXCLUDED_GENE_ROWS_SQL),
    (ga.gene_cast_failures, "raw", ga.GENE_CAST_FAILURES_SQL),
    (ga.column_profile, "raw", ga.GENE_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gene_queries_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    raw = read_table(spark, d, "gene_raw")
    staged = genes.stage_genes(raw)
    inputs = {"raw": raw, "staged": staged, "symbols": genes.gene_symbols(staged), "proteins": genes.gene_proteins(staged)}
    for fn, kind, sql in CASES:
        assert_same_rows(fn(inputs[kind]), d, sql)


def test_chromosomes_sorted(spark, sf001):
    df = ga.chromosomes(genes.staged_genes_from(spark, sf001))
    assert_same_rows(df, sf001, ga.CHROMOSOMES_SQL, ordered=True)


def test_approximations_within_bounds(spark, odd):
    raw = read_table(spark, odd, "gene_raw")
    staged = genes.stage_genes(raw)
    exact = ga.distinct_symbols(staged).first()[0]
    approx = ga.approx_distinct_symbols(staged).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
    prof = {r.column_name: r for r in ga.column_profile(raw).collect()}
    aprof = {r.column_name: r for r in ga.approx_column_profile(raw).collect()}
    assert set(prof) == set(aprof) and len(prof) == 23
    for c, r in prof.items():
        assert aprof[c].null_count == r.null_count
        if r.distinct_count < 100:
            assert aprof[c].approx_distinct == r.distinct_count, c
        else:
            assert abs(aprof[c].approx_distinct - r.distinct_count) <= 0.05 * r.distinct_count, c


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_symbol = {}
    for g, s in pairs:
        parent.setdefault(g, g)
        by_symbol.setdefault(s, []).append(g)
    for gs in by_symbol.values():
        for g in gs[1:]:
            a, b = find(gs[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {g: find(g) for g in parent}
    sizes = Counter(comp.values())
    return {(g, c, sizes[c]) for g, c in comp.items()}


def test_components_against_brute_force(spark, odd):
    staged = genes.staged_genes_from(spark, odd)
    links = genes.gene_symbols(staged).where(F.col("gene_symbol") != "")
    pairs = [(r.hgnc_id, r.gene_symbol) for r in links.collect()]
    got = {tuple(r) for r in ga.symbol_sharing_components(staged).collect()}
    assert got == _components_brute_force(pairs)


def test_components_chain(spark):
    # a chain 5-4-3-2-1 linked through consecutive shared values, plus an isolated node
    rows = [(5, "a"), (4, "a"), (4, "b"), (3, "b"), (3, "c"), (2, "c"), (2, "d"), (1, "d"), (9, "z")]
    df = spark.createDataFrame(rows, "hgnc_id bigint, gene_symbol string")
    from locusflow.operators.components import connected_components
    got = sorted(tuple(r) for r in connected_components(df, "hgnc_id", "gene_symbol").collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (9, 9, 1)]
