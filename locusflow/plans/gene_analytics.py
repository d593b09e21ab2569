"""Profiling and analysis queries over the gene models.

Symbol-level questions (how many distinct symbols, which genes share one) are asked
of the tagged candidates where the best-source reduction would not change the
answer, which saves that reduction's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.parse import is_valid_date_text, is_valid_long_text
from locusflow.functions.text import leading_match, split_list
from locusflow.operators.components import connected_components
from locusflow.operators.profile import approx_column_profile, column_profile
from locusflow.plans.genes import (
    APPROVED,
    GENE_CHROMOSOME_SQL,
    GENE_PROTEINS_SQL,
    GENE_SYMBOLS_SQL,
    STAGE_GENES_SQL,
    gene_proteins,
    gene_symbols,
    staged_genes_from,
    symbol_candidates,
    with_chromosome,
)
from locusflow.sources.tables import read_table

NONCODING_RNA = "non-coding RNA"

# Columns of the raw gene table, in stored order.
GENE_RAW_COLUMNS = [
    "hgnc_id", "symbol", "name", "locus_group", "locus_type", "status", "location", "alias_symbol",
    "alias_name", "prev_symbol", "prev_name", "gene_group", "date_symbol_changed", "date_name_changed",
    "entrez_id", "ensembl_gene_id", "refseq_accession", "uniprot_ids", "pubmed_id", "omim_id",
    "mane_select", "ccds_id", "locus_specific_db",
]

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries whose result is fully determined.

LOCUS_GROUPS_SQL = f"SELECT DISTINCT locus_group FROM ({STAGE_GENES_SQL}) s"

NONCODING_PROTEINS_SQL = f"""
SELECT DISTINCT uniprot_id FROM ({STAGE_GENES_SQL}) s WHERE locus_group = 'non-coding RNA'
"""

GENES_WITHOUT_PROTEIN_SQL = f"""
SELECT count(DISTINCT hgnc_id) AS genes FROM ({STAGE_GENES_SQL}) s WHERE uniprot_id IS NULL
"""

EMPTY_SYMBOLS_SQL = f"""
SELECT count(*) AS n FROM ({STAGE_GENES_SQL}) s WHERE gene_symbol = '' AND hgnc_id IS NOT NULL
"""

DISTINCT_SYMBOLS_SQL = f"SELECT count(DISTINCT gene_symbol) AS distinct_gene_symbols FROM ({GENE_SYMBOLS_SQL}) g"

NUMERIC_LOCATION_PREFIXES_SQL = f"""
SELECT DISTINCT nullif(regexp_extract(chr_location, '^[0-9]+', 0), '') AS prefix FROM ({STAGE_GENES_SQL}) s
"""

ALPHA_LOCATION_PREFIXES_SQL = f"""
SELECT DISTINCT nullif(regexp_extract(chr_location, '^[A-Za-z]+', 0), '') AS prefix FROM ({STAGE_GENES_SQL}) s
"""

CHROMOSOMES_SQL = f"SELECT DISTINCT chr FROM ({GENE_CHROMOSOME_SQL}) c ORDER BY chr ASC NULLS LAST"

GENES_PER_CHROMOSOME_SQL = f"""
SELECT chr, locus_group, count(DISTINCT hgnc_id) AS genes FROM ({GENE_CHROMOSOME_SQL}) c GROUP BY chr, locus_group
"""

AMBIGUOUS_SYMBOLS_SQL = f"""
SELECT gene_symbol, count(DISTINCT hgnc_id) AS gene_count,
       list_sort(list_distinct(list(hgnc_id))) AS hgnc_ids,
       count(DISTINCT hgnc_id) FILTER (WHERE source = 'primary') AS primary_count
FROM ({GENE_SYMBOLS_SQL}) g WHERE gene_symbol <> ''
GROUP BY gene_symbol HAVING count(DISTINCT hgnc_id) >= 2
"""

SYMBOL_LOOKUP_SQL = f"""
WITH g AS (SELECT *, CASE source WHEN 'primary' THEN 1 WHEN 'synonym' THEN 2 ELSE 3 END AS r
           FROM ({GENE_SYMBOLS_SQL}) x),
b AS (SELECT gene_symbol, min(r) AS br, count(DISTINCT hgnc_id) AS gene_count FROM g GROUP BY gene_symbol)
SELECT b.gene_symbol,
       CASE b.br WHEN 1 THEN 'primary' WHEN 2 THEN 'synonym' ELSE 'outdated' END AS best_source,
       list_sort(list_distinct(list(g.hgnc_id))) AS best_hgnc_ids, b.gene_count
FROM b JOIN g ON g.gene_symbol = b.gene_symbol AND g.r = b.br
GROUP BY b.gene_symbol, b.br, b.gene_count
"""

GENE_SYMBOL_LISTS_SQL = f"""
SELECT hgnc_id,
       coalesce(list_sort(list_distinct(list(gene_symbol) FILTER (WHERE source = 'primary'))), []) AS primary_symbols,
       coalesce(list_sort(list_distinct(list(gene_symbol) FILTER (WHERE source = 'synonym'))), []) AS synonyms,
       coalesce(list_sort(list_distinct(list(gene_symbol) FILTER (WHERE source = 'outdated'))), []) AS outdated_symbols
FROM ({GENE_SYMBOLS_SQL}) g GROUP BY hgnc_id
"""

SHARED_PROTEINS_SQL = f"""
SELECT uniprot_id, count(DISTINCT hgnc_id) AS gene_count, list_sort(list_distinct(list(hgnc_id))) AS hgnc_ids
FROM ({GENE_PROTEINS_SQL}) p WHERE uniprot_id IS NOT NULL AND uniprot_id <> ''
GROUP BY uniprot_id HAVING count(DISTINCT hgnc_id) >= 2
"""


def _token_counts_sql(column: str, out: str) -> str:
    return f"""
SELECT trim(t.tok, ' ') AS {out}, count(DISTINCT hgnc_id) AS genes
FROM ({STAGE_GENES_SQL}) s, unnest(string_split({column}, '|')) AS t(tok)
WHERE trim(t.tok, ' ') <> ''
GROUP BY trim(t.tok, ' ')
"""


GENE_GROUP_SIZES_SQL = _token_counts_sql("gene_group", "gene_group")
PUBLICATION_GENE_COUNTS_SQL = _token_counts_sql("pubmed_accession", "pubmed_id")

OUTDATED_SYMBOL_SUCCESSORS_SQL = f"""
WITH g AS ({GENE_SYMBOLS_SQL})
SELECT o.gene_symbol, o.hgnc_id,
       EXISTS (SELECT 1 FROM g p WHERE p.source = 'primary' AND p.gene_symbol = o.gene_symbol
                                   AND p.hgnc_id <> o.hgnc_id) AS primary_elsewhere
FROM g o WHERE o.source = 'outdated'
"""

EXCLUDED_GENE_ROWS_SQL = "SELECT hgnc_id, symbol, status FROM gene_raw WHERE status IS DISTINCT FROM 'Approved'"


def _long_ok_sql(expr: str) -> str:
    return (f"coalesce(regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+') "
            f"AND TRY_CAST(trim({expr}, ' ') AS BIGINT) IS NOT NULL, false)")


def _date_ok_sql(expr: str) -> str:
    return (f"coalesce(regexp_full_match(trim({expr}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND TRY_CAST(trim({expr}, ' ') AS DATE) IS NOT NULL, false)")


GENE_CAST_FAILURES_SQL = f"""
WITH a AS (SELECT * FROM gene_raw WHERE status = 'Approved')
SELECT hgnc_id, 'hgnc_id' AS column_name, hgnc_id AS value FROM a
 WHERE NOT {_long_ok_sql("split_part(hgnc_id, ':', 2)")}
UNION ALL
SELECT hgnc_id, 'entrez_id', entrez_id FROM a WHERE entrez_id IS NOT NULL AND NOT {_long_ok_sql("entrez_id")}
UNION ALL
SELECT hgnc_id, 'date_symbol_changed', date_symbol_changed FROM a
 WHERE date_symbol_changed IS NOT NULL AND NOT {_date_ok_sql("date_symbol_changed")}
UNION ALL
SELECT hgnc_id, 'date_name_changed', date_name_changed FROM a
 WHERE date_name_changed IS NOT NULL AND NOT {_date_ok_sql("date_name_changed")}
"""

GENE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(*) FILTER (WHERE {c} = '') AS empty_count, count(DISTINCT {c}) AS distinct_count,
       CAST(max(length({c})) AS INTEGER) AS max_length FROM gene_raw"""
    for c in GENE_RAW_COLUMNS
)

# ---------------------------------------------------------------------------
# Queries.


def locus_groups(staged: DataFrame) -> DataFrame:
    """Distinct locus groups of approved genes, NULL included."""
    return staged.select("locus_group").distinct()


def noncoding_proteins(staged: DataFrame) -> DataFrame:
    """Distinct whole protein lists of approved non-coding RNA genes."""
    return staged.where(F.col("locus_group") == NONCODING_RNA).select("uniprot_id").distinct()


def genes_without_protein(staged: DataFrame) -> DataFrame:
    """Distinct approved genes whose protein list is NULL."""
    return staged.where(F.col("uniprot_id").isNull()).agg(F.count_distinct("hgnc_id").alias("genes"))


def empty_symbols(staged: DataFrame) -> DataFrame:
    """Staged rows whose symbol is exactly ``''``."""
    return staged.where((F.col("gene_symbol") == "") & F.col("hgnc_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_symbols(staged: DataFrame) -> DataFrame:
    """Number of distinct symbols over all genes and sources.

    The set of symbols of the best-source table equals that of the candidates, so the
    count is taken from the candidates directly.
    """
    return symbol_candidates(staged).agg(F.count_distinct("gene_symbol").alias("distinct_gene_symbols"))


def approx_distinct_symbols(staged: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of the distinct symbol count (about 1 % error at most)."""
    return symbol_candidates(staged).agg(
        F.approx_count_distinct("gene_symbol", rsd).alias("approx_distinct_gene_symbols")
    )


def location_prefixes(staged: DataFrame, pattern: str) -> DataFrame:
    """Distinct leading matches of ``pattern`` in the location; NULL when none."""
    return staged.select(leading_match("chr_location", pattern).alias("prefix")).distinct()


def chromosomes(staged: DataFrame) -> DataFrame:
    """Distinct derived chromosomes, sorted by code point with NULL last."""
    return with_chromosome(staged).select("chr").distinct().orderBy(F.asc_nulls_last("chr"))


def genes_per_chromosome(staged: DataFrame) -> DataFrame:
    """Distinct genes per derived chromosome and locus group."""
    return with_chromosome(staged).groupBy("chr", "locus_group").agg(F.count_distinct("hgnc_id").alias("genes"))


def _rank_of_source(source: Column) -> Column:
    return F.when(source == "primary", 1).when(source == "synonym", 2).otherwise(3)


def ambiguous_symbols(symbols: DataFrame) -> DataFrame:
    """Symbols (other than ``''``) that name two or more genes.

    ``symbols`` has one row per (gene, symbol), so counting rows counts genes.
    """
    grouped = symbols.where(F.col("gene_symbol") != "").groupBy("gene_symbol").agg(
        F.count(F.lit(1)).alias("gene_count"),
        F.array_sort(F.collect_set("hgnc_id")).alias("hgnc_ids"),
        F.count_if(F.col("source") == "primary").alias("primary_count"),
    )
    return grouped.where(F.col("gene_count") >= 2)


def symbol_lookup(symbols: DataFrame) -> DataFrame:
    """Every symbol with its best source and the genes holding it with that source."""
    rank = _rank_of_source(F.col("source"))
    grouped = symbols.groupBy("gene_symbol").agg(
        F.min(rank).alias("best_rank"),
        F.count(F.lit(1)).alias("gene_count"),
        *[F.collect_set(F.when(rank == r, F.col("hgnc_id"))).alias(f"ids_{r}") for r in (1, 2, 3)],
    )
    best_ids = F.when(F.col("best_rank") == 1, F.col("ids_1")).when(F.col("best_rank") == 2, F.col("ids_2")).otherwise(
        F.col("ids_3")
    )
    return grouped.select(
        "gene_symbol",
        F.when(F.col("best_rank") == 1, "primary").when(F.col("best_rank") == 2, "synonym").otherwise("outdated").alias(
            "best_source"
        ),
        F.array_sort(best_ids).alias("best_hgnc_ids"),
        "gene_count",
    )


def gene_symbol_lists(symbols: DataFrame) -> DataFrame:
    """One row per gene with its symbols grouped by source, each list sorted."""

    def of(source: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("source") == source, F.col("gene_symbol"))))

    return symbols.groupBy("hgnc_id").agg(
        of("primary").alias("primary_symbols"),
        of("synonym").alias("synonyms"),
        of("outdated").alias("outdated_symbols"),
    )


def shared_proteins(proteins: DataFrame) -> DataFrame:
    """Protein ids (untrimmed, not ``''``) listed by two or more genes."""
    listed = proteins.where(F.col("uniprot_id").isNotNull() & (F.col("uniprot_id") != ""))
    grouped = listed.groupBy("uniprot_id").agg(F.array_sort(F.collect_set("hgnc_id")).alias("hgnc_ids"))
    return grouped.select("uniprot_id", F.size("hgnc_ids").cast("bigint").alias("gene_count"), "hgnc_ids").where(
        F.col("gene_count") >= 2
    )


def genes_per_list_token(staged: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct genes per trimmed, non-blank token of a ``|``-separated column."""
    tokens = staged.select("hgnc_id", F.explode(split_list(column)).alias("tok")).select(
        "hgnc_id", F.trim("tok").alias(out)
    )
    return tokens.where(F.col(out) != "").groupBy(out).agg(F.count_distinct("hgnc_id").alias("genes"))


def outdated_symbol_successors(symbols: DataFrame) -> DataFrame:
    """Outdated symbols and whether another gene holds the same symbol as primary.

    Per symbol only the smallest and largest primary holder are kept, which is enough
    to tell whether a holder other than the outdated gene exists.
    """
    primary = symbols.where(F.col("source") == "primary").groupBy("gene_symbol").agg(
        F.min("hgnc_id").alias("p_min"), F.max("hgnc_id").alias("p_max")
    )
    outdated = symbols.where(F.col("source") == "outdated").select("gene_symbol", "hgnc_id")
    joined = outdated.join(primary, "gene_symbol", "left")
    elsewhere = F.coalesce((F.col("p_min") != F.col("hgnc_id")) | (F.col("p_max") != F.col("hgnc_id")), F.lit(False))
    return joined.select("gene_symbol", "hgnc_id", elsewhere.alias("primary_elsewhere"))


def excluded_gene_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops: status not exactly ``Approved``."""
    return raw.where(~F.col("status").eqNullSafe(APPROVED)).select("hgnc_id", "symbol", "status")


def gene_cast_failures(raw: DataFrame) -> DataFrame:
    """Approved raw rows whose id, number or date text would not convert.

    One row per invalid value, with the raw column name and text. Uses the same
    validity rules as staging, so an empty result means staging will not fail.
    """
    approved = raw.where(F.col("status") == APPROVED)
    id_field = F.split_part(F.col("hgnc_id"), F.lit(":"), F.lit(2))
    checks = [
        ("hgnc_id", F.col("hgnc_id"), ~F.coalesce(is_valid_long_text(id_field), F.lit(False))),
        ("entrez_id", F.col("entrez_id"), F.col("entrez_id").isNotNull() & ~is_valid_long_text(F.col("entrez_id"))),
    ] + [
        (c, F.col(c), F.col(c).isNotNull() & ~is_valid_date_text(F.col(c)))
        for c in ("date_symbol_changed", "date_name_changed")
    ]
    found = F.filter(
        F.array(*[
            F.when(bad, F.struct(F.lit(name).alias("column_name"), value.alias("value")))
            for name, value, bad in checks
        ]),
        lambda s: s.isNotNull(),
    )
    return approved.select("hgnc_id", F.inline(found))


def symbol_sharing_components(staged: DataFrame) -> DataFrame:
    """Clusters of genes connected through identical non-empty symbols of any source."""
    links = symbol_candidates(staged).where(F.col("gene_symbol") != "").select("hgnc_id", "gene_symbol")
    return connected_components(links, "hgnc_id", "gene_symbol")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def run_locus_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return locus_groups(staged_genes_from(spark, data_dir))


def run_noncoding_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    return noncoding_proteins(staged_genes_from(spark, data_dir))


def run_genes_without_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes_without_protein(staged_genes_from(spark, data_dir))


def run_empty_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_symbols(staged_genes_from(spark, data_dir))


def run_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_symbols(staged_genes_from(spark, data_dir))


def run_approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_symbols(staged_genes_from(spark, data_dir))


def run_numeric_location_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_prefixes(staged_genes_from(spark, data_dir), "[0-9]+")


def run_alpha_location_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_prefixes(staged_genes_from(spark, data_dir), "[A-Za-z]+")


def run_chromosomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return chromosomes(staged_genes_from(spark, data_dir))


def run_genes_per_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes_per_chromosome(staged_genes_from(spark, data_dir))


def run_ambiguous_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous_symbols(gene_symbols(staged_genes_from(spark, data_dir)))


def run_symbol_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_lookup(gene_symbols(staged_genes_from(spark, data_dir)))


def run_gene_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return gene_symbol_lists(gene_symbols(staged_genes_from(spark, data_dir)))


def run_shared_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_proteins(gene_proteins(staged_genes_from(spark, data_dir)))


def run_gene_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes_per_list_token(staged_genes_from(spark, data_dir), "gene_group", "gene_group")


def run_publication_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes_per_list_token(staged_genes_from(spark, data_dir), "pubmed_accession", "pubmed_id")


def run_outdated_symbol_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return outdated_symbol_successors(gene_symbols(staged_genes_from(spark, data_dir)))


def run_excluded_gene_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return excluded_gene_rows(read_table(spark, data_dir, "gene_raw"))


def run_gene_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return gene_cast_failures(read_table(spark, data_dir, "gene_raw"))


def run_gene_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_table(spark, data_dir, "gene_raw"))


def run_approx_gene_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_column_profile(read_table(spark, data_dir, "gene_raw"))


def run_preview_table(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few rows of the raw gene table; only as many rows as needed are read."""
    return read_table(spark, data_dir, "gene_raw").limit(n)


def run_symbol_sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_sharing_components(staged_genes_from(spark, data_dir))

