"""Gene and sample data checks, the model build they run on, and the graded report.

Column rules count failures with aggregations over the stored models; the two
reconciliations compare totals computed from the staged lists with the row counts
of the split models. Every check runs even when an earlier one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.text import split_list
from locusflow.operators.quality import null_counts, repeated_values, totals_mismatch
from locusflow.plans.genes import (
    GENE_PROTEINS_SQL,
    GENE_SYMBOLS_SQL,
    STAGE_GENES_SQL,
    gene_proteins,
    gene_symbols,
    model_root,
    stage_genes,
    with_chromosome,
)
from locusflow.plans.sample_history import sample_checks
from locusflow.plans.samples import latest_samples
from locusflow.sources.tables import count_rows, publish_view, read_table, replace_table

# Not-null rules on the gene models: (model, column).
GENE_NOT_NULL_RULES = [
    ("stg_hgnc", "hgnc_id"),
    ("int_parsed_uniprot", "hgnc_id"),
    ("int_parsed_gene_names", "hgnc_id"),
    ("int_parsed_gene_names", "gene_symbol"),
]

CHECK_GENE_ID_UNIQUE_SQL = f"""
SELECT hgnc_id, count(*) AS n_records FROM ({STAGE_GENES_SQL}) s
WHERE hgnc_id IS NOT NULL GROUP BY hgnc_id HAVING count(*) > 1
"""

CHECK_GENE_NOT_NULL_SQL = f"""
SELECT 'stg_hgnc' AS model, 'hgnc_id' AS column_name, count(*) FILTER (WHERE hgnc_id IS NULL) AS null_rows
FROM ({STAGE_GENES_SQL}) s
UNION ALL
SELECT 'int_parsed_uniprot', 'hgnc_id', count(*) FILTER (WHERE hgnc_id IS NULL) FROM ({GENE_PROTEINS_SQL}) p
UNION ALL
SELECT 'int_parsed_gene_names', 'hgnc_id', count(*) FILTER (WHERE hgnc_id IS NULL) FROM ({GENE_SYMBOLS_SQL}) g
UNION ALL
SELECT 'int_parsed_gene_names', 'gene_symbol', count(*) FILTER (WHERE gene_symbol IS NULL) FROM ({GENE_SYMBOLS_SQL}) g
"""

RECONCILE_PROTEINS_SQL = f"""
WITH e AS (SELECT CAST(sum(coalesce(len(string_split(uniprot_id, '|')), 0)) AS BIGINT) AS expected_row_count
           FROM ({STAGE_GENES_SQL}) s),
a AS (SELECT count(*) AS actual_row_count FROM ({GENE_PROTEINS_SQL}) p WHERE uniprot_id IS NOT NULL)
SELECT expected_row_count, actual_row_count FROM e, a WHERE expected_row_count <> actual_row_count
"""

RECONCILE_RAW_SYMBOLS_SQL = f"""
WITH e AS (SELECT CAST(sum(CASE WHEN gene_symbol IS NOT NULL AND gene_symbol <> '' THEN 1 ELSE 0 END
                           + coalesce(len(string_split(alias_symbol, '|')), 0)
                           + coalesce(len(string_split(prev_symbol, '|')), 0)) AS BIGINT) AS expected_num_symbols
           FROM ({STAGE_GENES_SQL}) s),
a AS (SELECT count(*) AS actual_num_symbols FROM ({GENE_SYMBOLS_SQL}) g)
SELECT expected_num_symbols, actual_num_symbols FROM e, a WHERE expected_num_symbols <> actual_num_symbols
"""

RECONCILE_SYMBOLS_SQL = f"""
WITH arr AS (
  SELECT CASE WHEN gene_symbol IS NOT NULL AND trim(gene_symbol, ' ') <> '' THEN [trim(gene_symbol, ' ')]
              ELSE []::VARCHAR[] END AS p,
         CASE WHEN alias_symbol IS NOT NULL AND trim(alias_symbol, ' ') <> ''
              THEN list_distinct(string_split(alias_symbol, '|')) ELSE []::VARCHAR[] END AS a,
         CASE WHEN prev_symbol IS NOT NULL AND trim(prev_symbol, ' ') <> ''
              THEN list_distinct(string_split(prev_symbol, '|')) ELSE []::VARCHAR[] END AS r
  FROM ({STAGE_GENES_SQL}) s),
e AS (SELECT CAST(sum(len(p) + len(list_filter(a, lambda x: NOT list_contains(p, x)))
                      + len(list_filter(r, lambda x: NOT list_contains(p, x) AND NOT list_contains(a, x))))
                  AS BIGINT) AS expected_count FROM arr),
c AS (SELECT count(*) AS actual_count FROM ({GENE_SYMBOLS_SQL}) g)
SELECT expected_count, actual_count FROM e, c WHERE expected_count <> actual_count
"""


def check_gene_id_unique(staged: DataFrame) -> DataFrame:
    """Staged gene ids held by two or more rows."""
    return repeated_values(staged, "hgnc_id")


def check_gene_not_null(staged: DataFrame, proteins: DataFrame, symbols: DataFrame) -> DataFrame:
    """Null counts for the not-null rules on the gene models, one row per rule."""
    models = {"stg_hgnc": staged, "int_parsed_uniprot": proteins, "int_parsed_gene_names": symbols}
    out = None
    for model in dict.fromkeys(m for m, _ in GENE_NOT_NULL_RULES):
        cols = [c for m, c in GENE_NOT_NULL_RULES if m == model]
        part = null_counts(models[model], cols).select(F.lit(model).alias("model"), "column_name", "null_rows")
        out = part if out is None else out.unionByName(part)
    return out


def _total(df: DataFrame, expr, name: str) -> DataFrame:
    return df.agg(F.sum(expr).cast("bigint").alias(name))


def reconcile_proteins(staged: DataFrame, proteins: DataFrame) -> DataFrame:
    """Tokens in the staged protein lists against non-NULL rows of the protein model."""
    expected = _total(staged, F.coalesce(F.array_size(split_list("uniprot_id")), F.lit(0)), "expected_row_count")
    actual = proteins.where(F.col("uniprot_id").isNotNull()).agg(F.count(F.lit(1)).alias("actual_row_count"))
    return totals_mismatch(expected, actual)


def reconcile_raw_symbols(staged: DataFrame, symbols: DataFrame) -> DataFrame:
    """All symbol tokens before de-duplication against the rows of the symbol model."""
    primary = F.when(F.col("gene_symbol").isNotNull() & (F.col("gene_symbol") != ""), 1).otherwise(0)
    tokens = primary + F.coalesce(F.array_size(split_list("alias_symbol")), F.lit(0)) + F.coalesce(
        F.array_size(split_list("prev_symbol")), F.lit(0)
    )
    expected = _total(staged, tokens, "expected_num_symbols")
    actual = symbols.agg(F.count(F.lit(1)).alias("actual_num_symbols"))
    return totals_mismatch(expected, actual)


def reconcile_symbols(staged: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct symbols per staged row, counted the way the project's symbol test does,
    against the rows of the symbol model.

    The primary symbol is trimmed while list tokens are not and empty tokens count, so
    this check fires on padded or empty tokens even when the symbol model is right.
    """
    empty = F.array().cast("array<string>")

    def listed(c: str):
        col = F.col(c)
        return F.when(col.isNotNull() & (F.trim(col) != ""), F.array_distinct(split_list(c))).otherwise(empty)

    sym = F.col("gene_symbol")
    p = F.when(sym.isNotNull() & (F.trim(sym) != ""), F.array(F.trim(sym))).otherwise(empty)
    a, r = listed("alias_symbol"), listed("prev_symbol")
    per_row = F.array_size(p) + F.array_size(F.array_except(a, p)) + F.array_size(F.array_except(F.array_except(r, p), a))
    expected = _total(staged, per_row, "expected_count")
    actual = symbols.agg(F.count(F.lit(1)).alias("actual_count"))
    return totals_mismatch(expected, actual)


# ---------------------------------------------------------------------------
# Model build and report.

GENE_MODELS = [
    ("stg_hgnc", "view"),
    ("int_hgnc", "table"),
    ("int_parsed_gene_names", "table"),
    ("int_parsed_uniprot", "table"),
]


def build_gene_models(spark: SparkSession, raw_table: str, root: str) -> DataFrame:
    """Build the gene models in dependency order from the raw table ``raw_table``.

    ``stg_hgnc`` is a view over the raw table; the three others are tables, each
    written to a new folder and switched to only when complete, so a failed build
    leaves the previous tables readable. Returns the row count of each stored model.
    """
    publish_view(stage_genes(spark.table(raw_table)), "stg_hgnc")
    # The three tables share one staging pass over the raw table.
    staged = stage_genes(spark.table(raw_table)).persist()
    try:
        replace_table(with_chromosome(staged), "int_hgnc", root)
        replace_table(gene_symbols(staged), "int_parsed_gene_names", root)
        replace_table(gene_proteins(staged), "int_parsed_uniprot", root)
    finally:
        staged.unpersist()
    rows = [(name, kind, count_rows(spark, name)) for name, kind in GENE_MODELS]
    return spark.createDataFrame(rows, "model string, materialized string, row_count bigint")


def gene_checks(spark: SparkSession, schema: str = "") -> DataFrame:
    """The seven gene checks over the stored models, as ``(check_name, failures)``.

    ``schema`` holds the models, as ``name.``; by default they are those of the session.
    """
    return gene_model_checks(*[spark.table(f"{schema}{name}") for name in ("stg_hgnc", "int_parsed_uniprot", "int_parsed_gene_names")])


def gene_model_checks(staged: DataFrame, proteins: DataFrame, symbols: DataFrame) -> DataFrame:
    """The seven gene checks over the given models, as ``(check_name, failures)``."""
    not_null = check_gene_not_null(staged, proteins, symbols).select(
        F.concat_ws("_", F.lit("not_null"), "model", "column_name").alias("check_name"),
        F.col("null_rows").alias("failures"),
    )
    unique = check_gene_id_unique(staged).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_stg_hgnc_hgnc_id").alias("check_name"), "failures"
    )
    uniprot = reconcile_proteins(staged, proteins).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("check_uniprot_parsing").alias("check_name"), "failures"
    )
    symbols_check = reconcile_symbols(staged, symbols).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("check_gene_symbol_parsing").alias("check_name"), "failures"
    )
    return not_null.unionByName(unique).unionByName(uniprot).unionByName(symbols_check)


WARN_CHECKS = ["check_uniprot_parsing", "check_gene_symbol_parsing"]


def grade(checks: DataFrame) -> DataFrame:
    """Add severity ('warn' for the two reconciliations, else 'error') and status."""
    severity = F.when(F.col("check_name").isin(WARN_CHECKS), "warn").otherwise("error")
    status = F.when(F.col("failures") == 0, "pass").when(severity == "warn", "warn").otherwise("fail")
    return checks.select("check_name", severity.alias("severity"), F.col("failures").cast("bigint"), status.alias("status"))


def quality_report(spark: SparkSession, raw_table: str, log_table: str, root: str) -> DataFrame:
    """Build the gene models, publish the current sample state, grade all 17 checks.

    The check results are collected into a small local table first, so every check
    has run before the report is returned.
    """
    build_gene_models(spark, raw_table, root)
    current = publish_view(latest_samples(spark.table(log_table)), "source_mrt_samples")
    report = grade(gene_checks(spark).unionByName(sample_checks(current)))
    return spark.createDataFrame(report.collect(), report.schema)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _gene_inputs(spark: SparkSession, data_dir: str):
    staged = stage_genes(read_table(spark, data_dir, "gene_raw"))
    return staged, gene_proteins(staged), gene_symbols(staged)


def run_check_gene_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_gene_id_unique(_gene_inputs(spark, data_dir)[0])


def run_check_gene_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_gene_not_null(*_gene_inputs(spark, data_dir))


def run_reconcile_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, proteins, _ = _gene_inputs(spark, data_dir)
    return reconcile_proteins(staged, proteins)


def run_reconcile_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, _, symbols = _gene_inputs(spark, data_dir)
    return reconcile_symbols(staged, symbols)


def run_reconcile_raw_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, _, symbols = _gene_inputs(spark, data_dir)
    return reconcile_raw_symbols(staged, symbols)


def run_build_gene_models(spark: SparkSession, data_dir: str) -> DataFrame:
    publish_view(read_table(spark, data_dir, "gene_raw"), "gene_raw")
    return build_gene_models(spark, "gene_raw", model_root(spark))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    publish_view(read_table(spark, data_dir, "gene_raw"), "gene_raw")
    publish_view(read_table(spark, data_dir, "sample_log"), "sample_log")
    return quality_report(spark, "gene_raw", "sample_log", model_root(spark))


def _quality_report_sql() -> str:
    from locusflow.plans.samples import ACCEPTED_VALUES, LATEST_SAMPLES_SQL, SAMPLE_COLUMNS

    def q(s: str) -> str:
        return ", ".join("'" + v + "'" for v in s)

    parts = [
        f"SELECT 'not_null_stg_hgnc_hgnc_id' AS check_name, (SELECT count(*) FROM stg WHERE hgnc_id IS NULL) AS failures",
        "SELECT 'not_null_int_parsed_uniprot_hgnc_id', (SELECT count(*) FROM prot WHERE hgnc_id IS NULL)",
        "SELECT 'not_null_int_parsed_gene_names_hgnc_id', (SELECT count(*) FROM sym WHERE hgnc_id IS NULL)",
        "SELECT 'not_null_int_parsed_gene_names_gene_symbol', (SELECT count(*) FROM sym WHERE gene_symbol IS NULL)",
        "SELECT 'unique_stg_hgnc_hgnc_id', (SELECT count(*) FROM (SELECT hgnc_id FROM stg WHERE hgnc_id IS NOT NULL"
        " GROUP BY hgnc_id HAVING count(*) > 1) x)",
        f"SELECT 'check_uniprot_parsing', (SELECT count(*) FROM ({RECONCILE_PROTEINS_SQL}) x)",
        f"SELECT 'check_gene_symbol_parsing', (SELECT count(*) FROM ({RECONCILE_SYMBOLS_SQL}) x)",
        "SELECT 'unique_source_mrt_samples_sample_id', (SELECT count(*) FROM (SELECT sample_id FROM cur"
        " WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1) x)",
    ]
    parts += [
        f"SELECT 'not_null_source_mrt_samples_{c}', (SELECT count(*) FROM cur WHERE {c} IS NULL)" for c in SAMPLE_COLUMNS
    ]
    parts += [
        f"SELECT 'accepted_values_source_mrt_samples_{c}', (SELECT count(DISTINCT {c}) FROM cur"
        f" WHERE {c} IS NOT NULL AND {c} NOT IN ({q(v)}))"
        for c, v in ACCEPTED_VALUES.items()
    ]
    checks = "\nUNION ALL\n".join(parts)
    return f"""
WITH stg AS ({STAGE_GENES_SQL}), prot AS ({GENE_PROTEINS_SQL}), sym AS ({GENE_SYMBOLS_SQL}),
cur AS ({LATEST_SAMPLES_SQL}),
checks AS ({checks})
SELECT check_name,
       CASE WHEN check_name IN ('check_uniprot_parsing', 'check_gene_symbol_parsing') THEN 'warn' ELSE 'error' END
         AS severity,
       failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN check_name IN ('check_uniprot_parsing', 'check_gene_symbol_parsing') THEN 'warn'
            ELSE 'fail' END AS status
FROM checks
"""


QUALITY_REPORT_SQL = _quality_report_sql()
