"""Gene models: staging, chromosome, symbols and proteins.

The raw nomenclature table arrives as text. ``stage_genes`` keeps approved genes and
types four columns; the other models are derived from the staged rows. None of the
row-level models shuffles except ``gene_symbols``, which reduces candidates to the
best source per gene and symbol with one partially aggregated exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.parse import parse_date_strict, parse_long_strict
from locusflow.operators.dedup import best_per_key
from locusflow.operators.reshape import TokenSource, explode_list, tagged_tokens
from locusflow.session import shared_dir
from locusflow.sources.tables import publish_view, read_table, replace_table

# Raw column -> staged column, in staged column order.
STAGED_COLUMNS = [
    ("hgnc_id", "hgnc_id"),
    ("symbol", "gene_symbol"),
    ("name", "gene_name"),
    ("locus_group", "locus_group"),
    ("locus_type", "locus_type"),
    ("location", "chr_location"),
    ("alias_symbol", "alias_symbol"),
    ("alias_name", "alias_name"),
    ("prev_symbol", "prev_symbol"),
    ("prev_name", "prev_name"),
    ("gene_group", "gene_group"),
    ("date_symbol_changed", "date_symbol_changed"),
    ("date_name_changed", "date_name_changed"),
    ("entrez_id", "entrez_id"),
    ("ensembl_gene_id", "ensembl_id"),
    ("refseq_accession", "refseq_id"),
    ("uniprot_ids", "uniprot_id"),
    ("pubmed_id", "pubmed_accession"),
    ("omim_id", "omim_accession"),
    ("mane_select", "other_ids"),
]

# The 21 text columns of the raw gene table that the jobs use, in delivery order.
RAW_GENE_COLUMNS = [
    "hgnc_id", "symbol", "name", "locus_group", "locus_type", "location", "alias_symbol",
    "alias_name", "prev_symbol", "prev_name", "gene_group", "date_symbol_changed",
    "date_name_changed", "entrez_id", "ensembl_gene_id", "refseq_accession", "uniprot_ids",
    "pubmed_id", "omim_id", "mane_select", "status",
]

APPROVED = "Approved"

# Source tags of gene symbols, best first.
SYMBOL_SOURCES = [("primary", 1), ("synonym", 2), ("outdated", 3)]

# A location that names a chromosome: digits, X, Y, M or MT, then nothing or a p/q arm
# followed by anything but a line break.
_CHROMOSOME_LOCATION = r"\A(?:[0-9]+|X|Y|MT|M)(?:[pq][^\r\n]*)?\z"
_CHROMOSOME_TOKEN = r"^([0-9]+|X|Y|MT|M)"

STAGE_GENES_SQL = """
SELECT CAST(split_part(hgnc_id, ':', 2) AS BIGINT) AS hgnc_id,
       symbol AS gene_symbol, name AS gene_name, locus_group, locus_type,
       location AS chr_location, alias_symbol, alias_name, prev_symbol, prev_name, gene_group,
       CAST(date_symbol_changed AS DATE) AS date_symbol_changed,
       CAST(date_name_changed AS DATE) AS date_name_changed,
       CAST(entrez_id AS BIGINT) AS entrez_id,
       ensembl_gene_id AS ensembl_id, refseq_accession AS refseq_id, uniprot_ids AS uniprot_id,
       pubmed_id AS pubmed_accession, omim_id AS omim_accession, mane_select AS other_ids
FROM gene_raw
WHERE status = 'Approved'
"""

GENE_CHROMOSOME_SQL = f"""
SELECT hgnc_id, gene_symbol, gene_name, locus_group, locus_type, chr_location,
       CASE WHEN lower(chr_location) LIKE 'mitochondrial%' THEN 'MT'
            WHEN regexp_full_match(chr_location, '([0-9]+|X|Y|MT|M)([pq][^\\r\\n]*)?')
                 THEN regexp_extract(chr_location, '^([0-9]+|X|Y|MT|M)', 1)
            ELSE chr_location END AS chr,
       alias_symbol, alias_name, prev_symbol, prev_name, gene_group, date_symbol_changed,
       date_name_changed, entrez_id, ensembl_id, refseq_id, uniprot_id, pubmed_accession,
       omim_accession, other_ids
FROM ({STAGE_GENES_SQL}) stg
"""

SYMBOL_CANDIDATES_SQL = f"""
WITH stg AS ({STAGE_GENES_SQL})
SELECT hgnc_id, ensembl_id, gene_symbol, 'primary' AS source
FROM stg WHERE gene_symbol IS NOT NULL AND gene_symbol <> ''
UNION ALL
SELECT hgnc_id, ensembl_id, trim(t.tok, ' ') AS gene_symbol, 'synonym' AS source
FROM stg, unnest(string_split(alias_symbol, '|')) AS t(tok) WHERE t.tok <> ''
UNION ALL
SELECT hgnc_id, ensembl_id, trim(t.tok, ' ') AS gene_symbol, 'outdated' AS source
FROM stg, unnest(string_split(prev_symbol, '|')) AS t(tok) WHERE t.tok <> ''
"""

GENE_SYMBOLS_SQL = f"""
WITH cand AS ({SYMBOL_CANDIDATES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY hgnc_id, gene_symbol
      ORDER BY CASE source WHEN 'primary' THEN 1 WHEN 'synonym' THEN 2 ELSE 3 END,
               ensembl_id ASC NULLS LAST) AS rn
  FROM cand)
SELECT hgnc_id, ensembl_id, gene_symbol, source FROM ranked WHERE rn = 1
"""

GENE_PROTEINS_SQL = f"""
WITH stg AS ({STAGE_GENES_SQL})
SELECT hgnc_id, ensembl_id, locus_group, t.tok AS uniprot_id
FROM stg, unnest(CASE WHEN uniprot_id IS NULL THEN [NULL::VARCHAR]
                      ELSE string_split(uniprot_id, '|') END) AS t(tok)
"""

GENE_PROTEINS_INNER_SQL = f"""
WITH stg AS ({STAGE_GENES_SQL})
SELECT hgnc_id, ensembl_id, t.tok AS uniprot_id
FROM stg, unnest(string_split(uniprot_id, '|')) AS t(tok)
WHERE uniprot_id IS NOT NULL
"""


def stage_genes(raw: DataFrame) -> DataFrame:
    """Approved genes with the 20 used columns renamed and typed.

    Only rows whose status is exactly ``Approved`` are kept; strings are copied as
    they are. ``hgnc_id`` is the number after the colon of ``HGNC:<number>``. A kept
    row whose id, number or date text does not convert fails the job.
    """
    kept = raw.where(F.col("status") == APPROVED)
    typed = {
        "hgnc_id": parse_long_strict(F.split_part(F.col("hgnc_id"), F.lit(":"), F.lit(2)), "hgnc_id"),
        "date_symbol_changed": parse_date_strict(F.col("date_symbol_changed"), "date_symbol_changed"),
        "date_name_changed": parse_date_strict(F.col("date_name_changed"), "date_name_changed"),
        "entrez_id": parse_long_strict(F.col("entrez_id"), "entrez_id"),
    }
    return kept.select(*[typed.get(src, F.col(src)).alias(dst) for src, dst in STAGED_COLUMNS])


def chromosome_of(location: F.Column) -> F.Column:
    """The chromosome named by a cytogenetic location.

    ``mitochondrial...`` (any case) gives ``MT``; a location that is a chromosome token
    (digits, X, Y, M, MT), optionally followed by a p/q arm, gives that token; any other
    location passes through unchanged.
    """
    return (
        F.when(F.lower(location).startswith("mitochondrial"), F.lit("MT"))
        .when(location.rlike(_CHROMOSOME_LOCATION), F.regexp_extract(location, _CHROMOSOME_TOKEN, 1))
        .otherwise(location)
    )


def with_chromosome(staged: DataFrame) -> DataFrame:
    """Staged genes with ``chr`` inserted right after ``chr_location``."""
    cols = []
    for c in staged.columns:
        cols.append(F.col(c))
        if c == "chr_location":
            cols.append(chromosome_of(F.col("chr_location")).alias("chr"))
    return staged.select(*cols)


_SYMBOL_TOKEN_SOURCES = [
    TokenSource("gene_symbol", "primary", 1, split=False, trim=False),
    TokenSource("alias_symbol", "synonym", 2),
    TokenSource("prev_symbol", "outdated", 3),
]


def symbol_candidates(staged: DataFrame) -> DataFrame:
    """Every tagged symbol of every staged row, repeats included.

    The primary symbol is taken untrimmed when not NULL and not ``''``; alias and
    previous-symbol tokens are kept when their raw text is not ``''`` and are then
    trimmed, so a token of spaces yields ``''``.
    """
    tokens = tagged_tokens(staged, ["hgnc_id", "ensembl_id"], _SYMBOL_TOKEN_SOURCES, out="gene_symbol")
    return tokens.select("hgnc_id", "ensembl_id", "gene_symbol", F.col("tag").alias("source"))


def _source_of_rank(rank: F.Column) -> F.Column:
    expr = None
    for tag, r in SYMBOL_SOURCES:
        expr = F.when(rank == r, F.lit(tag)) if expr is None else expr.when(rank == r, F.lit(tag))
    return expr


def gene_symbols(staged: DataFrame) -> DataFrame:
    """One row per (gene, symbol) with its best source: primary, synonym, then outdated.

    ``ensembl_id`` comes from a row that supplied the winning candidate, the smallest
    one (NULL last) when several differ.
    """
    tokens = tagged_tokens(staged, ["hgnc_id", "ensembl_id"], _SYMBOL_TOKEN_SOURCES, out="gene_symbol")
    best = best_per_key(tokens, ["hgnc_id", "gene_symbol"], F.col("rank"), carry=["ensembl_id"], rank_name="rank")
    return best.select("hgnc_id", "ensembl_id", "gene_symbol", _source_of_rank(F.col("rank")).alias("source"))


def gene_proteins(staged: DataFrame) -> DataFrame:
    """One row per ``|``-separated protein id; a gene listing none keeps one NULL row."""
    return explode_list(staged, "uniprot_id", "uniprot_id", ["hgnc_id", "ensembl_id", "locus_group"], outer=True)


def gene_proteins_inner(staged: DataFrame) -> DataFrame:
    """Protein ids per gene, leaving out genes whose protein list is NULL."""
    return explode_list(staged, "uniprot_id", "uniprot_id", ["hgnc_id", "ensembl_id"], outer=False)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def model_root(spark: SparkSession) -> str:
    """The shared folder under which published model tables are stored."""
    return f"{shared_dir(spark)}/locusflow/warehouse"


def staged_genes_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``gene_raw`` and stage it."""
    return stage_genes(read_table(spark, data_dir, "gene_raw"))


def run_stage_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged genes as the view ``stg_hgnc`` over the raw table."""
    publish_view(read_table(spark, data_dir, "gene_raw"), "gene_raw")
    return publish_view(stage_genes(spark.table("gene_raw")), "stg_hgnc")


def run_gene_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged genes with their chromosome as the table ``int_hgnc``."""
    return replace_table(with_chromosome(staged_genes_from(spark, data_dir)), "int_hgnc", model_root(spark))


def run_gene_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the best-tagged symbols of each gene as ``int_parsed_gene_names``."""
    return replace_table(gene_symbols(staged_genes_from(spark, data_dir)), "int_parsed_gene_names", model_root(spark))


def run_gene_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per protein id of each gene as ``int_parsed_uniprot``."""
    return replace_table(gene_proteins(staged_genes_from(spark, data_dir)), "int_parsed_uniprot", model_root(spark))


def run_gene_proteins_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein ids per gene, genes without a protein list left out."""
    return gene_proteins_inner(staged_genes_from(spark, data_dir))


def run_symbol_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tagged symbol candidates before keeping the best source."""
    return symbol_candidates(staged_genes_from(spark, data_dir))
