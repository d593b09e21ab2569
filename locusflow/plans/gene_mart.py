"""Tables built from the gene models for analysts: one wide row per gene, answers to lists
of symbols, and a label table with bounded text."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.ordering import ntz_literal
from locusflow.functions.text import split_list
from locusflow.plans.assembly import chromosome_lengths
from locusflow.plans.genes import gene_symbols, model_root, staged_genes_from, with_chromosome
from locusflow.session import new_run_dir
from locusflow.sources.tables import read_table, replace_table, reset_table

LABEL_CHARS = 50

SYMBOL_RESOLUTION_SQL = """
WITH m AS (SELECT q.query_id, q.symbol, s.hgnc_id, s.source,
                  CASE s.source WHEN 'primary' THEN 1 WHEN 'synonym' THEN 2 WHEN 'outdated' THEN 3 END AS r
           FROM symbol_list q LEFT JOIN ({symbols}) s ON s.gene_symbol = q.symbol AND q.symbol <> ''),
b AS (SELECT *, min(r) OVER (PARTITION BY query_id) AS best FROM m),
g AS (SELECT query_id, any_value(symbol) AS symbol, any_value(source) FILTER (WHERE r = best) AS source,
             count(DISTINCT hgnc_id) FILTER (WHERE r = best) AS genes,
             count(DISTINCT hgnc_id) FILTER (WHERE r > best) AS other_genes,
             min(hgnc_id) FILTER (WHERE r = best) AS gene
      FROM b GROUP BY query_id)
SELECT query_id, symbol,
       CASE WHEN source IS NULL THEN 'unknown' WHEN genes > 1 THEN 'ambiguous' WHEN source = 'outdated' THEN 'retired'
            ELSE 'resolved' END AS outcome,
       source, genes, other_genes, CASE WHEN genes = 1 THEN gene END AS hgnc_id,
       CASE WHEN genes = 1 THEN (SELECT min(gene_symbol) FROM ({symbols}) p WHERE p.hgnc_id = gene AND p.source = 'primary')
       END AS current_symbol
FROM g
"""


def gene_mart(staged: DataFrame, report: DataFrame) -> DataFrame:
    """One row per gene with its symbols, chromosomes, proteins, groups and publications.

    Sequence names are added per chromosome before the only grouping, which keeps distinct
    values per task, so repeated rows of a gene cost little.
    """
    names = chromosome_lengths(report).groupBy("chromosome").agg(F.collect_set("RefSeq_name").alias("refseq"))
    rows = with_chromosome(staged).join(names, F.col("chr") == F.col("chromosome"), "left")

    def tokens(column: str, trimmed: bool = True) -> Column:
        listed = F.filter(split_list(column), lambda t: t != "")
        return F.transform(listed, lambda t: F.trim(t)) if trimmed else listed

    distinct = lambda lists: F.array_distinct(F.flatten(F.collect_set(lists)))
    grouped = rows.groupBy("hgnc_id").agg(
        F.collect_set(F.when(F.col("gene_symbol") != "", F.col("gene_symbol"))).alias("primary"),
        distinct(tokens("alias_symbol")).alias("alias"),
        distinct(tokens("prev_symbol")).alias("previous"),
        F.array_sort(F.collect_set("ensembl_id")).alias("ensembl_ids"),
        F.array_sort(F.collect_set("chr")).alias("chromosomes"),
        F.array_sort(distinct(F.col("refseq"))).alias("refseq_names"),
        F.array_sort(distinct(tokens("uniprot_id", trimmed=False))).alias("uniprot_ids"),
        F.array_sort(F.array_remove(distinct(tokens("gene_group")), "")).alias("gene_groups"),
        F.size(F.array_remove(distinct(tokens("pubmed_accession")), "")).cast("bigint").alias("publications"),
    )
    # A symbol counts under its best source only.
    return grouped.select(
        "hgnc_id",
        F.array_sort("primary").alias("primary_symbols"),
        F.array_sort(F.array_except("alias", "primary")).alias("synonyms"),
        F.array_sort(F.array_except(F.array_except("previous", "primary"), "alias")).alias("outdated_symbols"),
        "ensembl_ids", "chromosomes", "refseq_names", "uniprot_ids", "gene_groups", "publications",
    )


def publish_gene_mart(spark: SparkSession, staged: DataFrame, report: DataFrame) -> DataFrame:
    """Replace the table ``gene_mart``."""
    return replace_table(gene_mart(staged, report), "gene_mart", model_root(spark))


def resolve_symbols(listed: DataFrame, symbols: DataFrame) -> DataFrame:
    """The approved gene behind each listed symbol: resolved, ambiguous, retired or unknown.

    Answers are complete before they meet the list, so its rows are only ever grouped by symbol and
    unknown ones don't gather in one task.
    """
    is_from = {s: F.col("source") == s for s in ("primary", "synonym", "outdated")}
    holders = symbols.where(F.col("gene_symbol") != "").groupBy("gene_symbol").agg(
        F.count(F.lit(1)).alias("all"),
        *[F.struct(F.count_if(c).alias("genes"), F.min(F.when(c, F.col("hgnc_id"))).alias("gene"), F.lit(s).alias("source")).alias(s)
          for s, c in is_from.items()],
    )
    best = F.when(F.col("primary.genes") > 0, F.col("primary")).when(F.col("synonym.genes") > 0, F.col("synonym")).otherwise(F.col("outdated"))
    holders = holders.select(F.col("gene_symbol").alias("held"), "all", best.alias("best")).select("held", "all", "best.*")
    current = symbols.where(is_from["primary"]).groupBy(F.col("hgnc_id").alias("id")).agg(F.min("gene_symbol").alias("current_symbol"))
    one = F.col("genes") == 1
    answers = holders.join(current, F.col("gene") == F.col("id"), "left").select(
        "held", "all", "genes", "source", F.when(one, F.col("gene")).alias("hgnc_id"), F.when(one, F.col("current_symbol")).alias("current_symbol")
    )
    outcome = (
        F.when(F.col("held").isNull(), "unknown").when(F.col("genes") > 1, "ambiguous")
        .when(F.col("source") == "outdated", "retired").otherwise("resolved")
    )
    return listed.join(answers, F.col("symbol") == F.col("held"), "left").select(
        "query_id", "symbol", outcome.alias("outcome"), "source", F.coalesce("genes", F.lit(0)).alias("genes"),
        F.coalesce(F.col("all") - F.col("genes"), F.lit(0)).alias("other_genes"), "hgnc_id", "current_symbol",
    )


def run_symbol_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the symbol list; store the genes behind its ambiguous symbols as
    ``ambiguous_symbol_genes``, one row per symbol and gene."""
    root = model_root(spark)
    symbols = gene_symbols(staged_genes_from(spark, data_dir))
    answers = replace_table(resolve_symbols(read_table(spark, data_dir, "symbol_list"), symbols), "resolved_symbols", root)
    unclear = answers.where(F.col("outcome") == "ambiguous").select(F.col("symbol").alias("gene_symbol")).distinct()
    replace_table(symbols.join(unclear, "gene_symbol", "left_semi").select("gene_symbol", "hgnc_id", "source"), "ambiguous_symbol_genes", root)
    return answers


def load_gene_labels(spark: SparkSession, staged: DataFrame, table: str, location: str) -> DataFrame:
    """Create ``table`` anew with text of at most 50 characters and load the genes that fit.

    All rows bear the time of the load (UTC). Genes with longer text go whole to the table
    ``<table>_rejected``.
    """
    labels = staged.select("hgnc_id", "gene_symbol", "gene_name")
    fits = F.lit(True)
    for c in ("gene_symbol", "gene_name"):
        fits = fits & (F.coalesce(F.char_length(c), F.lit(0)) <= LABEL_CHARS)
    now = ntz_literal(datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
    text = f"varchar({LABEL_CHARS})"
    reset_table(spark, table, f"hgnc_id bigint, gene_symbol {text}, gene_name {text}, loaded_at timestamp_ntz", f"{location}/{uuid.uuid4().hex}")
    labels.where(fits).withColumn("loaded_at", now).write.insertInto(table)
    replace_table(labels.where(~fits), f"{table}_rejected", location)
    return spark.table(table)


def run_reset_bounded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset and load the table ``gene_labels``."""
    return load_gene_labels(spark, staged_genes_from(spark, data_dir), "gene_labels", new_run_dir(spark, "gene_labels"))
