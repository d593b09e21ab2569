"""What a user's list of gene symbols tells: likely spellings of unknown symbols, and gene
groups with more listed genes than chance explains."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.functions.text import split_list
from locusflow.plans.gene_analytics import symbol_lookup
from locusflow.plans.gene_mart import resolve_symbols
from locusflow.plans.genes import gene_symbols, staged_genes_from
from locusflow.sources.tables import read_table


def _compared(symbol: Column) -> Column:
    """The symbol without outer spaces, a-z in upper case."""
    return F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase)


def _shortened(text: Column) -> Column:
    """The text itself and all texts that lack one of its characters, as hashes.

    Two texts within one inserted, deleted or replaced character share at least one.
    """
    cut = lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.char_length(text)))
    return F.array_distinct(F.transform(F.array_append(F.transform(F.sequence(F.lit(1), F.char_length(text)), cut), text), lambda rest: F.xxhash64(rest)))


def suggest_symbols(unknown: DataFrame, lookup: DataFrame) -> DataFrame:
    """Known symbols within one character of each ``symbol`` of ``unknown``, case and outer spaces aside.

    Both sides are indexed by what is left of a symbol without one character, so only symbols that
    share such a rest are compared.
    """
    def index(rows: DataFrame, column: str, name: str) -> DataFrame:
        rows = rows.select(F.col(column).alias(name), _compared(F.col(column)).alias(f"{name}_text")).distinct()
        return rows.where(F.col(f"{name}_text") != "").withColumn("rest", F.explode(_shortened(F.col(f"{name}_text"))))

    pairs = index(unknown, "symbol", "symbol").join(index(lookup, "gene_symbol", "suggestion"), "rest").drop("rest").distinct()
    near = pairs.withColumn("distance", F.levenshtein("symbol_text", "suggestion_text")).where("distance <= 1")
    known = lookup.select(F.col("gene_symbol").alias("suggestion"), "best_source", "best_hgnc_ids")
    return near.join(known, "suggestion").select("symbol", "suggestion", "distance", "best_source", "best_hgnc_ids")


def chance_of_hits(total: int, drawn: int, size: int, hits: int) -> float:
    """Probability that ``drawn`` of ``total`` genes hold ``hits`` or more of the ``size`` genes of a group."""
    if hits <= max(0, drawn + size - total):
        return 1.0

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    first = math.exp(choose(size, hits) + choose(total - size, drawn - hits) - choose(total, drawn))
    i = np.arange(hits, min(size, drawn), dtype=float)
    # Each further hit changes the probability by a ratio.
    ratios = (size - i) * (drawn - i) / ((i + 1) * (total - size - drawn + i + 1))
    return min(1.0, first * (1 + float(np.cumprod(ratios).sum())))


def enriched_groups(staged: DataFrame, listed: DataFrame) -> DataFrame:
    """Gene groups with their genes, how many of these ``listed`` (column ``hgnc_id``) holds, and how likely
    so many are by chance, also corrected for the number of groups (Benjamini-Hochberg).
    """
    tokens = staged.select("hgnc_id", F.explode(split_list("gene_group")).alias("token"))
    members = tokens.select("hgnc_id", F.trim("token").alias("gene_group")).where("gene_group <> ''").distinct()
    chosen = listed.where("hgnc_id IS NOT NULL").select("hgnc_id", F.lit(True).alias("chosen")).distinct()
    members = members.join(chosen, "hgnc_id", "left")
    total, drawn = members.agg(F.count_distinct("hgnc_id"), F.count_distinct(F.when(F.col("chosen"), F.col("hgnc_id")))).first()

    @F.pandas_udf("double")
    def chance(sizes: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([chance_of_hits(total, drawn, *pair) for pair in zip(sizes.tolist(), hits.tolist())], dtype=float)

    groups = members.groupBy("gene_group").agg(F.count("hgnc_id").alias("group_genes"), F.count("chosen").alias("listed_genes"))
    scored = groups.withColumn("p_value", chance("group_genes", "listed_genes"))
    # One row for each distinct probability is ordered in one task; there are fewer than groups.
    levels = scored.groupBy("p_value").agg(F.count(F.lit(1)).alias("groups"))
    rising = Window.orderBy("p_value")
    rank = F.sum("groups").over(rising.rowsBetween(Window.unboundedPreceding, 0))
    levels = levels.select("p_value", (F.col("p_value") * F.sum("groups").over(Window.partitionBy()) / rank).alias("corrected"))
    levels = levels.select("p_value", F.min("corrected").over(rising.rowsBetween(0, Window.unboundedFollowing)).alias("adjusted_p"))
    expected = drawn * F.col("group_genes") / F.lit(total)
    return scored.join(levels, "p_value").select("gene_group", "group_genes", "listed_genes", expected.alias("expected"), "p_value", "adjusted_p")


def run_symbol_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for the entries of ``symbol_list`` that name no gene."""
    symbols = gene_symbols(staged_genes_from(spark, data_dir))
    answers = resolve_symbols(read_table(spark, data_dir, "symbol_list"), symbols)
    return suggest_symbols(answers.where("outcome = 'unknown'"), symbol_lookup(symbols))


def run_gene_group_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene groups among the genes that ``symbol_list`` names."""
    staged = staged_genes_from(spark, data_dir)
    return enriched_groups(staged, resolve_symbols(read_table(spark, data_dir, "symbol_list"), gene_symbols(staged)))
