"""Assembly report jobs: ingest to a table and a seed, and the analyses over it.

The report describes a few hundred sequences and does not grow with the gene or
sample data, so the joins against it stay small; the gene side is reduced to one
row per chromosome before it meets the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.plans.genes import with_chromosome
from locusflow.sources.assembly import (
    ASSEMBLY_COLUMNS,
    read_assembly_report,
    read_assembly_seed,
    write_assembly_seed,
)
from locusflow.sources.tables import replace_table

ASSEMBLED_MOLECULE = "assembled-molecule"
# Written in the RefSeq and UCSC-style name columns when the sequence has no such name.
NO_NAME = "na"

SEED_TABLE = "seeds.assembly_report"


def ingest_assembly_report(spark: SparkSession, report_path: str, seed_path: str) -> DataFrame:
    """Parse a landed report, write it as a CSV seed and return the parsed rows.

    A malformed line fails the job before the seed is written.
    """
    report = read_assembly_report(spark, report_path)
    write_assembly_seed(report, seed_path)
    return report


def load_assembly_seed(spark: SparkSession, seed_path: str, root: str, table: str = SEED_TABLE) -> DataFrame:
    """Store the CSV seed as ``table`` (in its own schema), replacing the previous one."""
    return replace_table(read_assembly_seed(spark, seed_path), table, root)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` rows of ``df``; Spark stops reading once it has them."""
    return df.limit(n)


def sequences_by_role(report: DataFrame) -> DataFrame:
    """Sequence count and total length per sequence role and assembly unit."""
    return report.groupBy("Sequence_role", "Assembly_unit").agg(
        F.count(F.lit(1)).alias("sequences"), F.sum("Sequence_length").cast("bigint").alias("total_length")
    )


def chromosome_lengths(report: DataFrame) -> DataFrame:
    """The assembled chromosomes with their length and accession names."""
    return report.where(F.col("Sequence_role") == ASSEMBLED_MOLECULE).select(
        F.col("Assigned_molecule").alias("chromosome"),
        F.col("Sequence_length").alias("length"),
        "RefSeq_name",
        "UCSC_name",
    )


def missing_names(report: DataFrame) -> DataFrame:
    """Sequences without a RefSeq name, a UCSC-style name, or both."""
    refseq = F.col("RefSeq_name") == NO_NAME
    ucsc = F.col("UCSC_name") == NO_NAME
    missing = F.when(refseq & ucsc, "both").when(refseq, "refseq").when(ucsc, "ucsc")
    return report.where(refseq | ucsc).select("Sequence_name", "Sequence_role", missing.alias("missing"))


def genes_per_megabase(staged_genes: DataFrame, report: DataFrame) -> DataFrame:
    """Distinct approved genes per derived chromosome, relative to its length.

    Genes are counted per chromosome first, so only one row per chromosome meets
    the report in the join.
    """
    genes = with_chromosome(staged_genes).groupBy("chr").agg(F.count_distinct("hgnc_id").alias("genes"))
    lengths = chromosome_lengths(report)
    joined = genes.join(lengths, genes.chr == lengths.chromosome, "inner")
    return joined.where(F.col("genes") > 0).select(
        "chromosome",
        "genes",
        "length",
        (F.col("genes").cast("double") / (F.col("length").cast("double") / 1_000_000.0)).alias("genes_per_mb"),
    )


def unplaced_genes(staged_genes: DataFrame, report: DataFrame) -> DataFrame:
    """Approved genes whose derived chromosome names no assembled molecule of the report.

    These are the genes a per-chromosome analysis silently leaves out: a NULL or
    non-chromosome location, a lower-case arm, or a chromosome the assembly lacks.
    The assembled molecules are a handful of rows, so the anti join keeps the gene
    side where it is.
    """
    molecules = chromosome_lengths(report).select(F.col("chromosome").alias("chr"))
    genes = with_chromosome(staged_genes).select("hgnc_id", "gene_symbol", "chr_location", "chr")
    return genes.join(molecules, genes.chr.eqNullSafe(molecules.chr), "left_anti")


__all__ = [
    "ASSEMBLY_COLUMNS",
    "chromosome_lengths",
    "genes_per_megabase",
    "ingest_assembly_report",
    "load_assembly_seed",
    "missing_names",
    "preview",
    "sequences_by_role",
    "unplaced_genes",
]
