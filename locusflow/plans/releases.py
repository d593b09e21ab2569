"""Gene release jobs: load landed release files, compare and merge them with the raw
gene table, and rebuild and check the gene models from a release.

Every job that changes a table writes the new contents to a new folder and switches
the table to it only once the write is complete (``replace_table``), so a malformed
file or a failed merge leaves the previous raw table readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.plans.genes import RAW_GENE_COLUMNS
from locusflow.plans.quality import build_gene_models, gene_checks, grade
from locusflow.sources.landing import list_landed_files
from locusflow.sources.releases import landed_paths, read_headed_tsv
from locusflow.sources.tables import replace_table

# Gene-level columns a release delivers, in output order.
RELEASE_COLUMNS = RAW_GENE_COLUMNS

def read_release(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All rows of the release files landed in ``landed_dir``, as the raw text columns."""
    return read_headed_tsv(spark, landed_paths(spark, landed_dir), RELEASE_COLUMNS)


def ingest_gene_release(spark: SparkSession, landed_dir: str, table: str, root: str) -> DataFrame:
    """Replace the raw gene table ``table`` with the landed release files.

    The new rows are written in full before the table is switched to them; a malformed
    file fails the job with the previous table intact.
    """
    return replace_table(read_release(spark, landed_dir), table, root)


def landed_release_files(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed release files with their size in bytes."""
    return list_landed_files(spark, landed_dir)


def release_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """How each distinct delivered row differs from the current rows of its gene.

    One row per (new row, old row) pair with equal ``hgnc_id`` text, and one per new
    row without an old one. ``change`` is ``new``, ``same`` or ``changed``;
    ``changed_columns`` lists the differing columns in ascending order (NULL equals
    NULL). Genes only in the current table are not reported.
    """
    cols = list(RELEASE_COLUMNS)
    delivered = new.select("hgnc_id").where(F.col("hgnc_id").isNotNull()).distinct()
    # Only current rows of delivered genes can pair with a new row; the rest of the
    # (much larger) raw table is dropped before it is de-duplicated.
    relevant = old.select(*cols).join(delivered, "hgnc_id", "left_semi")
    n = new.select(*cols).distinct().select("hgnc_id", F.struct(*cols).alias("n"))
    o = relevant.distinct().select("hgnc_id", F.struct(*cols).alias("o"))
    pairs = n.join(o, "hgnc_id", "left")
    differs = [F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in sorted(cols)]
    changed = F.when(F.col("o").isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*differs), lambda x: x.isNotNull())
    )
    with_changes = pairs.select("n", "o", changed.alias("changed_columns"))
    change = (
        F.when(F.col("o").isNull(), "new").when(F.size("changed_columns") == 0, "same").otherwise("changed")
    )
    return with_changes.select(
        F.col("n.hgnc_id").alias("hgnc_id"),
        change.alias("change"),
        "changed_columns",
        F.col("o.symbol").alias("old_symbol"),
        F.col("n.symbol").alias("new_symbol"),
        F.col("o.status").alias("old_status"),
        F.col("n.status").alias("new_status"),
    )


def release_change_summary(diff: DataFrame) -> DataFrame:
    """Rows and distinct genes per kind of change, and per changed column.

    One row per ``change`` with ``column_name`` NULL, plus one per (``changed``, column)
    for every column that differs in some pair.
    """
    per_change = diff.groupBy("change").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("hgnc_id").alias("genes")
    ).select("change", F.lit(None).cast("string").alias("column_name"), "pairs", "genes")
    per_column = (
        diff.where(F.col("change") == "changed")
        .select("hgnc_id", F.explode("changed_columns").alias("column_name"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("hgnc_id").alias("genes"))
        .select(F.lit("changed").alias("change"), "column_name", "pairs", "genes")
    )
    return per_change.unionByName(per_column)


def release_upsert(new: DataFrame, old: DataFrame) -> DataFrame:
    """Delivered rows plus current rows of genes the release does not deliver.

    All current rows of a delivered ``hgnc_id`` are replaced, whatever their count;
    repeats on either side stay. Applying the same release again gives the same rows.
    """
    cols = list(RELEASE_COLUMNS)
    delivered = new.select("hgnc_id").where(F.col("hgnc_id").isNotNull()).distinct()
    kept = old.select(*cols).join(delivered, "hgnc_id", "left_anti")
    return new.select(*cols).unionByName(kept.select(*cols))


def upsert_gene_release(spark: SparkSession, landed_dir: str, table: str, root: str) -> DataFrame:
    """Merge the landed release into the raw gene table ``table``.

    The merged rows go to a new folder; the table is switched to it only when the write
    is complete, so a failed merge leaves the previous table readable.
    """
    merged = release_upsert(read_release(spark, landed_dir), spark.table(table))
    return replace_table(merged, table, root)


def refresh_genes_from_release(spark: SparkSession, landed_dir: str, raw_table: str, root: str) -> DataFrame:
    """Load the landed release, rebuild every gene model from it, grade the gene checks.

    A malformed file fails the load before any table is replaced. The graded rows are
    gathered into a small local table so every check has run before it is returned.
    """
    ingest_gene_release(spark, landed_dir, raw_table, root)
    build_gene_models(spark, raw_table, root)
    report = grade(gene_checks(spark))
    return spark.createDataFrame(report.collect(), report.schema)
