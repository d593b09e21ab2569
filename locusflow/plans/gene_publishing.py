"""Publishing the gene models of each release together.

The four models of a release are written to new folders, of which only the genes that the
release changed are computed; the rows of all others are copied. Once the gene checks have passed
on what was written, one manifest switches all models and adds the list of symbol changes, so
readers never see models of two releases, and a release that fails leaves the previous one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.parse import is_valid_long_text
from locusflow.plans.genes import gene_proteins, gene_symbols, stage_genes, with_chromosome
from locusflow.plans.quality import gene_model_checks, grade
from locusflow.sources.manifest import current_manifest, switch, write_folder

MODELS = {
    "stg_hgnc": lambda staged: staged,
    "int_hgnc": with_chromosome,
    "int_parsed_gene_names": gene_symbols,
    "int_parsed_uniprot": gene_proteins,
}
_SYMBOLS, _CHANGES = "int_parsed_gene_names", "symbol_changes/"


def _gene_number(raw_id: str) -> Column:
    """The number that staging gives a raw gene id; NULL for text that is none."""
    text = F.split_part(F.col(raw_id), F.lit(":"), F.lit(2))
    return F.when(is_valid_long_text(text), text.try_cast("bigint"))


def symbol_changes(old: DataFrame | None, new: DataFrame, date: datetime.date) -> DataFrame:
    """Symbols of genes that only one of two symbol tables has, or that differ in source or Ensembl id."""
    keys, values = ["hgnc_id", "gene_symbol"], F.struct("ensembl_id", "source")
    old = new.limit(0) if old is None else old
    both = old.select(*keys, values.alias("old")).join(new.select(*keys, values.alias("new")), keys, "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.lit(date).alias("release"), *keys, "change", "new.ensembl_id", "new.source",
        F.col("old.ensembl_id").alias("old_ensembl_id"), F.col("old.source").alias("old_source"),
    )


def publish_release(spark: SparkSession, history: DataFrame, date: datetime.date, root: str) -> None:
    """Publish the models of the gene rows that hold on ``date``, of which those of that date are new.

    ``history`` holds versions of raw gene rows. A failed check stops the job before anything
    switches; a warning doesn't.
    """
    before = current_manifest(spark, root)
    holds = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    rows = history.where(holds).withColumn("number", _gene_number("hgnc_id"))
    changed = rows.where(F.col("valid_from") == F.lit(date)).select("number").distinct()
    old = {name: spark.read.parquet(before.parts[name]) for name in MODELS if name in before.parts}
    staged = stage_genes(rows.join(changed, "number", "left_semi") if old else rows).persist()
    try:
        parts, fresh = {}, {name: model(staged) for name, model in MODELS.items()}
        unchanged = lambda name: old[name].join(changed, F.col("hgnc_id") == F.col("number"), "left_anti")
        for name, model in fresh.items():
            parts[name] = write_folder(unchanged(name).unionByName(model) if old else model, root, name)
        touched = old[_SYMBOLS].join(changed, F.col("hgnc_id") == F.col("number"), "left_semi") if old else None
        parts[f"{_CHANGES}{date}"] = write_folder(symbol_changes(touched, fresh[_SYMBOLS], date), root, "symbol_changes")
    finally:
        staged.unpersist()
    stored = [spark.read.parquet(parts[name]) for name in ("stg_hgnc", "int_parsed_uniprot", _SYMBOLS)]
    failed = [r["check_name"] for r in grade(gene_model_checks(*stored)).where("status = 'fail'").collect()]
    if failed:
        raise ValueError(f"release {date} fails {failed}; the previous release stays")
    switch(spark, root, before, {**before.parts, **parts}, {"release": str(date)})


def publish_releases(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Publish each release of ``history`` that is newer than the published one; return all symbol changes.

    After a correction of earlier releases, publish to a new ``root``.
    """
    last = current_manifest(spark, root).notes.get("release", "")
    dates = [r["valid_from"] for r in history.select("valid_from").distinct().collect()]
    for date in sorted(d for d in dates if str(d) > last):
        publish_release(spark, history, date, root)
    return read_symbol_changes(spark, root)


def read_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of ``MODELS`` as last published."""
    return spark.read.parquet(current_manifest(spark, root).parts[name])


def read_symbol_changes(spark: SparkSession, root: str) -> DataFrame:
    """The symbol changes of all published releases."""
    parts = current_manifest(spark, root).parts
    return spark.read.parquet(*[path for name, path in parts.items() if name.startswith(_CHANGES)])
