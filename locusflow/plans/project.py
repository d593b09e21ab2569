"""Building the whole project into the catalog that all sessions share.

A build first writes everything it makes to new folders, each relation after those it reads, and
checks what it wrote. One manifest then names the folders of all relations, and the catalog's
tables follow it. If they can't all follow, the manifest of the last build is put back and the
tables return to it. ``show_relations`` brings them in line after a build that was cut off. The
two views are stored as SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from locusflow.plans.assembly import SEED_TABLE
from locusflow.plans.genes import RAW_GENE_COLUMNS, STAGE_GENES_SQL, gene_proteins, gene_symbols, stage_genes, with_chromosome
from locusflow.plans.quality import gene_model_checks, grade
from locusflow.plans.sample_history import apply_snapshot_run, sample_checks
from locusflow.plans.samples import LATEST_SAMPLES_SQL, LOG_COLUMNS, latest_samples
from locusflow.sources.manifest import current_manifest, switch, write_folder
from locusflow.sources.tables import point_table

RAW_GENES, RAW_LOG, CHECK_RESULTS = "raw.gene_raw", "raw.sample_log", "models.check_results"
VIEWS = {"models.stg_hgnc": (RAW_GENES, STAGE_GENES_SQL), "models.source_mrt_samples": (RAW_LOG, LATEST_SAMPLES_SQL)}
TABLES = [SEED_TABLE, "models.int_hgnc", "models.int_parsed_gene_names", "models.int_parsed_uniprot", "snapshots.mrt_samples"]

# Checks that don't bear the name of the relation they belong to.
_CHECKED = {"check_uniprot_parsing": "int_parsed_uniprot", "check_gene_symbol_parsing": "int_parsed_gene_names"}


def checked_relation(check_name: str) -> str:
    """The relation that a check belongs to; its name may hold that of another."""
    relations = [name.split(".")[1] for name in [*TABLES, *VIEWS]]
    return max((r for r in relations if r in _CHECKED.get(check_name, check_name)), key=len)


def show_relations(spark: SparkSession, root: str) -> None:
    """Make the catalog show the relations of the build that the manifest under ``root`` names."""
    manifest = current_manifest(spark, root)
    for name, location in manifest.parts.items():
        point_table(spark, name, location, StructType.fromJson(manifest.notes["schemas"][name]))
    for name, (raw, query) in VIEWS.items():
        table = raw.split(".")[1]
        if raw in manifest.parts:
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS WITH {table} AS (SELECT * FROM {raw}) {query}")


def build_project(spark: SparkSession, genes: DataFrame, log: DataFrame, assembly: DataFrame, root: str) -> DataFrame:
    """Store all relations, check them, and return a row per relation with its size and faults.

    ``genes`` and ``log`` are the raw rows, ``assembly`` the assembly seed. The sample history
    is kept under ``root``, and every build adds one snapshot run to it. The check results are
    stored as ``models.check_results``.
    """
    before, parts, schemas = current_manifest(spark, root), {}, {}
    # The last build may have been cut off while the tables followed it.
    show_relations(spark, root)

    def store(name: str, rows: DataFrame) -> DataFrame:
        parts[name], schemas[name] = write_folder(rows, root, name), rows.schema.jsonValue()
        return spark.read.schema(rows.schema).parquet(parts[name])

    # Staging fails on text that is no number or date, so the views only ever meet valid rows.
    staged = stage_genes(store(RAW_GENES, genes.select(*RAW_GENE_COLUMNS)))
    current = latest_samples(store(RAW_LOG, log.select(*LOG_COLUMNS)))
    history = apply_snapshot_run(spark, f"{root}/sample_history", current, "build")
    models = [assembly, with_chromosome(staged), gene_symbols(staged), gene_proteins(staged), history]
    stored = {name: store(name, rows) for name, rows in zip(TABLES, models)}
    checks = gene_model_checks(staged, stored["models.int_parsed_uniprot"], stored["models.int_parsed_gene_names"])
    results = store(CHECK_RESULTS, grade(checks.unionByName(sample_checks(current)))).collect()

    try:
        switch(spark, root, before, parts, {"schemas": schemas})
        show_relations(spark, root)
    except Exception:
        switch(spark, root, current_manifest(spark, root), before.parts, before.notes)
        show_relations(spark, root)
        raise

    # Counted as another session sees them.
    other, report = spark.newSession(), []
    for name in [*TABLES, *VIEWS]:
        relation = name.split(".")[1]
        found = [r["status"] for r in results if checked_relation(r["check_name"]) == relation]
        kind = "view" if name in VIEWS else "table"
        report.append((relation, kind, other.table(name).count(), found.count("warn"), found.count("fail")))
    return spark.createDataFrame(report, "relation string, kind string, row_count bigint, warnings bigint, failures bigint")
