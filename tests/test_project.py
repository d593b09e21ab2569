import pytest
from pyspark.sql import functions as F

from locusflow.plans import project
from locusflow.plans.genes import RAW_GENE_COLUMNS, gene_symbols, stage_genes
from locusflow.plans.project import build_project, checked_relation
from locusflow.plans.samples import latest_samples
from locusflow.session import new_run_dir
from locusflow.sources.assembly import ASSEMBLY_SCHEMA
from locusflow.sources.tables import read_table
from tests.compare import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def test_other_sessions_read_the_last_complete_build(spark, odd):
    genes, log = read_table(spark, odd, "gene_raw"), read_table(spark, odd, "sample_log")
    # A made-up sequence of an assembly report.
    seed = spark.createDataFrame([("1", "assembled-molecule", "1", "Chromosome", "A1", "=", "na", "P", 100, "na")], ASSEMBLY_SCHEMA)
    root = new_run_dir(spark, "t_project")
    first = build_project(spark, genes, log, seed, root)
    assert spark_rows(build_project(spark, genes, log, seed, root)) == spark_rows(first)
    sizes = {r["relation"]: (r["kind"], r["row_count"]) for r in first.collect()}
    assert sizes["assembly_report"] == ("table", 1) and sizes["stg_hgnc"][0] == "view" and len(sizes) == 7

    # A made-up gene whose id is no number fails the build.
    wrong = genes.limit(1).withColumns({"hgnc_id": F.lit("HGNC:x"), "status": F.lit("Approved")})
    with pytest.raises(Exception):
        build_project(spark, genes.unionByName(wrong), log.limit(5), seed, root)

    other = spark.newSession()
    _same(other.table("models.stg_hgnc"), stage_genes(genes))
    _same(other.table("models.int_parsed_gene_names"), gene_symbols(stage_genes(genes)))
    _same(other.table("models.source_mrt_samples"), latest_samples(log))
    kept = latest_samples(log).where("sample_id IS NOT NULL AND updated_at IS NOT NULL")
    _same(other.table("snapshots.mrt_samples").select(*kept.columns), kept)
    assert other.table("models.check_results").count() == 17
    assert other.table("raw.gene_raw").columns == RAW_GENE_COLUMNS


def test_a_failure_between_two_tables_brings_all_back(spark, odd, monkeypatch):
    genes, log = read_table(spark, odd, "gene_raw"), read_table(spark, odd, "sample_log")
    seed, root = spark.createDataFrame([], ASSEMBLY_SCHEMA), new_run_dir(spark, "t_project")
    build_project(spark, genes, log, seed, root)
    names = [*project.TABLES, *project.VIEWS, project.CHECK_RESULTS]
    before = {name: sorted(spark_rows(spark.table(name)), key=str) for name in names}
    point, calls = project.point_table, []

    def fails_once(spark, name, *args):
        calls.append(name)
        if len(calls) == len(project.TABLES) + 3 + 4:
            raise OSError("made to fail")
        return point(spark, name, *args)

    monkeypatch.setattr(project, "point_table", fails_once)
    with pytest.raises(OSError):
        build_project(spark, genes.limit(20), log.limit(20), seed, root)
    other = spark.newSession()
    assert {name: sorted(spark_rows(other.table(name)), key=str) for name in names} == before


def test_checks_belong_to_one_relation():
    assert checked_relation("not_null_source_mrt_samples_status") == "source_mrt_samples"
    assert checked_relation("check_uniprot_parsing") == "int_parsed_uniprot"


def test_the_current_state_view_reduces_rows_before_the_shuffle(spark, odd):
    log = read_table(spark, odd, "sample_log")
    seed = spark.createDataFrame([], ASSEMBLY_SCHEMA)
    build_project(spark, read_table(spark, odd, "gene_raw"), log, seed, new_run_dir(spark, "t_project"))
    plan = spark.table("models.source_mrt_samples")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")
