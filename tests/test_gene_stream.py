import os

import pytest
from pyspark.sql import functions as F

from locusflow.plans.releases import RELEASE_COLUMNS
from locusflow.session import new_run_dir
from locusflow.streaming.genes import newest_gene_rows, read_gene_symbols, start_gene_symbols


def _land(folder, name, *genes):
    """Write a made-up release file of ``(hgnc_id, symbol, alias_symbol, status)``."""
    lines = ["\t".join(RELEASE_COLUMNS)]
    for values in genes:
        row = dict(zip(["hgnc_id", "symbol", "alias_symbol", "status"], values))
        lines.append("\t".join(row.get(c, "") for c in RELEASE_COLUMNS))
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


@pytest.fixture
def stream(spark):
    root = new_run_dir(spark, "t_gene_stream").removeprefix("file:")
    os.makedirs(f"{root}/landing")

    def read():
        return sorted((r["hgnc_id"], r["gene_symbol"], r["source"]) for r in read_gene_symbols(spark, f"{root}/out").collect())

    def run():
        start_gene_symbols(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return read()

    return f"{root}/landing", run, read


def test_only_a_genes_newest_release_counts(stream):
    landing, run, _ = stream
    _land(landing, "r_2023-04-01.1.tsv", ("HGNC:1", "NEW1", "ALT1", "Approved"), ("HGNC:2", "B2", "", "Approved"))
    assert run() == [(1, "ALT1", "synonym"), (1, "NEW1", "primary"), (2, "B2", "primary")]
    # An older release that comes late, and a repeated file under another name.
    _land(landing, "r_2023-01-01.1.tsv", ("HGNC:1", "OLD1", "", "Approved"), ("HGNC:3", "C3", "", "Approved"))
    _land(landing, "again_2023-04-01.1.tsv", ("HGNC:1", "NEW1", "ALT1", "Approved"))
    assert run() == [(1, "ALT1", "synonym"), (1, "NEW1", "primary"), (2, "B2", "primary"), (3, "C3", "primary")]
    # A symbol given up, a gene withdrawn, and a smaller row of the same release in a later file.
    _land(landing, "r_2023-07-01.1.tsv", ("HGNC:1", "NEW1", "", "Approved"), ("HGNC:2", "B2", "", "Entry Withdrawn"))
    _land(landing, "r_2023-01-01.2.tsv", ("HGNC:3", "A3", "", "Approved"))
    assert run() == [(1, "NEW1", "primary"), (3, "A3", "primary")]
    assert run() == [(1, "NEW1", "primary"), (3, "A3", "primary")]


def test_a_malformed_file_changes_nothing(stream):
    landing, run, read = stream
    _land(landing, "r_2023-04-01.1.tsv", ("HGNC:1", "A1", "", "Approved"))
    assert run() == [(1, "A1", "primary")]
    with open(f"{landing}/r_2023-07-01.1.tsv", "w", encoding="utf-8") as out:
        out.write("\t".join(RELEASE_COLUMNS) + "\nHGNC:1\tonly two\n")
    with pytest.raises(Exception):
        run()
    assert read() == [(1, "A1", "primary")]


def test_the_newest_row_is_shuffled_once_and_keeps_its_nulls(spark, capsys):
    values = [F.lit(None).cast("string").alias(c) for c in RELEASE_COLUMNS if c not in ("hgnc_id", "symbol")]
    rows = spark.createDataFrame([("HGNC:1", "OLD", "2023-01-01"), ("HGNC:1", "NEW", "2023-04-01"), ("HGNC:1", None, "2023-04-01")], "hgnc_id string, symbol string, day string")
    newest = newest_gene_rows(rows.select("hgnc_id", "symbol", *values, F.to_date("day").alias("released")))
    (row,) = newest.collect()
    assert newest.columns == [*RELEASE_COLUMNS, "released"]
    assert (row.symbol, row.status, str(row.released)) == ("NEW", None, "2023-04-01")
    newest.explain()
    # A minimum by an order would carry every value twice.
    assert "min_by" not in capsys.readouterr().out
