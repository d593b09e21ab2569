import os

import pytest
from pyspark.sql import functions as F

from locusflow.plans import assembly
from locusflow.plans.genes import staged_genes_from, with_chromosome
from locusflow.session import new_run_dir
from locusflow.sources.assembly import ASSEMBLY_COLUMNS, parse_assembly_lines, read_assembly_seed, write_assembly_seed

# Made-up report lines: metadata, a legend, and data rows with 'na', spaces, quotes and commas.
LINES = [
    "# Assembly name:  test",
    "# Sequence-Name\tSequence-Role\t...",
    "1\tassembled-molecule\t1\tChromosome\tCM1.1\t=\tNC_1.1\tPrimary Assembly\t2000000\tchr1",
    "X\tassembled-molecule\tX\tChromosome\tCMX.1\t=\tna\tPrimary Assembly\t1000000\tchrX",
    "MT\tassembled-molecule\tMT\tMitochondrion\tCMM.1\t=\tNC_M.1\tnon-nuclear\t16569\tna",
    "S1\tunplaced-scaffold\tna\tna\tKI1.1\t<>\tna\tPrimary Assembly\t500\tna",
    " S2 \talt-scaffold\t7\tChromosome\tKI2.1\t=\t\"quoted\", name\tALT_REF_LOCI_1\t700\tchr7_alt ",
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def _fields(line):
    f = line.split("\t")
    return tuple(int(v) if i == 8 else v for i, v in enumerate(f))


def test_parse_keeps_text_exactly(spark):
    got = sorted(tuple(r) for r in parse_assembly_lines(_lines(spark, LINES)).collect())
    want = sorted(_fields(x) for x in LINES if not x.startswith("#"))
    assert got == want


@pytest.mark.parametrize("bad", ["1\tassembled-molecule\t1", "1\ta\tb\tc\td\te\tf\tg\t12x\th", "\t" * 10])
def test_malformed_line_fails(spark, bad):
    with pytest.raises(Exception):
        parse_assembly_lines(_lines(spark, [LINES[2], bad])).collect()


def test_seed_round_trip_is_exact(spark):
    report = parse_assembly_lines(_lines(spark, LINES))
    path = new_run_dir(spark, "t_seed")
    write_assembly_seed(report, path)
    back = read_assembly_seed(spark, path)
    assert back.columns == ASSEMBLY_COLUMNS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    stored = assembly.load_assembly_seed(spark, path, new_run_dir(spark, "t_seeds"), "seeds.t_assembly")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, report.collect()))


def test_analyses_against_python(spark):
    report = parse_assembly_lines(_lines(spark, LINES))
    rows = [_fields(x) for x in LINES if not x.startswith("#")]
    by_role = {}
    for r in rows:
        k = (r[1], r[7])
        n, t = by_role.get(k, (0, 0))
        by_role[k] = (n + 1, t + r[8])
    got = {(r[0], r[1]): (r[2], r[3]) for r in assembly.sequences_by_role(report).collect()}
    assert got == by_role

    missing = {r[0]: r[2] for r in assembly.missing_names(report).collect()}
    assert missing == {"X": "refseq", "MT": "ucsc", "S1": "both"}

    chroms = {r[0]: r[1] for r in assembly.chromosome_lengths(report).collect()}
    assert chroms == {"1": 2000000, "X": 1000000, "MT": 16569}


def test_genes_per_megabase_brute_force(spark, tiny):
    report = parse_assembly_lines(_lines(spark, LINES))
    staged = staged_genes_from(spark, tiny)
    got = {r[0]: (r[1], r[2], r[3]) for r in assembly.genes_per_megabase(staged, report).collect()}
    genes = {}
    for r in with_chromosome(staged).select("chr", "hgnc_id").collect():
        genes.setdefault(r[0], set()).add(r[1])
    lengths = {"1": 2000000, "X": 1000000, "MT": 16569}
    want = {c: (len(genes[c]), n, len(genes[c]) / (n / 1e6)) for c, n in lengths.items() if genes.get(c)}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][:2] == want[c][:2] and got[c][2] == pytest.approx(want[c][2])


def test_report_read_from_landed_file(spark):
    folder = new_run_dir(spark, "t_landed_report")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    with open(os.path.join(local, "report.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    seed = new_run_dir(spark, "t_seed")
    report = assembly.ingest_assembly_report(spark, folder, seed)
    assert report.count() == 5
    assert read_assembly_seed(spark, seed).where(F.col("UCSC_name") == "chr7_alt ").count() == 1


def test_unplaced_genes_are_the_rest(spark, tiny):
    report = parse_assembly_lines(_lines(spark, LINES))
    staged = staged_genes_from(spark, tiny)
    chrom = {r[0]: r[1] for r in with_chromosome(staged).select("hgnc_id", "chr").collect()}
    got = {r[0] for r in assembly.unplaced_genes(staged, report).collect()}
    assert got == {g for g, c in chrom.items() if c not in {"1", "X", "MT"}}
    assert got and len(got) < len(chrom)
