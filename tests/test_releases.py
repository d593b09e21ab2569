import os

import pytest

from locusflow.plans import releases
from locusflow.plans.releases import RELEASE_COLUMNS, release_diff, release_upsert
from locusflow.session import new_run_dir
from locusflow.sources.releases import landed_paths, read_headed_tsv


def _land(spark, files):
    folder = new_run_dir(spark, "t_landed")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    for name, text in files.items():
        with open(os.path.join(local, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def _row(**values):
    return tuple(values.get(c) for c in RELEASE_COLUMNS)


# Made-up release files. File a: delivery order, an extra column, quoted values with
# doubled quotes, a quoted empty field and unquoted empty fields. File b: a different
# column order and lines ending in a carriage return.
HEAD_A = ["hgnc_id", "symbol", "curator_note", "alias_name", "status", "uniprot_ids", "location"]
FILE_A = (
    "\t".join(HEAD_A) + "\n"
    + 'HGNC:1\tABC1\tchecked\t"""alpha""|""beta"""\tApproved\t""\t 1p36\n'
    + 'HGNC:2\t"DEF2"\t\t\tEntry Withdrawn\tP1|P2\t\n'
)
HEAD_B = ["status", "location", "hgnc_id", "uniprot_ids", "symbol", "alias_name"]
FILE_B = "\t".join(HEAD_B) + "\r\n" + "Approved\tXq28\tHGNC:3\tQ9\t GHI3\t\r\n"


def _expected():
    return sorted(
        [
            _row(hgnc_id="HGNC:1", symbol="ABC1", alias_name='"alpha"|"beta"', status="Approved", uniprot_ids="",
                 location=" 1p36"),
            _row(hgnc_id="HGNC:2", symbol="DEF2", status="Entry Withdrawn", uniprot_ids="P1|P2"),
            _row(hgnc_id="HGNC:3", symbol=" GHI3", status="Approved", uniprot_ids="Q9", location="Xq28"),
        ],
        key=str,
    )


def test_header_mapping_quotes_and_nulls(spark):
    wanted = ["hgnc_id", "symbol", "alias_name", "status", "uniprot_ids", "location"]
    folder = _land(spark, {"a.tsv": FILE_A, "b.tsv": FILE_B})
    got = read_headed_tsv(spark, landed_paths(spark, folder), wanted)
    want = [tuple(r[RELEASE_COLUMNS.index(c)] for c in wanted) for r in _expected()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_line_of_empty_fields_is_a_row(spark):
    folder = _land(spark, {"a.tsv": FILE_A + "\t" * 6 + "\n"})
    got = read_headed_tsv(spark, landed_paths(spark, folder), ["hgnc_id", "location"]).collect()
    assert len(got) == 3 and (None, None) in [tuple(r) for r in got]


def test_each_file_is_scanned_once(spark):
    folder = _land(spark, {"a.tsv": FILE_A, "b.tsv": FILE_B, "c.tsv": FILE_A})
    rows = read_headed_tsv(spark, landed_paths(spark, folder), ["hgnc_id", "symbol"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Files a and c share a header.
    assert plan.count("FileScan") == 2
    assert sorted(r[0] for r in rows.collect()) == ["HGNC:1", "HGNC:1", "HGNC:2", "HGNC:2", "HGNC:3"]


def test_files_joined_end_to_end_and_files_of_one_column(spark):
    folder = _land(spark, {"a.tsv": FILE_A + FILE_A, "b.tsv": "hgnc_id\nHGNC:4\n\n\"\"\n"})
    rows = read_headed_tsv(spark, landed_paths(spark, folder), ["hgnc_id"]).collect()
    assert sorted((r[0] for r in rows), key=str) == ["", "HGNC:1", "HGNC:1", "HGNC:2", "HGNC:2", "HGNC:4", None]


@pytest.mark.parametrize("bad", ["\n", " \n", "HGNC:9\tX\n", "HGNC:9\tX\ty\tz\tApproved\t\t\textra\n"])
def test_wrong_field_count_fails(spark, bad):
    folder = _land(spark, {"a.tsv": FILE_A + bad})
    with pytest.raises(Exception):
        read_headed_tsv(spark, landed_paths(spark, folder), ["hgnc_id", "symbol"]).collect()


def test_file_missing_a_column_fails(spark):
    folder = _land(spark, {"a.tsv": "hgnc_id\tsymbol\nHGNC:1\tA\n"})
    with pytest.raises(ValueError):
        releases.read_release(spark, folder)


def _df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RELEASE_COLUMNS))


def test_diff_and_upsert_brute_force(spark):
    old_rows = [
        _row(hgnc_id="HGNC:1", symbol="A", status="Approved"),
        _row(hgnc_id="HGNC:1", symbol="A", status="Approved"),  # exact repeat
        _row(hgnc_id="HGNC:2", symbol="B", status="Approved", location="1p"),
        _row(hgnc_id="HGNC:2", symbol="B2", status="Approved"),
        _row(hgnc_id="HGNC:4", symbol="D", status="Approved"),
    ]
    new_rows = [
        _row(hgnc_id="HGNC:1", symbol="A", status="Approved"),
        _row(hgnc_id="HGNC:2", symbol="B", status="Symbol Withdrawn", location="1q"),
        _row(hgnc_id="HGNC:5", symbol="E", status="Approved"),
        _row(hgnc_id="HGNC:5", symbol="E", status="Approved"),
    ]
    old, new = _df(spark, old_rows), _df(spark, new_rows)

    want = []
    for n in set(new_rows):
        matches = [o for o in set(old_rows) if o[0] == n[0]]
        if not matches:
            want.append((n[0], "new", (), None, n[1], None, n[20]))
        for o in matches:
            diff = tuple(sorted(c for i, c in enumerate(RELEASE_COLUMNS) if n[i] != o[i]))
            want.append((n[0], "same" if not diff else "changed", diff, o[1], n[1], o[20], n[20]))
    got = [(r[0], r[1], tuple(r[2]), *r[3:]) for r in release_diff(new, old).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

    merged = sorted(map(tuple, release_upsert(new, old).collect()), key=str)
    delivered = {r[0] for r in new_rows}
    assert merged == sorted(new_rows + [o for o in old_rows if o[0] not in delivered], key=str)
    again = sorted(map(tuple, release_upsert(new, release_upsert(new, old)).collect()), key=str)
    assert again == merged


def test_ingest_replaces_table_only_after_complete_read(spark):
    root = new_run_dir(spark, "t_raw")
    full_b = "\t".join(RELEASE_COLUMNS) + "\n" + "\t".join(["HGNC:7"] + [""] * 19 + ["Approved"]) + "\n"
    first = releases.ingest_gene_release(spark, _land(spark, {"r.tsv": full_b}), "t_release_raw", root)
    assert first.count() == 1
    bad = _land(spark, {"r.tsv": full_b + "HGNC:8\tonly two\n"})
    with pytest.raises(Exception):
        releases.ingest_gene_release(spark, bad, "t_release_raw", root)
    assert [r[0] for r in spark.table("t_release_raw").collect()] == ["HGNC:7"]


def test_change_summary_counts_the_diff(spark):
    old = _df(spark, [_row(hgnc_id="HGNC:1", symbol="A", status="Approved", location="1p"),
                      _row(hgnc_id="HGNC:1", symbol="A2", status="Approved", location="1p"),
                      _row(hgnc_id="HGNC:2", symbol="B", status="Approved")])
    new = _df(spark, [_row(hgnc_id="HGNC:1", symbol="A", status="Approved", location="1q"),
                      _row(hgnc_id="HGNC:2", symbol="B", status="Approved"),
                      _row(hgnc_id="HGNC:3", symbol="C", status="Approved")])
    diff = release_diff(new, old)
    got = {(r[0], r[1]): (r[2], r[3]) for r in releases.release_change_summary(diff).collect()}
    assert got == {
        ("changed", None): (2, 1), ("same", None): (1, 1), ("new", None): (1, 1),
        ("changed", "location"): (2, 1), ("changed", "symbol"): (1, 1),
    }
