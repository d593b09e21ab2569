"""Landed gene release files: tab-separated text with a header line per file.

Files of one release may order their columns differently or carry extra columns, so
each file's header is read first and files are grouped by header; the lines of each
group are then read once, in a distributed scan, and parsed with the group's column names,
and the groups are unioned by name. Only the header lines pass through the driver.

Value rules: a field wrapped in double quotes is unwrapped and doubled quotes inside
become one; a quoted empty field is ``''`` and an unquoted empty field is NULL; a
carriage return before the line break is not part of the last field; nothing is
trimmed. A line whose field count differs from its header fails the read, blank lines
included. A line that repeats the header, as in files joined end to end, is no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BAD = "_malformed_line"

_RELEASE_CSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    # A line break can never be a whole field of a line, so no delivered text is
    # mistaken for NULL; unquoted empty fields still read as NULL.
    "nullValue": "\n",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def landed_paths(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the regular files directly in ``folder``, hidden files excluded."""
    jvm, fs, p = _jvm_fs(spark, folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")):
            out.append(st.getPath().toString())
    return sorted(out)


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a file, without its line break or a trailing carriage return."""
    jvm, fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").rstrip("\r")


def read_headed_tsv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of every file in ``paths`` as text ``columns``, mapped by header name.

    Header columns not in ``columns`` are ignored; a file lacking one of ``columns``
    or holding a line whose field count differs from its header fails the read.
    """
    if not paths:
        raise ValueError("no landed files to read")
    groups: dict[str, list[str]] = {}
    # Only each file's first line is read here, several files at a time.
    with ThreadPoolExecutor(max_workers=min(32, len(paths))) as pool:
        headers = list(pool.map(lambda p: header_line(spark, p), paths))
    for path, header in zip(paths, headers):
        groups.setdefault(header, []).append(path)
    parts = []
    for header, files in groups.items():
        names = header.split("\t")
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"landed files {files[:3]} lack columns {missing}")
        positional = [f"_c{i}" for i in range(len(names))]
        schema = ", ".join(f"`{c}` string" for c in [*positional, _BAD])
        lines = spark.read.text(files).where(F.col("value") != header)
        parsed = lines.select(F.from_csv("value", schema, _RELEASE_CSV_OPTIONS).alias("row"), "value").select("row.*", "value")
        by_name = {n: i for i, n in reversed(list(enumerate(names)))}
        # The parser doesn't report an empty line, which is a field only in a file of one column.
        malformed = F.col(_BAD).isNotNull() | ((F.col("value") == "") & F.lit(len(names) > 1))
        checked = [
            F.when(~malformed, F.col(positional[by_name[c]]))
            .otherwise(F.raise_error(F.concat(F.lit("malformed line in landed release file: "), "value")))
            .alias(c)
            for c in columns
        ]
        parts.append(parsed.select(*checked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
