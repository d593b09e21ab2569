"""Genome assembly reports: the landed text report and its CSV seed.

An assembly report is tab-separated text with ``#`` metadata lines and no header.
It is read as text lines and split with built-in string functions, so every value
is kept exactly as delivered (no quote handling, trimming or null markers), and a
line with the wrong number of fields fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from locusflow.functions.parse import parse_long_strict

# The ten report columns, in field order.
ASSEMBLY_COLUMNS = [
    "Sequence_name", "Sequence_role", "Assigned_molecule", "Assigned_molecule_location", "GenBank_name",
    "Relationship", "RefSeq_name", "Assembly_unit", "Sequence_length", "UCSC_name",
]

ASSEMBLY_SCHEMA = StructType(
    [StructField(c, LongType() if c == "Sequence_length" else StringType()) for c in ASSEMBLY_COLUMNS]
)

# Marks a null in the seed file. No field of a tab-separated report can hold a tab, so every
# text comes back as it was.
SEED_NULL = "\t"

_SEED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": SEED_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_assembly_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """The ten typed columns of every non-comment report line.

    Lines whose first character is ``#`` are metadata. ``Sequence_length`` must be
    digits; any other malformed line (not ten fields) fails the job.
    """
    text = F.col(line_col)
    data = lines.where(~text.startswith("#"))
    fields = F.split(text, "\t", -1)
    checked = F.when(F.array_size(fields) == len(ASSEMBLY_COLUMNS), fields).otherwise(
        F.raise_error(F.concat(F.lit("assembly report line without ten tab-separated fields: "), text))
        .cast("array<string>")
    )
    parts = data.select(checked.alias("_f"))
    out = []
    for i, name in enumerate(ASSEMBLY_COLUMNS):
        value = F.col("_f")[i]
        out.append((parse_long_strict(value, name) if name == "Sequence_length" else value).alias(name))
    return parts.select(*out)


def read_assembly_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed assembly report file (or folder of reports)."""
    return parse_assembly_lines(spark.read.text(path))


def write_assembly_seed(report: DataFrame, path: str) -> str:
    """Write the report as one CSV file with one header (a report has a few hundred rows): fields quoted only when needed,
    embedded quotes doubled, nothing trimmed, no index column."""
    report.select(*ASSEMBLY_COLUMNS).coalesce(1).write.mode("errorifexists").options(**_SEED_CSV_OPTIONS).csv(path)
    return path


def read_assembly_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a seed written by ``write_assembly_seed``; a malformed row fails the read."""
    return spark.read.schema(ASSEMBLY_SCHEMA).options(**_SEED_CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
