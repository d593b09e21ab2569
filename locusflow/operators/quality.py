"""Data-quality rules.

Every rule returns its failures as a small DataFrame: the failing values or counts,
not the failing rows, so a check over a large model only shuffles aggregates. Rules
over the same model can be evaluated together in one pass with ``null_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, all counted in one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.inline(pairs))


def repeated_values(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their row counts."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where(F.col(count_name) > 1)


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact match), with their row counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def totals_mismatch(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row of two one-row totals when they differ; no row when equal or when the
    expected total is NULL (an empty input).

    The totals are combined with scalar subqueries, so no join is planned.
    """
    e_name, a_name = expected.columns[0], actual.columns[0]
    spark = expected.sparkSession
    one = spark.range(1).select(expected.scalar().alias(e_name), actual.scalar().alias(a_name))
    return one.where(F.col(e_name) != F.col(a_name))
