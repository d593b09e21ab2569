"""Column profiles of a text table.

All columns are profiled in one pass: the table is unpivoted to
``(column_name, value)`` pairs and aggregated by pair first, which Spark combines on
the map side, so a value repeated millions of times travels once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = list(columns) or df.columns
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.value")


def column_profile(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Per column: row_count, null_count, empty_count, distinct_count, max_length.

    Distinct values are compared exactly; ``max_length`` counts characters of the
    longest non-NULL value and is NULL when every value is NULL.
    """
    counted = _long_form(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    # An empty table has no values to group, but still a row per column.
    names = df.sparkSession.createDataFrame([(c,) for c in columns or df.columns], "column_name string")
    return names.join(profile, "column_name", "left").na.fill(0, ["row_count", "null_count", "empty_count", "distinct_count"])


def approx_column_profile(df: DataFrame, columns: Sequence[str] = (), lg_k: int = 14) -> DataFrame:
    """Per column: exact null_count and a HyperLogLog estimate of distinct values.

    Only one sketch per column and task crosses the shuffle.
    """
    long = _long_form(df, columns)
    return long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)), F.lit(0)).alias("approx_distinct"),
    )
