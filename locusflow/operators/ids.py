"""Consecutive surrogate ids assigned in a total order, without a single-task sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning. Here the
rows are range-partitioned and sorted by the order (a distributed sort), the result is
checkpointed so partition boundaries cannot change on recomputation, each partition
is counted, and every row gets the running count of the partitions before it plus its
position inside its own partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.session import shared_dir

# monotonically_increasing_id keeps the row's position in its partition in the low 33 bits.
_POSITION_BITS = 33


def with_consecutive_ids(df: DataFrame, order: Sequence[Column], start: int, id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` numbered ``start, start + 1, ...`` in ``order``.

    ``order`` should be total up to exact repeats, which then take adjacent ids, so the
    ids do not depend on partitioning or on the number of tasks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranked = df.orderBy(*order).checkpoint(eager=True)
    located = ranked.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    counts = sorted((r["_part"], r["count"]) for r in located.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    numbered = located.join(F.broadcast(offset_table), "_part")
    ident = (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")
    return numbered.select(ident.alias(id_col), *df.columns)
