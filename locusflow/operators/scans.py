"""Running aggregates over an ordered sequence per key, safe for hot keys.

A window partitioned only by the key would sort all of a hot key's rows in one task.
Here the sequence is cut into buckets of the ordering column (an hour of load time,
say): each bucket is scanned by its own task, and the maxima of earlier buckets are
carried in from a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusflow.functions.ordering import epoch_micros

# Width of the time buckets, in microseconds.
_BUCKET_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, bucket: str = "hour"
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``keys`` whose ``order``
    timestamp is strictly earlier than this row's. NULL when there is none.
    """
    keys = list(keys)
    b = "_bucket"
    pos = epoch_micros(F.col(order))
    rows = df.withColumn("_pos", pos).withColumn(b, F.floor(F.col("_pos") / F.lit(_BUCKET_MICROS[bucket])))

    per_bucket = rows.groupBy(*keys, b).agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, b, F.max("_bmax").over(earlier).alias("_carry"))

    inside = Window.partitionBy(*keys, b).orderBy("_pos").rangeBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_inside", F.max(value).over(inside))
    joined = scanned.join(carried, [*keys, b], "left")
    return joined.withColumn(out, F.greatest("_carry", "_inside")).drop(b, "_pos", "_carry", "_inside")
