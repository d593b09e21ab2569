"""The nearest earlier row with no greater value, safe for hot keys.

One pass in order answers this for a sequence: rows that a later one undercuts can be
forgotten. To keep a key with a large share of the rows out of a single task, the sequence
is cut into buckets of positions. Only rows without an answer in their own bucket look
further: the lowest value of every bucket tells which one holds theirs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusflow.session import shared_dir

_PAST_ALL = 2**63 - 1


def _scan(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_found``: the last earlier ``_pos`` of the same ``keys`` whose ``_value`` is no greater.

    Rows without ``_stays`` only ask; at equal positions they come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, places, lows = None, [], []
        for batch in batches:
            found, columns = [], [batch[c].to_pylist() for c in ("_pos", "_value", "_stays", *keys)]
            for place, value, stays, *key in zip(*columns):
                if key != group:
                    group, places, lows = key, [], []
                at = bisect_right(lows, value)
                found.append(places[at - 1] if at else None)
                if stays:
                    at = bisect_left(lows, value)
                    places[at:], lows[at:] = [place], [value]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "_found"])

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, "_pos", "_stays")
    return ordered.mapInArrow(run, rows.withColumn("_found", F.lit(None).cast("bigint")).schema)


def nearest_not_above(rows: DataFrame, keys: Sequence[str], pos: str, value: str, out: str, width: int) -> DataFrame:
    """``keys``, ``pos``, ``value`` and ``out``: the greatest smaller ``pos`` whose ``value`` is no greater.

    ``pos`` and ``value`` are whole numbers, ``pos`` unique per ``keys``; none is NULL. ``out`` is
    NULL where there is no such row. A task holds at most the rows of one key within ``width``
    positions, and of a whole key only its buckets and the rows that look beyond their own.
    """
    keys, bucket = list(keys), "_bucket"
    shared_dir(rows.sparkSession)  # where checkpoints go
    points = rows.select(*keys, F.col(pos).cast("bigint").alias("_pos"), F.col(value).cast("bigint").alias("_value"))
    points = points.withColumn(bucket, F.floor(F.col("_pos") / F.lit(width))).withColumn("_stays", F.lit(True))
    inside = _scan(points, [*keys, bucket]).checkpoint()
    points = inside.drop("_found").withColumn("_asker", F.lit(None).cast("bigint"))

    lows = inside.groupBy(*keys, bucket).agg(F.min("_value").alias("_low"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    reach = lows.withColumn("_reach", F.min("_low").over(before))
    asking = inside.where("_found IS NULL").join(reach, [*keys, bucket]).where("_reach <= _value")
    asking = asking.select(*keys, F.col(bucket).alias("_pos"), "_value", F.lit(False).alias("_stays"), F.col("_pos").alias("_asker"))
    buckets = lows.select(*keys, F.col(bucket).alias("_pos"), F.col("_low").alias("_value"), F.lit(True).alias("_stays"), F.lit(None).cast("bigint").alias("_asker"))
    sent = _scan(buckets.unionByName(asking), keys).where("NOT _stays")
    sent = sent.select(*keys, F.lit(_PAST_ALL).alias("_pos"), "_value", F.col("_found").alias(bucket), "_stays", "_asker")
    answers = _scan(points.unionByName(sent), [*keys, bucket]).where("NOT _stays")
    answers = answers.select(*keys, F.col("_asker").alias("_pos"), F.col("_found").alias("_far"))

    return inside.join(answers, [*keys, "_pos"], "left").select(
        *keys, F.col("_pos").alias(pos), F.col("_value").alias(value), F.coalesce("_found", "_far").alias(out)
    )
