"""Keep one row per key.

Both operators are a single grouped minimum rather than ``row_number()`` over a
window: Spark computes a partial result on the map side before the shuffle, so the
shuffle carries at most one row per key per task and a hot key holding a large share
of the input costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.functions.ordering import ascending_nulls_last_key, latest_first_key


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, ties: Sequence[str] = ()) -> DataFrame:
    """The latest row per ``keys`` group (a NULL key is one group).

    The greatest ``ts`` wins, a NULL ``ts`` counting as later than any timestamp.
    Ties go to the smallest ``ties`` values in order, NULL last. Exact repeats collapse.
    Columns not in ``keys``, ``ts`` or ``ties`` are dropped.
    """
    # The order holds every value of the row, so its minimum is the row: nothing is sorted or
    # shuffled twice over.
    order = latest_first_key(F.col(ts), *[F.col(t) for t in ties])
    out = df.groupBy(*keys).agg(F.min(F.struct(order.alias("order"), F.col(ts).alias("at"))).alias("_best"))
    kept = [F.col("_best.at").alias(ts), *[F.col(f"_best.order.{t}").alias(t) for t in ties if t not in keys]]
    return out.select(*keys, *kept)


def best_per_key(
    df: DataFrame, keys: Sequence[str], rank: Column, carry: Sequence[str] = (), rank_name: str = "_rank"
) -> DataFrame:
    """One row per ``keys``: the smallest ``rank``, then the smallest ``carry`` values (NULL last).

    Returns ``keys``, ``carry`` and the winning rank as ``rank_name``.
    """
    order = F.struct(rank, *ascending_nulls_last_key(*[F.col(c) for c in carry]))
    best = F.min_by(F.struct(rank.alias(rank_name), *[F.col(c) for c in carry]), order).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*carry, rank_name]])
