"""Dealing rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no table of shards is
kept. When shards are appended, a key either stays or moves to a new shard, and only the
share of keys moves that the new shards need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import stored, table

# The step of the 64-bit linear congruential generator that draws a key's jumps.
_FACTOR = np.uint64(2862933555777941757)


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    if shards < 1:
        raise ValueError(f"shards must be 1 or more, not {shards}")
    state, out = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state = state * _FACTOR + np.uint64(1)
        # The next number of shards at which the key would move, and to which shard.
        target = ((out[moving] + 1) * (2.0**31 / ((state >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        jumps = target < shards
        moving, state = moving[jumps], state[jumps]
        out[moving] = target[jumps]
    return out


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, a column of any type; a null key has a shard like any other."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashes.to_numpy().view(np.uint64), shards))

    return shard(F.xxhash64(key))


def shard_rows(rows: DataFrame, key_col: str = "doc_id", shards: int = 16, job: str = "sharding") -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Rows with equal keys share a shard, null keys included. Rows are numbered within the task
    that reads them, and each task's numbers then start where those of the tasks before it end,
    so no task holds a whole shard, whatever share of the rows has one key. Slots are fixed in
    the stored result, but another run may deal them differently. Input columns named ``shard`` or
    ``slot`` are replaced. An empty table gives an empty result.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(shards, np.int64)
        for batch in batches:
            shard = batch["shard"].to_numpy()
            # Rows of one shard in their order, numbered on from the batches before.
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            slot = np.empty(len(shard), np.int64)
            slot[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts - taken, counts)
            taken += counts
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(slot)], batch.schema.names)

    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    dealt = rows.select(F.struct(*kept).alias("row"), shard_of(F.col(f"`{key_col}`"), shards).alias("shard"))
    dealt = dealt.select("row", "shard", F.spark_partition_id().alias("task"), F.lit(0).cast("bigint").alias("slot"))
    dealt = stored(dealt.mapInArrow(number, dealt.schema), job)

    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("rows"))
    earlier = earlier.select("shard", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    return dealt.join(earlier, ["shard", "task"]).select("row.*", "shard", (F.col("earlier") + F.col("slot")).alias("slot"))


def write_shards(rows: DataFrame, path: str, key_col: str = "doc_id", shards: int = 16) -> None:
    """Write ``rows`` as Parquet with a folder ``shard=<number>`` for each shard that has rows."""
    rows.withColumn("shard", shard_of(F.col(f"`{key_col}`"), shards)).write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of 16 and the slot of every document, and its shard if there were 17."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_rows(docs.withColumn("grown_shard", shard_of(F.col("doc_id"), 17)))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
