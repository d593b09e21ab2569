"""Packing documents into training sequences of a fixed number of tokens.

Only lengths matter for how well documents fit, so the packing is solved on the histogram
of lengths, which has at most as many rows as a sequence has tokens. The configuration
linear program (how often to use each way of filling a sequence) is solved by multiplicative
weights: lengths that are still poorly covered grow dear, and a knapsack dynamic program
finds the most valuable way to fill one more sequence. The solution is rounded down, what
remains is packed best-fit, and Spark then deals the documents of each length to the places
for that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.llm.subwords import subwords
from locusflow.llm.tables import stored, table
from locusflow.llm.words import blocks


def fractional_packing(counts: np.ndarray, rounds: int = 300, rate: float = 0.4) -> dict[tuple[int, ...], float]:
    """Ways to fill a sequence and how often to use each, covering ``counts`` of every length.

    ``counts[n]`` pieces have length ``n``; the capacity is ``len(counts) - 1``.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered, price = np.zeros(capacity + 1), np.zeros(capacity + 1)
    used: dict[tuple[int, ...], float] = {}
    for _ in range(rounds if len(lengths) else 0):
        # Long pieces start dearer: length over capacity is close to the best prices.
        lag = covered[lengths] / counts[lengths]
        price[lengths] = lengths * np.exp(-rate * (lag - lag.min()))
        best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
        for room in range(1, capacity + 1):
            # Longest piece first, so that of equal values the one with long pieces wins.
            value = best[:room] + price[room:0:-1]
            pick = int(value.argmax())
            best[room], last[room] = (value[pick], room - pick) if value[pick] > best[room - 1] else (best[room - 1], 0)
        way, room = [], capacity
        while room:
            way.append(int(last[room])) if last[room] else None
            room -= last[room] or 1
        kinds, times = np.unique(way, return_counts=True)
        step = float((counts[kinds] / times).min())
        covered[kinds] += step * times
        key = tuple(sorted(way, reverse=True))
        used[key] = used.get(key, 0.0) + step
    # Scaled so that no length is covered more often than it occurs.
    scale = float((covered[lengths] / counts[lengths]).max()) if len(lengths) else 1.0
    return {way: times / scale for way, times in used.items()}


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in one sequence, number of such sequences)`` that hold exactly ``counts``."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(way: tuple[int, ...], most: int) -> None:
        kinds, times = np.unique(way, return_counts=True)
        n = min(most, int((left[kinds] // times).min()))
        if n > 0:
            left[kinds] -= n * times
            plan.append((way, n))

    for way, times in sorted(fractional_packing(counts).items(), key=lambda x: -x[1]):
        use(way, int(times))
    while left.any():
        # The longest piece left, then whatever lengths left fill the rest best.
        longest = int(np.flatnonzero(left)[-1])
        way, spare = [longest], left.copy()
        spare[longest] -= 1
        room = len(counts) - 1 - longest
        while room:
            fits = np.flatnonzero(spare[: room + 1])
            if not len(fits):
                break
            # A pair that fills the room exactly beats the longest single piece.
            pairs = fits[spare[room - fits] > (2 * fits == room)] if room not in fits else fits[-1:]
            pick = int(pairs[-1]) if len(pairs) else int(fits[-1])
            way.append(pick)
            spare[pick] -= 1
            room -= pick
        use(tuple(way), int(left.sum()))
    return plan


class Places:
    """The places of a plan, looked up by a piece's length and its number within that length."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        keys, first, offsets, taken, sequence = [], [], [], {}, 0
        for way, copies in plan:
            offset = 0
            for length in way:
                start = taken.get(length, 0)
                keys.append((length << 48) + start)
                first.append(sequence - start)
                offsets.append(offset)
                taken[length] = start + copies
                offset += length
            sequence += copies
        order = np.argsort(keys)
        self.keys = np.array(keys, np.int64)[order]
        self.first, self.offsets = np.array(first, np.int64)[order], np.array(offsets, np.int64)[order]

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.keys, (length.astype(np.int64) << 48) + number, side="right") - 1
        return self.first[at] + number, self.offsets[at]


_PIECES = "doc {doc}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Every document as pieces of at most ``capacity`` token ids; the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords(tokenizer_dir)
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist(), 2 << 20):
                ids, begin = encoder.encode(texts)
                # Each text's ids with the end mark behind them.
                ids = np.insert(ids, begin[1:], end_id).astype("<u4")
                begin = begin + np.arange(len(begin))
                sizes = np.diff(begin)
                n = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(texts)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                head = sizes - (n - 1) * capacity
                start = np.where(piece > 0, head[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[doc])
                edges = np.r_[begin[doc] + start, len(ids)]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].take(pa.array(doc + first)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view("<i4"))),
                    ],
                    ["doc", "piece", "start", "length", "ids_crc32", "ids"],
                )

    rows = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(cut, _PIECES.format(doc=dict(rows.dtypes)["doc"]))


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    capacity: int = 1024,
    end_id: int = 2,
    group_rows: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` as token pieces with a place each: ``sequence_id`` and ``offset``.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the little-endian
    32-bit ids), ``ids``, ``sequence_id``, ``offset``. ``tokenizer_dir`` holds the vocabulary.
    Every document ends with ``end_id``, so a null or empty text is one token. Rows that
    repeat an id are packed one by one. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizer_dir, end_id, id_col, text_col), "packing")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = Places(packing_plan(counts))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Numbers within a length: counted per group of rows first, so that a length that most
    # pieces share is numbered by many tasks.
    groups = F.split(F.lit(",".join(str(-(-n // group_rows) or 1) for n in counts.tolist())), ",").cast("array<bigint>")
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc", "piece", "ids_crc32"), F.get(groups, F.col("length").cast("int"))))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("length", "part").orderBy("doc", "piece")
    numbered = grouped.withColumn("number", F.row_number().over(within)).join(starts, ["length", "part"])
    placed = numbered.withColumn("place", place("length", F.col("earlier") + F.col("number") - 1))
    return placed.select(
        F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset"
    )


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")
