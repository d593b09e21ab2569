"""Phrases whose words occur together more often than apart, mined after Toivonen.

A phrase can only be frequent if the phrases inside it are. A sample of the documents proposes
frequent phrases. A pass over all documents then counts these exactly, and with them their
border: every other phrase whose inner phrases are all proposed. Where a phrase of the border
turns out frequent, the proposals were incomplete; it joins them, and another pass counts the
phrases this adds to the border. Once no pass finds a new one, all frequent phrases are known.

The proposals reach the tasks as a bit map of hashed phrases. Two phrases that share a bit only
make a pass count more than it needs, so results don't depend on the map's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import stored, table
from locusflow.llm.words import blocks, joined, mixed, span_hashes, word_spans

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _longer(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases made of the phrases ``keys`` and one more word each."""
    return mixed(keys * _FACTOR + last)


class Proposals:
    """The phrases held frequent so far, as a bit map of their keys."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(8 * len(bits) - 1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self.mask
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def with_phrases(self, phrases: DataFrame) -> Proposals:
        """These proposals and the column ``phrase`` of ``phrases``."""
        mask = self.mask

        def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = batch["phrase"].offsets.to_numpy().astype(np.int64)
                words, sizes = batch["phrase"].values.to_numpy().view(np.uint64), np.diff(edges)
                keys = words[edges[:-1]]
                for i in range(1, int(sizes.max(initial=0))):
                    longer = np.flatnonzero(sizes > i)
                    keys[longer] = _longer(keys[longer], words[edges[longer] + i])
                yield pa.RecordBatch.from_arrays([pa.array((keys & mask).astype(np.int64))], ["at"])

        at = phrases.select("phrase").mapInArrow(positions, "at bigint")
        # Bits meet in words of 64 before they reach the driver: at most the map's own size.
        found = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 AS int)))").alias("bits"))
        found, bits = found.toArrow(), self.bits.copy()
        bits.view("<i8")[found["word"].to_numpy()] |= found["bits"].to_numpy()
        return Proposals(bits)


def _counts(max_words: int, known: Proposals | None, counted: Proposals | None) -> Callable:
    """Phrases of the texts of a task with their number of occurrences, block by block.

    Counts phrases of which both parts that lack one end word are in ``known`` (if None, all
    phrases), without those for which the same holds in ``counted``.
    """

    def wanted(keys: np.ndarray) -> np.ndarray:
        if known is None:
            return np.ones(max(0, len(keys) - 1), bool)
        found = known.has(keys)
        found = found[:-1] & found[1:]
        if counted is not None:
            earlier = counted.has(keys)
            found &= ~(earlier[:-1] & earlier[1:])
        return found

    def rows(phrases: list[np.ndarray], count: np.ndarray, groups: pa.Array | None = None, words: pa.Array | None = None) -> pa.RecordBatch:
        n, size = len(count), len(phrases)
        flat = np.stack(phrases, axis=1).ravel().view(np.int64) if size else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), pa.array(flat))
        empty = pa.nulls(n, pa.string())
        return pa.RecordBatch.from_arrays(
            [lists, groups if groups is not None else empty, words if words is not None else empty, pa.array(count, pa.int64())],
            ["phrase", "group", "word", "f"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks((text.as_py() for text in batch["text"]), 5 << 20):
                data, starts = joined(texts, lower=True)
                begin, length, text = word_spans(data, starts, _GAP)
                if not len(begin):
                    continue
                piece = np.cumsum(_BREAK[data], dtype=np.int32)[begin]
                # The words of one group of texts are other words than those of another.
                kind = batch["kind"].slice(first, len(texts)).to_numpy().view(np.uint64)
                words = mixed(span_hashes(data, begin, length) + kind[text] * _FACTOR)
                group = batch["group"].slice(first, len(texts))
                if counted is None:
                    sizes = np.bincount(text, minlength=len(texts))
                    yield rows([], sizes, groups=group.cast(pa.string()))
                    _, at, found = np.unique(words, return_index=True, return_counts=True)
                    raw = data.tobytes()
                    spelled = [raw[a:b].decode("utf-8", "replace") for a, b in zip(begin[at].tolist(), (begin[at] + length[at]).tolist())]
                    yield rows([words[at]], found, group.take(pa.array(text[at])).cast(pa.string()), pa.array(spelled, pa.string()))
                keys = words
                for size in range(2, max_words + 1):
                    if len(keys) < 2:
                        break
                    places = np.flatnonzero(wanted(keys) & (piece[size - 1 :] == piece[: len(piece) - size + 1]))
                    keys = _longer(keys[:-1], words[size - 1 :])
                    _, at, found = np.unique(keys[places], return_index=True, return_counts=True)
                    at = places[at]
                    yield rows([words[at + i] for i in range(size)], found)

    return count


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, sample_share: float, map_bits: int, group_col: str, text_col: str
) -> DataFrame:
    """``(phrase, group, word, f)``: the words and phrases found ``min_count`` times or more.

    ``phrase`` holds a key for each word; ``group`` and ``word`` are given for single words. The
    empty phrase stands for the number of all words of a group.
    """
    if max_words < 2:
        raise ValueError(f"max_words must be 2 or more, not {max_words}")
    group = F.coalesce(F.col(f"`{group_col}`").cast("string"), F.lit("und"))
    rows = docs.select(group.alias("group"), F.xxhash64(group).alias("kind"), F.col(f"`{text_col}`").alias("text"))

    def counted_phrases(part: DataFrame, least: int, longest: int, *proposals: Proposals | None) -> DataFrame:
        counts = part.mapInArrow(_counts(longest, *proposals), "phrase array<bigint>, `group` string, word string, f bigint")
        # Each block's counts are summed already, and most phrases are rare: combining them again
        # before the shuffle would cost memory and save little.
        counts = counts.repartition("phrase").groupBy("phrase", "group", "word").agg(F.sum("f").alias("f"))
        return stored(counts.where((F.col("f") >= least) | (F.size("phrase") == 0)), "phrases")

    inner = F.size("phrase").between(1, max_words - 1)
    proposed = counted_phrases(rows.sample(sample_share, seed=1), max(2, int(min_count * sample_share)), max_words - 1, None, None)
    proposed = proposed.where(inner)
    # About 32 bits a phrase, up to the largest map.
    size = min(map_bits, max(1 << 16, 1 << (32 * proposed.count()).bit_length()))
    known, counted, found = Proposals(np.zeros(size // 8, np.uint8)).with_phrases(proposed), None, []
    while True:
        found.append(counted_phrases(rows, min_count, max_words, known, counted))
        grown = known.with_phrases(found[-1].where(inner))
        if (grown.bits == known.bits).all():
            break
        known, counted = grown, known
    return reduce(DataFrame.unionByName, found)


def collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
    covered_percent: int = 50,
    sample_share: float = 0.1,
    map_bits: int = 1 << 27,
    group_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of every group of texts: ``group_col``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and
    tabs, with A-Z in lower case. Phrases of 2 to ``max_words`` words that occur at least
    ``min_count`` times (``a``) take part. Of all ways to cut a phrase in two parts, which occur
    ``l`` and ``r`` times, the one with the smallest ``1000000 * a * a / (l * r)``, rounded down,
    gives its score. A phrase is left out if a longer one around it occurs at least
    ``covered_percent`` % as often. Equal scores are ordered by ``a``, then by the phrase's bytes.
    ``n`` is the number of all words of the group. A null group is ``und``; null and empty texts
    hold no words. Repeated rows count one by one. ``sample_share`` and ``map_bits`` (a power of
    two) change the cost, never the result.
    """
    frequent = frequent_phrases(docs, min_count, max_words, sample_share, map_bits, group_col, text_col)
    phrases = frequent.where(F.size("phrase") > 1).select("phrase", F.col("f").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cuts = cuts.withColumns({"first": F.slice("phrase", 1, F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.lit(max_words))})
    part = frequent.where(F.size("phrase") > 0)
    cuts = cuts.join(part.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first")
    cuts = cuts.join(part.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest")
    # Whole numbers of up to 38 digits, as the products exceed 64 bits.
    score = F.expr("(1000000 * (CAST(a AS decimal(15)) * CAST(a AS decimal(15)))) div (CAST(l AS decimal(15)) * CAST(r AS decimal(15)))")
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.expr(
        "explode(flatten(transform(sequence(2, size(phrase) - 1), s -> transform(sequence(1, size(phrase) - s + 1), i -> slice(phrase, i, s)))))"
    )
    around = phrases.where(F.size("phrase") > 2).select(inside.alias("phrase"), F.col("a").alias("around"))
    around = around.groupBy("phrase").agg(F.max("around").alias("around"))
    open_ = scored.join(around, "phrase", "left").where(F.expr(f"around IS NULL OR 100 * around < {int(covered_percent)} * a"))

    words = frequent.where(F.size("phrase") == 1).select(F.get("phrase", F.lit(0)).alias("key"), "group", "word")
    spelled = open_.select("*", F.posexplode("phrase").alias("at", "key")).join(words, "key")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    spelled = spelled.groupBy("group", "phrase", "a", "cut").agg(text.alias("text"))
    # A group's phrases are first ranked in parts, so that no task sorts all of them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for keys in (["group", F.pmod(F.xxhash64("text"), F.lit(parts))], ["group"]):
        best_first = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "text")
        spelled = spelled.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    total = frequent.where(F.size("phrase") == 0).groupBy("group").agg(F.sum("f").alias("n"))
    return spelled.join(total, "group").select(
        F.col("group").alias(group_col), F.col("rank").cast("bigint").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of every language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
