"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document is its set of five-word shingles. Its signature holds the smallest value of each
of 16 hash functions or more, 32 bits apiece; two documents differ in about the share of values by
which their sets differ. The signature is split into five chunks. If two signatures differ
in at most nine values, some chunk differs in at most one (pigeonhole), so every chunk is
indexed once with each of its values left out, and all pairs within nine meet under a key.
That misses 1 in 50,000 pairs that share 85 % of their union. For pairs from 80 % up, signatures
of 20 values may differ in twelve: six chunks of three are indexed so, and one of two as a whole.

Pairs are never passed on one by one. Each task returns only the links that join documents
it hasn't joined yet. The clusters these form hold every possible link; within each, full
shingle sets are compared, and the confirmed links give the final groups. Exact copies of a
set are represented by one document from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.tables import keyed, restored, stored, table
from locusflow.llm.words import blocks, joined, mixed, span_hashes, word_spans
from locusflow.operators.components import linked_components

SHINGLE = 5
# By the least percentage: sizes of the chunks with a value left out, and of one used whole.
CHUNKS = {85: ((4, 3, 3, 3, 3), 0), 80: ((3, 3, 3, 3, 3, 3), 2)}
_U = np.uint64
_ODD = np.random.default_rng(3).integers(1, 2**63, 512, dtype=np.uint64) | _U(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data, starts = joined(texts, lower=True)
    begin, length, _ = word_spans(data, starts)
    words = span_hashes(data, begin, length)
    edges = np.searchsorted(begin, starts).tolist()
    runs = words[: max(0, len(words) - SHINGLE + 1)].copy()
    for k in range(1, SHINGLE):
        runs += words[k : k + len(runs)] * _ODD[k]
    runs = mixed(runs)
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a : b - SHINGLE + 1]))
        elif b > a:
            out.append(mixed(np.array([(words[a:b] * _ODD[8 : 8 + b - a]).sum() + _U(b - a)])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], values: int, bits: int) -> np.ndarray:
    """The smallest hash of each of ``values`` functions per non-empty set, cut to ``bits`` bits."""
    flat = np.concatenate(sets)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])][:-1]
    kind = {8: np.uint8, 32: np.uint32}[bits]
    out = np.empty((len(sets), values), kind)
    for i in range(values):
        least = np.minimum.reduceat(flat * _ODD[i + 16] ^ (flat >> _U(31)), starts)
        out[:, i] = mixed(least).astype(kind)
    return out


def chunk_keys(signature: np.ndarray, chunks: tuple[int, ...], whole: int) -> np.ndarray:
    """For each chunk and each value left out of it, a hash of the chunk's other values.

    The last ``whole`` values, if any, are one more chunk, hashed with none left out.
    """
    keys, at = [], 0
    for size in (*chunks, *([whole] if whole else [])):
        end = at + size
        # Past the chunk's end stands no value, so none is left out.
        for gone in [end] if end > sum(chunks) else range(at, end):
            key = np.full(len(signature), gone + 1, np.uint64)
            for i in range(at, at + size):
                if i != gone:
                    key = mixed(key * _ODD[0] + signature[:, i])
            keys.append(key)
        at += size
    return np.stack(keys, axis=1)


def _sketch(chunks: tuple[int, ...], whole: int) -> Callable:
    """Signatures and keys of the texts of a task."""
    values = sum(chunks) + whole

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist(), 4 << 20):
                sets = shingle_sets(texts)
                n = np.array([len(s) for s in sets])
                full = np.flatnonzero(n)
                signature = np.zeros((len(sets), values), np.uint32)
                if len(full):
                    signature[full] = signatures([sets[i] for i in full], values, 32)
                sums = [np.array([int(f(s).sum()) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s, mixed)]
                keys = chunk_keys(signature, chunks, whole).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(first, len(texts)),
                        pa.array(n, pa.int64()),
                        *map(pa.array, sums),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel())),
                    ],
                    ["doc", "n", "sum1", "sum2", "signature", "keys"],
                )

    return sketch


class _Forest:
    """Documents joined so far in one task; ``join`` tells whether a link joined two trees."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.up
        while (above := up.setdefault(x, x)) != x:
            up[x] = up[above]
            x = up[x]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def _within(signature: np.ndarray, most: int, strip: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows ``(earlier, later)`` that differ in at most ``most`` values."""
    for at in range(0, len(signature), strip):
        rows = signature[at : at + strip]
        different = np.zeros((len(rows), len(signature) - at), np.int16)
        for value in range(signature.shape[1]):
            different += rows[:, value, None] != signature[None, at:, value]
        a, b = np.nonzero(different <= most)
        later = b > a
        yield a[later] + at, b[later] + at


def _alike_signatures(most: int) -> Callable:
    """Links between documents whose signatures differ in at most ``most`` values."""

    def links(docs: np.ndarray, data: list[bytes], forest: _Forest) -> Iterator[tuple[int, int]]:
        signature = np.frombuffer(b"".join(data), np.uint32).reshape(len(docs), -1)
        for a, b in _within(signature, most):
            for x, y in zip(docs[a].tolist(), docs[b].tolist()):
                if forest.join(x, y):
                    yield x, y

    return links


def _alike_sets(percent: int) -> Callable:
    """Links between documents whose sets share ``percent`` of their union."""

    def links(docs: np.ndarray, data: list[bytes], forest: _Forest) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(d, np.uint64) for d in data]
        size = np.array([len(s) for s in sets])
        if len(docs) > 16:
            # 256 values tell most unlike pairs apart; the bound lies five deviations out.
            share = 1 - percent / 100
            pairs = _within(signatures(sets, 256, 8), int(256 * share + 5 * np.sqrt(256 * share * (1 - share))) + 1)
        else:
            pairs = iter([np.triu_indices(len(docs), 1)])
        for a, b in pairs:
            near = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            for i, j in zip(a[near].tolist(), b[near].tolist()):
                x, y = int(docs[i]), int(docs[j])
                if forest.root(x) == forest.root(y):
                    continue
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared) and forest.join(x, y):
                    yield x, y

    return links


def _group_links(rows: DataFrame, links: Callable) -> DataFrame:
    """``(a, b)``: the links found within each group of ``(group, part, other, doc, data)``.

    Groups are streamed in order, so small ones cost no call each. ``part`` and ``other`` name
    one tile of a group that was split for its size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, held = _Forest(), []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            edges = bounds(rows)
            # The last group may go on in the next batch.
            held = rows.slice(edges[-2]).to_batches() if len(rows) else held
            yield from find(rows, edges[:-1], forest)
        if held:
            rows = pa.Table.from_batches(held)
            yield from find(rows, bounds(rows), forest)

    def bounds(rows: pa.Table) -> np.ndarray:
        names = np.column_stack([rows[c].to_numpy() for c in ("group", "part", "other")])
        return np.r_[0, np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1, len(names)]

    def find(rows: pa.Table, edges: np.ndarray, forest: _Forest) -> Iterator[pa.RecordBatch]:
        docs, data, found = rows["doc"].to_numpy(), rows["data"], []
        several = np.flatnonzero(np.diff(edges) > 1)
        for a, b in zip(edges[several].tolist(), edges[several + 1].tolist()):
            found += links(docs[a:b], data.slice(a, b - a).to_pylist(), forest)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found]), pa.array([y for _, y in found])], ["a", "b"])

    tiles = rows.repartition("group", "part", "other").sortWithinPartitions("group", "part", "other")
    return tiles.select("group", "part", "other", "doc", "data").mapInArrow(run, "a bigint, b bigint")


def _tiled(rows: DataFrame) -> DataFrame:
    """Deal a group with ``splits`` above 1 into tiles that each pair two of its parts."""
    own = F.pmod(F.xxhash64("doc"), F.col("splits"))
    rows = rows.withColumns({"own": own, "with": F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("splits") - 1))})
    return rows.withColumns({"part": F.least("own", "with"), "other": F.greatest("own", "with")})


def near_duplicate_groups(
    docs: DataFrame, percent: int = 85, tile_rows: int = 4096, tile_shingles: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc, n, component_id)`` for every row of ``docs``.

    Documents whose sets share at least ``percent`` (80 or more) of their union are linked,
    and ``component_id`` is the smallest id reachable through links. ``n`` is the size of the
    set. Words are compared with A-Z in lower case. A null text or one without words has an
    empty set and stands alone, as does a row without an id; rows that repeat an id are one
    document. Ids are whole numbers.
    """
    if percent < min(CHUNKS):
        raise ValueError(f"percent must be {min(CHUNKS)} or more, not {percent}")
    chunks, whole = CHUNKS[max(p for p in CHUNKS if p <= percent)]
    most = 2 * len(chunks) - 1 + (whole > 0)
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    schema = "doc bigint, n bigint, sum1 bigint, sum2 bigint, signature binary, keys array<bigint>"
    sketches = stored(rows.mapInArrow(_sketch(chunks, whole), schema), "near-duplicates")
    same_set = ["n", "sum1", "sum2"]
    linkable = sketches.where((F.col("n") > 0) & F.col("doc").isNotNull())
    first = stored(
        linkable.groupBy(*same_set).agg(F.min("doc").alias("first"), F.min_by("signature", "doc").alias("data"), F.min_by("keys", "doc").alias("keys")),
        "near-duplicates",
    )

    shared = first.select(F.explode("keys").alias("group")).groupBy("group").count().where("count > 1")
    shared = shared.select("group", F.ceil(F.col("count") / tile_rows).alias("splits"))
    buckets = first.select(F.col("first").alias("doc"), "data", F.explode("keys").alias("group")).join(shared, "group")
    maybe = linked_components(_group_links(_tiled(buckets), _alike_signatures(most)), "a", "b")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch["text"].to_pylist(), 4 << 20):
                found = pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(at, len(texts)) for c in ("group", "doc")), found], ["group", "doc", "data"])

    clustered = rows.join(maybe.select(F.col("node").alias("doc"), F.col("component_id").alias("group")), "doc")
    full = stored(clustered.select("group", "doc", "text").mapInArrow(sets, "group bigint, doc bigint, data binary"), "near-duplicates")
    weight = full.groupBy("group").agg(F.ceil(F.sum(F.length("data")) / (8 * tile_shingles)).alias("splits"))
    links = linked_components(_group_links(_tiled(full.join(weight, "group")), _alike_sets(percent)), "a", "b")

    final = first.select(*same_set, "first").join(links, F.col("first") == F.col("node"), "left")
    final = final.select(*same_set, F.coalesce("component_id", "first").alias("component_id"))
    return sketches.select("doc", *same_set).join(final, same_set, "left").select(
        "doc", "n", F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("component_id")).otherwise(F.col("doc")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Rows that share an id but not the text are told apart. Rows without an id or words stay.
    """
    rows = keyed(docs, id_col, text_col)
    rows = rows.withColumn("row", F.when(F.col("doc").isNotNull(), F.xxhash64("doc", "text")))
    groups = near_duplicate_groups(rows, id_col="row", text_col="text", **settings).where("n > 0 AND doc IS NOT NULL")
    groups = groups.groupBy(F.col("doc").alias("row")).agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
    groups = stored(groups, "near-duplicates")
    shared = groups.groupBy("group").agg(F.sum("copies").alias("size")).where("size > 1").select("group")
    several = groups.join(shared, "group")
    members = several.join(rows.select("row", "doc").distinct(), "row")
    first = members.groupBy("group").agg(F.min(F.struct("doc", "row"))["row"].alias("first"))
    fates = stored(several.join(first, "group").select("row", "copies", (F.col("row") == F.col("first")).alias("stays")), "near-duplicates")

    kept = rows.join(fates.where("NOT stays OR copies > 1").select("row"), "row", "left_anti")
    copied = fates.where("stays AND copies > 1").select("row")
    if not copied.isEmpty():
        kept = kept.unionByName(rows.join(copied, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select(*restored(docs, text_col))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", (F.col("doc") == F.col("component_id")).alias("kept")
    )
