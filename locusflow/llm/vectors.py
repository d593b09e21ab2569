"""Vector rows, and the search of one tile of them by a matrix product.

A tile pairs a bounded block of queries with a bounded block of candidates. Its task
multiplies the two matrices and keeps each query's best candidates, so a search passes
on ``k`` rows per query and tile and never a row per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HITS = "query_id bigint, vec_id bigint, score {score}, query_block bigint, part bigint"
RANKED = "query_id bigint, rank int, vec_id bigint, score {score}"
_STRIP = 128  # queries multiplied at a time, which bounds the score matrix


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v array<double>)``: one finite vector per id.

    Left out are rows without an id, vectors that are null or empty or hold a null or
    non-finite component, and vectors whose length is not the table's most common one.
    An id that occurs twice keeps its smallest vector.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0) & finite)
    )
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    return rows.where(F.size("v") == length).groupBy("id").agg(F.min("v").alias("v"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The list column as a two-dimensional array."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _integers(x: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``, as doubles while every inner product stays exact in them."""
    whole = np.floor(scale * x)
    small = np.abs(whole).max(initial=0.0) ** 2 * whole.shape[1] < 2**53
    return whole if small else whole.astype(np.int64)


def _tile_search(k: int, scale: int | None):
    """A function of (key, candidates, queries) that returns each query's best ``k``.

    With ``scale``, components become ``floor(scale * x)`` and scores are exact integers;
    without, scores are double inner products, summed in one fixed order so that equal
    vectors get equal scores. Ties go to the smaller id; a query never finds itself.
    """

    def search(key: tuple, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        part, query_block = key[0].as_py(), key[1].as_py()
        if not candidates.num_rows or not queries.num_rows:
            number = pa.int64()
            score_type = pa.float64() if scale is None else number
            fields = [("query_id", number), ("vec_id", number), ("score", score_type), ("query_block", number), ("part", number)]
            return pa.schema(fields).empty_table()
        ids = candidates["id"].to_numpy()
        order = np.argsort(ids)
        ids, base = ids[order], matrix(candidates["v"])[order]
        asked, wanted = queries["asked"].to_numpy(), matrix(queries["vector"])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if scale is not None:
            base, wanted = _integers(base, scale), _integers(wanted, scale)
            if base.dtype != wanted.dtype:
                base, wanted = base.astype(np.int64), wanted.astype(np.int64)
        # Rounding differs between positions of a product; this covers the difference.
        slack = 0.0 if scale is not None else 1e-12
        for at in range(0, len(asked), _STRIP):
            block = wanted[at : at + _STRIP]
            scores = block @ base.T
            # One more than k, as a query's own row may stand among its best.
            cuts = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(block), -np.inf)
            for query, vector, row, cut in zip(asked[at:], block, scores, cuts):
                near = np.flatnonzero(row >= cut - slack * max(1.0, abs(cut))) if np.isfinite(cut) else np.arange(len(ids))
                near = near[ids[near] != query]
                exact = row[near] if scale is not None else (base[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), query), ids[near[best]], exact[best]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({
            "query_id": query_id.astype(np.int64),
            "vec_id": vec_id.astype(np.int64),
            "score": score.astype(np.float64 if scale is None else np.int64),
            "query_block": np.full(len(score), query_block, np.int64),
            "part": np.full(len(score), part, np.int64),
        })

    return search


def searched(candidates: DataFrame, queries: DataFrame, k: int, scale: int | None) -> DataFrame:
    """The hits of all tiles: both sides hold ``id, v, part, query_block``."""
    # New names, as both sides may stem from one table.
    asked = queries.select(
        F.col("id").alias("asked"), F.col("v").alias("vector"), F.col("part").alias("p"), F.col("query_block").alias("b")
    )
    return (
        candidates.groupBy("part", "query_block")
        .cogroup(asked.groupBy("p", "b"))
        .applyInArrow(_tile_search(k, scale), HITS.format(score="double" if scale is None else "bigint"))
    )


def _best(hits: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best distinct hits and their ranks."""
    query, vec, score = (hits[c].to_numpy() for c in ("query_id", "vec_id", "score"))
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    if len(query):
        # Equal hits have equal scores, so they now stand side by side.
        fresh = np.r_[True, (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])]
        query, vec, score = query[fresh], vec[fresh], score[fresh]
    first = np.searchsorted(query, query)
    rank = np.arange(len(query)) - first + 1
    keep = rank <= k
    return query[keep], vec[keep], score[keep], rank[keep]


def merged(hits: DataFrame, parts: int, k: int, kind: str, fan_in: int = 16) -> DataFrame:
    """Merge the top lists of ``parts`` parts as a tree, ``fan_in`` lists at a time.

    Each step joins the lists of neighbouring parts per block of queries, so no task ever
    holds more than ``fan_in`` lists of ``k`` hits for its queries.
    """

    def step(key: tuple, table: pa.Table) -> pa.Table:
        query, vec, score, _ = _best(table, k)
        return pa.table({
            "query_id": query, "vec_id": vec, "score": score,
            "query_block": np.full(len(query), key[0].as_py(), np.int64),
            "part": np.full(len(query), key[1].as_py(), np.int64),
        })

    def last(table: pa.Table) -> pa.Table:
        query, vec, score, rank = _best(table, k)
        return pa.table({"query_id": query, "rank": rank.astype(np.int32), "vec_id": vec, "score": score})

    while parts > fan_in:
        hits = hits.withColumn("part", F.floor(F.col("part") / fan_in)).groupBy("query_block", "part").applyInArrow(
            step, HITS.format(score=kind)
        )
        parts = -(-parts // fan_in)
    return hits.groupBy("query_block").applyInArrow(last, RANKED.format(score=kind))


def block_of(id_col: str, blocks: int):
    """The number of the block, from 0, that an id belongs to."""
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("bigint")
