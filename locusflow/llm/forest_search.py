"""Approximate nearest neighbours through a forest of random-projection trees.

Each tree halves the space again and again along the difference of two random vectors.
A query walks all trees together: the leaves of the whole forest stand in one priority
queue, ordered by how far the query lies on the wrong side of the cuts above them, and
the nearest ones are opened until the search budget is spent. The candidates in the opened
leaves are then ranked by their exact inner product.

Largest inner products are nearest neighbours once every vector gets one more component
that brings it to a common length, so vectors of different lengths are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.tables import bounded_sample, stored, table
from locusflow.llm.vectors import block_of, matrix, merged, searched, usable_vectors


class Forest:
    """The cuts of all trees; node 1 is a tree's root and ``2n``, ``2n + 1`` its halves."""

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int):
        self.longest, self.depth, self.trees = longest, depth, trees
        rng = np.random.default_rng(seed)
        points = self.lifted(sample)
        self.normals = np.zeros((trees, 2**depth, points.shape[1]))
        self.cuts = np.zeros((trees, 2**depth))
        for tree in range(trees):
            node = np.ones(len(points), int)
            for n in range(1, 2**depth):
                inside = points[node == n]
                across = np.zeros(points.shape[1])
                if len(inside):
                    a, b = rng.integers(len(inside), size=2)
                    across = inside[a] - inside[b]
                if not across.any():
                    across = rng.standard_normal(points.shape[1])
                across /= np.linalg.norm(across)
                self.normals[tree, n] = across
                if len(inside):
                    side = inside @ across
                    self.cuts[tree, n] = np.median(side)
                    node[node == n] = 2 * n + (side > self.cuts[tree, n])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings each to the longest one's length."""
        rest = np.sqrt(np.maximum(0.0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered across the forest."""
        points, out = self.lifted(vectors), []
        for tree in range(self.trees):
            node = np.ones(len(points), int)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", points, self.normals[tree, node])
                node = 2 * node + (side > self.cuts[tree, node])
            out.append(node - 2**self.depth + tree * 2**self.depth)
        return np.column_stack(out)

    def opened(self, queries: np.ndarray, budget: int) -> np.ndarray:
        """The first ``budget`` leaves of the forest that the shared queue yields per query.

        A leaf's priority is the smallest margin on its path. It never exceeds that of the
        nodes above it, so taking the best leaves equals popping the queue one by one.
        """
        points = np.column_stack([queries, np.zeros(len(queries))])
        queue = []
        for tree in range(self.trees):
            priority = np.full((len(points), 1), np.inf)
            for level in range(self.depth):
                nodes = np.arange(2**level, 2 ** (level + 1))
                margin = points @ self.normals[tree, nodes].T - self.cuts[tree, nodes]
                both = np.stack([np.minimum(priority, -margin), np.minimum(priority, margin)], axis=2)
                priority = both.reshape(len(points), -1)
            queue.append(priority)
        return np.argsort(-np.concatenate(queue, axis=1), axis=1, kind="stable")[:, :budget]


def _with_leaves(leaves) -> object:
    """A function that repeats each row once for every leaf that ``leaves`` names for it."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                named = leaves(matrix(pa.chunked_array([rows["v"]])))
                again = rows.take(pa.array(np.repeat(np.arange(len(named)), named.shape[1])))
                yield pa.RecordBatch.from_arrays([again["id"], again["v"], pa.array(named.ravel().astype(np.int64))], ["id", "v", "leaf"])

    return expand


def forest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    trees: int = 8,
    depth: int = 5,
    search_share: float = 0.17,
    sample_rows: int = 20000,
    tile_rows: int = 16384,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found, by inner product.

    The cuts are fitted on at most ``sample_rows`` vectors; every vector is indexed. Each
    query opens ``search_share`` of the forest's leaves: more leaves find more of the true
    neighbours and cost more. ``is_query`` is a condition on the column ``id``. Ties go to
    the smaller id. Null, empty, zero and non-finite vectors take no part. A leaf of many
    equal vectors is searched in several tiles. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("v", lambda x: x != 0))
    rows = stored(usable, "forest-search")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    count, asked, longest = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1)), F.max(norm)).first()
    if longest is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = bounded_sample(rows, "id", sample_rows).select("v").toArrow()
    # Small tables get fewer cuts, so that a leaf holds more than the neighbours wanted.
    depth = max(0, min(depth, int(np.log2(max(1.0, count / (2 * k))))))
    forest = Forest(matrix(sample["v"]), longest, trees, depth, seed)
    budget = max(1, round(search_share * trees * 2**depth))

    schema = "id bigint, v array<double>, leaf bigint"
    indexed = rows.mapInArrow(_with_leaves(forest.leaves), schema)
    asking = rows.where(is_query).mapInArrow(_with_leaves(lambda q: forest.opened(q, budget)), schema)

    # At most trees * 2**depth rows: the size of each leaf, for splitting the large ones.
    sizes = indexed.groupBy("leaf").count().collect()
    splits = {r["leaf"]: -(-r["count"] // tile_rows) for r in sizes}
    most = max(splits.values())
    of_leaf = F.array(*[F.lit(splits.get(leaf, 1)) for leaf in range(trees * 2**depth)])[F.col("leaf").cast("int")]
    blocks = max(1, -(-asked // tile_rows))

    def numbers(count) -> object:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), (count - 1).cast("bigint")))

    candidates = indexed.withColumn("part", F.col("leaf") * most + F.pmod(F.xxhash64("id"), of_leaf)).withColumn(
        "query_block", numbers(F.lit(blocks))
    )
    queries = asking.withColumn("query_block", block_of("id", blocks)).withColumn("split", numbers(of_leaf))
    queries = queries.withColumn("part", F.col("leaf") * most + F.col("split")).drop("split")
    hits = searched(candidates, queries, k, None)
    return merged(hits, trees * 2**depth * most, k, "double")


def run_forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return forest_neighbours(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
