"""Exact top-k search by tiled matrix products.

Queries and candidates are dealt into blocks of bounded size. Every pair of blocks is one
tile: a task multiplies the two matrices, selects each query's best ``k`` within the tile,
and the lists of a query are then merged as a tree. Adding machines shortens the search,
and no task grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.tables import stored, table
from locusflow.llm.vectors import block_of, merged, searched, usable_vectors


def exact_top_k(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    scale: int = 64,
    tile_rows: int = 16384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest integer inner products.

    Every component ``x`` counts as ``floor(scale * x)``. ``is_query`` is a condition on
    the column ``id``; each query is compared with every row but its own. Ties go to the
    smaller id, and with fewer than ``k`` other rows all of them are listed. Null, empty
    and non-finite vectors take no part; an empty table gives an empty result.
    """
    rows = stored(usable_vectors(vectors, id_col, vector_col), "exact-search")
    count, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, -(-count // tile_rows)), max(1, -(-asked // tile_rows))
    candidates = rows.withColumn("part", block_of("id", shards)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    )
    queries = rows.where(is_query).withColumn("query_block", block_of("id", blocks)).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")))
    )
    return merged(searched(candidates, queries, k, scale), shards, k, "bigint")


def run_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all embeddings."""
    return exact_top_k(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
