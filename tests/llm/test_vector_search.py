"""Vector searches compared with all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from locusflow.llm.exact_search import exact_top_k
from locusflow.llm.forest_search import forest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 8))
    x[50:90] = x[50]  # repeated vectors, so scores tie
    odd = [(1000, None), (1020, [1.0, None] * 4), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8), (1080, []), (1100, [0.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    return x, spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("id", F.lit(1)).withColumn("part", F.lit(2))


def best(ids, scores, own, k):
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own]
    return [(int(ids[i]), scores[i]) for i in order[:k]]


def test_exact_search_over_many_tiles(vectors):
    x, frame = vectors
    whole = np.floor(64 * np.vstack([x.astype(np.float32).astype(float), np.zeros(8)])).astype(int)
    ids = np.r_[np.arange(400), 1100]
    found = exact_top_k(frame, F.col("id") % 20 == 0, k=5, tile_rows=19).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {int(q): best(ids, whole @ w, q, 5) for q, w in zip(ids, whole) if q % 20 == 0}


def test_forest_search_finds_most_neighbours(vectors):
    x, frame = vectors
    x = x.astype(np.float32).astype(float)
    found = forest_neighbours(frame, F.col("id") % 20 == 0, k=10).collect()
    hits = sum((r.vec_id, pytest.approx(r.score)) in best(np.arange(400), x @ x[r.query_id], r.query_id, 10) for r in found)
    assert len(found) == 200 and hits >= 0.9 * 200
    every = forest_neighbours(frame, F.col("id") % 20 == 0, k=10, search_share=1.0, tile_rows=30).collect()
    assert all(r.vec_id == best(np.arange(400), x @ x[r.query_id], r.query_id, 10)[r.rank - 1][0] for r in every if not 50 <= r.query_id < 90)


def test_empty_and_small_tables(vectors):
    _, frame = vectors
    everything = F.col("id") >= 0
    for search in (exact_top_k, forest_neighbours):
        assert search(frame.limit(0), everything).count() == 0
        assert search(frame.where("vec_id < 3"), everything, k=20).count() == 6
