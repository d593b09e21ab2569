"""Connected components of a graph given by its edges.

Every round rewires the edges twice: first each node's larger neighbours are attached to
the smallest node around it, then each node and its smaller neighbours are. Chains shrink
by a factor per round, so the number of rounds grows with the logarithm of the longest
chain, and edges never outnumber those of the input. Each round is checkpointed to the
cluster's checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.session import shared_dir


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a sum over them that changes whenever one does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _attached_to_smallest(edges: DataFrame) -> DataFrame:
    """Attach the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_attached(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    moved = edges.join(smallest, F.col("a") == F.col("n")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def linked_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component_id)`` for every node on an edge; the id is the smallest node reachable.

    Edges with a null end are ignored, and so are edges from a node to itself: a node that
    has no other edge is not returned.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = ends.toDF("a", "b", "ok").where("ok").select("a", "b").distinct().checkpoint()
    state = _state(edges)
    while True:
        edges = _smaller_attached(_attached_to_smallest(edges)).checkpoint()
        state, previous = _state(edges), state
        if state == previous:
            break
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component_id"))
    )


def connected_components(links: DataFrame, entity: str, via: str) -> DataFrame:
    """``(entity, component_id, component_size)`` for every entity in ``links``.

    ``links`` holds one row per (entity, value). Entities that share a value are linked to
    the smallest of them, so a value held by ``k`` entities costs ``k - 1`` edges. Entities
    whose values nobody shares form components of their own. ``component_id`` is the
    smallest entity id of the component.
    """
    pairs = links.select(F.col(entity).alias("e"), F.col(via).alias("v"))
    held = pairs.where(F.col("v").isNotNull())
    first = held.groupBy(F.col("v").alias("w")).agg(F.min("e").alias("first"))
    found = linked_components(held.join(first, F.col("v") == F.col("w")), "e", "first")

    labels = pairs.select("e").distinct().join(found, F.col("e") == F.col("node"), "left").select(
        "e", F.coalesce("component_id", "e").alias("component_id")
    )
    # Sizes add up per task before they meet, and one row per component joins back.
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("e").alias(entity), "component_id", F.col("component_size").cast("bigint"))
