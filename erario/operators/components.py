"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import materialize, materialize_with_size

_PASSES_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (columns ``a``, ``b``) with its ``component``, identified by a member node.

    Nodes with only self-loops are excluded. The graph is contracted until no edges remain: each node is mapped to
    the node with the smallest hash among itself and its neighbours. Each seed is reused for a few passes, enough to
    fully contract a star. Each new seed removes a constant fraction of the nodes in expectation, so even a long chain
    takes a logarithmic number of passes, over ever fewer edges (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The neighbours of a high-degree node are only aggregated, never collected or paired.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(
            _min_hash_neighbours(edges, seed=len(mappings) // _PASSES_PER_HASH)
        )
        mappings.append(mapping)
        for end in ("a", "b"):
            edges = (
                edges.join(mapping.withColumnRenamed("node", end), end)
                .drop(end)
                .withColumnRenamed("component", end)
            )
        edges = _deduplicate_edges(edges)

    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        joined = mapping.join(final_labels, "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_size(canonical_edges.distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_ends = (
        F.struct(F.xxhash64(end, F.lit(seed)).alias("hash"), F.col(end).alias("id"))
        for end in ("a", "b")
    )
    min_hash_end = F.least(*hashed_ends)
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_end.alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["id"].alias("component"))
