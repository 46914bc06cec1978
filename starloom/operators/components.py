"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.shapes import explode_variants
from starloom.runtime import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``: the lowest reachable node.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. This shrinks any graph by a constant factor, so a chain of n nodes takes about
    log n iterations, each cheaper than the last. Neighbours are aggregated, never collected into
    lists, so node degree is not limited. Each iteration is materialized to shared storage.
    """
    remaining_edges = materialize(
        _normalize_edges(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    )
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        mapping = materialize(
            _choose_representatives(remaining_edges, seed=len(mappings))
        )
        mappings.append(mapping)
        remaining_edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "a", mapping), "b", mapping
                )
            )
        )

    # Compose the mappings in reverse, smallest first, so the full graph is joined only once.
    roots = mappings.pop()
    while mappings:
        roots = _relabel_nodes(mappings.pop(), "into", roots)
    roots = materialize(roots)
    component_ids = roots.groupBy("into").agg(F.min("node").alias("component"))
    return lookup(roots, component_ids, "into").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the representative that it merges ``into``."""
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.least(a, b).alias("best"),
        explode_variants({"node": F.col("a")}, {"node": F.col("b")}),
    )
    return candidates.groupBy("node").agg(
        F.min_by("best.node", "best.hash").alias("into")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, keeping unmapped nodes."""
    labels = mapping.select(F.col("node").alias(column), F.col("into").alias("_next"))
    return (
        lookup(df, labels, column)
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )
