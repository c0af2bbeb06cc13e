"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from kerbwatch.runtime import checkpoint

MAX_LOCAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, last_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edge list with its ``component``'s representative.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then drops
    self-loops. The rank is a hash reseeded every other iteration, so a star contracts in two
    iterations and a chain in logarithmically many. Neighbours are aggregated before the shuffle and
    join inputs are checkpointed, so adaptive query execution can split the skewed partition of a
    high-degree node. Once at most ``last_links`` edges remain, a single-partition union-find
    replaces the remaining iterations.
    """
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    while not mappings or edges.count() > last_links:
        mappings.append(
            checkpoint(_find_min_neighbours(edges, seed=len(mappings) // 2))
        )
        edges = checkpoint(
            edges.join(mappings[-1].toDF("a", "x"), "a")
            .join(mappings[-1].toDF("b", "y"), "b")
            .filter(col("x") != col("y"))
            .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
            .distinct()
        )
    labels = (
        edges.coalesce(1)
        .mapInArrow(_resolve_roots, edges.schema)
        .toDF("node", "component")
    )
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), column_name).alias("rank"),
            col(column_name).alias("node"),
        )

    min_endpoint = least(rank_node("a"), rank_node("b")).alias("first")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges and emit a ``(node, root)`` row for every node."""
    parents = {}

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema
        )
