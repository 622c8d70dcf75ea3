"""Graph algorithms whose iteration count grows logarithmically with path length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import SERIAL_CLAIMS
from pitwall.sources.scratch import IterationScratch, materialize


def find_roots(forest: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth`, given rows of `node` and `parent` (null for a root).

    Uses pointer jumping: each iteration points every unfinished node at its current ancestor's target.
    """
    paths = materialize(
        forest.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS done",
        )
    )
    iterations = IterationScratch(forest.sparkSession)
    while not (unfinished := paths.filter("NOT done")).isEmpty():
        ancestors = paths.toDF("root", "further", "further_depth", "further_done")
        extended_paths = unfinished.join(ancestors, "root").selectExpr(
            "node", "further", "depth + further_depth", "further_done"
        )
        with iterations.next():
            paths = materialize(paths.filter("done").union(extended_paths))
    return paths.drop("done")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given edges between `a` and `b`.

    The minimum nodes themselves are omitted. Each task first contracts a bounded partition of the edges
    into stars. Then the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), alternate. Each step is an aggregation and a join, so the neighbours
    of a high-degree node are never collected in one place.
    """
    input_edges = materialize(
        input_edges.filter("a != b").selectExpr(
            "CAST(a AS BIGINT)", "CAST(b AS BIGINT)"
        )
    )
    partitioned_edges = input_edges.repartition(
        input_edges.count() // SERIAL_CLAIMS.of(input_edges.sparkSession) + 1
    )
    edges = materialize(_build_local_stars(partitioned_edges).distinct())
    iterations = IterationScratch(input_edges.sparkSession)
    while not _is_star_forest(edges):
        with iterations.next():
            edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _build_local_stars(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the minimum node reachable within its partition."""

    def contract_partition(batches):
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        pairs = node_indices.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            pairs = parents[pairs]
        yield pa.record_batch({"high": nodes, "low": nodes[parents]})

    return edges.mapInArrow(contract_partition, "high bigint, low bigint").filter(
        "high != low"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = edges.join(_find_min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
