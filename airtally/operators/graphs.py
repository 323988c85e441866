"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the query plan and protects
against executor loss. Only the final iteration's output is retained.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airtally.functions.sql import aliased_columns
from airtally.operators.joins import lookup_join, size_aware_join
from airtally.sources.storage import (
    materialize,
    materialize_and_measure,
    temporary_scratch,
)

JUMPS_PER_ITERATION = 3
EDGES_PER_SLICE = 1_000_000


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``source`` -> ``target`` links, at most one per source, to their terminal node.

    Returns one row per source, with the final ``target`` and the number of ``hops``. Both are null
    if the path enters a cycle. Each iteration extends every path using the paths found so far
    (pointer jumping).
    """
    non_terminal_nodes = links.selectExpr("source AS target", "true AS goes_on")
    paths = lookup_join(links, non_terminal_nodes, "target").selectExpr(
        "source", "target", "1L AS hops", "goes_on IS NULL AS ended"
    )
    prev_unresolved = None
    with temporary_scratch(links.sparkSession) as scratch:
        while True:
            paths, metrics = materialize_and_measure(
                paths, "chains", unended="count_if(NOT ended)"
            )
            # While acyclic paths remain, each iteration resolves at least one. If the count is
            # unchanged, all unresolved paths lead to cycles.
            if metrics["unended"] in (0, prev_unresolved):
                scratch.keep_latest()
                return paths.selectExpr(
                    "source",
                    "IF(ended, target, NULL) AS target",
                    "IF(ended, hops, NULL) AS hops",
                )
            prev_unresolved = metrics["unended"]
            paths = _jump_pointers(paths)


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.selectExpr(
        "source AS target", "struct(target, hops, ended) AS onward"
    )
    for _ in range(JUMPS_PER_ITERATION):
        paths = lookup_join(paths, successors, "target").selectExpr(
            "source",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, ended) AS ended",
        )
    return paths


def _merge_local_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its slice of edges.

    This acts as a combiner before the star steps: it preserves the components without increasing
    the edge count. Edges are partitioned by root, and each task buffers about
    :data:`EDGES_PER_SLICE` of them at a time.
    """
    edges_per_slice = EDGES_PER_SLICE

    def merge_slice(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch.column(side) for side in (0, 1) for batch in batches]
        )
        nodes = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, compressed := root[root]):
                root = compressed
        members = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(members), "root": nodes.take(root[members])}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_slice:
                yield merge_slice(buffer)
                buffer = []
        if buffer:
            yield merge_slice(buffer)

    return edges.hint("rebalance", "root").mapInArrow(merge_partition, edges.schema)


def _with_min_neighbour(arcs: DataFrame) -> DataFrame:
    min_nodes = arcs.groupBy("center").agg(
        *aliased_columns(least_node="least(center, min(neighbour))")
    )
    return size_aware_join(arcs, min_nodes, "center", "inner", salts=4, bounded_by=arcs)


def _large_star(edges: DataFrame) -> DataFrame:
    arcs = edges.selectExpr("stack(2, node, root, root, node) AS (center, neighbour)")
    larger_neighbours = _with_min_neighbour(arcs).where("neighbour > center")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least_node AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    arcs = _with_min_neighbour(edges.selectExpr("node AS center", "root AS neighbour"))
    return arcs.selectExpr(
        "IF(neighbour = least_node, center, neighbour) AS node", "least_node AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every ``node`` appears in exactly one edge and never as a ``root``."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
        .groupBy("name")
        .agg(*aliased_columns(unsettled="bool_or(points) AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum node.

    Roots have no row of their own. Iterations alternate the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both use aggregations
    and joins, so a node's neighbours never have to fit in a single task.
    """
    edges = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    with temporary_scratch(links.sparkSession) as scratch:
        while True:
            edges = materialize(
                _merge_local_components(materialize(edges, "groups")), "groups"
            )
            if _has_converged(edges):
                scratch.keep_latest()
                return edges
            edges = _small_star(materialize(_large_star(edges), "groups"))
