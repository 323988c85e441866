"""Tests comparing chain resolution and connected components with Python reference results."""

import random

from airtally.operators.graphs import (
    _merge_local_components,
    find_connected_components,
    resolve_chains,
)
from airtally.sources.storage import materialize


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    edges = {f"n{n}": f"n{n + 1}" for n in range(300)}
    edges |= {f"loop{n}": f"loop{(n + 1) % 7}" for n in range(7)} | {"tail": "loop3"}
    edges |= {f"twig{n}": "n150" for n in range(50)}

    def traverse_chain(node: str) -> tuple:
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    edges_df = spark.createDataFrame(
        list(edges.items()), "source string, target string"
    )
    actual = {
        row.source: (row.target, row.hops) for row in resolve_chains(edges_df).collect()
    }
    assert actual == {node: traverse_chain(node) for node in edges}


def test_small_edge_set_is_merged_in_multiple_tasks(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = materialize(
        spark.range(100).selectExpr("id + 100 AS node", "id AS root"), "edges"
    )
    merged = (
        _merge_local_components(edges_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert {row.node: row.root for row in merged} == {n + 100: n for n in range(100)}
    assert len({row.task for row in merged}) > 1


def test_finds_connected_components_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    shuffled = [f"b{n}" for n in rng.sample(range(200), 200)]
    edges = [(f"a{n:03}", f"a{n + 1:03}") for n in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [("hub", f"{letter}{n}") for letter in "cz" for n in range(100)]
    edges += [tuple(f"é{n}" for n in rng.sample(range(300), 2)) for _ in range(200)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    actual = find_connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert len(actual) == len(expected) and dict(actual) == expected
