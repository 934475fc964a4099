"""Connected components and shortest paths, in a number of iterations logarithmic in the longest path."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cuverie.functions.sql import named
from cuverie.operators.groups import earliest_per_group, lookup_join
from cuverie.workspace import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distributed graph contraction runs until at most this many edges remain.
MAX_LOCAL_EDGES = 20_000

# Maximum number of links in a graph that a single task searches in memory.
LINKS_PER_TASK = 100_000

_MAX_JUMPS_PER_LINK = 8


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges (a, b) with ``component``, a representative node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its neighbour with the
    smallest hash, which removes a constant fraction of the nodes per iteration regardless of the graph's shape.
    Once at most ``max_local_edges`` edges remain, union-find finishes in a single task. Nodes that have only
    self-loops are omitted.
    """
    edges, num_edges = materialize_with_count(edges.where("a <> b").select("a", "b"))
    contractions = []
    while num_edges > max_local_edges:
        seed = len(contractions)
        min_hash_node = f"least(struct(xxhash64({seed}, a) AS luck, a AS n), struct(xxhash64({seed}, b) AS luck, b AS n))"
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node} AS head"
        )
        representatives = materialize(
            endpoints.groupBy("node").agg(*named(head="min(head).n"))
        )
        contractions.append(representatives)
        for endpoint in "ab":
            edges = lookup_join(
                edges, representatives.toDF(endpoint, f"{endpoint}_head"), [endpoint]
            )
        contracted_edges = edges.selectExpr(
            "least(a_head, b_head) AS a", "greatest(a_head, b_head) AS b"
        )
        edges, num_edges = materialize_with_count(
            contracted_edges.where("a <> b").distinct()
        )

    labels = edges.toDF("node", "component").limit(0)
    if num_edges:
        labels = edges.repartition(1).mapInArrow(_union_find, labels.schema)
    for representatives in reversed(contractions):
        relabelled = lookup_join(
            representatives, labels.toDF("head", "component"), ["head"]
        )
        labels = materialize(
            relabelled.selectExpr("node", "coalesce(component, head) AS component")
        )
    return labels


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` and materialize the result for reuse. An isolated node is its own component."""
    labelled = lookup_join(
        nodes, connected_components(edges).toDF(node_col, "_label"), [node_col]
    )
    return materialize(
        labelled.selectExpr(
            "* EXCEPT (_label)", f"coalesce(_label, {node_col}) AS component"
        )
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents, node_type = {}, None

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch.column(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            smaller, larger = sorted((find_root(a), find_root(b)))
            parents[larger] = smaller
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(map(find_root, nodes), node_type),
            }
        )


def shortest_hops(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return (graph, node, hops, start) for each node reachable from a start node.

    ``links`` has rows (graph, node, is_start, target), at least one per node. Targets that are null or not nodes of the
    graph are ignored. ``start`` is the nearest start node, with ties going to the smallest. Graphs with at most
    ``links_per_task`` rows use breadth-first search in a single task; larger ones use path doubling.
    """
    size_flags = links.groupBy("graph").agg(
        *named(large=f"count(*) > {links_per_task}")
    )
    links, metrics = materialize_with_metrics(
        lookup_join(links, size_flags, ["graph"]), large_rows="count_if(large)"
    )
    schema = links.selectExpr("graph", "node", "0 AS hops", "node AS start").schema
    visited = (
        links.where("NOT large")
        .groupBy("graph")
        .applyInArrow(_breadth_first_search, schema)
    )
    if not metrics["large_rows"]:
        return visited
    return visited.unionByName(
        _shortest_hops_by_doubling(
            links.where("large"), _MAX_JUMPS_PER_LINK * metrics["large_rows"]
        )
    )


def _shortest_hops_by_doubling(links: DataFrame, max_jumps: int) -> DataFrame:
    """Expand the visited set by jumps of exactly ``stride`` hops, doubling the stride each iteration.

    On a linear path each node has one jump, but branching multiplies them. The stride stays the same in any iteration
    where doubling would produce more than ``max_jumps`` jumps.
    """
    node_keys = ["graph", "node"]
    start_nodes = links.where("is_start").select(*node_keys).distinct()
    visited, num_visited = materialize_with_count(
        start_nodes.selectExpr("*", "0 AS hops", "node AS start")
    )
    edges = links.selectExpr("graph", "node AS origin", "target AS node")
    jumps, stride = (
        lookup_join(edges, links.select(*node_keys).distinct(), node_keys, "left_semi"),
        1,
    )
    while True:
        # A shortest path never returns to a visited node, so jumps to those nodes can be pruned.
        jumps = materialize(
            lookup_join(jumps.distinct(), visited, node_keys, "left_anti")
        )
        candidates = lookup_join(
            jumps,
            visited.withColumnRenamed("node", "origin"),
            ["graph", "origin"],
            "inner",
        )
        nearest = earliest_per_group(
            candidates.selectExpr(*node_keys, f"hops + {stride} AS hops", "start"),
            node_keys,
            ["hops", "start"],
        )
        prev_num_visited = num_visited
        visited, num_visited = materialize_with_count(visited.unionByName(nearest))
        if num_visited == prev_num_visited:
            return visited
        if _count_two_jump_paths(jumps) <= max_jumps:
            first_jumps, second_jumps = (
                jumps.withColumnRenamed(endpoint, "middle")
                for endpoint in ("node", "origin")
            )
            jumps, stride = (
                first_jumps.join(second_jumps, ["graph", "middle"]).drop("middle"),
                stride * 2,
            )


def _count_two_jump_paths(jumps: DataFrame) -> float:
    """Count two-jump paths from in-degrees and out-degrees, without enumerating them."""
    endpoints = jumps.selectExpr(
        "graph", "stack(2, node, 1D, 0D, origin, 0D, 1D) AS (middle, arriving, leaving)"
    )
    path_counts = endpoints.groupBy("graph", "middle").agg(
        *named(paths="sum(arriving) * sum(leaving)")
    )
    return path_counts.selectExpr("coalesce(sum(paths), 0)").first()[0]


def _breadth_first_search(links: pa.Table) -> pa.Table:
    adjacency, frontier = defaultdict(list), {}
    for node, is_start, target in zip(
        *(links[name].to_pylist() for name in ("node", "is_start", "target"))
    ):
        adjacency[node].append(target)
        if is_start:
            frontier[node] = node
    start_by_node, hops = {}, []
    while frontier:
        start_by_node |= frontier
        hops += [hops[-1] + 1 if hops else 0] * len(frontier)
        candidates = [
            (start, target)
            for node, start in frontier.items()
            for target in adjacency[node]
            if target in adjacency
        ]
        frontier = {
            target: start
            for start, target in sorted(candidates, reverse=True)
            if target not in start_by_node
        }
    node_type = links["node"].type
    return pa.table(
        {
            "graph": pa.repeat(links["graph"][0], len(start_by_node)),
            "node": pa.array(list(start_by_node), node_type),
            "hops": pa.array(hops, pa.int32()),
            "start": pa.array(list(start_by_node.values()), node_type),
        }
    )
