"""Connected components for general graphs, with a faster variant for spatial grid cells."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def connected_components(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its `root`, its component's smallest node.

    `graph_keys` identifies independent graphs. Each iteration points every node at its smallest
    neighbour and rewires the edges along those pointers, halving all paths until only star graphs
    remain. An iteration is one aggregation and two joins, so no task holds a whole component.
    """
    while True:
        ordered_endpoints = [
            F.greatest("a", "b").alias("a"),
            F.least("a", "b").alias("b"),
        ]
        edges = materialize(
            edges.filter("a != b").select(*graph_keys, *ordered_endpoints).distinct()
        )
        endpoints = F.stack(F.lit(2), "a", "b", "b", F.lit(None)).alias("node", "below")
        parents = materialize(
            edges.select(*graph_keys, endpoints)
            .groupBy(*graph_keys, "node")
            .agg(
                F.least(F.min("below"), F.col("node")).alias("root"),
                ((F.count("below") > 0) & (F.count("*") > 1)).alias("is_inner"),
            )
        )
        if parents.filter("is_inner").isEmpty():
            return parents.drop("is_inner")
        for endpoint in ("a", "b"):
            pointers = parents.select(*graph_keys, "node", "root").toDF(
                *graph_keys, endpoint, f"{endpoint}_root"
            )
            edges = edges.join(pointers, [*graph_keys, endpoint])
        rewired_a = F.when(F.col("b") == F.col("a_root"), F.col("a")).otherwise(
            F.col("a_root")
        )
        edges = edges.select(
            *graph_keys, rewired_a.alias("a"), F.col("b_root").alias("b")
        )


def find_local_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the root of each node in `range(num_nodes)`, for a graph that fits in one task.

    `endpoints` has one column per edge.
    """
    roots = np.arange(num_nodes)
    while (endpoints := endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]).size:
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    graph_key: str,
    node_column: str,
    tile_of: Callable[[Column], Column],
) -> DataFrame:
    """Add `component`, the smallest node that each node is connected to within its graph.

    `edges` has the `graph_key` column and two integer nodes, `a` and `b`. Components are first
    computed locally, with each spatial tile handled by a single task. Only those that cross a
    tile boundary need distributed iterations.
    """
    normalized = edges.select(
        graph_key, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(normalized.filter(F.col("a") != F.col("b")).distinct())
    is_same_tile = tile_of(F.col("a")) == tile_of(F.col("b"))
    local_edges = edges.filter(is_same_tile).select(
        graph_key, tile_of(F.col("a")).alias("_tile"), "a", "b"
    )
    schema = f"{edges.select(graph_key).schema.toDDL()}, _node bigint, _root bigint"
    local_roots = materialize(
        local_edges.groupBy(graph_key, "_tile").applyInArrow(
            _compute_local_components, schema
        )
    )

    boundary_edges = _map_to_roots(
        _map_to_roots(edges.filter(~is_same_tile), "a", local_roots, graph_key),
        "b",
        local_roots,
        graph_key,
    )
    global_roots = connected_components(boundary_edges, [graph_key]).toDF(
        graph_key, "_node", "_root"
    )

    labelled = nodes.withColumn("component", F.col(node_column))
    return _map_to_roots(
        _map_to_roots(labelled, "component", local_roots, graph_key),
        "component",
        global_roots,
        graph_key,
    )


def _map_to_roots(
    df: DataFrame, column: str, roots: DataFrame, graph_key: str
) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("_node", column), [graph_key, column], "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = find_local_roots(len(nodes), endpoints.reshape(2, -1))
    graph_key = edges.column_names[0]
    graph_ids = pa.repeat(edges[graph_key][0], len(nodes))
    return pa.table({graph_key: graph_ids, "_node": nodes, "_root": nodes[roots]})
