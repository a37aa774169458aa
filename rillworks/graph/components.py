"""Connected and strongly connected components using label propagation and graph contraction.

A label is the hash of an id. On 64-bit input the hash is a permutation, so labels never collide,
and their random order makes a long path shrink by a constant factor at every contraction level.
"""

import itertools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.graph.adjacency import laid_out, propagate_minimum
from rillworks.graph.edges import (
    to_bidirectional_edges,
    compute_directed_degrees,
    get_vertex_ids,
    to_simple_edges,
    to_undirected_edges,
)
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize, materialize_with_count, release

STEPS_PER_BLOCK = 4
BLOCKS_BEFORE_POINTER_JUMPING = 3


class _ContractionLevel(NamedTuple):
    """`nodes` (`id, node`) maps vertices to supernodes within their component; `edges` remain between supernodes."""

    nodes: DataFrame
    edges: DataFrame | None


def connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id, component_id, component_size`, ignoring direction. `component_id` is the smallest member id."""
    return _find_components_by_contraction(
        ids, to_undirected_edges(edges), _merge_neighbours
    )


def strongly_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Find components whose vertices are mutually reachable. The output schema matches `connected_components`."""
    return _find_components_by_contraction(ids, to_simple_edges(edges), _merge_cycles)


def _find_components_by_contraction(
    ids: DataFrame,
    edges: DataFrame | None,
    contract: Callable[[DataFrame, int], _ContractionLevel],
) -> DataFrame:
    """Contract the graph until no edges remain, then resolve each vertex to its root supernode."""
    mappings = [ids.selectExpr("id", "id AS node")]
    materialized_edges = []
    while edges is not None:
        edges, n_edges = materialize_with_count(edges)
        release(*materialized_edges)
        materialized_edges = [edges]
        if not n_edges:
            break
        nodes, edges = contract(edges, len(mappings))
        mappings.append(nodes)
    release(*materialized_edges)

    roots = mappings[-1].selectExpr(
        "id", f"({len(mappings) - 1} AS level, node AS node) AS home"
    )
    for level in reversed(range(len(mappings) - 1)):
        joined = splittable_join(
            mappings[level], roots.toDF("node", "home"), "node", "left"
        )
        roots = joined.selectExpr(
            "id", f"coalesce(home, ({level} AS level, node AS node)) AS home"
        )
    members = materialize(roots.select("id", "home.*"))
    components = members.groupBy("level", "node").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return splittable_join(members, components, ["level", "node"]).drop("level", "node")


def _contract_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map both endpoints to their supernodes. If `nodes` has a `zone` column, drop edges that cross zones."""
    for endpoint in ("src", "dst"):
        endpoint_nodes = nodes.withColumnsRenamed(
            {"id": endpoint, "node": f"{endpoint}_node", "zone": f"{endpoint}_zone"}
        )
        edges = splittable_join(edges, endpoint_nodes, endpoint)
    if "zone" in nodes.columns:
        edges = edges.filter("src_zone = dst_zone")
    return edges.selectExpr("src_node AS src", "dst_node AS dst")


def _merge_neighbours(links: DataFrame, level: int) -> _ContractionLevel:
    """Assign each vertex to a supernode identified by the minimum label within a bounded number of hops."""
    with laid_out(to_bidirectional_edges(links)) as adjacency:
        state = adjacency.ids().selectExpr(
            "id", "xxhash64(id) AS node", "true AS fresh"
        )
        for _ in range(BLOCKS_BEFORE_POINTER_JUMPING):
            state, converged = propagate_minimum(
                adjacency, state, {"node": F.col("node")}, STEPS_PER_BLOCK
            )
            if converged:
                return _ContractionLevel(state.select("id", "node"), None)
    nodes = state.select("id", "node")
    return _ContractionLevel(
        nodes, to_undirected_edges(_contract_edges(links.toDF("src", "dst"), nodes))
    )


def _merge_cycles(edges: DataFrame, level: int) -> _ContractionLevel:
    """Contract cycles using the minimum `upstream` and `downstream` label of each vertex.

    A vertex whose two labels match lies on a cycle with the vertex that label came from. At convergence,
    all members of a component share both labels, so edges whose endpoints differ can be dropped.
    The iteration limit grows with each level, so even the longest cycle is eventually contracted.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
    )
    is_forward = F.col("along")
    message_exprs = {
        "upstream": F.when(is_forward, F.col("upstream")),
        "downstream": F.when(~is_forward, F.col("downstream")),
    }
    with laid_out(bidirectional_edges, get_vertex_ids(edges)) as adjacency:
        state = adjacency.ids().selectExpr(
            "id",
            *[f"xxhash64(id) AS {name}" for name in message_exprs],
            "true AS fresh",
        )
        for block in itertools.count(1):
            previous_state = state
            state, converged = propagate_minimum(
                adjacency, previous_state, message_exprs, STEPS_PER_BLOCK
            )
            release(previous_state)
            if converged or block == BLOCKS_BEFORE_POINTER_JUMPING * (level + 2):
                break
            if block >= BLOCKS_BEFORE_POINTER_JUMPING:
                state = _jump_pointers(state, list(message_exprs))
    zone_exprs = ["array(upstream, downstream) AS zone"] if converged else []
    nodes = state.selectExpr(
        "id", "IF(upstream = downstream, upstream, xxhash64(id)) AS node", *zone_exprs
    )
    return _ContractionLevel(
        nodes.drop("zone"),
        _trim_sources_and_sinks(
            materialize(to_simple_edges(_contract_edges(edges, nodes)))
        ),
    )


def _jump_pointers(state: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Replace each label with the current label of the vertex it points to, speeding convergence on long paths."""
    updated_state = state
    for name in label_columns:
        label_lookup = state.selectExpr(f"xxhash64(id) AS {name}", f"{name} AS further")
        updates = {
            "fresh": F.expr(f"fresh OR further < {name}"),
            name: F.col("further"),
        }
        updated_state = (
            splittable_join(updated_state, label_lookup, name)
            .withColumns(updates)
            .drop("further")
        )
    return materialize(updated_state)


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of vertices with zero in-degree or out-degree, which cannot be part of a cycle."""
    internal_ids = (
        compute_directed_degrees(edges)
        .filter("out_degree > 0 AND in_degree > 0")
        .select("id")
    )
    return splittable_join(
        splittable_join(edges, internal_ids.toDF("src"), "src"),
        internal_ids.toDF("dst"),
        "dst",
    )
