"""Distances and reachability."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.graph.adjacency import laid_out, propagate_minimum
from rillworks.graph.edges import (
    to_bidirectional_edges,
    fill_missing_vertices,
    compute_undirected_degrees,
    id_set_fingerprint,
)
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize, materialize_with_metrics, release
from rillworks.plans.sizing import create_empty_df

STEPS_PER_BLOCK = 6
HOPS_PER_PASS = 4
DOUBLING_DEPTH = 16
# A HyperLogLog sketch of 2**11 registers has a standard error of 2.3% and takes at most 2 KB.
REACH_SKETCH_BITS = 11


def get_top_degree_ids(vertex_ids: DataFrame, links: DataFrame, k: int) -> list[int]:
    """Return the `k` vertex ids with the highest degree, breaking ties by the smaller id."""
    degrees = fill_missing_vertices(vertex_ids, compute_undirected_degrees(links))
    return [
        row.id for row in degrees.orderBy(F.desc("degree"), "id").limit(k).collect()
    ]


def compute_hop_distances(
    vertex_ids: DataFrame, links: DataFrame, landmarks: Sequence[int]
) -> DataFrame:
    """Return `landmark, id, hops` for every vertex reachable from each landmark, using one shared traversal."""
    if not landmarks:
        return create_empty_df(
            vertex_ids.sparkSession, "landmark bigint, id bigint, hops int"
        )
    landmark_cols = {
        f"hops_{i}": F.lit(landmark).cast("long")
        for i, landmark in enumerate(landmarks)
    }
    initial_hops = [
        F.when(F.col("id") == landmark, 0).alias(name)
        for name, landmark in landmark_cols.items()
    ]
    messages = {name: F.col(name) + 1 for name in landmark_cols}
    with laid_out(to_bidirectional_edges(links), vertex_ids) as adjacency:
        state = adjacency.ids().select(
            "id", *initial_hops, F.col("id").isin(*landmarks).alias("fresh")
        )
        converged = False
        while not converged:
            state, converged = propagate_minimum(
                adjacency, state, messages, STEPS_PER_BLOCK
            )
    distances = [
        F.struct(col.alias("landmark"), "id", F.col(name).alias("hops"))
        for name, col in landmark_cols.items()
    ]
    return state.select(F.inline(F.array(*distances))).dropna()


def count_descendants(edges: DataFrame) -> DataFrame:
    """Return `id, n_children, n_descendants, generations` for each source vertex of the simple graph `edges`.

    Vertices with the same children have the same descendants, so they are grouped (the `team` column)
    and traversed once. A vertex that is among its group's descendants is then excluded from its own counts.
    """
    weighted_edges = materialize(_collapse_leaves(edges).withColumn("hops", F.lit(1)))
    parents = weighted_edges.groupBy(F.col("src").alias("id")).agg(
        id_set_fingerprint("dst").alias("children")
    )
    representatives = parents.groupBy("children").agg(F.min("id").alias("team"))
    groups = materialize(
        splittable_join(parents, representatives, "children").select("id", "team")
    )

    layers = _search(weighted_edges, groups)
    paths = reduce(DataFrame.union, layers).withColumnRenamed("src", "team")
    group_totals = (
        paths.groupBy("team", "hops")
        .agg(F.sum("weight").alias("size"))
        .groupBy("team")
        .agg(
            F.min_by("size", "hops"),
            F.sum("size"),
            F.max("hops"),
            F.max_by("size", "hops"),
        )
        .toDF("team", "n_children", "n_reached", "deepest", "n_deepest")
    )
    members = groups.join(
        paths.selectExpr("team", "dst AS id", "hops"), ["team", "id"], "left"
    )
    counts = materialize(
        splittable_join(members, group_totals, "team").selectExpr(
            "id",
            "n_children",
            "n_reached - int(hops IS NOT NULL) AS n_descendants",
            "deepest - int(hops <=> deepest AND n_deepest = 1) AS generations",
        )
    )
    release(weighted_edges, groups, *layers)
    return counts


def _search(weighted_edges: DataFrame, groups: DataFrame) -> list[DataFrame]:
    """Return the shortest paths `src, dst, weight, hops` from every group, as layers that are materialized once.

    Each pass extends paths by a few hops, and only for groups that are still finding new ones. Only
    chain-like graphs exceed `DOUBLING_DEPTH`, after which each pass doubles the path length.
    """
    first_hops = splittable_join(
        weighted_edges, groups.filter("id = team").selectExpr("id AS src"), "src"
    )
    layers = [materialize(first_hops.select("src", "dst", "weight", "hops"))]
    depth = 1
    max_hops = 1
    while max_hops == depth:
        known_paths, frontier = reduce(DataFrame.union, layers), layers[-1].filter(
            F.col("hops") == depth
        )
        visited = splittable_join(known_paths, frontier.select("src").distinct(), "src")
        if depth < DOUBLING_DEPTH:
            extended = [
                frontier := _extend_paths(frontier, weighted_edges).distinct()
                for _ in range(HOPS_PER_PASS)
            ]
            depth += HOPS_PER_PASS
        else:
            frontier_groups = splittable_join(
                frontier, groups.toDF("dst", "team"), "dst"
            )
            extended = [
                _extend_paths(
                    frontier_groups.selectExpr("src", "team AS dst", "hops").distinct(),
                    known_paths,
                )
            ]
            depth *= 2
        shortest = (
            reduce(DataFrame.union, extended)
            .groupBy("src", "dst", "weight")
            .agg(F.min("hops").alias("hops"))
        )
        layer, metrics = materialize_with_metrics(
            shortest.join(visited, ["src", "dst"], "left_anti"), deepest=F.max("hops")
        )
        layers.append(layer)
        max_hops = metrics["deepest"]
    return layers


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    suffixes = extensions.selectExpr("src AS via", "dst", "weight", "hops AS further")
    joined = splittable_join(
        paths.selectExpr("src", "dst AS via", "hops"), suffixes, "via"
    )
    return joined.selectExpr("src", "dst", "weight", "hops + further AS hops")


def _collapse_leaves(edges: DataFrame) -> DataFrame:
    """Collapse leaves with the same parents into one representative vertex whose `weight` is their count.

    This limits the number of paths added by a hub with many children.
    """
    vertices = (
        edges.selectExpr("stack(2, dst, src, src, NULL) AS (id, parent)")
        .groupBy("id")
        .agg(
            id_set_fingerprint("parent").alias("parents"),
            F.bool_or(F.col("parent").isNull()).alias("has_children"),
        )
    )
    representatives = vertices.groupBy(
        "parents", F.when(F.col("has_children"), F.col("id"))
    ).agg(F.min("id").alias("dst"), F.count("*").alias("weight"))
    return splittable_join(edges, representatives.select("dst", "weight"), "dst")


def estimate_two_hop_reach(vertex_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return `id, degree, reach`, where `reach` estimates the number of distinct other vertices within two hops.

    Each vertex sends a sketch of its neighbours to each of them (Boldi, Rosa and Vigna, "HyperANF",
    2011), so a hub costs one small message per link rather than one row per pair of neighbours.
    """
    edges = to_bidirectional_edges(links)
    with_self_loops = edges.union(vertex_ids.select("id", "id"))
    sketches = with_self_loops.groupBy("src").agg(
        F.hll_sketch_agg("dst", REACH_SKETCH_BITS).alias("sketch")
    )
    reach_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1
    reach_counts = (
        splittable_join(edges, sketches, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.count("*").alias("degree"),
            F.greatest(reach_estimate, F.count("*")).alias("reach"),
        )
    )
    return fill_missing_vertices(vertex_ids, reach_counts)
