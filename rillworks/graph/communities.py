"""Community detection and k-core decomposition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.graph.adjacency import laid_out
from rillworks.graph.edges import (
    to_bidirectional_edges,
    fill_missing_vertices,
    compute_undirected_degrees,
)
from rillworks.plans.joins import splittable_join

STEPS_PER_BLOCK = 5

# The largest h such that h neighbours have a core estimate of at least h. The histogram must be sorted descending.
_H_INDEX_SQL = """
    aggregate(seen, (0L AS n, 0L AS h),
              (above, bar) -> (above.n + bar.n AS n, greatest(above.h, least(bar.level, above.n + bar.n)) AS h)).h
"""
# A vertex carries its histogram over its self-loop and sends deltas to neighbours only when its estimate changes.
_LEVEL_MESSAGES_SQL = """
    inline(CASE WHEN own THEN array_append(seen, (0L AS level, 0L AS n))
                WHEN core <> announced THEN array((core AS level, 1L AS n), (announced AS level, -1L AS n)) END)
"""


def detect_communities(ids: DataFrame, links: DataFrame, steps: int = 10) -> DataFrame:
    """Return `id, community_id, community_size` after `steps` iterations of synchronous label propagation.

    Every vertex starts with its own id and adopts the most frequent label among itself and its
    neighbours. Ties go to the smallest label, so the result is deterministic.
    """
    most_frequent_label = F.expr(
        "min((-count AS rank, community_id AS label)).label AS community_id"
    )
    with laid_out(to_bidirectional_edges(links), ids) as adjacency:
        labels = adjacency.ids().selectExpr("id", "id AS community_id")
        for step in range(1, steps + 1):
            labels = (
                adjacency.tally(adjacency.send(labels), "community_id")
                .count()
                .groupBy("id")
                .agg(most_frequent_label)
            )
            if step % STEPS_PER_BLOCK == 0 or step == steps:
                labels, _ = adjacency.settle(labels)
    community_sizes = labels.groupBy("community_id").agg(
        F.count("*").alias("community_size")
    )
    return splittable_join(labels, community_sizes, "community_id")


def compute_core_numbers(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return `id, core_number`: the largest k for which the vertex is in a subgraph of minimum degree k.

    Each vertex's estimate starts at its degree and is lowered to the h-index of its neighbours' estimates until
    convergence (Montresor et al., "Distributed k-Core Decomposition", 2013), which finds all cores at once.
    """
    state = compute_undirected_degrees(links).selectExpr(
        "id",
        "degree AS core",
        "0L AS announced",
        "array((0L AS level, 0L AS n)) AS seen",
    )
    previous_core = F.max("announced").alias("announced")
    histogram = F.expr(
        "sort_array(collect_list(IF(n > 0, struct(level, n), NULL)), false) AS seen"
    )
    with laid_out(to_bidirectional_edges(links)) as adjacency:
        while True:
            for _ in range(STEPS_PER_BLOCK):
                messages = adjacency.send(state).selectExpr(
                    "id", "IF(own, core, NULL) AS announced", _LEVEL_MESSAGES_SQL
                )
                bins = adjacency.tally(messages, "level").agg(
                    previous_core, F.sum("n").alias("n")
                )
                state = (
                    bins.groupBy("id")
                    .agg(previous_core, histogram)
                    .selectExpr("*", f"{_H_INDEX_SQL} AS core")
                )
            state, metrics = adjacency.settle(
                state, moving=F.expr("count_if(core <> announced)")
            )
            if not metrics["moving"]:
                return fill_missing_vertices(
                    ids, state.selectExpr("id", "int(core) AS core_number")
                )
