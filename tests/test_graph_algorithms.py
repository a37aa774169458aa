"""Compare iterative graph algorithms with brute-force results on dirty data, long paths and high-degree hubs."""

import random

import pytest

from rillworks.graph import components, paths, suggestions, triangles
from rillworks.graph.adjacency import HUB_DEGREE_SETTING, laid_out
from rillworks.graph.edges import get_vertex_ids, to_simple_edges, to_undirected_edges
from rillworks.graph.pagerank import pagerank
from rillworks.plans.lineage import materialize
from rillworks.plans.sizing import create_literal_df
from rillworks.plans.workspace import get_shared_folder
from rillworks.queries import followers, people
from rillworks.queries import sql_parts as sql
from rillworks.session import overridden
from rillworks.sources.filesystem import list_child_names
from tests import brute_force
from tests.compare import to_multiset, fetch_sql_rows

WEIGHTED_EDGE_SCHEMA = "src bigint, dst bigint, weight bigint, bonus bigint"


@pytest.fixture(params=["sample", "untidy with hubs"])
def data_dir(request, spark, sample_dir, untidy_dir):
    if request.param == "sample":
        yield sample_dir
    else:
        with overridden(spark, {HUB_DEGREE_SETTING: 5}):
            yield untidy_dir


def follows(data_dir):
    edges = fetch_sql_rows(data_dir, f"SELECT src, dst FROM {sql.EDGES}")
    return ends(edges), edges


def relationships(data_dir):
    vertex_ids = [
        vertex
        for (vertex,) in fetch_sql_rows(
            data_dir, f"SELECT vertex_id FROM {sql.VERTICES}"
        )
    ]
    return vertex_ids, fetch_sql_rows(
        data_dir, "SELECT src_id, dst_id FROM relationships"
    )


def ends(edges):
    return sorted({vertex for edge in edges for vertex in edge})


def make_edges_df(spark, edges):
    return materialize(spark.createDataFrame(edges, "src bigint, dst bigint"))


def make_path_edges(first, last):
    return [(vertex, vertex + 1) for vertex in range(first, last)]


def test_connected_components(spark, data_dir):
    vertex_ids, edges = relationships(data_dir)
    expected = brute_force.components(vertex_ids, brute_force.neighbours(edges))
    assert to_multiset(people.connected_components(spark, data_dir)) == to_multiset(
        expected
    )


def test_strongly_connected_components(spark, data_dir):
    vertex_ids, edges = follows(data_dir)
    expected = brute_force.components(vertex_ids, brute_force.build_adjacency(edges))
    assert to_multiset(followers.strong_components(spark, data_dir)) == to_multiset(
        expected
    )


def test_landmark_distances(spark, data_dir):
    _, edges = relationships(data_dir)
    assert to_multiset(people.landmark_distances(spark, data_dir)) == to_multiset(
        brute_force.landmark_distances(edges)
    )


def test_core_numbers(spark, data_dir):
    assert to_multiset(people.core_numbers(spark, data_dir)) == to_multiset(
        brute_force.core_numbers(*relationships(data_dir))
    )


def test_mentor_lineage(spark, data_dir):
    edges = fetch_sql_rows(
        data_dir, "SELECT src_id, dst_id FROM relationships WHERE relation = 'mentor'"
    )
    assert to_multiset(people.mentor_lineage(spark, data_dir)) == to_multiset(
        brute_force.descendant_stats(edges)
    )


def test_community_detection(spark, data_dir):
    assert to_multiset(followers.label_communities(spark, data_dir)) == to_multiset(
        brute_force.label_communities(*follows(data_dir))
    )


def test_k_truss(spark, data_dir):
    assert to_multiset(followers.triangle_truss(spark, data_dir)) == to_multiset(
        brute_force.k_truss(follows(data_dir)[1])
    )


def test_pagerank(spark, data_dir):
    scores = dict(followers.follower_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(brute_force.pagerank(*follows(data_dir)), rel=2e-8)


def test_pagerank_on_star_connected_to_long_cycle(spark):
    edges = (
        [(leaf, 0) for leaf in range(100, 400)] + make_path_edges(0, 40) + [(40, 10)]
    )
    edges_df = make_edges_df(spark, edges)
    scores = dict(
        pagerank(get_vertex_ids(edges_df), edges_df, tolerance=1e-4).collect()
    )
    assert scores == pytest.approx(brute_force.pagerank(ends(edges), edges), rel=2e-4)


def test_iteration_retains_only_final_result_in_shared_folder(spark):
    edges_df = make_edges_df(spark, make_path_edges(0, 14))
    initial_entries = set(list_child_names(spark, get_shared_folder(spark)))
    distances = paths.compute_hop_distances(
        get_vertex_ids(edges_df), to_undirected_edges(edges_df), [0]
    )
    assert (
        len(set(list_child_names(spark, get_shared_folder(spark))) - initial_entries)
        == 1
    )
    assert to_multiset(distances) == to_multiset(
        [(0, vertex, vertex) for vertex in range(15)]
    )


def test_long_path_is_single_connected_component(spark):
    edges_df = make_edges_df(spark, make_path_edges(0, 3000))
    result_df = components.connected_components(get_vertex_ids(edges_df), edges_df)
    assert to_multiset(result_df) == to_multiset(
        [(vertex, 0, 3001) for vertex in range(3001)]
    )


def test_strongly_connected_components_on_long_cycles_and_paths(spark):
    bidirectional_edges = make_path_edges(200, 260) + [
        (dst, src) for src, dst in make_path_edges(200, 260)
    ]
    edges = make_path_edges(0, 150) + [(140, 10), (70, 200)] + bidirectional_edges
    edges_df = make_edges_df(spark, edges)
    expected = brute_force.components(ends(edges), brute_force.build_adjacency(edges))
    assert to_multiset(
        components.strongly_connected_components(get_vertex_ids(edges_df), edges_df)
    ) == to_multiset(expected)


def test_count_descendants_on_long_path_with_cycle_and_hub(spark):
    edges = (
        make_path_edges(0, 90)
        + [(60, 20), (5, 50)]
        + [(70, leaf) for leaf in range(100, 140)]
        + [(3, 100)]
    )
    assert to_multiset(
        paths.count_descendants(make_edges_df(spark, edges))
    ) == to_multiset(brute_force.descendant_stats(edges))


def test_count_descendants_bounds_intermediate_rows_on_bidirectional_star(
    spark, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        paths, "release", lambda *dfs: row_counts.extend(df.count() for df in dfs)
    )
    edges = [edge for leaf in range(1, 1001) for edge in ((0, leaf), (leaf, 0))] + [
        (-1, -2),
        (-2, -1),
    ]
    assert to_multiset(
        paths.count_descendants(make_edges_df(spark, edges))
    ) == to_multiset(brute_force.descendant_stats(edges))
    assert sum(row_counts) < 3 * len(edges)


def test_k_truss_with_higher_min_support(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(size), rng.randrange(size))
        for size in (9, 20)
        for _ in range(130)
    ]
    expected = brute_force.k_truss(edges, least=5)
    assert expected and to_multiset(
        triangles.compute_truss(to_undirected_edges(make_edges_df(spark, edges)), 5)
    ) == to_multiset(expected)


def test_suggestions_through_hubs_are_exact(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(120)]
    edges += [(hub, dst) for hub in (1, 2, 3) for dst in rng.sample(range(70), 40)]
    edges += [(src, hub) for hub in (1, 2, 3) for src in rng.sample(range(80), 40)]
    edges += [(90, dst) for dst in range(55)]
    result_df = suggestions.follow_suggestions(
        to_simple_edges(make_edges_df(spark, edges)), hub_paths=100
    )
    assert to_multiset(result_df) == to_multiset(brute_force.suggestions(edges))


@pytest.mark.parametrize("hub_paths, lightest", [(10, -6), (10, 1), (10**9, -6)])
def test_weighted_suggestions_are_exact_regardless_of_hub_threshold(
    request, side_by_side, monkeypatch, hub_paths, lightest
):
    def assert_matches_brute_force(spark, hub_paths, lightest):
        rng = random.Random(6)
        edges = {tuple(rng.sample(range(10, 90), 2)) for _ in range(200)}
        edges |= {
            (hub, dst) for hub in range(8) for dst in rng.sample(range(10, 90), 30)
        }
        edges |= {
            (src, hub)
            for src in range(10, 100)
            for hub in rng.sample(range(8), rng.randrange(7))
        }
        edges |= {(99, dst) for dst in range(10, 80)}
        weights = {edge: rng.randint(lightest, 5) for edge in edges}
        extra_weights = {
            tuple(rng.sample(range(100), 2)): rng.randint(lightest, 9)
            for _ in range(400)
        }
        bonuses = {vertex: rng.randint(-4, 10) for vertex in range(100)}
        edges_df, extra_paths_df = (
            create_literal_df(
                spark,
                [
                    (*edge, weight, bonuses[edge[1]])
                    for edge, weight in edge_weights.items()
                ],
                WEIGHTED_EDGE_SCHEMA,
            )
            for edge_weights in (weights, extra_weights)
        )
        result_df = suggestions.get_top_two_hop_candidates(
            edges_df, 3, extra_paths_df, hub_paths
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force.top_k_two_hop(weights, bonuses, extra_weights, 3)
        )

    # Lower the limits so that each search pass resolves some users and some users are excluded from pooling.
    monkeypatch.setattr(suggestions, "SPARE_OFFERS", 1)
    monkeypatch.setattr(suggestions, "SEARCH_DEPTHS", (5, 12))
    monkeypatch.setattr(suggestions, "MOST_POOLED_HUBS", 5)
    side_by_side(request, assert_matches_brute_force)


def test_suggestions_avoid_enumerating_all_paths_through_hub(spark):
    star_df = spark.range(1, 50_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (src, dst)"
    )
    result_df = (
        suggestions.follow_suggestions(star_df)
        .filter("src IN (2, 50000)")
        .select("src", "dst")
    )
    assert to_multiset(result_df) == to_multiset(
        [(2, dst) for dst in (1, 3, 4, 5, 6)] + [(50_000, dst) for dst in range(1, 6)]
    )


def test_hub_edges_are_distributed_across_all_partitions(spark):
    star_df = make_edges_df(spark, [(0, leaf) for leaf in range(1, 500)])
    with overridden(spark, {HUB_DEGREE_SETTING: 100}), laid_out(star_df) as adjacency:
        partition_counts = (
            adjacency.edges.filter("src = 0")
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert [hub.src for hub in adjacency.hubs.collect()] == [0]
        assert partition_counts.count() == adjacency.tasks
