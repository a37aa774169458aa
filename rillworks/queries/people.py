"""Queries on the property graph of `people` and their `relationships`."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.graph import communities, components, paths, people, triangles
from rillworks.graph.edges import get_vertex_ids, to_simple_edges, to_undirected_edges
from rillworks.graph.model import PropertyGraph
from rillworks.jobs import graphs as jobs
from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import OutputPaths
from rillworks.sources.graph_files import read_people_graph

_GRAPH = f"vertices AS {sql.VERTICES}, {sql.graph_views('relationships AS renamed(src, dst)')}"


def _input_paths(data_dir: str) -> dict[str, str]:
    return {
        table: tables.path(data_dir, table) for table in ("people", "relationships")
    }


def _read_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return read_people_graph(spark, **_input_paths(data_dir))


def _rename_vertex_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"id": "vertex_id", "degree": "n_neighbors"})


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person, with default attributes for those who appear only in `relationships`."""
    return _rename_vertex_columns(_read_graph(spark, data_dir).vertices())


GRAPH_VERTICES_SQL = f"SELECT * FROM {sql.VERTICES}"


def count_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of postdocs and the total vertex count."""
    return jobs.CountVertices(**_input_paths(data_dir), echo=tables.log).run(spark)


COUNT_VERTICES_SQL = f"""
SELECT count(*) FILTER (person_position = 'postdoc') AS matching_vertices, count(*) AS all_vertices
FROM {sql.VERTICES}
"""


def triplet_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph's edge descriptions and adjacency lists, and return each triplet with its description."""
    return jobs.DescribeGraph(
        **_input_paths(data_dir), output=OutputPaths(spark).path("report")
    ).run(spark)


TRIPLET_FACTS_SQL = f"""
WITH vertices AS {sql.VERTICES}
SELECT src_id, dst_id, relation, s.person_name AS src_name, s.person_position AS src_position,
       d.person_name AS dst_name, d.person_position AS dst_position,
       coalesce(src_name, 'null') || ' is the ' || coalesce(relation, 'null')
           || ' of ' || coalesce(dst_name, 'null') AS fact
FROM relationships JOIN vertices s ON s.vertex_id = src_id JOIN vertices d ON d.vertex_id = dst_id
"""


def neighbors(
    spark: SparkSession, data_dir: str, direction: str = "either"
) -> DataFrame:
    """Return each person's neighbors with their names and positions, one entry per edge."""
    return _rename_vertex_columns(_read_graph(spark, data_dir).neighbors(direction))


NEIGHBORS_SQL = f"""
WITH {_GRAPH},
lists AS (
    SELECT src, list(struct_pack(vertex_id, person_name, person_position) ORDER BY vertex_id) AS entries
    FROM (FROM edges UNION ALL SELECT dst, src FROM edges) JOIN vertices ON vertex_id = dst GROUP BY src)
SELECT vertex_id, coalesce(entries, []) AS neighbors FROM vertices LEFT JOIN lists ON src = vertex_id
"""


def neighbor_ids(
    spark: SparkSession, data_dir: str, direction: str = "in"
) -> DataFrame:
    """Return each person's neighbor IDs (incoming by default), one entry per edge."""
    return (
        _read_graph(spark, data_dir)
        .neighbor_ids(direction)
        .toDF("vertex_id", "neighbor_ids")
    )


NEIGHBOR_IDS_SQL = f"""
SELECT vertex_id, coalesce(list(src_id ORDER BY src_id) FILTER (src_id IS NOT NULL), []) AS neighbor_ids
FROM {sql.VERTICES} LEFT JOIN relationships ON dst_id = vertex_id GROUP BY vertex_id
"""


def neighbor_pages(
    spark: SparkSession, data_dir: str, direction: str = "either"
) -> DataFrame:
    """Paginate each person's neighbors, since a high-degree vertex's adjacency list may not fit in one row."""
    return _rename_vertex_columns(
        _read_graph(spark, data_dir).neighbor_pages(direction)
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's out-degree, in-degree and distinct neighbor count."""
    return _rename_vertex_columns(_read_graph(spark, data_dir).degrees())


VERTEX_DEGREES_SQL = f"""
WITH {_GRAPH}
SELECT vertex_id, (SELECT count(*) FROM edges WHERE src = vertex_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = vertex_id) AS in_degree,
       (SELECT count(*) FROM near WHERE src = vertex_id) AS n_neighbors
FROM vertices
"""


def position_relation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by source position, relation type and destination position."""
    return people.count_relations_by_position(_read_graph(spark, data_dir))


POSITION_RELATION_COUNTS_SQL = f"""
SELECT src_position, relation, dst_position, count(*) AS n_edges,
       count(DISTINCT src_id) AS n_sources, count(DISTINCT dst_id) AS n_targets
FROM ({TRIPLET_FACTS_SQL}) GROUP BY ALL
"""


def position_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subgraph induced by the postdocs and return its edges."""
    return jobs.PositionSubgraph(
        **_input_paths(data_dir), output=OutputPaths(spark).path("postdocs")
    ).run(spark)


POSITION_SUBGRAPH_SQL = f"""
SELECT src_id, dst_id, relation, src_name, dst_name FROM ({TRIPLET_FACTS_SQL})
WHERE src_position = 'postdoc' AND dst_position = 'postdoc'
"""


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    graph = _read_graph(spark, data_dir)
    return _rename_vertex_columns(
        triangles.compute_clustering_coefficients(
            graph.ids(), to_undirected_edges(graph.edges)
        )
    )


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {_GRAPH}
SELECT *, CASE WHEN n_neighbors < 2 THEN 0 ELSE triangles / (n_neighbors * (n_neighbors - 1) / 2) END AS coefficient
FROM (SELECT vertex_id, (SELECT count(*) FROM near WHERE src = vertex_id) AS n_neighbors,
             coalesce(triangles, 0) AS triangles
      FROM vertices LEFT JOIN through ON id = vertex_id)
"""


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all triangles, flagging those whose edges form a directed cycle."""
    return triangles.list_triangles(_read_graph(spark, data_dir).edges).toDF(
        "low_id", "mid_id", "high_id", "is_cycle"
    )


TRIANGLE_LIST_SQL = f"""
WITH {_GRAPH},
cycles AS (
    SELECT list_sort([x.src, y.src, z.src]) AS ids
    FROM arcs x JOIN arcs y ON y.src = x.dst JOIN arcs z ON z.src = y.dst AND z.dst = x.src)
SELECT a AS low_id, b AS mid_id, c AS high_id, [a, b, c] IN (FROM cycles) AS is_cycle FROM corners
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components, labeling each with its smallest vertex ID."""
    graph = _read_graph(spark, data_dir)
    return _rename_vertex_columns(
        components.connected_components(graph.ids(), graph.edges)
    )


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's hop distances from the three highest-degree vertices."""
    edges = _read_graph(spark, data_dir).edges
    ids = get_vertex_ids(edges)
    undirected_edges = to_undirected_edges(edges)
    distances = paths.compute_hop_distances(
        ids, undirected_edges, paths.get_top_degree_ids(ids, undirected_edges, 3)
    )
    return distances.toDF("landmark_id", "vertex_id", "hops")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's core number (k-core decomposition)."""
    graph = _read_graph(spark, data_dir)
    return _rename_vertex_columns(
        communities.compute_core_numbers(graph.ids(), to_undirected_edges(graph.edges))
    )


def mentor_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each mentor's direct pupils, total descendants and generations of descendants."""
    mentor_edges = to_simple_edges(
        _read_graph(spark, data_dir).edges.filter("relation = 'mentor'")
    )
    return paths.count_descendants(mentor_edges).toDF(
        "mentor_id", "n_pupils", "n_descendants", "generations"
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people reachable within two hops of each person."""
    graph = _read_graph(spark, data_dir)
    return _rename_vertex_columns(
        paths.estimate_two_hop_reach(graph.ids(), to_undirected_edges(graph.edges))
    )


def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewer conflicts of interest due to coauthorship or mentoring, with the reasons for each."""
    return people.find_review_conflicts(_read_graph(spark, data_dir))


REVIEW_CONFLICTS_SQL = f"""
WITH vertices AS {sql.VERTICES},
ties AS (SELECT DISTINCT src_id AS one, dst_id AS other, relation FROM relationships WHERE src_id <> dst_id),
coauthors AS (SELECT one, other FROM ties WHERE relation = 'coauthor'
              UNION SELECT other, one FROM ties WHERE relation = 'coauthor'),
mentors AS (SELECT one AS mentor, other AS pupil FROM ties WHERE relation = 'mentor')
FROM (
    SELECT r.one AS reviewer_id, r.other AS reviewed_id, a.person_name AS reviewer_name, b.person_name AS reviewed_name,
           EXISTS (FROM coauthors c WHERE c.one = r.one AND c.other = r.other) AS are_coauthors,
           EXISTS (FROM mentors WHERE mentor = r.one AND pupil = r.other)
               OR EXISTS (FROM mentors WHERE mentor = r.other AND pupil = r.one) AS mentoring,
           (SELECT count(*) FROM coauthors x JOIN coauthors y USING (other)
            WHERE x.one = r.one AND y.one = r.other) AS shared_coauthors,
           (SELECT count(*) FROM mentors x JOIN mentors y USING (mentor)
            WHERE x.pupil = r.one AND y.pupil = r.other) AS shared_mentors
    FROM ties r JOIN vertices a ON a.vertex_id = r.one JOIN vertices b ON b.vertex_id = r.other
    WHERE relation = 'reviewer')
WHERE are_coauthors OR mentoring OR shared_coauthors + shared_mentors > 0
"""
