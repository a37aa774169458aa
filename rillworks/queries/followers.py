"""Queries on the follower graph: the edge list `follower_lines` and the name list `user_lines`."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.graph import communities, components, suggestions, triangles
from rillworks.graph.edges import get_vertex_ids, to_simple_edges, to_undirected_edges
from rillworks.graph.pagerank import pagerank
from rillworks.jobs import graphs as jobs
from rillworks.operators import social
from rillworks.plans.lineage import materialize
from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import OutputPaths
from rillworks.streaming.triangles import StreamingTriangleCounts

_GRAPH = sql.graph_views(sql.EDGES)


def _input_paths(data_dir: str) -> dict[str, str]:
    return {
        "edges": tables.path(data_dir, "follower_lines"),
        "names": tables.path(data_dir, "user_lines"),
    }


def _materialize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(tables.read_follow_edges(spark, data_dir))


def _rename_to_user_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "user_id")


def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge list into a typed table, with the smaller id first."""
    return jobs.LoadEdges(
        files=tables.path(data_dir, "follower_lines"), output=OutputPaths(spark).table
    ).run(spark)


EDGE_LIST_LOAD_SQL = f"""
SELECT file_name, line_no, least(src, dst) AS src_id, greatest(src, dst) AS dst_id, 1 AS weight FROM {sql.EDGES}
"""


def vertex_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name list into a typed table."""
    return jobs.LoadNames(
        files=tables.path(data_dir, "user_lines"), output=OutputPaths(spark).table
    ).run(spark)


VERTEX_NAMES_LOAD_SQL = f"SELECT * FROM {sql.NAMES}"


def graph_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line of the edge and name lists that would fail to load, with the rejection reason."""
    return jobs.CheckGraphFiles(
        **_input_paths(data_dir), output=OutputPaths(spark).table, echo=tables.log
    ).run(spark)


GRAPH_FILE_REJECTS_SQL = f"""
SELECT source_table, file_name, line_no, line_text,
       CASE WHEN len(parts) < 2 THEN 'too_few_fields'
            WHEN {sql.parse_integer_sql("parts[1]")} IS NULL OR {sql.parse_integer_sql("parts[n_ids]")} IS NULL THEN 'bad_id' END AS reason
FROM (SELECT 'follower_lines' AS source_table, *, 2 AS n_ids,
             regexp_split_to_array(regexp_replace(line_text, '{sql.ASCII_SPACE}+$', ''), '{sql.ASCII_SPACE}+') AS parts
      FROM follower_lines WHERE NOT starts_with(line_text, '#') AND parts <> ['']
      UNION ALL SELECT 'user_lines', *, 1, {sql.tokens_sql("line_text", ",")} FROM user_lines)
WHERE reason IS NOT NULL
"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles each user belongs to."""
    edges = tables.read_follow_edges(spark, data_dir)
    return _rename_to_user_id(
        triangles.count_triangles_per_vertex(
            get_vertex_ids(edges), to_undirected_edges(edges)
        )
    )


TRIANGLE_COUNT_SQL = f"""
WITH {_GRAPH} SELECT id AS user_id, coalesce(triangles, 0) AS triangles FROM ends LEFT JOIN through USING (id)
"""


def triangles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's name and triangle count."""
    paths = OutputPaths(spark)
    job = jobs.TrianglesByName(
        **_input_paths(data_dir),
        output=paths.path("counts"),
        rejects=paths.table,
        echo=tables.log,
    )
    return job.run(spark)


TRIANGLES_BY_NAME_SQL = f"SELECT user_name, triangles FROM {sql.NAMES} JOIN ({TRIANGLE_COUNT_SQL}) USING (user_id)"


def streaming_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's triangle count from a table that is updated as edge files arrive."""
    paths = OutputPaths(spark)
    files = tables.path(data_dir, "follower_lines")
    job = StreamingTriangleCounts(
        files=files,
        links=paths.path("links"),
        table=paths.table,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return _rename_to_user_id(job.result(spark))


STREAMING_TRIANGLE_COUNTS_SQL = TRIANGLE_COUNT_SQL


def follower_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph: size, self-loops, reciprocal edges, maximum degree, triangles and transitivity."""
    return triangles.summarize_graph(tables.read_follow_edges(spark, data_dir))


FOLLOWER_GRAPH_SUMMARY_SQL = f"""
WITH {_GRAPH}, degrees AS (SELECT count(*) AS degree FROM near GROUP BY src)
SELECT count(*) AS edge_lines, count(*) FILTER (src = dst) AS self_loops,
       (SELECT count(*) FROM ends) AS n_users, (SELECT count(*) FROM links) AS n_links,
       (SELECT count(*) FROM arcs) - (SELECT count(*) FROM links) AS mutual_links,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree, (SELECT count(*) FROM corners) AS triangles,
       3 * (SELECT count(*) FROM corners)
           / (SELECT nullif(sum(degree * (degree - 1) / 2), 0) FROM degrees) AS transitivity
FROM edges
"""


def follower_feed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each user's feed receives from the accounts they follow."""
    edges = to_simple_edges(tables.read_follow_edges(spark, data_dir))
    return social.compute_feed_sizes(
        tables.records(spark, data_dir, "text_messages"), edges
    )


FOLLOWER_FEED_SIZES_SQL = f"""
WITH {_GRAPH}
SELECT src AS user_id, count(DISTINCT dst) AS n_followed, count(DISTINCT rec_key) AS n_active,
       count(rec_key) AS feed_messages, max(rec_time) AS newest_at
FROM arcs LEFT JOIN (SELECT DISTINCT * FROM text_messages WHERE rec_value IS NOT NULL) ON rec_key = dst::VARCHAR
GROUP BY src
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new accounts per user, ranked by how many of the user's followees follow them."""
    top_suggestions = suggestions.follow_suggestions(
        to_simple_edges(tables.read_follow_edges(spark, data_dir))
    )
    return top_suggestions.toDF("user_id", "place", "suggested_id", "n_paths")


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {_GRAPH},
paths AS (SELECT x.src, y.dst, count(*) AS n_paths FROM arcs x JOIN arcs y ON y.src = x.dst GROUP BY ALL)
SELECT src AS user_id, (row_number() OVER (PARTITION BY src ORDER BY n_paths DESC, dst))::INT AS place,
       dst AS suggested_id, n_paths
FROM paths ANTI JOIN arcs USING (src, dst) WHERE src <> dst QUALIFY place <= 5
"""


def follower_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank, normalized to a mean of 1."""
    edges = _materialize_edges(spark, data_dir)
    return _rename_to_user_id(pagerank(get_vertex_ids(edges), to_simple_edges(edges)))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follower graph."""
    edges = _materialize_edges(spark, data_dir)
    return _rename_to_user_id(
        components.strongly_connected_components(get_vertex_ids(edges), edges)
    )


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities with ten iterations of label propagation."""
    edges = _materialize_edges(spark, data_dir)
    return _rename_to_user_id(
        communities.detect_communities(
            get_vertex_ids(edges), to_undirected_edges(edges)
        )
    )


def triangle_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truss subgraph in which every edge belongs to at least two triangles."""
    return triangles.compute_truss(
        to_undirected_edges(tables.read_follow_edges(spark, data_dir))
    ).toDF("low_id", "high_id", "triangles")


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected edge count and a triangle count estimated from a deterministic sample."""
    return triangles.estimate_triangles(
        to_undirected_edges(tables.read_follow_edges(spark, data_dir))
    )
