"""Conversions between directed edges, undirected edges (links) and vertex ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.plans.joins import fan_out_join, splittable_join


def order_endpoints(
    src: str | Column = "src", dst: str | Column = "dst"
) -> list[Column]:
    """Return two vertex ids in ascending order as the columns `low, high`."""
    return [F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")]


def id_set_fingerprint(id_column: str) -> Column:
    """Aggregate a set of distinct ids into an order-independent 128-bit fingerprint."""
    return F.array(*[F.bit_xor(F.xxhash64(F.lit(seed), id_column)) for seed in (1, 2)])


def get_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct ids of all edge endpoints."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def to_simple_edges(edges: DataFrame) -> DataFrame:
    """Drop edge attributes, duplicate edges and self-loops."""
    return edges.filter("src <> dst").select("src", "dst").distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Convert to undirected `low, high` edges, dropping duplicates and self-loops."""
    return edges.filter("src <> dst").select(*order_endpoints()).distinct()


def to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, one in each direction."""
    return links.selectExpr(
        "inline(array((low AS src, high AS dst), (high AS src, low AS dst)))"
    )


def compute_undirected_degrees(links: DataFrame) -> DataFrame:
    """Return `id, degree` for each vertex with at least one undirected edge."""
    endpoints = links.select(F.explode(F.array("low", "high")).alias("id"))
    return endpoints.groupBy("id").agg(F.count("*").alias("degree"))


def compute_directed_degrees(edges: DataFrame) -> DataFrame:
    """Return `id, out_degree, in_degree` for each vertex with at least one edge."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, leaves)")
    return endpoints.groupBy("id").agg(
        F.count_if("leaves").alias("out_degree"),
        F.count_if(~F.col("leaves")).alias("in_degree"),
    )


def count_common_successors(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `src, dst, count` for pairs with common successors. Expects distinct `pairs` and simple `edges`.

    The join expands from the vertex with the lower out-degree to limit fan-out for pairs that include a hub.
    """
    degrees = edges.groupBy("src").count()
    for endpoint in ("src", "dst"):
        pairs = splittable_join(
            pairs, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    oriented_pairs = pairs.selectExpr(
        "src",
        "dst",
        "IF(src_degree <= dst_degree, src, dst) AS lesser",
        "IF(src_degree <= dst_degree, dst, src) AS greater",
    )
    candidates = fan_out_join(oriented_pairs, edges.toDF("lesser", "third"), ["lesser"])
    return (
        splittable_join(
            candidates, edges.toDF("greater", "third"), ["greater", "third"]
        )
        .groupBy("src", "dst")
        .count()
    )


def fill_missing_vertices(ids: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join per-vertex counts onto `ids`, filling missing counts with zero."""
    return ids.join(counts, "id", "left").fillna(0)
