"""Property graph model: a directed multigraph with vertex and edge attributes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.graph.edges import fill_missing_vertices
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize, materialize_with_count

# Maps each direction to its (vertex column, neighbour column) pairs in the edge table.
DIRECTIONS = {
    "out": [("src", "dst")],
    "in": [("dst", "src")],
    "either": [("src", "dst"), ("dst", "src")],
}
NEIGHBORS_PER_PAGE = 10_000


@dataclass(frozen=True)
class PropertyGraph:
    """A graph with a vertex table `listed` (`id`, attributes) and an edge table `edges` (`src`, `dst`, attributes).

    Vertices are deduplicated by id, keeping the row whose attributes sort first (nulls first).
    Ids that appear only in `edges` get `defaults`; explicit nulls in `listed` are preserved.
    Set `is_tidy` only if the ids in `listed` are already unique.
    """

    listed: DataFrame
    edges: DataFrame
    defaults: Mapping[str, Any]
    is_tidy: bool = False

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.listed.columns if name != "id"]

    def tidied(self) -> "PropertyGraph":
        """Return a copy with the vertex table deduplicated and materialized, for reuse across queries."""
        return replace(
            self,
            listed=materialize(self._listed_once().select("id", "_listed.*")),
            is_tidy=True,
        )

    def ids(self) -> DataFrame:
        """Return the distinct vertex ids from the vertex and edge tables."""
        return self.listed.select("id").union(self._ends()).distinct()

    def vertices(self) -> DataFrame:
        """Return one row per vertex with `id`, its attributes and a `defaulted` flag."""
        all_vertices = self._ends().distinct().join(self._listed_once(), "id", "full")
        return all_vertices.select(
            "id",
            *self._attribute_columns(),
            F.col("_listed").isNull().alias("defaulted"),
        )

    def count_vertices(self, predicate: Column) -> DataFrame:
        """Count the vertices that satisfy `predicate`, returning one row of `matching_vertices, all_vertices`."""
        return self.vertices().agg(
            F.count_if(predicate).alias("matching_vertices"),
            F.count("*").alias("all_vertices"),
        )

    def triplets(self) -> DataFrame:
        """Return every edge with its endpoint attributes as `src_<attribute>` and `dst_<attribute>`."""
        return self._describe(self._describe(self.edges, "src", "src_"), "dst", "dst_")

    def degrees(self) -> DataFrame:
        """Return `id, out_degree, in_degree` over all edges, and `n_neighbors` (distinct, excluding self-loops)."""
        endpoints = self.edges.selectExpr(
            "inline(array((src AS id, dst AS other, true AS leaves), (dst AS id, src AS other, false AS leaves)))"
        )
        counts = endpoints.groupBy("id").agg(
            F.count_if("leaves").alias("out_degree"),
            F.count_if(~F.col("leaves")).alias("in_degree"),
            F.count_distinct(F.nullif("other", "id")).alias("n_neighbors"),
        )
        return fill_missing_vertices(self.ids(), counts)

    def subgraph(self, predicate: Column) -> "PropertyGraph":
        """Return the subgraph induced by the vertices in `listed` that satisfy `predicate`."""
        matching_vertices = (
            self._listed_once().select("id", "_listed.*").filter(predicate)
        )
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = splittable_join(
                edges, matching_vertices.select(F.col("id").alias(endpoint)), endpoint
            )
        return PropertyGraph(matching_vertices, edges, self.defaults, is_tidy=True)

    def neighbor_ids(self, direction: str = "in") -> DataFrame:
        """Return `id, neighbors`, where `neighbors` is a sorted array of neighbour ids with one entry per edge.

        Each array must fit in a single task's memory; `neighbor_pages` has no such limit.
        """
        return self._whole_lists(self._adjacent(direction), F.col("vertex_id"))

    def neighbors(self, direction: str = "either") -> DataFrame:
        """Like `neighbor_ids`, with each entry a struct of `vertex_id` and that vertex's attributes."""
        enriched_neighbors = self._describe(self._adjacent(direction), "vertex_id")
        return self._whole_lists(
            enriched_neighbors, F.struct("vertex_id", *self.attributes)
        )

    def neighbor_pages(
        self,
        direction: str = "either",
        with_attributes: bool = True,
        page_size: int = NEIGHBORS_PER_PAGE,
    ) -> DataFrame:
        """Return `id, page, neighbors`: adjacency lists in pages of about `page_size`, for graphs with hubs.

        Each neighbour has one entry with `vertex_id`, optional attributes and `n_edges`. A vertex
        without neighbours has a single empty page.
        """
        adjacent = self._adjacent(direction)
        if with_attributes:
            adjacent = self._describe(adjacent, "vertex_id")
        page = F.lit(0).cast("long")
        page_counts = (
            self._pairs(direction)
            .groupBy("id")
            .agg(F.ceil(F.count("*") / page_size).alias("n_pages"))
        )
        hubs, n_hubs = materialize_with_count(page_counts.filter("n_pages > 1"))
        if n_hubs:
            adjacent = splittable_join(adjacent, hubs, "id", "left")
            page = F.coalesce(F.pmod(F.xxhash64("vertex_id"), "n_pages"), page)
        entry = F.struct(
            "vertex_id", *(self.attributes if with_attributes else ()), "n_edges"
        )
        entries = adjacent.select("id", page.alias("page"), entry.alias("entry"))
        first_pages = self.ids().select("id", F.lit(0), F.lit(None))
        return (
            entries.union(first_pages)
            .groupBy("id", "page")
            .agg(F.sort_array(F.collect_list("entry")).alias("neighbors"))
        )

    def _ends(self) -> DataFrame:
        return self.edges.select(F.explode(F.array("src", "dst")).alias("id"))

    def _listed_once(self) -> DataFrame:
        if self.is_tidy:
            return self.listed.select("id", F.struct(*self.attributes).alias("_listed"))
        return self.listed.groupBy("id").agg(
            F.min(F.struct(*self.attributes)).alias("_listed")
        )

    def _attribute_columns(self, prefix: str = "") -> list[Column]:
        attributes = F.col("_listed")
        return [
            F.when(attributes.isNull(), self.defaults.get(name))
            .otherwise(attributes[name])
            .alias(prefix + name)
            for name in self.attributes
        ]

    def _describe(self, df: DataFrame, join_key: str, prefix: str = "") -> DataFrame:
        joined = splittable_join(
            df, self._listed_once().withColumnRenamed("id", join_key), join_key, "left"
        )
        return joined.select(*df.columns, *self._attribute_columns(prefix))

    def _adjacent(self, direction: str) -> DataFrame:
        """Return `id, vertex_id, n_edges`, aggregating parallel edges into one row to reduce shuffle size."""
        return (
            self._pairs(direction)
            .groupBy("id", "vertex_id")
            .agg(F.count("*").alias("n_edges"))
        )

    def _pairs(self, direction: str) -> DataFrame:
        if direction not in DIRECTIONS:
            raise ValueError(
                f"the direction must be one of {', '.join(DIRECTIONS)}, not {direction!r}"
            )
        pair_structs = [
            F.struct(F.col(vertex).alias("id"), F.col(neighbor).alias("vertex_id"))
            for vertex, neighbor in DIRECTIONS[direction]
        ]
        return self.edges.select(F.inline(F.array(*pair_structs)))

    def _whole_lists(self, adjacent: DataFrame, entry: Column) -> DataFrame:
        entries = F.array_repeat(entry, F.col("n_edges").cast("int"))
        neighbor_lists = adjacent.groupBy("id").agg(
            F.sort_array(F.flatten(F.collect_list(entries))).alias("neighbors")
        )
        return (
            self.ids()
            .join(neighbor_lists, "id", "left")
            .withColumn("neighbors", F.coalesce("neighbors", F.array()))
        )
