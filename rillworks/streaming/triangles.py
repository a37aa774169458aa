"""Incremental triangle counting over a stream of edges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rillworks.graph.edges import (
    to_bidirectional_edges,
    get_vertex_ids,
    to_undirected_edges,
)
from rillworks.graph.triangles import count_added_triangles
from rillworks.plans.lineage import held
from rillworks.sources.batch_folder import Batch
from rillworks.sources.graph_files import parse_edges
from rillworks.sources.keyed_table import KeyedTable, merge_by_sum, keep_all
from rillworks.sources.lines import stream_lines
from rillworks.streaming.job import StreamJob


@dataclass(frozen=True, kw_only=True)
class StreamingTriangleCounts(StreamJob):
    """Maintain per-user triangle counts in `table` as edge-list files arrive in the `files` directory.

    Each batch adds its new edges to the `links` table and counts only the triangles they close.
    Edges are stored in both directions, so a batch reads only the edges incident to its own vertices.
    """

    files: str
    links: str
    table: str
    files_per_batch: int | None = None
    trigger_seconds: float = 60

    def stream(self, spark: SparkSession) -> DataFrame:
        return parse_edges(
            stream_lines(spark, self.files, self.files_per_batch)
        ).select("src", "dst")

    def apply(self, df: DataFrame, batch: Batch) -> None:
        with held(df), held(get_vertex_ids(df)) as vertices_df:
            with held(
                to_undirected_edges(
                    self.stored_links.lookup(vertices_df.toDF("src"), before=batch)
                )
            ) as stored_df:
                unseen_df = to_bidirectional_edges(
                    to_undirected_edges(df).join(
                        stored_df, ["low", "high"], "left_anti"
                    )
                )
                new_edges_df = (
                    self.stored_links.upsert(unseen_df, batch)
                    .filter("src < dst")
                    .toDF("low", "high")
                )
                deltas_df = count_added_triangles(new_edges_df, stored_df).union(
                    vertices_df.selectExpr("id", "0L AS triangles")
                )
            self._table.upsert(merge_by_sum(deltas_df, ["id"]), batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @property
    def stored_links(self) -> KeyedTable:
        return KeyedTable(
            self.links,
            "src bigint, dst bigint",
            ["src", "dst"],
            keep_all,
            lookup_by="src",
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.table, "id bigint, triangles bigint", ["id"], merge_by_sum
        )
