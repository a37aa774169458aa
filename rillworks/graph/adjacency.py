"""Edge table for iterative algorithms, partitioned and cached once to avoid reshuffling it at every step."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rillworks.graph.edges import get_vertex_ids
from rillworks.plans.lineage import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    release,
)
from rillworks.plans.sizing import estimate_task_count
from rillworks.session import overridden

HUB_DEGREE_SETTING = "spark.rillworks.hubDegree"
DEFAULT_HUB_DEGREE = 200_000
# Caps the broadcast hub table at 4 MB (two numbers per hub). Only the highest-degree hubs are salted.
MAX_HUBS = 250_000


@dataclass(frozen=True)
class Adjacency:
    """Cached edges, partitioned by source. Every vertex also has a self-loop, flagged by `own`.

    A step is `send` followed by `groupBy("id")`. Several steps are chained before `settle` checkpoints them.
    To reduce skew, edges from `hubs` (`src, n_salts`) are salted and each hub's state is replicated per salt.
    """

    edges: DataFrame
    hubs: DataFrame | None
    tasks: int
    _settled: list[DataFrame] = field(default_factory=list)

    def ids(self) -> DataFrame:
        return self.edges.filter("own").select(F.col("src").alias("id"))

    def send(self, state: DataFrame) -> DataFrame:
        """Return one message per edge, with the source vertex's state and the destination as `id`."""
        src_state = state.withColumnRenamed("id", "src")
        if self.hubs is None:
            return self.edges.join(src_state.hint("shuffle_hash"), "src")
        salted_state = _add_salt(
            src_state, self.hubs, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        )
        return self.edges.join(salted_state.hint("shuffle_hash"), ["src", "salt"])

    def tally(self, messages: DataFrame, value_column: str) -> GroupedData:
        """Group messages by destination and value, ahead of a second aggregation by destination.

        Without hubs, both aggregations share one shuffle. With hubs, messages are combined map-side first.
        """
        return (
            messages.repartition(self.tasks, "id") if self.hubs is None else messages
        ).groupBy("id", value_column)

    def settle(
        self, state: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run the chained steps as one job and return the checkpointed state and its metrics.

        The previous checkpoint is released, so a loop never holds more than two.
        """
        with overridden(state.sparkSession, _build_iteration_conf(self.tasks)):
            state, metrics = checkpoint_with_metrics(
                state, n_vertices=F.count("*"), **metric_exprs
            )
        release(*self._settled)
        self._settled[:] = [state]
        return state, metrics


def _build_iteration_conf(n_partitions: int) -> Mapping[str, str | int]:
    return {
        # AQE would coalesce partitions and break the co-partitioning of state and edges.
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": n_partitions,
        # Without codegen stage ids and inferred filters, all steps share one generated class, compiled once.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }


@contextmanager
def laid_out(edges: DataFrame, ids: DataFrame | None = None) -> Iterator[Adjacency]:
    """Partition and cache `edges`, which must have no self-loops. `ids` defaults to their endpoints.

    The cache is backed by a checkpoint, so partitions can be recovered after executor loss. Only results
    checkpointed with `Adjacency.settle` remain readable after the context exits.
    """
    spark = edges.sparkSession
    self_loops = (get_vertex_ids(edges) if ids is None else ids).selectExpr(
        "id AS src", "id AS dst"
    )
    checkpointed_edges, n_edges = checkpoint_with_count(
        edges.unionByName(self_loops, allowMissingColumns=True)
    )
    n_partitions = estimate_task_count(spark, n_edges)
    hubs = _find_hubs(checkpointed_edges, n_edges)

    edge_table = checkpointed_edges.withColumn(
        "own", F.col("src") == F.col("dst")
    ).withColumnRenamed("dst", "id")
    if hubs is None:
        edge_table = edge_table.repartition(n_partitions, "src")
    else:
        edge_table = _add_salt(
            edge_table, hubs, F.pmod(F.xxhash64("id"), "n_salts")
        ).repartition(n_partitions, "src", "salt")
    with overridden(spark, _build_iteration_conf(n_partitions)):
        edge_table.persist()
    try:
        yield Adjacency(edge_table, hubs, n_partitions)
    finally:
        edge_table.unpersist()
        release(checkpointed_edges)


def _find_hubs(edges: DataFrame, n_edges: int) -> DataFrame | None:
    """Find high-out-degree vertices, assigning enough salts for buckets of about 1/8 of the degree threshold."""
    degree_threshold = int(
        edges.sparkSession.conf.get(HUB_DEGREE_SETTING, str(DEFAULT_HUB_DEGREE))
    )
    if n_edges <= degree_threshold:
        return None
    hub_degrees = (
        edges.groupBy("src")
        .count()
        .filter(F.col("count") > degree_threshold)
        .orderBy(F.desc("count"), "src")
    )
    n_salts = F.ceil(8 * F.col("count") / degree_threshold).alias("n_salts")
    hubs, n_hubs = checkpoint_with_count(
        hub_degrees.limit(MAX_HUBS).select("src", n_salts)
    )
    return hubs if n_hubs else None


def _add_salt(df: DataFrame, hubs: DataFrame, salt: Column) -> DataFrame:
    with_salt_counts = df.join(F.broadcast(hubs), "src", "left").fillna({"n_salts": 1})
    return with_salt_counts.withColumn("salt", salt).drop("n_salts")


def propagate_minimum(
    adjacency: Adjacency,
    state: DataFrame,
    message_exprs: Mapping[str, Column],
    steps: int,
) -> tuple[DataFrame, bool]:
    """Update each column in `message_exprs` to the minimum of the vertex's value and its incoming messages.

    Only active vertices (`fresh`, meaning changed in the previous step) send messages. Returns the
    state after `steps` steps and whether it has converged.
    """
    is_self_loop = F.col("own")
    min_values = {
        name: F.min(F.when(is_self_loop, F.col(name)).otherwise(expr))
        for name, expr in message_exprs.items()
    }
    previous_values = [
        F.min(F.when(is_self_loop, F.col(name))) for name in message_exprs
    ]
    has_changed = (F.array(*min_values.values()) != F.array(*previous_values)).alias(
        "fresh"
    )
    updates = [value.alias(name) for name, value in min_values.items()]
    for _ in range(steps):
        state = (
            adjacency.send(state)
            .filter("own OR fresh")
            .groupBy("id")
            .agg(*updates, has_changed)
        )
    state, metrics = adjacency.settle(state, n_fresh=F.count_if("fresh"))
    return state, metrics["n_fresh"] == 0
