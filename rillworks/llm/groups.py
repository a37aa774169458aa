"""Connected components for graphs of duplicates, which have many small components and a few very large ones."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm.arrays import mark_run_starts
from rillworks.llm.steps import saved
from rillworks.llm.tasks import prepare_workers, spool_batches
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import release

LINKS_PER_TASK = 1_000_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components with union-find, and return the indices of the pairs that form a spanning forest.

    `roots` maps each node to the smallest node in its component, and is updated in place.
    """
    pending = np.arange(len(left))
    in_forest = np.zeros(len(left), bool)
    while len(pending := pending[roots[left[pending]] != roots[right[pending]]]):
        endpoint_roots = roots[left[pending]], roots[right[pending]]
        low = np.minimum(*endpoint_roots)
        high = np.maximum(*endpoint_roots)
        order = np.lexsort((low, high))
        selected = order[mark_run_starts(high[order])]
        roots[high[selected]] = low[selected]
        in_forest[pending[selected]] = True
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
    return np.flatnonzero(in_forest)


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node, root` for every endpoint of the edges `a, b`, where `root` is the component's smallest node.

    Each task contracts its partition of the edges into star graphs, then pointer jumping moves each node
    to its root's root. This repeats until all tasks agree. Edges are partitioned by leaf node, so a very
    large component stays distributed and no task holds much more than `links_per_task` edges at a time.
    """
    prepare_workers(edges.sparkSession)

    def contract(df: DataFrame, *to_release: DataFrame) -> DataFrame:
        stars = saved(
            df.mapInArrow(
                lambda batches: spool_batches(
                    _contract_to_stars(batches, links_per_task)
                ),
                "node long, root long",
            )
        )
        release(*to_release)
        return stars

    # Materialize first: edges often come from a Python UDF too, and two Python steps in one task need two workers.
    edges = saved(edges.select("a", "b"))
    stars = contract(edges, edges)
    while True:
        n_tasks = max(1, math.ceil(stars.count() / links_per_task))
        stars = contract(stars.repartition(n_tasks, "node"), stars)
        if n_tasks == 1:
            return stars
        node_roots = saved(
            stars.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("rival")
            )
        )
        if node_roots.filter("root != rival").isEmpty():
            release(stars)
            return node_roots.drop("rival")
        grandparents = node_roots.selectExpr("node AS root", "root AS further")
        stars = contract(
            splittable_join(stars, grandparents, "root").select("node", "further"),
            stars,
            node_roots,
        )


def find_first_per_group(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node, first` for each node that is duplicated or in a component, using its group's minimum `first`.

    `nodes` has the columns `node, first, occurrences`, and `components` is the output of `connected_components`.
    """
    duplicates = saved(
        nodes.join(components, "node", "left")
        .filter("occurrences > 1 OR root IS NOT NULL")
        .selectExpr("node", "coalesce(root, node) AS root", "first")
    )
    first_by_root = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    return splittable_join(duplicates.drop("first"), first_by_root, "root").drop("root")


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered > 2 * links_per_task:
            yield _build_star_batch(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_batch(buffer)


def _build_star_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, *endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
