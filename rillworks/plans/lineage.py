"""Checkpointing and materialization of intermediate results so that they survive executor loss.

The `*_with_metrics` variants also return aggregate metrics. These are observed during the write,
so an iterative algorithm can check for convergence without a second pass.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rillworks.plans.workspace import new_folder, get_shared_folder
from rillworks.session import overridden
from rillworks.sources import filesystem

_backing_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint in the shared folder."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    return _register_backing_folder(
        checkpointed,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with the named aggregate metrics."""
    observed, observation = observe(rows, **metrics)
    return checkpoint(observed), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    checkpointed, metrics = checkpoint_with_metrics(rows, n_rows=F.count("*"))
    return checkpointed, metrics["n_rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing a Parquet table to the shared folder and reading it back.

    Downstream plans get column pruning and accurate size statistics. A checkpoint instead keeps the
    size estimate of its source plan, which is squared on every iteration of a self-join loop.
    """
    path = new_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return _register_backing_folder(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the named aggregate metrics."""
    observed, observation = observe(rows, **metrics)
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `checkpoint` or `materialize` results, which must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if df in _backing_folders:
            filesystem.delete_owned_folder(df.sparkSession, _backing_folders.pop(df))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block, keeping the lineage for recovery from executor loss."""
    # By default, the partitions of a cached shuffle are not coalesced, however few rows it has.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed by the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        observation,
    )


def _register_backing_folder(df: DataFrame, folder: str) -> DataFrame:
    filesystem.register_owned_folder(folder)
    _backing_folders[df] = folder
    return df
