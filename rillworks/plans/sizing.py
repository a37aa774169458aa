"""Helpers for planning decisions that depend on data size."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_TASKS = 200_000


def estimate_task_count(
    spark: SparkSession, n_rows: int, max_rows_per_task: int | None = None
) -> int:
    """Estimate the number of tasks for `n_rows` narrow rows.

    Use all cores once each has enough rows, then add tasks to stay within the per-task row limit.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return min(
        max(
            2,
            usable_cores,
            math.ceil(n_rows / (max_rows_per_task or MAX_ROWS_PER_TASK)),
        ),
        MAX_TASKS,
    )


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect `df` if it has at most `limit` rows; otherwise return None so the caller can use a distributed plan."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per topic partition, whose size is known to the optimizer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
        if records
        else create_empty_df(spark, schema)
    )
