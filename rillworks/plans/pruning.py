"""Pushdown filters that let a Parquet scan of a large table skip data that cannot match a small table.

They are only an I/O optimization. Their size is bounded, so they get coarser as the number of ranges grows.
"""

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rillworks.functions.times import period_index

MAX_FILTER_RANGES = 128


def build_range_filter(
    df: DataFrame, partition_cols: Sequence[str], range_col: str
) -> Column:
    """Build a filter for the per-partition min/max range of `range_col` in `df`. All columns must be integers."""
    columns = [*partition_cols, range_col]
    template = " AND ".join(f"{name} >= {{}} AND {name} <= {{}}" for name in columns)
    return _or_conditions(
        template.format(*bounds)
        for bounds in _collect_ranges(df, partition_cols, columns)
    )


def build_unread_filter(offsets: DataFrame) -> Column:
    """Build a filter that drops records below their partition's `next_offset`.

    Partitions grouped into one condition use the minimum offset of the group.
    """
    offset_rows = sorted(
        offsets.select("topic", "next_offset", "rec_partition").dropna().collect()
    )
    predicate = F.lit(True)
    for topic, topic_offsets in itertools.groupby(
        offset_rows, key=lambda row: row.topic
    ):
        is_consumed = _or_conditions(
            f"rec_partition IN ({', '.join(str(row.rec_partition) for row in group)})"
            f" AND rec_offset < {group[0].next_offset}"
            for group in itertools.batched(
                topic_offsets, math.ceil(len(offset_rows) / MAX_FILTER_RANGES)
            )
        )
        predicate &= (F.col("topic") != topic) | ~is_consumed
    return predicate


def hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def build_bucket_filter(df: DataFrame, key: str, n_buckets: int) -> Column:
    """Build a filter for rows whose `bucket` column is the `hash_bucket` of a key in `df`."""
    buckets = sorted(
        bucket
        for (bucket,) in df.select(hash_bucket(key, n_buckets)).distinct().collect()
    )
    return F.expr(f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false")


@dataclass(frozen=True)
class TimeSpans:
    """The time ranges covered by a DataFrame, computed per hour so that one late record barely widens them."""

    column: str
    spans: list[Row]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "TimeSpans":
        times = df.dropna(subset=column).select(
            period_index(F.col(column), 3600), F.unix_micros(column)
        )
        return cls(
            column, _collect_ranges(times.toDF("hour", "micros"), ["hour"], ["micros"])
        )

    def widened(self, seconds_before: int, seconds_after: int) -> Column:
        """Build a filter for timestamps in these ranges, padded by the given number of seconds on each side."""
        return _or_conditions(
            f"{self.column} >= timestamp_micros({start - seconds_before * 1_000_000})"
            f" AND {self.column} <= timestamp_micros({end + seconds_after * 1_000_000})"
            for start, end in self.spans
        )


def _collect_ranges(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> list[Row]:
    """Collect the min and max of each column per group, merging adjacent groups beyond `MAX_FILTER_RANGES`."""
    bounds = {
        f"{agg_fn.__name__}_{name}": (agg_fn, name)
        for name in columns
        for agg_fn in (F.min, F.max)
    }
    return (
        df.groupBy(*group_cols)
        .agg(*[agg_fn(name).alias(alias) for alias, (agg_fn, name) in bounds.items()])
        .withColumn(
            "span", F.ntile(MAX_FILTER_RANGES).over(Window.orderBy(*group_cols))
        )
        .groupBy("span")
        .agg(*[agg_fn(alias) for alias, (agg_fn, _) in bounds.items()])
        .drop("span")
        .collect()
    )


def _or_conditions(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")
