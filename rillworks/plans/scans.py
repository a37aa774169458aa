"""Running aggregates (prefix scans) over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

OFFSET_CHUNK_BITS = 14
COPIES_PER_BLOCK = 50_000

Measure = tuple[Callable[[str], Column], Column]


def offset_chunk(offset_col: str = "rec_offset") -> Column:
    """Return a `chunk` expression for scans in offset order, with 16,384 consecutive offsets per chunk."""
    return F.shiftright(offset_col, OFFSET_CHUNK_BITS)


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, Measure],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add a column for each measure with the running `F.sum`, `F.min` or `F.max` of a value per key.

    A plain window would sort each key in a single task. Instead, each key is split by `chunk`, which
    can be any expression that is non-decreasing in `order`. Each chunk is reduced to a partial
    aggregate, a small window over those computes the carry-in from preceding chunks, and the carry-in
    is prepended to the chunk as an extra row. A task thus holds one chunk of a key, or one row per chunk.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in measures.items()
        }

    values = {name: value for name, (_, value) in measures.items()}
    chunked = df.withColumns({**values, "_chunk": chunk, "_is_row": F.lit(True)})
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()])
        .withColumns({**aggregate_over(preceding_chunks), "_is_row": F.lit(False)})
        .dropna(how="all", subset=list(measures))
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_is_row", *order)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        chunked.unionByName(carry_in, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter("_is_row")
        .drop("_chunk", "_is_row")
    )


def expand_copies(df: DataFrame, count_col: str, number: str) -> DataFrame:
    """Repeat each row `count_col` times, with a 1-based copy index in the column named by `number`.

    This restores duplicate rows that were collapsed into counts to avoid skewing a scan. The copies
    are first repartitioned in blocks, so a row with a huge count is expanded by many tasks.
    """
    first_copy = F.col("_first_copy")
    block_starts = F.sequence(
        F.lit(1).cast("long"), F.col(count_col), F.lit(COPIES_PER_BLOCK)
    )
    copy_offsets = F.sequence(
        F.lit(0), F.least(F.col(count_col) - first_copy, F.lit(COPIES_PER_BLOCK - 1))
    )
    # Set the partition count explicitly: each block is one tiny row, so AQE would otherwise coalesce them.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = df.withColumn("_first_copy", F.explode(block_starts)).repartition(
        n_partitions, "_first_copy", *df.columns
    )
    return (
        blocks.withColumn(number, F.explode(copy_offsets))
        .withColumn(number, first_copy + F.col(number))
        .drop("_first_copy")
    )
