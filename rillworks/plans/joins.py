"""Equi-joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_CELL_SIDE = 1024
MOST_LOOKUP_BYTES = 160 << 20
_BYTES_PER_LOOKUP_ROW = 64


def estimate_lookup_bytes(key: str) -> Column:
    """Return an aggregate that estimates the rows' size in memory as a hash table from `key` to one number."""
    return F.count("*") * _BYTES_PER_LOOKUP_ROW + F.zeroifnull(
        F.sum(F.octet_length(F.col(key).cast("string")))
    )


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to the small side of a join if it fits the size limit; otherwise leave it to shuffle.

    `n_bytes` is the size of `df` according to `estimate_lookup_bytes`.
    """
    return F.broadcast(df) if n_bytes <= MOST_LOOKUP_BYTES else df


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left `left.join(right, on, how)` in a form that lets Spark split skewed keys.

    No broadcast is forced: Spark broadcasts a side that is under its size threshold, and otherwise
    splits skewed shuffle partitions across several tasks. That skew join optimization only applies
    if both sides come directly from a shuffle and nothing downstream relies on the partitioning, which
    rules out the common case of joining to a `groupBy` on the same key. The join keys are therefore
    compared as `greatest(key, key)`, which has the same value but matches no other partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"greatest(`{key}`, `{key}`) = greatest(`{alias}`, `{alias}`)"
        for key, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join using two-dimensional salting.

    Spark detects skew from input size, so it misses keys whose output is far larger. Each key is salted
    into a grid of cells with a bounded share of either side, and the cells are distributed across all tasks.
    """

    def count_salt_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*on).agg(
            F.ceil(F.count("*") / ROWS_PER_CELL_SIDE).alias(axis)
        )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            splittable_join(df, grid_sizes, on)
            .withColumn(salt_axis, F.pmod(F.xxhash64(*df.columns), salt_axis))
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
            )
            .repartition(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                *salted_keys,
            )
        )

    grid_sizes = count_salt_buckets(left, "_row").join(
        count_salt_buckets(right, "_column"), list(on)
    )
    salted_keys = [*on, "_row", "_column"]
    return (
        salt_and_replicate(left, "_row", "_column")
        .join(salt_and_replicate(right, "_column", "_row"), salted_keys)
        .drop("_row", "_column")
    )
