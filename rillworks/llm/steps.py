"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize
from rillworks.session import overridden

MOST_BROADCAST_ROWS = 2_000_000
# Bloom filter size in 64-bit words, giving a 2% false positive rate at seven million keys.
_FILTER_WORDS = 1 << 20
# Shuffle files are not needed once a step is materialized, but Spark would keep them until the next garbage collection.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def saved(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table and clean up its shuffle files."""
    with overridden(df.sparkSession, _FREE_SHUFFLE_FILES):
        return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its row count is within `MOST_BROADCAST_ROWS`.

    Assumes narrow rows of a few numeric columns. Larger inputs are left to a shuffle join.
    """
    df = saved(df.hint("rebalance"))
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def join_on_hash(probe_df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join on a 64-bit hash key, for cases where few rows of `probe_df` match the narrow `table`.

    If `table` is too large to broadcast, a fixed-size Bloom filter drops most unmatched rows before the shuffle.
    """
    table = broadcast_if_small(table)
    if table.count() > MOST_BROADCAST_ROWS:
        word_index = F.pmod(key, F.lit(_FILTER_WORDS)).alias("filter_word")
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
                for shift in (40, 46, 52)
            )
        )
        bloom = F.broadcast(
            table.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits"))
        )
        candidates = (
            probe_df.select("*", word_index)
            .join(bloom, "filter_word")
            .filter(mask.bitwiseAND(F.col("filter_bits")) == mask)
        )
        probe_df = candidates.select(probe_df.columns)
    return splittable_join(probe_df, table, key)
