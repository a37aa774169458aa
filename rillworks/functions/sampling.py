"""Deterministic pseudorandom values for reproducible sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(key_columns: Sequence[str | Column], seed: int) -> Column:
    """Hash the key columns and seed to a uniform value in [0, 1) that is stable across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / 2.0**53
