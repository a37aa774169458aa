"""Column expression helpers for arrays and bit masks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return an array of the integers from 0 to `count`, excluding `count`."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum the integer expression `term` over the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + term(value)
    )


def bit_mask(mask: int) -> Column:
    """Convert an unsigned 64-bit `mask` to a signed long literal with the same bits."""
    return F.lit(mask - (mask >> 63 << 64)).cast("long")


def block_masks(n_blocks: int) -> list[int]:
    """Return masks that split 64 bits into blocks of nearly equal width."""
    return [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
