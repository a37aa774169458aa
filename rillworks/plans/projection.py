"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns while blocking predicate pushdown on them.

    After `withColumns`, Spark pushes a filter below the projection by inlining the expression, so a
    regex would be re-evaluated for every condition. Filters on a generator's output are not pushed down.
    """
    columns_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))
