"""Helpers for keying documents and joining results back to them while preserving their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.plans.joins import splittable_join

# Composite key that identifies and orders documents even when ids are null or duplicated.
DOC_KEY = ("doc_order", "text_hash")
_MAX_DOC_ORDER = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return _alias_passthrough_columns(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def add_doc_key(df: DataFrame) -> DataFrame:
    """Add the `DOC_KEY` columns."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ORDER))
    return df.withColumns(
        {"doc_order": doc_order, "text_hash": F.xxhash64(text_or_empty())}
    )


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `findings`, which must have at most one row per `DOC_KEY`. Unmatched documents get nulls.

    Findings can be large, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    """
    return splittable_join(
        add_doc_key(df), findings.hint("shuffle_hash"), DOC_KEY, "left"
    ).drop(*DOC_KEY)


def transform_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter or rewrite `docs`, preserving its columns. Temporary columns from `transform` cannot collide with them."""
    aliased = _alias_passthrough_columns(docs)
    return transform(aliased).select(*aliased.columns).toDF(*docs.columns)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    required_columns = {docs.columns.index(name): name for name in ("doc_id", "text")}
    return docs.toDF(
        *[
            required_columns.get(index, f"_column_{index}")
            for index in range(len(docs.columns))
        ]
    )
