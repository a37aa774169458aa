"""Stateless transformations for topic records. All support batch and streaming DataFrames without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.text import format_nullable, split_tokens


def filter_contains(
    records: DataFrame, term: str, column: str = "rec_value"
) -> DataFrame:
    """Keep rows that contain a literal, case-sensitive term. The predicate is pushed down to Parquet scans."""
    return records.filter(F.col(column).contains(term))


def values(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the value and `extra_columns`, and set the key to null."""
    return records.select(
        F.lit(None).cast("string").alias("rec_key"), "rec_value", *extra_columns
    )


def replace_text(records: DataFrame, old: str, new: str) -> DataFrame:
    """Replace every occurrence of a literal substring in the value, including within longer words."""
    return records.withColumn(
        "rec_value", F.replace("rec_value", F.lit(old), F.lit(new))
    )


def append_suffix(records: DataFrame, suffix: str) -> DataFrame:
    """Append text to the value. A null value is first rendered as `null`."""
    return records.withColumn(
        "rec_value", F.concat(format_nullable(F.col("rec_value")), F.lit(suffix))
    )


def prepend_prefix(records: DataFrame, prefix: str) -> DataFrame:
    """Prepend text to the value. A null value is first rendered as `null`."""
    return records.withColumn(
        "rec_value", F.concat(F.lit(prefix), format_nullable(F.col("rec_value")))
    )


def rekey(records: DataFrame, key: Column) -> DataFrame:
    """Set the record key to a literal or a column expression."""
    return records.withColumn("rec_key", key)


def tokenize(df: DataFrame, text: Column, delimiter: str = " ") -> DataFrame:
    """Explode `text` into one row per token, in a new `token` column. See `split_tokens` for empty token handling."""
    return df.withColumn("token", F.explode(split_tokens(text, delimiter)))


def to_messages_with_source_headers(records: DataFrame, *headers: str) -> DataFrame:
    """Prepare records for republishing by selecting the key, value, source headers and given `headers`.

    `source_partition` and `source_offset` let the target topic preserve order and consumers detect duplicates.
    """
    source_headers = {
        "rec_partition": "source_partition",
        "rec_offset": "source_offset",
    }
    return records.withColumnsRenamed(source_headers).select(
        "rec_key", "rec_value", *source_headers.values(), *headers
    )
