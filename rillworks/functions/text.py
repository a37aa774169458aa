"""Text tokenization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column, delimiter: str = " ") -> Column:
    """Split on a single literal character, following Java's `String.split` semantics.

    Trailing empty tokens are dropped and all other empty tokens are kept. An empty string yields one
    empty token; null or delimiter-only input yields an empty array.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    pattern = delimiter if delimiter.isalnum() else "\\" + delimiter
    trimmed = F.rtrim(text, F.lit(delimiter))
    return (
        F.when(~text.endswith(delimiter), F.split(text, pattern))
        .when(trimmed != "", F.split(trimmed, pattern))
        .otherwise(F.array())
    )


def words(text: Column) -> Column:
    """Split on spaces into non-empty lowercase tokens, preserving punctuation."""
    return F.array_remove(F.split(F.lower(text), " "), "")


def bare_words(text: Column) -> Column:
    """Extract lowercase runs of Unicode letters, marks and digits, so `Dog,` and `dog` yield the same token."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def format_nullable(text: Column) -> Column:
    """Render a null as `null`, which is what consumers of JVM-built messages expect."""
    return F.coalesce(text, F.lit("null"))


def format_tuple(*fields: Column) -> Column:
    """Render fields as `(a,b)`, with no quoting."""
    joined_fields = F.concat_ws(
        ",", *[format_nullable(field.cast("string")) for field in fields]
    )
    return F.concat(F.lit("("), joined_fields, F.lit(")"))


def escape_line_breaks(text: Column) -> Column:
    r"""Escape backslashes and line breaks as `\\`, `\n` and `\r` to produce single-line output."""
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text
