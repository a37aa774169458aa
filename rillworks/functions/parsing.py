"""Parsers for the jobs' text input formats. Malformed input parses to null instead of raising.

reading      `<integer>_<tag>[_...]`
job message  `<kind>,<state>,<run>,<queue>[,<label>...]`
edge line    `<id> <id>[ ...]`
name line    `<id>,<name>[,...]`
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast accepts surrounding whitespace, so validate the digits with a regex before casting.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_READING_PATTERN = rf"\A({_INTEGER_PATTERN})_++[^_]"
_EDGE_LINE_PATTERN = rf"\A({_INTEGER_PATTERN})\s++({_INTEGER_PATTERN})(?:\s|\z)"
# Matches a comment, a blank line, or two ids too short to overflow, so most lines need only one regex match.
_EDGE_LINE_FAST_PATH_PATTERN = r"\A(?:[0-9]{1,18}+\s++[0-9]{1,18}+(?:\s|\z)|#|\s*+\z)"
_NAME_LINE_PATTERN = rf"\A({_INTEGER_PATTERN}),++[^,]"


def _extract_long(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast("long")


def _extract_field(text: Column, delimiter: str, position: int) -> Column:
    return F.split_part(text, F.lit(delimiter), F.lit(position))


def reading_number(value: Column) -> Column:
    """Extract the 64-bit integer from a reading, or return null if the reading is invalid."""
    return _extract_long(value, _READING_PATTERN)


def reading_tag(value: Column) -> Column:
    """Extract the tag from a valid reading. The tag can be empty, as in `5__x`."""
    return _extract_field(value, "_", 2)


def reading_fault(value: Column) -> Column:
    """Return the parse error code (`null_value`, `bad_number` or `no_tag`), or null for a valid reading."""
    return (
        F.when(reading_number(value).isNotNull(), None)
        .when(value.isNull(), "null_value")
        .when(
            _extract_long(value, rf"\A({_INTEGER_PATTERN})(?:_|\z)").isNull(),
            "bad_number",
        )
        .otherwise("no_tag")
    )


class JobMessage(NamedTuple):
    """The leading fields of a job message. Missing fields are null."""

    kind: Column
    state: Column
    run: Column
    queue: Column


def parse_job_message(value: Column) -> JobMessage:
    """Parse a job message into its leading fields. An empty `run` becomes null."""
    fields = F.split(value, ",", len(JobMessage._fields) + 1)
    kind, state, run, queue = (
        F.get(fields, index) for index in range(len(JobMessage._fields))
    )
    return JobMessage(kind, state, F.nullif(run, F.lit("")), queue)


def parse_edge_ids(line: Column) -> tuple[Column, Column]:
    """Parse the source and destination ids. At least one is null if the line is not a valid edge."""
    return _extract_long(line, _EDGE_LINE_PATTERN, 1), _extract_long(
        line, _EDGE_LINE_PATTERN, 2
    )


def edge_line_fault(line: Column) -> Column:
    """Return the parse error code (`too_few_fields` or `bad_id`), or null for an edge, blank line or `#` comment."""
    src, dst = parse_edge_ids(line)
    return (
        F.when(line.rlike(_EDGE_LINE_FAST_PATH_PATTERN), None)
        .when(src.isNotNull() & dst.isNotNull(), None)
        .when(line.rlike(r"\s\S"), "bad_id")
        .otherwise("too_few_fields")
    )


def parse_name_fields(line: Column) -> tuple[Column, Column]:
    """Parse the id and name from a name line. The id is null if the line is invalid."""
    return _extract_long(line, _NAME_LINE_PATTERN), _extract_field(line, ",", 2)


def parse_leading_id(line: Column) -> Column:
    """Parse the first comma-separated field as an id, even if no name follows."""
    return _extract_long(line, rf"\A({_INTEGER_PATTERN})(?:,|\z)")


def name_line_fault(line: Column) -> Column:
    """Return the parse error code (`too_few_fields` or `bad_id`), or null for a valid name line."""
    return (
        F.when(_extract_long(line, _NAME_LINE_PATTERN).isNotNull(), None)
        .when(line.rlike(r",[^,]"), "bad_id")
        .otherwise("too_few_fields")
    )
