"""Parsers for graph text files: edge lists (`follower followed`) and name lists (`id,name`)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.parsing import (
    parse_edge_ids,
    edge_line_fault,
    parse_name_fields,
    name_line_fault,
)
from rillworks.graph.model import PropertyGraph
from rillworks.plans.projection import with_columns_no_pushdown
from rillworks.sources.parquet import read_table

PEOPLE_SCHEMA = "person_id bigint, person_name string, person_position string"
RELATIONSHIP_SCHEMA = "src_id bigint, dst_id bigint, relation string"
# Default attributes for a person referenced by an edge but missing from the people table.
UNKNOWN_PERSON = {"person_name": "John Doe", "person_position": "Missing"}


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


def parse_edges(lines: DataFrame, smaller_id_first: bool = False) -> DataFrame:
    """Parse valid edge lines, replacing `line_text` with `src, dst`. Duplicate edges and self-loops are kept."""
    src, dst = parse_edge_ids(F.col("line_text"))
    edges = (
        with_columns_no_pushdown(lines, src=src, dst=dst)
        .filter("src IS NOT NULL AND dst IS NOT NULL")
        .drop("line_text")
    )
    if smaller_id_first:
        return edges.withColumns(
            {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
        )
    return edges


def parse_names(lines: DataFrame) -> DataFrame:
    """Parse valid name lines, replacing `line_text` with `id, name`. The format has no header or quoting."""
    user_id, name = parse_name_fields(F.col("line_text"))
    return (
        with_columns_no_pushdown(lines, id=user_id)
        .filter("id IS NOT NULL")
        .withColumn("name", name)
        .drop("line_text")
    )


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """Return malformed edge list lines with a `reason` column. Blank lines and comments are allowed."""
    return _filter_malformed(lines, edge_line_fault(F.col("line_text")))


def malformed_name_lines(lines: DataFrame) -> DataFrame:
    """Return malformed name list lines with a `reason` column."""
    return _filter_malformed(lines, name_line_fault(F.col("line_text")))


def _filter_malformed(lines: DataFrame, error_reason: Column) -> DataFrame:
    return lines.withColumn("reason", error_reason).filter("reason IS NOT NULL")


def raise_if_malformed(malformed_df: DataFrame) -> None:
    """Enforce strict mode by raising `MalformedLineError` if `malformed_df` is not empty."""
    if line := malformed_df.first():
        raise MalformedLineError(
            f"{line.file_name}, line {line.line_no}: {line.reason} in {line.line_text!r}"
        )


def read_people_graph(
    spark: SparkSession, people: str, relationships: str
) -> PropertyGraph:
    """Load a property graph from the people and relationships tables."""
    return PropertyGraph(
        read_table(spark, people, PEOPLE_SCHEMA).withColumnRenamed("person_id", "id"),
        read_table(spark, relationships, RELATIONSHIP_SCHEMA).toDF(
            "src", "dst", "relation"
        ),
        UNKNOWN_PERSON,
    )
