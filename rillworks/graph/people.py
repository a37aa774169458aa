"""Queries on the graph of people (`person_name, person_position`) and their relationships (`relation`)."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.functions.text import format_nullable
from rillworks.graph.edges import (
    to_bidirectional_edges,
    count_common_successors,
    to_undirected_edges,
)
from rillworks.graph.model import PropertyGraph
from rillworks.plans.lineage import materialize


def describe_relationships(graph: PropertyGraph) -> DataFrame:
    """Return each relationship with both people's attributes and the sentence `<src> is the <relation> of <dst>`."""
    triplets = graph.triplets().toDF(
        "src_id",
        "dst_id",
        "relation",
        "src_name",
        "src_position",
        "dst_name",
        "dst_position",
    )
    src_name, relation, dst_name = (
        format_nullable(F.col(name)) for name in ("src_name", "relation", "dst_name")
    )
    return triplets.withColumn(
        "fact", F.concat(src_name, F.lit(" is the "), relation, F.lit(" of "), dst_name)
    )


def count_relations_by_position(graph: PropertyGraph) -> DataFrame:
    """Count edges, distinct sources and distinct targets for each relation and pair of positions."""
    aggregated_graph = replace(
        graph, edges=graph.edges.groupBy("src", "dst", "relation").count()
    )
    position_cols = [
        F.col(f"{endpoint}_person_position").alias(f"{endpoint}_position")
        for endpoint in ("src", "dst")
    ]
    return (
        aggregated_graph.triplets()
        .groupBy(position_cols[0], "relation", position_cols[1])
        .agg(
            F.sum("count").alias("n_edges"),
            F.count_distinct("src").alias("n_sources"),
            F.count_distinct("dst").alias("n_targets"),
        )
    )


def find_review_conflicts(graph: PropertyGraph) -> DataFrame:
    """Find reviews between people who are coauthors, are mentor and mentee, or share a coauthor or mentor."""
    edges = materialize(
        graph.edges.filter(
            "src <> dst AND relation IN ('reviewer', 'coauthor', 'mentor')"
        ).distinct()
    )
    reviews, coauthor_edges, mentor_edges = (
        edges.filter(F.col("relation") == relation).select("src", "dst")
        for relation in ("reviewer", "coauthor", "mentor")
    )
    coauthors = to_bidirectional_edges(to_undirected_edges(coauthor_edges))
    conflict_checks = {
        "are_coauthors": coauthors.withColumn("flag", F.lit(True)),
        "mentoring": to_bidirectional_edges(
            to_undirected_edges(mentor_edges)
        ).withColumn("flag", F.lit(True)),
        "shared_coauthors": count_common_successors(reviews, coauthors),
        "shared_mentors": count_common_successors(
            reviews, mentor_edges.selectExpr("dst AS src", "src AS dst")
        ),
    }
    for name, matches in conflict_checks.items():
        reviews = reviews.join(matches.toDF("src", "dst", name), ["src", "dst"], "left")
    conflicts = (
        reviews.dropna(how="all", subset=list(conflict_checks)).fillna(False).fillna(0)
    )
    return (
        replace(graph, edges=conflicts)
        .triplets()
        .selectExpr(
            "src AS reviewer_id",
            "dst AS reviewed_id",
            "src_person_name AS reviewer_name",
            "dst_person_name AS reviewed_name",
            *conflict_checks,
        )
    )
