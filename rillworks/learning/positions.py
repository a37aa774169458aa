"""Predict people's positions from their relationship types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.graph.model import PropertyGraph
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_metrics,
)

POSITIONS = ("faculty", "postdoc", "doctoral", "technician", "visitor")


def predict_positions(
    graph: PropertyGraph, classes: Sequence[str] = POSITIONS
) -> DataFrame:
    """Return `id, known_position, predicted_position` for every vertex.

    The model is multinomial naive Bayes over a vertex's roles, where a role is a relation type plus
    an edge direction. The model consists only of counts, so each vertex's own counts can be subtracted
    to give a leave-one-out prediction, as if trained on all *other* vertices. Accuracy on the known
    positions is therefore free of label leakage.
    """
    vertices, vertex_counts = checkpoint_with_metrics(
        graph.ids().join(_resolve_known_positions(graph.listed, classes), "id", "left"),
        per_class=_sum_per_class(F.lit(1), classes),
    )
    role_counts = (
        graph.edges.selectExpr(
            "stack(2, src, 'out', dst, 'in') AS (id, side)", "relation"
        )
        .groupBy("id", F.concat_ws(":", "side", "relation").alias("role"))
        .agg(F.count("*").alias("uses"))
    )
    role_counts = checkpoint(splittable_join(role_counts, vertices, "id"))
    model, totals = materialize_with_metrics(
        role_counts.groupBy("role").agg(
            _sum_per_class(F.col("uses"), classes).alias("class_uses")
        ),
        n_roles=F.count("*"),
        uses=F.array(
            *[
                F.coalesce(F.sum(F.col("class_uses")[i]), F.lit(0))
                for i in range(len(classes))
            ]
        ),
    )

    # Decimal sums are order-independent, so near ties resolve deterministically.
    evidence_exprs = [
        F.sum(
            (
                F.col("uses")
                * F.log1p(
                    F.col("class_uses")[i] - _amount_if_class(name, F.col("uses"))
                )
            ).cast("decimal(28,9)")
        )
        for i, name in enumerate(classes)
    ]
    evidence_df = (
        splittable_join(role_counts, model, "role")
        .groupBy("id")
        .agg(F.array(*evidence_exprs).alias("evidence"), F.sum("uses").alias("uses"))
    )

    def log_posterior(class_idx: int, name: str) -> Column:
        log_prior = F.log1p(
            vertex_counts["per_class"][class_idx] - _amount_if_class(name, F.lit(1))
        )
        smoothed_total = (
            totals["uses"][class_idx]
            + totals["n_roles"]
            - _amount_if_class(name, F.col("uses"))
        )
        return log_prior + F.coalesce(
            F.col("evidence")[class_idx] - F.col("uses") * F.log(smoothed_total),
            F.lit(0),
        )

    class_scores = [
        F.struct(log_posterior(i, name).alias("score"), F.lit(name).alias("name"))
        for i, name in enumerate(classes)
    ]
    prediction = F.array_max(F.array(*class_scores))["name"].alias("predicted_position")
    return vertices.join(evidence_df, "id", "left").select(
        "id", "known_position", prediction
    )


def _resolve_known_positions(
    vertex_records: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return each id's position, or null if its records conflict. Positions outside `classes` are ignored."""
    position = F.col("person_position")
    unique_position = F.when(F.min(position) == F.max(position), F.min(position))
    return (
        vertex_records.filter(position.isin(*classes))
        .groupBy("id")
        .agg(unique_position.alias("known_position"))
    )


def _amount_if_class(position: str, amount: Column) -> Column:
    return F.when(F.col("known_position") == position, amount).otherwise(0)


def _sum_per_class(amount: Column, classes: Sequence[str]) -> Column:
    return F.array(
        *[
            F.coalesce(F.sum(_amount_if_class(name, amount)), F.lit(0))
            for name in classes
        ]
    )
