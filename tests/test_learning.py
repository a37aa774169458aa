"""Check that the models outperform simple baselines on held-out data. The themed texts are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillworks.functions.sampling import deterministic_uniform
from rillworks.graph.edges import to_simple_edges
from rillworks.graph.suggestions import follow_suggestions
from rillworks.learning.failure_risk import predict_failure_risk
from rillworks.learning.links import predict_links
from rillworks.learning.positions import predict_positions
from rillworks.learning.themes import discover_themes
from rillworks.plans.lineage import materialize
from rillworks.queries import people, tables
from rillworks.sources.graph_files import read_people_graph
from rillworks.sources.lines import LINE_SCHEMA
from tests.compare import to_multiset

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_themed_text(rng: random.Random, theme: int) -> str:
    """Generate a mix of common words and theme-specific words prefixed with the theme ID."""
    return " ".join(
        rng.choice([f"c{rng.randrange(30)}", f"{theme}t{rng.randrange(25)},"])
        for _ in range(16)
    )


@pytest.fixture(scope="module")
def planted_lines(spark):
    rng = random.Random(4)
    rows = [
        (f"{file_no % 4}-{file_no}.txt", line_no, make_themed_text(rng, file_no % 4))
        for file_no in range(40)
        for line_no in range(30)
    ]
    return materialize(spark.createDataFrame(rows, LINE_SCHEMA))


def test_position_prediction_does_not_leak_own_label(spark, untidy_dir):
    graph = read_people_graph(
        spark,
        tables.path(untidy_dir, "people"),
        tables.path(untidy_dir, "relationships"),
    )
    predictions = set()
    for position in (None, "visitor", "faculty"):
        position_col = F.when(F.col("id") == 0, position).otherwise(
            F.col("person_position")
        )
        people_df = graph.listed.union(spark.sql("SELECT 0, 'hub', NULL")).withColumn(
            "person_position", position_col
        )
        hub_row = (
            predict_positions(replace(graph, listed=people_df)).filter("id = 0").first()
        )
        assert hub_row.known_position == position
        predictions.add(hub_row.predicted_position)
    assert len(predictions) == 1


def test_failure_risk_ignores_outcomes_after_cutoff(spark, sample_dir):
    records_df = tables.records(spark, sample_dir, "job_messages")
    censored_df = records_df.filter(
        (F.col("rec_time") < tables.CUTOFF)
        | F.expr("split_part(rec_value, ',', 2) = 'start'")
    )
    risks = [
        dict(predict_failure_risk(df, tables.CUTOFF).drop("failed").collect())
        for df in (records_df, censored_df)
    ]
    assert risks[0] == pytest.approx(risks[1], abs=2e-6)


def test_link_prediction_recall_exceeds_path_count_baseline(spark, sample_dir):
    edges_df = materialize(to_simple_edges(tables.read_follow_edges(spark, sample_dir)))
    is_held_out = deterministic_uniform(["src", "dst"], seed=7) < 0.1
    train_df = edges_df.filter(~is_held_out)
    held_out = set(to_multiset(edges_df.filter(is_held_out)))
    predicted, baseline = (
        set(to_multiset(ranker(train_df).select("src", "dst")))
        for ranker in (predict_links, follow_suggestions)
    )
    assert not predicted & set(to_multiset(train_df))
    assert len(predicted & held_out) > max(
        1.3 * len(baseline & held_out), 0.2 * len(held_out)
    )


@pytest.fixture(scope="module")
def dense_texts(spark):
    """Build a corpus with 300 distinct words and 135,000 co-occurrences, so pair data is larger than the word vectors."""
    rng = random.Random(5)
    rows = [
        (" ".join(f"word{rng.randrange(300)}" for _ in range(30)),) for _ in range(1000)
    ]
    return materialize(spark.createDataFrame(rows, "text string").coalesce(1))


def test_discovered_themes_generalize_to_unseen_texts(spark, planted_lines):
    rng = random.Random(9)
    model = discover_themes(planted_lines, n_themes=4)
    rows = [(text_id, make_themed_text(rng, text_id % 4)) for text_id in range(200)] + [
        (-1, "unheard of"),
        (-2, ""),
    ]
    texts_df = spark.createDataFrame(rows, "no int, text string")
    predictions = {row.no: row.theme for row in model.tag(texts_df, ["no"]).collect()}
    assert (predictions.pop(-1), predictions.pop(-2)) == (None, None)
    true_labels_by_theme = {
        theme: {word[0] for word in keywords}
        for theme, keywords in model.keywords().collect()
    }
    assert (
        sum(
            true_labels_by_theme[theme] == {str(text_id % 4)}
            for text_id, theme in predictions.items()
        )
        >= 195
    )
