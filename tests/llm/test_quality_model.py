import random

import numpy as np
import pytest

from rillworks.llm import queries
from rillworks.llm.quality_model import (
    STATISTIC_NAMES,
    classify_quality,
    fit_quality_model,
)
from tests.llm.corpus import collect_by_doc_id, documents, random_prose


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_classifier(spark, sample_dir).join(
        queries.table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(19)
    n_features = len(STATISTIC_NAMES)
    samples_by_class = [
        rng.normal(0.2, 1.2, (40, n_features)),
        rng.normal(0, 1, (120, n_features)),
    ]
    rows = [
        (sample.tolist(), label)
        for label, samples in enumerate(samples_by_class)
        for sample in samples
    ]
    model = fit_quality_model(
        spark.createDataFrame(rows, "statistics array<double>, label int"), 0.3, 0.2
    )

    test_samples = rng.normal(0, 1, (20, n_features))
    covariances = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    weights = []
    for samples, covariance in zip(samples_by_class, covariances):
        blended_cov = 0.7 * covariance + 0.3 * (
            0.25 * covariances[0] + 0.75 * covariances[1]
        )
        shrunk_cov = 0.8 * blended_cov + (
            0.2 * np.trace(blended_cov) / n_features + 1e-6
        ) * np.eye(n_features)
        centered = test_samples - samples.mean(axis=0)
        density = np.exp(
            -np.sum(centered @ np.linalg.inv(shrunk_cov) * centered, axis=1) / 2
        ) / np.sqrt(np.linalg.det(shrunk_cov))
        weights.append((len(samples) + 1) * density)
    assert model.probability(test_samples) == pytest.approx(weights[1] / sum(weights))


@pytest.mark.parametrize(
    "labels, share",
    [([], 0.5), ([(0, 1), (1, 1), (2, None), (None, 0), (99, 0)], 0.75)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, [random_prose(random.Random(20)), None, ""])
    result = collect_by_doc_id(
        classify_quality(
            docs, spark.createDataFrame(labels, "doc_id long, quality int")
        )
    )
    assert [row.score for row in result.values()] == pytest.approx([share] * 3)
