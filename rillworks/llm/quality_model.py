"""Quality classification using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian with its own covariance. This suits the task because good prose clusters
tightly on every feature, while each kind of low-quality text is an outlier on a different one. Covariance
shrinkage follows Friedman, "Regularized Discriminant Analysis" (1989).
"""

import itertools
import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm.documents import select_texts
from rillworks.llm.labels import clean_binary_labels
from rillworks.llm.steps import saved
from rillworks.llm.stop_words import STOP_WORDS
from rillworks.llm.tasks import make_arrow_udf
from rillworks.plans.joins import splittable_join

# Character classes and their approximate frequency in typical prose.
_CHARACTER_CLASSES = {
    "capitals": (string.ascii_uppercase.encode(), 0.02),
    "digits": (string.digits.encode(), 0),
    "sentence_marks": (b".,", 0.03),
    "symbols": (b"#*$%&|<>!^~{}", 0),
}
# Pseudocounts that smooth each text towards typical prose, so very short texts do not become outliers.
_MORE_WORDS, _MORE_BYTES, _MORE_LINES = 10, 60, 1


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. The Cholesky factor of its covariance is computed once and reused for scoring."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.cholesky, (features - self.mean).T)
        ).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_weight(features) - self.good.log_weight(features)
            )
        )


def compute_text_statistics(text: str) -> dict[str, float]:
    """Compute text features, using logs for counts and smoothed log-odds for ratios to make them roughly normal."""
    words, data = text.lower().split(), text.encode()
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    n_bigrams = max(len(words) - 1, 0)
    return {
        "words": math.log(len(words) + _MORE_WORDS),
        "word_length": math.log((len(text) + _MORE_BYTES) / (len(words) + _MORE_WORDS)),
        "line_length": math.log(
            (len(words) + _MORE_WORDS) / (len(lines) + _MORE_LINES)
        ),
        "repeated_words": _log_odds(
            len(words) - len(counts), len(words), _MORE_WORDS, 0.3
        ),
        "commonest_word": _log_odds(
            max(counts.values(), default=0), len(words), _MORE_WORDS, 0.05
        ),
        "stop_words": _log_odds(
            sum(map(counts.get, counts.keys() & STOP_WORDS)),
            len(words),
            _MORE_WORDS,
            0.25,
        ),
        "repeated_pairs": _log_odds(
            n_bigrams - len(set(itertools.pairwise(words))), n_bigrams, _MORE_WORDS, 0
        ),
        "repeated_lines": _log_odds(
            len(lines) - len(set(lines)), len(lines), _MORE_LINES, 0
        ),
        **{
            name: _log_odds(
                len(data) - len(data.translate(None, chars)),
                len(data),
                _MORE_BYTES,
                prior_rate,
            )
            for name, (chars, prior_rate) in _CHARACTER_CLASSES.items()
        },
    }


def _log_odds(count: int, total: int, pseudocount: int, prior_rate: float) -> float:
    rate = (count + pseudocount * prior_rate) / (total + pseudocount)
    return math.log((rate + 0.02) / (1.02 - rate))


STATISTIC_NAMES = tuple(compute_text_statistics(""))


def classify_quality(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality"
) -> DataFrame:
    """Fit a model on all labelled documents and return `doc_id, score` for every row of `docs`.

    The score is the probability of label 1 and depends only on the text; null text is treated as
    empty. Null labels are skipped. If either class has no examples, every score is the smoothed
    positive rate, which is 0.5 when there are no labels.
    """
    statistics = saved(compute_document_statistics(docs))
    model = fit_quality_model(
        splittable_join(statistics, clean_binary_labels(labels, label_column), "doc_id")
    )
    return score_quality(statistics, model)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id, statistics` for every row, with the values ordered as in `STATISTIC_NAMES`."""

    def extract_features(texts: pa.Array) -> list[list[float]]:
        return [
            list(compute_text_statistics(text).values()) for text in texts.to_pylist()
        ]

    statistics_udf = make_arrow_udf(
        docs.sparkSession, extract_features, "array<double>"
    )
    return select_texts(docs).select(
        "doc_id", statistics_udf("text").alias("statistics")
    )


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.01
) -> QualityModel:
    """Fit the model on `statistics, label` rows. Spark aggregates the moments, so only two rows are collected.

    Each covariance is shrunk by `pooling` towards the pooled covariance of both classes, then by
    `shrinkage` towards the identity matrix scaled by its own mean variance.
    """
    n_features = len(STATISTIC_NAMES)
    upper = np.triu_indices(n_features)
    sums = ", ".join(f"sum(statistics[{i}])" for i in range(n_features))
    products = ", ".join(
        f"sum(statistics[{i}] * statistics[{j}])" for i, j in zip(*upper)
    )
    moments = examples.groupBy("label").agg(
        F.count("*"), F.expr(f"array({sums})"), F.expr(f"array({products})")
    )

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, count, feature_sums, product_sums in moments.collect():
        counts[label], means[label] = count, np.divide(feature_sums, count)
        covariances[label][upper] = covariances[label].T[upper] = np.divide(
            product_sums, count
        )
        covariances[label] -= np.outer(means[label], means[label])
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *[
                Gaussian(log_prior, np.zeros(n_features), np.eye(n_features))
                for log_prior in log_priors
            ]
        )

    blended = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    ridge_terms = [
        np.eye(n_features) * (shrinkage * np.trace(covariance) / n_features + 1e-6)
        for covariance in blended
    ]
    return QualityModel(
        *map(
            Gaussian,
            log_priors,
            means,
            np.linalg.cholesky((1 - shrinkage) * blended + ridge_terms),
        )
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id, score` for every row produced by `compute_document_statistics`."""

    def predict_proba(features: pa.Array) -> np.ndarray:
        return model.probability(
            features.flatten().to_numpy().reshape(len(features), -1)
        )

    score_udf = make_arrow_udf(statistics.sparkSession, predict_proba, "double")
    return statistics.select("doc_id", score_udf("statistics").alias("score"))
