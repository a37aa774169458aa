"""Topic modelling: discover themes in text files and classify any text by theme."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.functions.text import bare_words
from rillworks.learning.fitting import SEED, row_vectors
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize, materialize_with_metrics
from rillworks.plans.ranking import top_per_group

# Smoothing pseudo-count: a word is treated as theme-neutral until it has about this many occurrences.
PRIOR_OCCURRENCES = 20


@dataclass(frozen=True)
class ThemeModel:
    """Theme model whose `lexicon` holds per-theme `counts` and `leanings` (log observed/expected) for each `word`."""

    lexicon: DataFrame
    n_themes: int

    def keywords(self, k: int = 8) -> DataFrame:
        """Return the `k` most informative words per theme, in descending order, as `theme, theme_words`."""
        relevance = F.zip_with(
            "counts",
            "leanings",
            lambda count, log_ratio: F.when(log_ratio >= 0, count * log_ratio),
        )
        weights = self.lexicon.select(
            "word", F.posexplode(relevance).alias("theme", "weight")
        ).dropna()
        top_words = top_per_group(weights, ["theme"], [F.desc("weight"), "word"], k)
        sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))
        return top_words.groupBy("theme").agg(sorted_words["word"].alias("theme_words"))

    def tag(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the most likely `theme` and its `probability` for each key's combined `text` values.

        Both are null if the text has no in-vocabulary words.
        """
        words = texts.select(
            *keys, F.explode_outer(bare_words(F.col("text"))).alias("word")
        )
        word_counts = words.groupBy(*keys, "word").count()
        score_exprs = [
            F.sum(F.col("count") * F.col("leanings")[theme])
            for theme in range(self.n_themes)
        ]
        scored_df = (
            splittable_join(word_counts, self.lexicon, "word", "left")
            .groupBy(*keys)
            .agg(F.array(*score_exprs).alias("scores"))
            .withColumn("best", F.array_max("scores"))
        )
        softmax_denom = F.aggregate(
            "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
        )
        theme = (F.array_position("scores", F.col("best")) - 1).cast("int")
        return scored_df.select(
            *keys,
            theme.alias("theme"),
            F.round(1 / softmax_denom, 6).alias("probability")
        )


def discover_themes(lines: DataFrame, n_themes: int = 12) -> ThemeModel:
    """Cluster files into themes by their words, and learn each theme's vocabulary from its files.

    Files are embedded by factorising their TF-IDF matrix, and the embeddings are clustered with k-means.
    """
    word_counts = materialize(
        lines.select(
            "file_name", F.explode(bare_words(F.col("line_text"))).alias("word")
        )
        .groupBy("file_name", "word")
        .count()
    )
    clustered_df = splittable_join(
        word_counts, _cluster_files(word_counts, n_themes), "file_name", "left"
    ).fillna({"theme": 0})
    themes = range(n_themes)
    theme_counts = [
        F.sum(F.when(F.col("theme") == theme, F.col("count")).otherwise(0))
        for theme in themes
    ]
    vocabulary, metrics = materialize_with_metrics(
        clustered_df.groupBy("word").agg(
            F.array(*theme_counts).alias("counts"), F.sum("count").alias("occurrences")
        ),
        shares=F.array(
            *[F.sum(F.col("counts")[theme]) / F.sum("occurrences") for theme in themes]
        ),
    )
    log_ratios = [
        F.log(
            (F.col("counts")[theme] / (share or 1) + PRIOR_OCCURRENCES)
            / (F.col("occurrences") + PRIOR_OCCURRENCES)
        )
        for theme, share in enumerate(metrics["shares"])
    ]
    return ThemeModel(
        vocabulary.select("word", "counts", F.array(*log_ratios).alias("leanings")),
        n_themes,
    )


def _cluster_files(word_counts: DataFrame, n_themes: int) -> DataFrame:
    """Cluster files by their TF-IDF embeddings and return `file_name, theme`."""
    n_files = word_counts.agg(F.count_distinct("file_name")).scalar()
    doc_freqs = word_counts.groupBy("word").agg(F.count("*").alias("holders"))
    tf_idf = F.log1p("count") * F.log((n_files + 1) / F.col("holders"))
    matrix_entries = splittable_join(word_counts, doc_freqs, "word").select(
        "file_name", "word", tf_idf
    )
    embeddings = row_vectors(
        materialize(matrix_entries.toDF("row", "column", "weight")),
        size=2 * n_themes,
        iterations=4,
    )
    features_df = embeddings.select(
        F.col("row").alias("file_name"),
        array_to_vector(F.col("vector")).alias("features"),
    )
    n_clusters = embeddings.select("vector").distinct().limit(n_themes).count()
    if n_clusters < 2:
        return features_df.select("file_name", F.lit(0).alias("theme"))
    model = KMeans(k=n_clusters, seed=SEED, predictionCol="theme").fit(features_df)
    return model.transform(features_df).select("file_name", "theme")
