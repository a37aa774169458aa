"""Link prediction for the follow graph.

Some edges are held out, and a logistic regression is trained to distinguish them from the other
candidates: two-hop neighbours and followers not yet followed back. Every feature is either a sum over
paths or depends on a single endpoint. This lets `get_top_two_hop_candidates` find each user's exact
top candidates under the model without enumerating the paths through high-degree vertices.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.sampling import deterministic_uniform
from rillworks.graph.edges import compute_directed_degrees, to_undirected_edges
from rillworks.graph.suggestions import get_top_two_hop_candidates
from rillworks.graph.triangles import compute_clustering_coefficients
from rillworks.learning.fitting import SEED, fit_logistic, probability
from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize

FEATURES = (
    "n_paths",
    "attention",
    "follows_back",
    "popularity",
    "clustering",
    "activity",
)
WALK_LANES = 8
# Scores are summed as fixed-point integers so that equivalent candidates tie exactly.
_SCORE_UNIT = 1e-6


def predict_links(
    follows: DataFrame,
    k: int = 5,
    hidden_share: float = 0.1,
    walk_lanes: int = WALK_LANES,
) -> DataFrame:
    """Return each user's `k` most likely new edges as `src, place, dst, probability`.

    `follows` must be a simple graph. `probability` is the chance that the edge appears while the graph
    grows by about `hidden_share`. `walk_lanes` limits negative sampling: the random walks use at most
    that many outgoing edges per account. All candidates are scored on the full graph.
    """
    follows = materialize(follows)
    is_holdout = deterministic_uniform(["src", "dst"], SEED) < hidden_share
    observed_edges = follows.filter(~is_holdout)
    train_user_features, user_features = run_concurrently(
        follows.sparkSession,
        lambda: materialize(_build_user_features(observed_edges)),
        lambda: materialize(_build_user_features(follows)),
    )
    pairs = _build_training_pairs(
        observed_edges, follows.filter(is_holdout), walk_lanes
    )
    intercept, coefficients = _fit_link_model(
        _add_pair_features(pairs, observed_edges, train_user_features)
    )

    def compute_score(**features: Column) -> Column:
        return F.round(
            sum(coefficients[name] * value for name, value in features.items())
            / _SCORE_UNIT
        ).cast("long")

    def add_dst_bonus(paths: DataFrame) -> DataFrame:
        bonus = compute_score(
            popularity=F.col("popularity"), clustering=F.col("clustering")
        ).alias("bonus")
        return splittable_join(
            paths, user_features.select(F.col("id").alias("dst"), bonus), "dst", "left"
        ).fillna(0)

    out_degrees = follows.groupBy("src").agg(F.count("*").alias("n_followed"))
    path_weight = compute_score(
        n_paths=F.lit(1), attention=1 / F.col("n_followed")
    ).alias("weight")
    weighted_edges = splittable_join(
        follows, out_degrees.select("src", path_weight), "src"
    )
    reversed_edges = follows.selectExpr("dst AS src", "src AS dst").withColumn(
        "weight", compute_score(follows_back=F.lit(1))
    )
    top_candidates = get_top_two_hop_candidates(
        add_dst_bonus(weighted_edges), k, extra_paths=add_dst_bonus(reversed_edges)
    )

    log_odds = (
        intercept
        + F.col("score") * _SCORE_UNIT
        + coefficients["activity"] * F.log1p("n_followed")
    )
    link_prob = probability(log_odds).alias("probability")
    return (
        splittable_join(top_candidates, out_degrees, "src", "left")
        .fillna(0)
        .select("src", "place", "dst", link_prob)
    )


def _build_user_features(follows: DataFrame) -> DataFrame:
    """Return each user's out-degree, in-degree and the features that depend on a single edge endpoint."""
    degrees = compute_directed_degrees(follows).toDF("id", "n_followed", "n_followers")
    clustering = compute_clustering_coefficients(
        degrees.select("id"), to_undirected_edges(follows)
    )
    return degrees.join(
        clustering.selectExpr("id", "coefficient AS clustering"), "id"
    ).withColumns(
        {"popularity": F.log1p("n_followers"), "activity": F.log1p("n_followed")}
    )


def _fit_link_model(train_df: DataFrame) -> tuple[float, dict[str, float]]:
    """Return the fitted intercept and coefficients. Fall back to ranking by path count if the graph is too small."""
    # The walks reach a pair `attention` times on average, so dividing by it corrects the sampling bias.
    weight = F.when(F.expr("label = 1 OR follows_back = 1"), 1).otherwise(
        F.col("walks") / F.col("attention")
    )
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    train_df = train_df.filter("n_paths > 0 OR follows_back = 1").select(
        "features", "label", weight.alias("weight")
    )
    model = fit_logistic(train_df, weightCol="weight", regParam=1e-4)
    if model is None:
        return 0.0, {name: float(name == "n_paths") for name in FEATURES}
    return model.intercept, dict(zip(FEATURES, model.slopes))


def _build_training_pairs(
    observed_edges: DataFrame, holdout_edges: DataFrame, walk_lanes: int
) -> DataFrame:
    """Build labelled pairs from held-out edges, all possible follow-backs and one random two-hop walk per edge."""
    second_hops = (
        observed_edges.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(walk_lanes - 1)))
        )
        .groupBy(F.col("src").alias("via"), "lane")
        .agg(F.min_by("dst", F.xxhash64("src", "dst", "lane")).alias("dst"))
    )
    first_hops = observed_edges.select(
        "src",
        F.col("dst").alias("via"),
        F.pmod(F.hash("src", "dst"), walk_lanes).alias("lane"),
    )
    candidates = (
        splittable_join(first_hops, second_hops, ["via", "lane"])
        .selectExpr("src", "dst", "1 AS walks", "0 AS follows_back", "0 AS label")
        .union(observed_edges.selectExpr("dst", "src", "0", "1", "0"))
        .union(holdout_edges.selectExpr("src", "dst", "0", "0", "1"))
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("walks", "follows_back", "label")]
    return (
        candidates.filter("src <> dst")
        .groupBy("src", "dst")
        .agg(*agg_exprs)
        .join(observed_edges, ["src", "dst"], "left_anti")
    )


def _add_pair_features(
    pairs: DataFrame, follows: DataFrame, user_features: DataFrame
) -> DataFrame:
    """Add user and path features to each pair, finding intermediate vertices from the lower-degree endpoint."""
    pairs = splittable_join(
        pairs, user_features.selectExpr("id AS src", "n_followed", "activity"), "src"
    )
    pairs = splittable_join(
        pairs,
        user_features.selectExpr(
            "id AS dst", "n_followers", "popularity", "clustering"
        ),
        "dst",
    )
    pairs = materialize(pairs)
    first_hops = follows.toDF("src", "via")
    second_hops = follows.toDF("via", "dst")
    forward_paths = splittable_join(
        pairs.filter("n_followed <= n_followers"), first_hops, "src"
    ).join(second_hops, ["via", "dst"])
    backward_paths = splittable_join(
        pairs.filter("n_followed > n_followers"), second_hops, "dst"
    ).join(first_hops, ["src", "via"])
    paths = forward_paths.unionByName(backward_paths).select("src", "dst", "via")
    path_features = (
        splittable_join(
            paths, user_features.selectExpr("id AS via", "n_followed"), "via"
        )
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("n_paths"),
            F.sum(1 / F.col("n_followed")).alias("attention"),
        )
    )
    return pairs.join(path_features, ["src", "dst"], "left").fillna(0)
