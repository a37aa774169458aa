"""Top-k follow suggestions from accounts two hops away."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.graph.edges import compute_directed_degrees, id_set_fingerprint
from rillworks.plans.joins import fan_out_join, splittable_join
from rillworks.plans.lineage import materialize, materialize_with_count
from rillworks.plans.ranking import top_per_group

HUB_PATHS = 250_000
SPARE_OFFERS = 25
# Rows read from each hub's ranked list in successive search passes, before falling back to a full scan.
SEARCH_DEPTHS = (64, 1000)
# With more hubs than this, bounds are too loose for pruning, so all of a user's paths are enumerated.
MOST_POOLED_HUBS = 32


def follow_suggestions(
    follows: DataFrame, k: int = 5, hub_paths: int = HUB_PATHS
) -> DataFrame:
    """Return `src, place, dst, n_paths` for the top `k` accounts `src` does not follow, by two-hop path count."""
    weighted = follows.withColumns({"weight": F.lit(1), "bonus": F.lit(0)})
    return get_top_two_hop_candidates(
        weighted, k, hub_paths=hub_paths
    ).withColumnRenamed("score", "n_paths")


def get_top_two_hop_candidates(
    follows: DataFrame,
    k: int,
    extra_paths: DataFrame | None = None,
    hub_paths: int = HUB_PATHS,
) -> DataFrame:
    """Return `src, place, dst, score` for the exact top `k` accounts that `src` reaches in two hops but not in one.

    `follows` is a simple graph with an integer `weight`, added to the score for every path ending with the
    edge, and an integer `bonus` that depends only on `dst` and is added once. Either may be negative.
    `extra_paths` has the same schema and supplies additional paths. Ties are broken by the smaller id.

    Paths through non-hub accounts are enumerated. Paths through a hub, whose in-degree times out-degree
    exceeds `hub_paths`, use a pruned search instead. This does not affect the result.
    """
    follows = materialize(follows)
    first_hops = follows.selectExpr("src", "dst AS via")
    second_hops = follows.withColumnRenamed("src", "via")
    is_hub = (F.expr("double(in_degree) * out_degree") > hub_paths) & (
        F.col("out_degree") > k + SPARE_OFFERS
    )
    hub_ids, n_hubs = materialize_with_count(
        compute_directed_degrees(follows).filter(is_hub).selectExpr("id AS via")
    )
    hubs = _Hubs.of(hub_ids, first_hops, second_hops) if n_hubs else None

    paths = splittable_join(
        first_hops, second_hops.join(hub_ids, "via", "left_anti"), "via"
    ).drop("via")
    for additional_paths in (extra_paths, hubs and hubs.unpooled_paths):
        paths = (
            paths if additional_paths is None else paths.unionByName(additional_paths)
        )
    # Add existing follows as null-weight paths, so the aggregation that sums weights also excludes them.
    paths = paths.filter("src <> dst").unionByName(
        follows.select("src", "dst"), allowMissingColumns=True
    )
    totals = (
        hubs.completed(materialize(_aggregate_path_weights(paths)), follows, k)
        if hubs
        else _aggregate_path_weights(paths)
    )
    return _select_top_k(totals, k).select("src", "place", "dst", "score")


def _aggregate_path_weights(paths: DataFrame) -> DataFrame:
    weight = F.when(F.every(F.col("weight").isNotNull()), F.sum("weight")).alias(
        "weight"
    )
    return (
        paths.groupBy("src", "dst")
        .agg(weight, F.max("bonus").alias("bonus"))
        .filter("weight IS NOT NULL")
    )


def _select_top_k(totals: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        totals.withColumn("score", F.expr("weight + bonus")),
        ["src"],
        [F.desc("score"), "dst"],
        k,
    )


def _rank_key(score_col: str) -> Column:
    """Build a sort key that orders candidates by descending score, then ascending `dst`."""
    return F.struct((-F.col(score_col)).alias("negated"), "dst")


def _exclude_candidates(candidates: DataFrame, excluded: DataFrame | None) -> DataFrame:
    return (
        candidates
        if excluded is None
        else candidates.filter("src <> dst").join(excluded, ["src", "dst"], "left_anti")
    )


@dataclass(frozen=True)
class _Hubs:
    """Tables for scoring two-hop paths through hubs.

    `edges` maps hubs (`via`) to accounts, and `subscriptions` maps users (`src`) to their `n_hubs` hubs.
    `audiences` groups users who follow the same hubs, with the smallest id as representative (`leader`).
    """

    edges: DataFrame
    subscriptions: DataFrame
    audiences: DataFrame
    unpooled_paths: DataFrame

    @classmethod
    def of(
        cls, hub_ids: DataFrame, first_hops: DataFrame, second_hops: DataFrame
    ) -> "_Hubs":
        edges = splittable_join(second_hops, hub_ids, "via")
        weight_bounds = edges.groupBy("dst").agg(
            F.max("weight").alias("heaviest"),
            F.sum(F.greatest("weight", F.lit(0))).alias("all_gains"),
        )
        edges = materialize(splittable_join(edges, weight_bounds, "dst"))

        hub_follows = splittable_join(first_hops, hub_ids, "via")
        users = hub_follows.groupBy("src").agg(
            F.count("*").alias("n_hubs"), id_set_fingerprint("via").alias("hubs")
        )
        subscriptions = materialize(
            splittable_join(hub_follows, users.drop("hubs"), "src")
        )
        is_pooled = F.col("n_hubs") <= MOST_POOLED_HUBS
        representatives = (
            users.filter(is_pooled).groupBy("hubs").agg(F.min("src").alias("leader"))
        )
        return cls(
            edges,
            subscriptions.filter(is_pooled),
            materialize(
                splittable_join(users, representatives, "hubs").select("src", "leader")
            ),
            fan_out_join(subscriptions.filter(~is_pooled), edges, ["via"]).select(
                "src", "dst", "weight", "bonus"
            ),
        )

    def completed(self, totals: DataFrame, follows: DataFrame, k: int) -> DataFrame:
        """Add hub path weights to the `totals` of all other paths, wherever they can affect a user's top `k`.

        Among candidates reached only through hubs, only the audience's highest-scoring can qualify, so each
        user gets a shortlist. The few users left with too few candidates fall back to an individual search.
        """
        with_audience = splittable_join(totals, self.audiences, "src", "left")
        pairs = (
            with_audience.selectExpr("leader AS src", "dst")
            .dropna()
            .join(self.edges, "dst", "left_semi")
            .distinct()
        )
        hub_totals = self._sums_for(pairs).selectExpr(
            "src AS leader", "dst", "weight AS pooled"
        )
        combined = splittable_join(
            with_audience, hub_totals, ["leader", "dst"], "left"
        ).selectExpr("src", "dst", "weight + coalesce(pooled, 0) AS weight", "bonus")

        # Also exclude candidates with a negative total from other paths, as the shortlist would overstate their score.
        excluded = follows.select("src", "dst").union(
            totals.filter("weight < 0").select("src", "dst")
        )
        representatives = self.audiences.filter("src = leader")
        shortlists = self._search(representatives, k + SPARE_OFFERS).withColumnRenamed(
            "src", "leader"
        )
        eligible = materialize(
            _exclude_candidates(
                splittable_join(self.audiences, shortlists, "leader"), excluded
            )
        )
        truncated = shortlists.filter(F.col("place") == k + SPARE_OFFERS).select(
            "leader"
        )
        covered_users = eligible.groupBy("src").count().filter(F.col("count") >= k)
        fallback_users = splittable_join(self.audiences, truncated, "leader").join(
            covered_users, "src", "left_anti"
        )

        candidates = [
            df.select(combined.columns)
            for df in (combined, eligible, self._search(fallback_users, k, excluded))
        ]
        return (
            reduce(DataFrame.union, candidates)
            .groupBy("src", "dst", "bonus")
            .agg(F.max("weight").alias("weight"))
        )

    def _sums_for(self, pairs: DataFrame) -> DataFrame:
        return _aggregate_path_weights(
            splittable_join(pairs, self.subscriptions, "src").join(
                self.edges, ["via", "dst"]
            )
        )

    def _search(
        self, users: DataFrame, n: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top `n` candidates by paths through hubs, terminating early where possible.

        Each hub's accounts are ranked by an upper bound on their score, given the user's hub count. A user's
        search ends when the `n`-th best exact score ranks no worse than the bound at every list's cutoff.
        """
        max_gain = F.expr(
            "IF(heaviest > 0, least(all_gains, n_hubs * heaviest), heaviest)"
        )
        hub_keys, results = ["via", "n_hubs"], []
        pending, n_pending = materialize_with_count(
            self.subscriptions.join(users, "src", "left_semi")
        )
        for depth in SEARCH_DEPTHS:
            if not n_pending:
                break
            hub_edges = splittable_join(
                pending.select(hub_keys).distinct(), self.edges, "via"
            )
            bounds = hub_edges.select(
                *hub_keys, "dst", (max_gain + F.col("bonus")).alias("bound")
            )
            top_bounds = materialize(
                top_per_group(bounds, hub_keys, [F.desc("bound"), "dst"], depth)
            )
            candidates = (
                fan_out_join(pending, top_bounds, hub_keys)
                .select("src", "dst")
                .distinct()
            )
            top_candidates = materialize(
                _select_top_k(
                    self._sums_for(_exclude_candidates(candidates, excluded)), n
                )
            )

            cutoffs = splittable_join(
                pending, top_bounds.filter(F.col("place") == depth), hub_keys
            )
            nth_best = top_candidates.filter(F.col("place") == n).select(
                "src", _rank_key("score").alias("last")
            )
            unresolved = cutoffs.join(nth_best, "src", "left").filter(
                F.col("last").isNull() | (_rank_key("bound") < F.col("last"))
            )
            pending, n_pending = materialize_with_count(
                pending.join(unresolved.select("src"), "src", "left_semi")
            )
            results.append(top_candidates.join(pending, "src", "left_anti"))
        results.append(
            _select_top_k(
                _exclude_candidates(
                    _aggregate_path_weights(fan_out_join(pending, self.edges, ["via"])),
                    excluded,
                ),
                n,
            )
        )
        return materialize(reduce(DataFrame.unionByName, results))
