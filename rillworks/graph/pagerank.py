"""PageRank with a guaranteed relative error bound for every vertex.

The scores are proportional to the solution of `rank = 1 + damping * (incoming contributions)`, so
dangling vertices (those without outgoing edges) need no global sum at each step; a final normalization
accounts for them. Each step propagates the *residual*, the rank not yet distributed to neighbours. When
no residual exceeds `e`, the relative error of every rank is at most `e`.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.graph.adjacency import Adjacency, laid_out
from rillworks.graph.edges import fill_missing_vertices

STEPS_PER_BLOCK = 6
_RESIDUALS = [f"residual_{step}" for step in range(STEPS_PER_BLOCK + 1)]


def pagerank(
    ids: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank over simple `edges` and return `id, score`. Scores sum to the number of vertices.

    After each block of steps, the iterates are linearly combined to minimize the residual norm
    (reduced rank extrapolation). This roughly halves the number of passes over the edges.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("the damping must be in [0, 1) and the tolerance positive")
    degrees = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))
    state = fill_missing_vertices(ids, degrees).withColumn(
        "share", F.try_divide(F.lit(damping), "degree")
    )
    rank, residual = F.lit(0.0), F.lit(1.0)
    min_norm = math.inf
    with laid_out(edges, ids) as adjacency:
        while True:
            state, gram, error = _run_block(adjacency, state, rank, residual)
            weights, norm = _solve_extrapolation_weights(gram)
            # To avoid stalling, extrapolate only if the best norm so far shrinks more than it would with plain steps.
            if error > tolerance and norm < min_norm * damping**STEPS_PER_BLOCK:
                min_norm = error = norm
            else:
                weights = np.eye(len(_RESIDUALS))[-1]
            rank, residual = F.col("rank") + _combine_residuals(
                1 - np.cumsum(weights)
            ), _combine_residuals(weights)
            if error <= tolerance:
                return state.select(
                    "id", (rank / state.agg(F.avg(rank)).scalar()).alias("score")
                )


def _run_block(
    adjacency: Adjacency, state: DataFrame, rank: Column, residual: Column
) -> tuple[DataFrame, np.ndarray, float]:
    """Run a block of steps. Return the state with all residuals, their Gram matrix and the last one's max norm."""
    state = state.select(
        "id",
        "share",
        rank.alias("rank"),
        *[residual.alias(name) for name in _RESIDUALS],
    )
    column_renames = zip(
        ["share", "rank", *_RESIDUALS[1:]], ["share", "rank", *_RESIDUALS[:-1]]
    )
    updates = [
        F.expr(f"sum(IF(own, {old}, NULL)) AS {new}") for old, new in column_renames
    ]
    updates.append(
        F.expr(f"sum(IF(own, 0, {_RESIDUALS[-1]} * share)) AS {_RESIDUALS[-1]}")
    )
    for _ in range(STEPS_PER_BLOCK):
        state = adjacency.send(state).groupBy("id").agg(*updates)
    pairs = [
        (left, right) for left in _RESIDUALS for right in _RESIDUALS if left <= right
    ]
    inner_products = F.expr(
        f"array({', '.join(f'sum({left} * {right})' for left, right in pairs)})"
    )
    state, metrics = adjacency.settle(
        state, products=inner_products, largest=F.max(F.abs(_RESIDUALS[-1]))
    )
    upper = np.zeros((len(_RESIDUALS), len(_RESIDUALS)))
    upper[np.triu_indices_from(upper)] = [
        product or 0.0 for product in metrics["products"]
    ]
    return state, upper + np.triu(upper, 1).T, metrics["largest"] or 0.0


def _solve_extrapolation_weights(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return weights that sum to 1 and minimize the combined residual's L2 norm, plus an upper bound on that norm."""
    norms = np.sqrt(np.maximum(np.diag(gram), 1e-200))
    # A small ridge term keeps the system nonsingular and covers floating-point error in the inner products.
    cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(gram))
    solution = np.linalg.solve(cosines, 1 / norms) / norms
    total = solution.sum()
    return solution / total, 1 / math.sqrt(total) if total > 0 else math.inf


def _combine_residuals(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{float(weight)!r}D * {name}" for weight, name in zip(weights, _RESIDUALS)
        )
    )
