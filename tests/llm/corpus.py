"""Generators for small synthetic corpora and helpers for comparing results."""

import random
from collections.abc import Callable, Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu äl ño".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_sentence(rng: random.Random, n_words: int = 10) -> str:
    """Generate a sentence of synthetic words mixed with stop words."""
    words = [
        rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else word
        for word in random_words(rng, n_words)
    ]
    return " ".join(words).capitalize() + "."


def random_prose(rng: random.Random, n_sentences: int = 8) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(6, 14)) for _ in range(n_sentences)
    )


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs, or from plain texts using their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(2)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def brute_force_components(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    nodes, roots = sorted(nodes), {}
    for start in nodes:
        queue = [] if start in roots else [start]
        roots.setdefault(start, start)
        for node in queue:
            unvisited_neighbours = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(unvisited_neighbours, start))
            queue += unvisited_neighbours
    return roots
