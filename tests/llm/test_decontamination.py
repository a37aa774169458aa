import math
import random
import re
from collections import Counter

import pytest

from rillworks.llm import steps
from rillworks.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import collect_by_doc_id, documents, random_words


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_max_similarities(
    texts: list[str], items: list[tuple]
) -> dict[tuple, float]:
    """Return the maximum weighted Jaccard similarity over all windows for each document and benchmark item."""
    doc_freq = Counter(
        shingle
        for sequence in {tuple(shingles(text)) for _, text in items}
        for shingle in set(sequence)
    )

    def total_weight(counts: Counter) -> int:
        return sum(
            count * round(1000 / (1 + math.log(doc_freq[shingle])))
            for shingle, count in counts.items()
        )

    max_similarities = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item in (
            (item_id, Counter(shingles(text))) for item_id, text in items
        ):
            for start in range(
                max(1, len(doc_shingles) - item.total() + 1) if item else 0
            ):
                window = Counter(doc_shingles[start : start + item.total()])
                similarity = total_weight(window & item) / (
                    total_weight(item) + 1000 * (window - item).total()
                )
                max_similarities[doc_id, item_id] = max(
                    similarity, max_similarities.get((doc_id, item_id), 0)
                )
    return max_similarities


@pytest.fixture(scope="module")
def case():
    rng = random.Random(15)
    template = random_words(rng, 30)
    bodies = [
        random_words(rng, 5),
        random_words(rng, 14),
        random_words(rng, 60),
        random_words(rng, 3) * 9,
        *(template + random_words(rng, 5) for _ in "abc"),
    ]
    items = [(item_id, " ".join(body)) for item_id, body in enumerate(bodies)]
    items += [items[1], (None, items[1][1]), (20, None), (21, ""), (22, "too short")]
    passages = [template, ["too", "short"], bodies[0] + bodies[1]]
    for body in bodies:
        middle = len(body) // 2
        edited_body = [*body[:middle], "changed", *body[middle + 1 :]]
        passages += [
            body,
            [word.upper() + "," for word in body],
            edited_body,
            body[2:],
            body[:-2],
            body[:middle],
        ]
    texts = [
        " ".join(
            random_words(rng, rng.choice([0, 9]))
            + passage
            + random_words(rng, rng.choice([0, 9]))
        )
        for passage in passages
    ]
    return texts, items


@pytest.mark.parametrize("most_broadcast_rows", [steps.MOST_BROADCAST_ROWS, 0])
def test_find_contamination_matches_brute_force(
    spark, case, monkeypatch, most_broadcast_rows
):
    monkeypatch.setattr(steps, "MOST_BROADCAST_ROWS", most_broadcast_rows)
    texts, items = case
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    results = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark_df)
    )
    expected = {
        pair: score
        for pair, score in brute_force_max_similarities(texts, items).items()
        if score >= 0.8
    }
    matches = {
        (doc_id, match.item_id): match.similarity
        for doc_id, row in results.items()
        for match in row.matches
    }
    assert matches == pytest.approx(expected)
    assert min(expected.values()) < 0.9
    assert not results[0].contaminated and not results[1].contaminated
    assert [match.item_id for match in results[2].matches] == [None, 0, 1]


def test_radius_limits_verified_windows(spark, case):
    texts, items = case
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    dropped = set(range(len(texts))) - set(
        collect_by_doc_id(
            drop_contaminated(
                documents(spark, texts), benchmark_df, MatchConfig(radius=0)
            )
        )
    )
    similarities = brute_force_max_similarities(texts, items).items()
    exact, similar = (
        {doc_id for (doc_id, _), score in similarities if score >= threshold}
        for threshold in (1, 0.8)
    )
    assert exact <= dropped < similar


def test_finds_short_and_long_items_at_end_of_long_document(spark):
    rng = random.Random(16)
    short_item, long_item = (
        " ".join(random_words(rng, count)) for count in (20, 50_000)
    )
    benchmark_df = spark.createDataFrame(
        [(7, short_item), (8, long_item)], "item_id long, text string"
    )
    docs_df = documents(
        spark,
        [" ".join([*random_words(rng, 200_000), short_item, short_item, long_item])],
    )
    result = find_contamination(docs_df, benchmark_df).first()
    assert [tuple(match) for match in result.matches] == [
        (7, 1.0, 200_000, 20),
        (8, 1.0, 200_040, 50_000),
    ]


def test_matches_single_long_line_of_multiline_item(spark):
    rng = random.Random(26)
    shared, first, short, last = (
        " ".join(random_words(rng, count)) for count in (15, 12, 6, 20)
    )
    items = [
        (1, "\n".join([shared, first, short, last])),
        (2, f"{shared}\n{' '.join(random_words(rng, 20))}"),
    ]
    docs_df = documents(
        spark, [items[0][1], f"Before {first}\n{last}", f"{first} after", shared, short]
    )
    results = collect_by_doc_id(
        find_contamination(
            docs_df, spark.createDataFrame(items, "item_id long, text string")
        )
    )
    expected = [[(1, 1.0, 0, 53)], [(1, 1.0, 13, 20)], [(1, 1.0, 0, 12)], [], []]
    assert [
        [tuple(match) for match in results[doc_id].matches] for doc_id in range(5)
    ] == expected
