import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rillworks.llm import hamming
from rillworks.llm.groups import connected_components
from rillworks.llm.near_duplicates import (
    byte_masks,
    link_close_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    brute_force_components,
    random_words,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "One", "oNE", "Ä b", "ä b", "a b c", "a b c d e " * 700]
    for _ in range(8):
        words = random_words(rng, 400)
        for _ in range(8):
            words[rng.randrange(400)] = "changed"
            texts.append(rng.choice([" ", "\t\n"]).join(words))
    fingerprints = [simhash(text) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    result = collect_by_doc_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [
        result[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert {doc_id: row.component_id for doc_id, row in result.items()} == expected
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 4
        for doc_id, root in expected.items()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "same text"),
        (5, "same text"),
        (None, "Same  text"),
        (7, "same text"),
        (5, "other"),
        (8, None),
        (9, ""),
    ]
    assert sorted(drop_near_duplicates(documents(spark, rows)).collect()) == [
        (5, "other"),
        (5, "same text"),
        (8, None),
    ]


def test_splitting_skewed_posting_lists_preserves_components(spark):
    rng = random.Random(8)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), 5)) for _ in range(300)
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    postings = hamming.postings(
        df.withColumn("node", F.col("fingerprint")), byte_masks(300, 4), tile_length=64
    )
    assert postings.groupBy("list").count().agg(F.max("count")).first()[0] < 100

    roots = dict(
        connected_components(link_close_fingerprints(df, tile_length=64)).collect()
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert {value: roots.get(value, value) for value in fingerprints} == expected
    assert 1 < len(set(expected.values())) < 100


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**12])
@pytest.mark.parametrize("distance", [0, 4, 7])
def test_byte_masks_cover_close_fingerprints_at_any_scale(n_fingerprints, distance):
    rng = random.Random(9)
    masks = byte_masks(n_fingerprints, distance)
    for _ in range(500):
        flipped_bits = sum(1 << 8 * byte for byte in rng.sample(range(8), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_connected_components_with_edges_across_multiple_tasks(spark):
    rng = random.Random(10)
    nodes = rng.sample(range(-500, 500), 260)
    path = nodes[:60]
    star = nodes[60:160]
    other_nodes = nodes[160:]
    edges = {
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *(tuple(rng.sample(other_nodes, 2)) for _ in range(50)),
    }
    components = connected_components(
        spark.createDataFrame(list(edges), "a long, b long"), links_per_task=100
    )
    endpoints = {node for edge in edges for node in edge}
    assert sorted(components.collect()) == sorted(
        brute_force_components(endpoints, lambda a, b: {(a, b), (b, a)} & edges).items()
    )
