import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rillworks.llm import (
    arrays,
    close_sketches,
    hamming,
    line_candidates,
    line_dedup,
    outlines,
)
from rillworks.llm import edit_distance as edits
from rillworks.llm.line_dedup import (
    dedup_lines,
    fingerprint_normalized_lines,
    normalize_lines,
    pigeonhole_masks,
)
from rillworks.session import overridden
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    random_sentence,
    brute_force_components,
    random_words,
)
from tests.traffic import measure_shuffle


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_line_dedup(
    texts: list[str], max_distance: int, min_similarity: float
) -> list[str]:
    def normalize(line: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", line.lower()))

    normalized_lines = sorted(
        {normalize(line) for text in texts for line in text.split("\n")} - {""}
    )
    fingerprints = dict(
        zip(
            normalized_lines,
            fingerprint_normalized_lines(pa.array(normalized_lines))
            .view("u8")
            .tolist(),
        )
    )

    def is_near_duplicate(a: str, b: str) -> bool:
        is_close = (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        return (
            is_close
            and 1 - edit_distance(a, b) / max(len(a), len(b)) >= min_similarity - 1e-9
        )

    components = brute_force_components(normalized_lines, is_near_duplicate)
    seen = set()
    results = []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if not normalize(line) or components[normalize(line)] not in seen:
                kept_lines.append(line)
                seen.add(components.get(normalize(line)))
        results.append("\n".join(kept_lines))
    return results


# The stricter threshold rejects many candidate pairs, so their lines must be connected transitively.
@pytest.mark.parametrize("max_distance, min_similarity", [(4, 0.8), (10, 0.985)])
def test_dedup_lines_matches_brute_force(spark, max_distance, min_similarity):
    rng, lines = random.Random(11), ["", "---", "  "]
    for _ in range(6):
        line = random_sentence(rng, 22)
        for _ in range(10):
            # Inject a synthetic typo.
            pos = rng.randrange(len(line))
            line = line[:pos] + "q" + line[pos + 1 :]
            lines += [line, line.upper()]
    texts = ["\n".join(rng.choices(lines, k=3)) for _ in range(40)]
    result = collect_by_doc_id(
        dedup_lines(documents(spark, texts), max_distance, min_similarity)
    )
    expected = brute_force_line_dedup(texts, max_distance, min_similarity)
    assert [result[doc_id].text for doc_id in range(len(texts))] == expected
    assert expected != brute_force_line_dedup(texts, 0, 1.0)


def test_uses_only_edit_similarity_by_default(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_POSTINGS_AT_ONCE", 4000)
    rng, texts, expected = random.Random(13), [], []
    for n_words in [3, 6, 12, 25, 60] * 20:
        words = random_words(rng, n_words)
        # Generate variants on both sides of the similarity threshold.
        edited_indices = rng.sample(
            range(n_words), rng.randint(1, max(1, n_words // 3))
        )
        a = " ".join(words)
        b = " ".join(
            word[:2] + "qq" if i in edited_indices else word
            for i, word in enumerate(words)
        )
        texts.append(f"{a}\n{b}")
        expected.append([1] if 5 * edit_distance(a, b) <= max(len(a), len(b)) else [])
    result = collect_by_doc_id(dedup_lines(documents(spark, texts)))
    assert [result[doc_id].removed_lines for doc_id in range(len(texts))] == expected
    assert [] in expected and [1] in expected


def test_unrelated_lines_are_not_shuffled_per_band(spark):
    rng = random.Random(14)
    docs = documents(
        spark,
        [
            "\n".join(" ".join(random_words(rng, 8)) for _ in range(100))
            for _ in range(20)
        ],
    )
    result, _, n_shuffled_rows = measure_shuffle(
        spark, lambda: dedup_lines(docs).collect()
    )
    assert [row.n_removed for row in result] == [
        0
    ] * 20 and 0 < n_shuffled_rows < 16 * 2000


def test_candidate_search_reads_deduplicated_packed_sketches(spark, monkeypatch):
    sketch_counts = []

    def spy_candidates(sketches, *args):
        assert sketches.count() <= 40
        sketch_counts.append(line_candidates.count_sketches(sketches))
        return line_candidates.candidates(sketches, *args)

    monkeypatch.setattr(line_dedup, "candidates", spy_candidates)
    # Synthetic lines of equal length; the last one is repeated with a typo.
    rng = random.Random(18)
    lines = ["".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(2500)]
    texts = ["\n".join(lines), "\n".join([*lines[::2], f"x{lines[-1][1:]}"]), lines[7]]
    result = collect_by_doc_id(dedup_lines(documents(spark, texts)))
    assert [result[doc_id].n_removed for doc_id in range(3)] == [0, 1251, 1]
    assert sketch_counts == [2501]


@pytest.mark.parametrize(
    "lengths, n_crowded", [([20, 40, 80, 160, 320, 640], 0), ([80] * 6, 120)]
)
def test_only_posting_lists_with_many_candidate_pairs_are_tiled(lengths, n_crowded):
    postings = np.zeros(120, line_candidates._POSTING_DTYPE)
    postings["node"], postings["length"] = np.arange(120), np.repeat(lengths, 20)
    line_outlines = outlines.compute_outlines(
        ["a" * length for length in postings["length"]], 0.8
    )
    _, skewed_postings, *pair_batches = line_candidates._search_posting_lists(
        np.zeros(120, np.int64), postings, line_outlines, 0.8, 100
    )
    pairs = {
        (row["node"], row["partner"])
        for batch in pair_batches
        for row in batch.to_pylist()
    }
    assert len(skewed_postings) == n_crowded
    assert pairs == {
        (a, b) for b in range(120 - n_crowded) for a in range(b - b % 20, b)
    }


@pytest.mark.parametrize("max_distance", [None, 10])
def test_tasks_consume_all_input_before_yielding_output(
    spark, monkeypatch, max_distance
):
    rng = random.Random(20)
    lines = [" ".join(random_words(rng, 60)) for _ in range(20)]
    docs = documents(spark, [*lines, *(f"{line}s" for line in lines)])
    map_in_arrow = type(docs).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def checked_func(batches):
            batch_iter = iter(batches)
            for batch in func(batch_iter):
                if next(batch_iter, None) is not None:
                    raise RuntimeError("output was written while input was waiting")
                yield batch

        return map_in_arrow(df, checked_func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1}):
        result = collect_by_doc_id(dedup_lines(docs, max_distance))
    assert [result[doc_id].n_removed for doc_id in range(40)] == [0] * 20 + [1] * 20


def test_find_close_pairs_is_exact_and_uses_matrix_products_for_long_lists(monkeypatch):
    pairwise_counts = []
    compare_pairwise = close_sketches._pair_by_pair

    def spy_compare_pairwise(fingerprints, radii, window_sizes):
        pairwise_counts.append(window_sizes.sum())
        return compare_pairwise(fingerprints, radii, window_sizes)

    monkeypatch.setattr(close_sketches, "_pair_by_pair", spy_compare_pairwise)
    monkeypatch.setattr(close_sketches, "_COMPARED_AT_ONCE", 50)
    monkeypatch.setattr(close_sketches, "_PAIRS_AT_ONCE", 5000)
    rng = np.random.default_rng(21)
    list_sizes = [1, 2, 30, 193, 288, 7, 401, 290]
    list_ids, radii = np.repeat(
        [range(8), [146, 260, 250, 0, 245, 255, 260, 512]], list_sizes, axis=1
    )
    window_sizes = line_candidates._count_length_compatible_rows(
        np.sort(list_ids << 32 | rng.integers(100, 150, len(list_ids))), 0.8
    )
    fingerprints = rng.integers(0, 2**64, (len(list_ids), 8), np.uint64)
    fingerprints[::9], fingerprints[::11] = 0, 2**64 - 1
    expected = [
        [a, b]
        for a, fingerprint in enumerate(fingerprints)
        for b in np.flatnonzero(
            np.bitwise_count(fingerprints ^ fingerprint).sum(axis=1) <= radii[a]
        ).tolist()
        if a < b <= a + window_sizes[a]
    ]
    result = np.concatenate(
        list(close_sketches.find_close_pairs(fingerprints, radii, window_sizes)), axis=1
    )
    assert sorted(result.T.tolist()) == expected
    assert 0 < sum(pairwise_counts) < window_sizes.sum() / 100
    assert not list(
        close_sketches.find_close_pairs(fingerprints[:0], radii[:0], window_sizes[:0])
    )


def test_verify_pairs_skips_edit_distance_for_unrelated_lines(monkeypatch):
    pair_counts = []

    def spy_which_are_similar(texts, left, *args):
        pair_counts.append(len(left))
        return edits.which_are_similar(texts, left, *args)

    monkeypatch.setattr(line_dedup, "which_are_similar", spy_which_are_similar)
    rng = random.Random(23)
    lines = [
        line + suffix
        for line in (" ".join(random_words(rng, 30)) for _ in range(30))
        for suffix in ("", " né")
    ]
    left, right = np.triu_indices(len(lines), 1)
    is_similar = line_dedup._verify_pairs(
        pa.record_batch({"form": lines}), left, right, 0.8
    )
    assert (
        is_similar.tolist() == (left // 2 == right // 2).tolist()
        and sum(pair_counts) < len(left) / 10
    )


def test_compute_simhash_handles_empty_short_and_long_lists():
    offsets = arrays.lengths_to_offsets(
        np.array([0, 1, 2, 255, 0, 256, 7, 511, 2000, 0])
    )
    hashes = np.random.default_rng(19).integers(
        0, 2**64, offsets[-1], np.uint64
    ) | np.uint64(1 << 63 | 1)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in segment.tolist()) > len(segment)
        )
        for segment in np.split(hashes, offsets[1:-1])
    ]
    assert arrays.compute_simhash(hashes, offsets).view(np.uint64).tolist() == expected


def test_false_positive_candidates_are_pruned_before_text_join(spark, monkeypatch):
    joined_pair_counts = []
    similar_pairs = line_dedup._similar_pairs

    def spy_similar_pairs(pairs, *args):
        joined_pair_counts.append(pairs.count())
        return similar_pairs(pairs, *args)

    monkeypatch.setattr(line_dedup, "_similar_pairs", spy_similar_pairs)
    # Use a small vocabulary so that many synthetic lines collide in a band and have close SimHashes.
    rng = random.Random(16)
    vocabulary = random_words(rng, 300)
    lines = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(1500)]
    result = collect_by_doc_id(
        dedup_lines(
            documents(
                spark,
                ["\n".join(lines), "\n".join(f"{line} too" for line in lines[:50])],
            )
        )
    )
    assert [result[doc_id].n_removed for doc_id in range(2)] == [0, 50]
    assert 50 <= sum(joined_pair_counts) < 100


def test_batched_and_single_joins_produce_same_edges(spark):
    rng = random.Random(17)
    lines = [
        line + suffix
        for line in (" ".join(random_words(rng, 12)) for _ in range(6))
        for suffix in ("", " too")
    ]
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "node long, form string, length int")
    pairs_df = spark.createDataFrame(
        [(a, b) for b in range(12) for a in range(b)], "a long, b long"
    )
    for batch_size in (40, 66):
        edges = line_dedup._similar_pairs(pairs_df, lines_df, 0.8, batch_size).collect()
        assert sorted(map(tuple, edges)) == [
            (node, node + 1) for node in range(0, 12, 2)
        ]


def test_large_near_duplicate_clusters_stay_connected_when_tiled(spark, monkeypatch):
    monkeypatch.setattr(hamming, "TILE_LENGTH", 100)
    monkeypatch.setattr(line_dedup, "_POSTINGS_AT_ONCE", 6000)
    rng, texts = random.Random(15), []
    for n_variants in (250, 70, 5):
        line = "".join(rng.choices("abcdefghijklmnop", k=150))
        # Inject one synthetic typo per variant.
        variants = [
            line[: i % 150] + "xy"[i // 150] + line[i % 150 + 1 :]
            for i in range(n_variants)
        ]
        texts += ["\n".join(variants)] * 2
    result = collect_by_doc_id(
        dedup_lines(documents(spark, list(enumerate(texts))[::-1]))
    )
    assert [result[doc_id].n_removed for doc_id in range(6)] == [249, 250, 69, 70, 4, 5]


def test_keeps_first_occurrences_and_lines_without_words(spark):
    texts = [
        "Home | About\n\nOwn words\n“home”, about!",
        "***\nHOME about\n***\n",
        "Own  words.",
        None,
        "again\n" * 50_000,
    ]
    result = collect_by_doc_id(dedup_lines(documents(spark, texts)))
    assert [tuple(result[doc_id])[1:4] for doc_id in range(5)] == [
        ("Home | About\n\nOwn words", 4, 1),
        ("***\n***\n", 4, 1),
        ("", 1, 1),
        ("", 1, 0),
        ("again\n", 50_001, 49_999),
    ]
    assert result[0].removed_lines == [3]


def test_normalize_lines_masks_dates_but_preserves_table_numbers():
    lines = pa.array(["© 2023 Example. All rights reserved", "| Row 12 | 3.5 |", ""])
    assert normalize_lines(lines).to_pylist() == [
        "0000 example all rights reserved",
        "row 12 3 5",
        "",
    ]


@pytest.mark.parametrize("n_forms", [0, 10**8, 10**12])
def test_pigeonhole_masks_cover_close_fingerprints_at_any_scale(n_forms):
    rng = random.Random(12)
    masks = pigeonhole_masks(n_forms, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_similarity_checks_match_exact_edit_distance(monkeypatch):
    monkeypatch.setattr(edits, "_COLUMNS_AT_ONCE", 3)
    rng = random.Random(25)
    for _ in range(3000):
        a = "".join(rng.choices("abé  ", k=rng.randint(0, 30)))
        b = "".join(rng.choice([char] * 12 + ["", "b", " a"]) for char in a)
        distance = edit_distance(a, b)
        assert edits.within_edits(a, b, distance) and not edits.within_edits(
            a, b, distance - 1
        )
        reversed_distance = edit_distance(a, b[::-2])
        assert edits.within_edits(
            a, b[::-2], reversed_distance
        ) and not edits.within_edits(a, b[::-2], reversed_distance - 1)
        for min_similarity in (0.6, 0.8, 0.95):
            assert edits.are_similar(a, b, min_similarity) == (
                distance <= max(len(a), len(b)) * (1 - min_similarity) + 1e-9
            )


def test_vectorized_similarity_matches_scalar_results():
    rng, texts = random.Random(26), []
    for _ in range(1500):
        a = "".join(rng.choices("abé你 ", k=rng.randint(0, 400)))
        texts += rng.sample(
            [a, "".join(rng.choice([char] * 12 + ["", "b", " a"]) for char in a)], 2
        )
    left, right = np.arange(len(texts)).reshape(-1, 2).T
    expected = [
        edits.within_edits(a, b, max(len(a), len(b)) // 5)
        for a, b in zip(texts[::2], texts[1::2])
    ]
    assert edits.which_are_similar(texts, left, right, 0.8).tolist() == expected
    assert 300 < sum(expected) < 1200


def test_pairs_differing_by_few_words_skip_full_edit_distance(monkeypatch):
    pair_counts = []
    compare_vectorized = edits._side_by_side

    def spy_compare_vectorized(texts, pairs, *args):
        pair_counts.append(pairs.shape[1])
        return compare_vectorized(texts, pairs, *args)

    monkeypatch.setattr(edits, "_side_by_side", spy_compare_vectorized)
    rng, texts = random.Random(30), []
    for _ in range(200):
        words = random_words(rng, 30)
        texts += [" ".join(words), " ".join([*words[:7], "qq", *words[8:], "too"])]
    assert edits.which_are_similar(
        texts, *np.arange(400).reshape(-1, 2).T, 0.8
    ).all() and not sum(pair_counts)


def test_positional_upper_bound_never_underestimates_edit_distance():
    rng = random.Random(31)
    texts = ["".join(rng.choices("a你  ", k=rng.randint(0, 12))) for _ in range(80)]
    pairs = np.indices((80, 80)).reshape(2, -1)
    assert (
        edits._positional_edit_upper_bounds(texts, pairs)
        >= [edit_distance(a, b) for a in texts for b in texts]
    ).all()


@pytest.mark.parametrize("least", [0.3, 0.8, 0.95])
def test_prefix_filter_prunes_unrelated_pairs_without_false_negatives(least):
    rng, texts, alphabet = random.Random(28), [], "abcdefghijklmnopqrstuvwxyzé你 "
    for _ in range(1500):
        a = "".join(rng.choices(alphabet, k=rng.randint(0, 1000)))
        # Concentrate all synthetic edits at the start of the text.
        n_deleted, n_inserted = (
            rng.randint(0, int(1.5 * (1 - least) * len(a))) for _ in range(2)
        )
        texts += rng.sample(
            [a, "".join(rng.choices(alphabet, k=n_inserted)) + a[n_deleted:]], 2
        )
    lengths, (left, right) = (
        np.array([len(text) for text in texts]),
        np.arange(len(texts)).reshape(-1, 2).T,
    )
    prefixes = [
        text[: int(len(text) * edits.prefix_fraction(least)) + edits.HEAD_MARGIN]
        for text in texts
    ]
    is_similar = np.array(
        [edits.are_similar(a, b, least) for a, b in zip(texts[::2], texts[1::2])]
    )
    assert (
        edits.which_are_similar(texts, left, right, least).tolist()
        == is_similar.tolist()
    )
    assert (
        300 < is_similar.sum() < 1400
        and edits.passes_prefix_filter(prefixes, lengths, left, right, least)[
            is_similar
        ].all()
    )
    by_length = left[np.argsort(lengths[left])]
    assert (
        edits.passes_prefix_filter(
            prefixes, lengths, by_length[:-1], by_length[1:], least
        ).mean()
        < 0.05
    )


@pytest.mark.parametrize("least", [0.3, 0.8, 0.95])
def test_outline_filter_prunes_unrelated_pairs_without_false_negatives(
    least, monkeypatch
):
    rng, texts, alphabet = random.Random(29), [], "abcdefghijklmnopqrstuvwxyzé你 "
    for max_length in [20, 200, 900] * 300 + [6000] * 20:
        a, edit_rate = "".join(
            rng.choices(alphabet, k=rng.randint(0, max_length))
        ), rng.uniform(0, 3 * (1 - least))
        # Generate variants on both sides of the similarity threshold.
        b = "".join(
            (
                "".join(rng.choices(alphabet, k=rng.randrange(3)))
                if rng.random() < edit_rate
                else char
            )
            for char in a
        )
        texts += rng.sample([a, b], 2)
    lengths = np.array([len(text) for text in texts])
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    text_outlines = outlines.compute_outlines(texts, least)
    passed = outlines.passes_outline_filter(text_outlines, lengths, pairs, least)
    is_similar = np.array(
        [edits.are_similar(a, b, least) for a, b in zip(texts[::2], texts[1::2])]
    )
    assert 200 < is_similar.sum() < 800 and passed[is_similar].all()
    by_length = pairs[0, np.argsort(lengths[pairs[0]])]
    unrelated_passed = outlines.passes_outline_filter(
        text_outlines, lengths, np.stack([by_length[:-1], by_length[1:]]), least
    )
    assert least < 0.5 or unrelated_passed.mean() < 0.05
    for min_vectorized_pairs in (1, len(texts)):
        monkeypatch.setattr(outlines, "_FEWEST_PAIRS", min_vectorized_pairs)
        assert (
            outlines.passes_outline_filter(
                text_outlines, lengths, pairs, least
            ).tolist()
            == passed.tolist()
        )


def test_are_similar_handles_very_long_lines_without_spaces():
    rng = random.Random(27)
    line, unrelated_line = (
        "".join(rng.choices("你好吗abc", k=100_000)) for _ in range(2)
    )
    assert edits.are_similar(line, f"x{line[:500]}{line[600:]}y", 0.8)
    assert not edits.are_similar(line, unrelated_line, 0.8)
