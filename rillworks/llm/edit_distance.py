"""Exact edit similarity checks, optimized for the common case of texts that differ by a few words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillworks.llm import arrays

HEAD_MARGIN = 4
# Unrelated texts need more edits per character than this.
_UNRELATED_EDITS = 0.62
_COLUMNS_AT_ONCE = 1024
_NARROW_BANDS = (256, 4096)
_MOST_SKIPPED_WORDS = 8
# Minimum number of pairs per 64 bits of band width that justifies a vectorized comparison.
_FEWEST_PAIRS_PER_LONG = 8
_MOST_PAIRS = 4096
_MOST_CHARACTERS = 1 << 21
_COLUMNS_PER_STEP = 32
_WORDS_AT_ONCE = 1 << 15
_LOWEST_BITS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)
_SKIPS = [
    (left, total - left)
    for total in range(1, _MOST_SKIPPED_WORDS + 1)
    for left in range(total + 1)
]


def are_similar(a: str, b: str, min_similarity: float) -> bool:
    """Return whether `1 - Levenshtein distance / longer length` is at least `min_similarity`."""
    max_edits = int(max(len(a), len(b)) * (1 - min_similarity) + 1e-9)
    if abs(len(a) - len(b)) > max_edits:
        return False
    limits = [*(band for band in _NARROW_BANDS if band < max_edits), max_edits]
    upper_bound = _aligned_edit_upper_bound(a.split(" "), b.split(" "), max_edits)
    return upper_bound <= max_edits or any(
        within_edits(a, b, limit) for limit in limits
    )


def which_are_similar(
    texts: list[str], left: np.ndarray, right: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Evaluate `are_similar` for a batch of index pairs into `texts`."""
    lengths, pairs = np.array([len(text) for text in texts]), np.stack([left, right])
    limits = max_allowed_edits(lengths[pairs], min_similarity)
    is_similar = _positional_edit_upper_bounds(texts, pairs) <= limits
    pairs, limits = pairs[:, ~is_similar], limits[~is_similar]
    within_limit, is_unresolved = _side_by_side(texts, pairs, lengths[pairs], limits)
    within_limit[is_unresolved] = [
        are_similar(texts[a], texts[b], min_similarity)
        for a, b in pairs[:, is_unresolved].T
    ]
    is_similar[~is_similar] = within_limit
    return is_similar


def prefix_fraction(min_similarity: float) -> float:
    """Return the prefix length, as a fraction of the text, within which unrelated texts exhaust the edit budget."""
    return (1 - min_similarity) / _UNRELATED_EDITS


def passes_prefix_filter(
    heads: list[str],
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Compare prefixes and return a mask of candidate pairs, with no false negatives and few false positives.

    Removing the same number of trailing characters from two texts never increases their edit distance.
    `lengths` are the full text lengths. Each prefix in `heads` must cover at least `prefix_fraction` of
    its text plus `HEAD_MARGIN` characters.
    """
    pairs = np.stack([left, right])
    full_lengths = lengths[pairs]
    max_lengths = full_lengths.max(axis=0)
    n_dropped = np.maximum(
        0,
        max_lengths
        - (max_lengths * prefix_fraction(min_similarity)).astype(int)
        - HEAD_MARGIN,
    )
    prefix_lengths = np.maximum(0, full_lengths - n_dropped)
    limits = max_allowed_edits(full_lengths, min_similarity)
    is_candidate, is_unresolved = _side_by_side(heads, pairs, prefix_lengths, limits)
    for i in np.flatnonzero(is_unresolved):
        a, b = (
            heads[index][:length]
            for index, length in zip(pairs[:, i], prefix_lengths[:, i])
        )
        # Defer very long texts to `are_similar`, which tries cheaper checks before using a wide band.
        is_candidate[i] = limits[i] > _NARROW_BANDS[-1] or within_edits(
            a, b, int(limits[i])
        )
    return is_candidate


def within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most `limit`.

    Each column of the dynamic programming (DP) matrix is stored as two bit vectors, marking its positive
    and negative vertical deltas (Myers, 1999). Only the band of rows reachable within `limit` edits is
    kept, and the search exits as soon as the diagonal leading to the last cell exceeds the limit.
    """
    b, a = sorted((a, b), key=len)
    length_diff = len(a) - len(b)
    if length_diff > limit:
        return False
    codepoints = np.frombuffer(a.encode("utf-32-le"), "<u4")
    band_margin = (limit - length_diff) // 2
    top = bottom = top_distance = v_pos = v_neg = 0
    for start in range(0, len(b), _COLUMNS_AT_ONCE):
        columns = b[start : start + _COLUMNS_AT_ONCE]
        shift = max(0, start - band_margin) - top
        top_distance += _sum_deltas(v_pos, v_neg, shift) + len(columns)
        top, diagonal = top + shift, start + len(columns) + length_diff
        overlap_mask, bottom = (1 << bottom - top) - 1, min(
            len(a), diagonal + band_margin
        )
        band_mask = (1 << bottom - top) - 1
        v_pos = v_pos >> shift | band_mask ^ overlap_mask
        v_neg = v_neg >> shift
        match_masks = {
            character: _to_bitmask(codepoints[top:bottom] == ord(character))
            for character in set(columns)
        }
        for character in columns:
            match_or_neg = match_masks[character] | v_neg
            diag_zero = (
                (match_or_neg & v_pos) + v_pos ^ v_pos | match_or_neg
            ) & band_mask
            h_pos = (v_neg | band_mask ^ (diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | band_mask ^ (diag_zero | h_pos)) & band_mask
            v_neg = h_pos & diag_zero
        if top_distance + _sum_deltas(v_pos, v_neg, diagonal - top) > limit:
            return False
    return True


def max_allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance at which each pair is similar, given `lengths` of shape `(2, n_pairs)`."""
    return (lengths.max(axis=0) * (1 - min_similarity) + 1e-9).astype(int)


def _side_by_side(
    texts: list[str], pairs: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare pairs in vectorized batches, returning masks of those within their edit limit and those unresolved.

    A pair is unresolved when too few pairs have a similar length to justify vectorizing.
    `pairs` has two rows of indices into `texts`, and `lengths` gives the prefix length to compare for each.
    """
    longer_first = np.argsort(-lengths, axis=0)
    pairs, lengths = (
        np.take_along_axis(values, longer_first, axis=0) for values in (pairs, lengths)
    )
    within_limit = np.zeros(len(limits), bool)
    is_unresolved = lengths[0] - lengths[1] <= limits
    length_buckets = np.log2(np.maximum(lengths[0], 64)).astype(int)
    for bucket in np.unique(length_buckets[is_unresolved]):
        indices = np.flatnonzero(is_unresolved & (length_buckets == bucket))
        batch_size = np.clip(_MOST_CHARACTERS >> bucket + 1, 1, _MOST_PAIRS)
        for batch in np.array_split(
            indices[np.argsort(limits[indices])], -(-len(indices) // batch_size)
        ):
            if len(batch) >= _FEWEST_PAIRS_PER_LONG * (
                2 + 1.5 * limits[batch].max() / 64
            ):
                within_limit[batch] = _within_edits_vectorized(
                    texts, pairs[:, batch], lengths[:, batch], limits[batch]
                )
                is_unresolved[batch] = False
    return within_limit, is_unresolved


def _within_edits_vectorized(
    texts: list[str], pairs: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edits` for all pairs at once. Each pair must list the longer text first.

    Both texts are padded the same way, which does not increase the edit distance.
    """
    width = (lengths.max() + _COLUMNS_PER_STEP) // 64 + 1
    text_indices, inverse = np.unique(pairs, return_inverse=True)
    codepoints = (
        np.array([texts[index] for index in text_indices.tolist()], f"<U{64 * width}")
        .view("<u4")
        .reshape(len(text_indices), -1)
    )
    codepoints = codepoints.astype(np.min_scalar_type(codepoints.max())).take(
        inverse.reshape(2, -1), axis=0
    )
    a, b = codepoints * (
        np.arange(64 * width, dtype=np.int32) < lengths.astype(np.int32)[:, :, None]
    )
    v_neg = np.zeros((width, len(a)), np.uint64)
    v_pos, top_distance, top, bottom = ~v_neg, np.zeros(len(a), int), 0, 0
    within_limit, active, start = np.zeros(len(a), bool), np.arange(len(a)), 0
    while len(active):
        limit, (n_rows, n_columns), end = (
            limits[active],
            lengths[:, active],
            start + _COLUMNS_PER_STEP,
        )
        band_margin = (limit - n_rows + n_columns) // 2
        diagonal = end + n_rows - n_columns
        shift = max(0, (start - band_margin.max()) // 64 - top)
        top_distance += (
            _sum_deltas_vectorized(v_pos[:shift], v_neg[:shift], 64 * shift)
            + _COLUMNS_PER_STEP
        )
        v_pos, v_neg, top = v_pos[shift:], v_neg[shift:], top + shift
        bottom = np.clip(-(-(diagonal + band_margin).max() // 64), bottom, width)
        band = a[active, 64 * top : 64 * bottom]
        for column in b[active, start:end].T:
            match_masks = (
                np.packbits(band == column[:, None], bitorder="little")
                .view("<u8")
                .reshape(len(band), -1)
                .T
            )
            _advance_dp_column(
                v_pos[: bottom - top], v_neg[: bottom - top], match_masks
            )
        is_feasible = (
            top_distance
            + _sum_deltas_vectorized(
                v_pos[: bottom - top], v_neg[: bottom - top], diagonal - 64 * top
            )
            <= limit
        )
        within_limit[active], still_active, start = (
            is_feasible,
            is_feasible & (n_columns > end),
            end,
        )
        active, top_distance, v_pos, v_neg = (
            state.compress(still_active, axis=-1)
            for state in (active, top_distance, v_pos, v_neg)
        )
    return within_limit


def _advance_dp_column(
    v_pos: np.ndarray, v_neg: np.ndarray, match_masks: np.ndarray
) -> None:
    """Advance each DP matrix by one column, in place. Each bit vector is a column of longs, least significant first."""
    match_or_neg = np.bitwise_or(match_masks, v_neg, order="C")
    sums = (match_or_neg & v_pos) + v_pos
    higher_longs = sums[1:]
    carries = sums[:-1] < v_pos[:-1]
    while carries.any():
        higher_longs += carries
        higher_longs, carries = higher_longs[1:], higher_longs[:-1] < carries[:-1]
    diag_zero = sums ^ v_pos | match_or_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos + h_pos
    h_neg_shifted = h_neg + h_neg
    h_pos_shifted[0] |= 1
    h_pos_shifted[1:] |= h_pos[:-1] >> 63
    h_neg_shifted[1:] |= h_neg[:-1] >> 63
    np.bitwise_or(h_neg_shifted, ~(diag_zero | h_pos_shifted), out=v_pos)
    np.bitwise_and(h_pos_shifted, diag_zero, out=v_neg)


def _sum_deltas_vectorized(
    v_pos: np.ndarray, v_neg: np.ndarray, n_rows: np.ndarray | int
) -> np.ndarray:
    row_mask = _LOWEST_BITS.take(
        n_rows - 64 * np.arange(len(v_pos))[:, None], mode="clip"
    )
    return np.bitwise_count(v_pos & row_mask).sum(0, int) - np.bitwise_count(
        v_neg & row_mask
    ).sum(0, int)


def _sum_deltas(v_pos: int, v_neg: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (v_pos & row_mask).bit_count() - (v_neg & row_mask).bit_count()


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _positional_edit_upper_bounds(texts: list[str], pairs: np.ndarray) -> np.ndarray:
    """Compute upper bounds on edit distance by aligning words from both ends and substituting mismatches.

    The extra words of the longer text are deleted as one contiguous span, at the lowest-cost position.
    """
    tokenized = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    offsets = arrays.get_list_offsets(tokenized)
    words = tokenized.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    word_counts = np.diff(offsets)
    char_offsets = arrays.lengths_to_offsets(word_lengths + 1)
    costs = []
    pairs = np.where(np.greater_equal(*word_counts[pairs]), pairs, pairs[::-1])

    def accumulate_substitution_costs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return arrays.lengths_to_offsets(
            np.maximum(word_lengths[a], word_lengths[b]) * (word_ids[a] != word_ids[b])
        )

    for longer, shorter in np.array_split(
        pairs, word_counts[pairs[1]].sum() // _WORDS_AT_ONCE + 1, axis=1
    ):
        n_aligned = word_counts[shorter]
        bounds = arrays.lengths_to_offsets(n_aligned)
        shorter_indices = arrays.ranges(offsets[shorter], n_aligned)
        prefix = arrays.ranges(offsets[longer], n_aligned)
        suffix = arrays.ranges(offsets[longer + 1] - n_aligned, n_aligned)
        prefix_costs = accumulate_substitution_costs(prefix, shorter_indices)
        suffix_costs = accumulate_substitution_costs(suffix, shorter_indices)
        inner_gap_costs = np.minimum.reduceat(
            (prefix_costs - suffix_costs)[:-1]
            + char_offsets[suffix]
            - char_offsets[prefix],
            bounds[:-1],
        )
        end_gap_costs = (
            prefix_costs[bounds[1:]]
            + char_offsets[offsets[longer + 1]]
            - char_offsets[offsets[longer] + n_aligned]
        )
        costs.append(
            np.minimum(inner_gap_costs + suffix_costs[bounds[1:]], end_gap_costs)
            - prefix_costs[bounds[:-1]]
        )
    return np.concatenate(costs)


def _aligned_edit_upper_bound(a: list[str], b: list[str], max_cost: int) -> int:
    """Compute an upper bound on edit distance by greedily aligning words and replacing the unmatched spans."""
    i = j = cost = 0
    while i < len(a) and j < len(b) and cost <= max_cost:
        step_a = step_b = 1
        if a[i] != b[j]:
            realignments = (
                skip
                for skip in _SKIPS
                if a[i + skip[0] : i + skip[0] + 2] == b[j + skip[1] : j + skip[1] + 2]
            )
            step_a, step_b = next(realignments, (1, 1))
            cost += max(_length(a[i : i + step_a]), _length(b[j : j + step_b]))
        i, j = i + step_a, j + step_b
    return cost + _length(a[i:]) + _length(b[j:])


def _length(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)
