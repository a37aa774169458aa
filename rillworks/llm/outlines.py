"""Edit-distance prefilter based on *outlines*: sketches that hash each character of a text's prefix to two bits.

An edit script between two texts also applies to their hashed characters, and truncating both by the same number
of characters adds no edits. The edit distance between outlines is therefore a lower bound on that of the texts.
"""

import numpy as np
import pyarrow as pa

from rillworks.llm import arrays
from rillworks.llm.edit_distance import max_allowed_edits, within_edits

# Outlines of unrelated texts differ by well over this many edits per character.
_UNRELATED_EDITS = 0.4
_MARGIN = 16
_SCATTER = np.uint32(0x9E3779B1)
# Below this many pairs in a length bucket, comparing them individually is faster.
_FEWEST_PAIRS = 32
_MOST_CHARACTERS = 1 << 22
# Above this edit limit, ruling out a pair costs more than transferring its texts.
_MOST_EDITS = 4096
_LOWEST_CHARACTERS = np.array([0, 0x03, 0x0F, 0x3F, 0xFF], np.uint8)


def compute_outline_sizes(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the outline size in bytes for each text length."""
    return (_outline_prefix_lengths(lengths, min_similarity) + 3) // 4


def compute_outlines(texts: list[str], min_similarity: float) -> pa.Array:
    sizes = compute_outline_sizes(
        np.array([len(text) for text in texts], int), min_similarity
    )
    prefixes = "".join(
        [
            text[:length].ljust(length)
            for text, length in zip(texts, (4 * sizes).tolist())
        ]
    )
    hashes = np.frombuffer(prefixes.encode("utf-32-le"), "<u4") * _SCATTER
    hashes >>= 30
    quads = hashes.astype(np.uint8).view("<u4")
    packed = (quads | quads >> 6 | quads >> 12 | quads >> 18).astype(np.uint8)
    return arrays.to_strings(packed, arrays.lengths_to_offsets(sizes)).view(pa.binary())


def passes_outline_filter(
    outlines: pa.Array, lengths: np.ndarray, pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return a mask of the pairs that may be similar, with no false negatives and few false positives.

    `pairs` has two rows of indices; `lengths` holds the lengths of the original texts.
    """
    pairs = np.where(np.greater_equal(*lengths[pairs]), pairs, pairs[::-1])
    text_lengths, (data, offsets) = lengths[pairs], arrays.to_bytes(outlines)
    prefix_lengths = np.maximum(
        0,
        text_lengths
        - text_lengths[0]
        + _outline_prefix_lengths(text_lengths[0], min_similarity),
    )
    limits = max_allowed_edits(text_lengths, min_similarity)
    starts = offsets[pairs]
    data = np.pad(data, (0, prefix_lengths.max(initial=0) // 4 + 1))
    passes = text_lengths[0] - text_lengths[1] <= limits
    needs_check = passes & (limits <= _MOST_EDITS)
    buckets = (2 * np.log2(np.maximum(prefix_lengths[0], 32))).astype(int)
    for bucket in np.unique(buckets[needs_check]):
        bucket_idx = np.flatnonzero(needs_check & (buckets == bucket))
        for idx in np.array_split(
            bucket_idx, prefix_lengths[0, bucket_idx].sum() // _MOST_CHARACTERS + 1
        ):
            compare = (
                _side_by_side if len(idx) >= _FEWEST_PAIRS else _within_edits_per_pair
            )
            passes[idx] = compare(
                _pad_outlines(data, starts[:, idx], prefix_lengths[:, idx]),
                prefix_lengths[:, idx],
                limits[idx],
            )
    return passes


def _outline_prefix_lengths(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the prefix lengths at which unrelated outlines exhaust the edit budget of their full texts."""
    return np.minimum(
        lengths,
        (lengths * ((1 - min_similarity) / _UNRELATED_EDITS)).astype(int).clip(0)
        + _MARGIN,
    )


def _pad_outlines(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Truncate outlines to `lengths` characters and zero-pad them to a common width."""
    width = lengths.max() // 4 + 1
    masks = _LOWEST_CHARACTERS.take(
        lengths[..., None] - 4 * np.arange(width), mode="clip"
    )
    return np.lib.stride_tricks.sliding_window_view(data, width)[starts] & masks


def _within_edits_per_pair(
    outlines: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> list[bool]:
    characters = outlines[..., None] >> np.arange(0, 8, 2, np.uint8) & 3
    a, b = (
        [row.tobytes()[:length].decode() for row, length in zip(*side)]
        for side in zip(characters, lengths)
    )
    return list(map(within_edits, a, b, limits.tolist()))


def _side_by_side(
    outlines: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check pairs against their limits with bit-parallel edit distance. The longer outline must come first.

    Each uint64 holds one cell of the DP matrices of 64 pairs. The matrices are filled by antidiagonal, within the
    band that the limits allow. Each row stores its latest vertical delta and each column its latest horizontal
    delta, as positive and negative bit vectors.
    """
    a, b = map(_to_bit_planes, outlines)
    size = a.shape[1]
    length_diff = lengths[0] - lengths[1]
    upper_band = int((limits - length_diff).max()) // 2
    lower_band = int((limits + length_diff).max()) // 2
    # Store columns in reverse order so that an antidiagonal is a slice of both rows and columns.
    not_b = ~b[:, ::-1]
    vertical_neg, horizontal_neg = np.zeros_like(a)
    vertical_pos = ~vertical_neg
    horizontal_pos = ~horizontal_neg
    for step in range(2 * size - 1):
        start = max(0, step + 1 - size, (step + 1 - upper_band) // 2)
        end = min(size - 1, step, (step + lower_band) // 2) + 1
        rows = slice(start, end)
        columns = slice(size - 1 - step + start, size - 1 - step + end)
        vp = vertical_pos[rows]
        vn = vertical_neg[rows]
        hp = horizontal_pos[columns]
        hn = horizontal_neg[columns]
        diagonal_zero = (
            (a[0, rows] ^ not_b[0, columns]) & (a[1, rows] ^ not_b[1, columns])
            | vn
            | hn
        )
        next_vp = hn | ~(diagonal_zero | hp)
        next_hp = vn | ~(diagonal_zero | vp)
        np.bitwise_and(hp, diagonal_zero, out=vn)
        np.bitwise_and(vp, diagonal_zero, out=hn)
        vp[:], hp[:] = next_vp, next_hp
    pos, neg = (
        np.unpackbits(bits.view(np.uint8), axis=1, count=len(limits))
        for bits in (horizontal_pos, horizontal_neg)
    )
    last_row_deltas = (pos - neg).view(np.int8) * (
        np.arange(size)[:, None] >= length_diff
    )
    return size + last_row_deltas.sum(0, np.int32) <= limits


def _to_bit_planes(outlines: np.ndarray) -> np.ndarray:
    """Transpose outlines into two bit planes, one per character bit, with 64 outlines per uint64."""
    columns = np.zeros((outlines.shape[1], -(-len(outlines) // 64) * 64), np.uint8)
    columns[:, : len(outlines)] = outlines.T
    bits = np.stack(
        [np.packbits(columns & 1 << bit, axis=1) for bit in range(8)], axis=1
    ).view(np.uint64)
    return bits.reshape(4 * len(columns), 2, -1).swapaxes(0, 1).copy()
