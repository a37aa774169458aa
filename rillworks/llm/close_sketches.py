"""Hamming distance search over SimHashes, comparing each row `i` with the next `reach[i]` rows.

Most pairs fall in a few long runs of rows with overlapping comparison ranges. Their distances are computed by matrix
multiplication of the bits, which avoids copying both SimHashes for every pair. All sums are small integers, so floats
represent them exactly.
"""

import itertools
from collections.abc import Iterator

import numpy as np

from rillworks.llm import arrays

# Minimum average number of pairs per row that justifies unpacking a run's bits.
_DENSE_FROM = 40
_ROWS_PER_PRODUCT = 96
_COMPARED_AT_ONCE = 1 << 13
_PAIRS_AT_ONCE = 1 << 18
# Each float packs the results of two rows into bit fields of this width. A field's top bit flags a close pair.
_RESULT_BITS = 11
_CLOSE = 1 << _RESULT_BITS - 1
_EVERY_OTHER_BYTE = np.uint64(0x00FF00FF00FF00FF)
_SUM_OF_SHORTS = np.uint64(0x0001000100010001)


def find_close_pairs(
    fingerprints: np.ndarray, radii: np.ndarray, reach: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs whose Hamming distance is at most the first row's radius.

    Each fingerprint is eight longs. The last row compared with row `i`, `i + reach[i]`, must be non-decreasing.
    """
    run_ends = np.flatnonzero(reach == 0) + 1
    run_sizes = np.diff(run_ends, prepend=0)
    is_dense = (
        np.diff(arrays.lengths_to_offsets(reach)[run_ends], prepend=0)
        >= _DENSE_FROM * run_sizes
    )
    dense_runs = map(
        slice, (run_ends - run_sizes)[is_dense].tolist(), run_ends[is_dense].tolist()
    )
    dense_pairs = (
        pairs + run.start
        for run in dense_runs
        for pairs in _find_close_pairs_by_matmul(
            fingerprints[run], radii[run], reach[run]
        )
    )
    buffer, n_buffered = [], 0
    for pairs in itertools.chain(
        dense_pairs,
        _pair_by_pair(fingerprints, radii, reach * ~is_dense.repeat(run_sizes)),
    ):
        buffer.append(pairs)
        if (n_buffered := n_buffered + pairs.shape[1]) >= _PAIRS_AT_ONCE:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, axis=1)


def count_set_bits(longs: np.ndarray) -> np.ndarray:
    """Return the popcount of each row of eight longs. The eight counts are summed as the bytes of a single long."""
    counts = np.bitwise_count(longs).view(np.uint64).ravel()
    counts += counts >> np.uint64(8)
    counts &= _EVERY_OTHER_BYTE
    counts *= _SUM_OF_SHORTS
    counts >>= np.uint64(48)
    return counts.view(np.int64)


def _pair_by_pair(
    fingerprints: np.ndarray, radii: np.ndarray, reach: np.ndarray
) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(reach > 0)
    reach = reach[rows]
    radii = radii[rows].astype(np.int64)
    offsets = arrays.lengths_to_offsets(reach)
    batch_starts = np.flatnonzero(
        arrays.mark_run_starts(offsets[:-1] // _COMPARED_AT_ONCE)
    )
    for start, end in itertools.pairwise([*batch_starts.tolist(), len(rows)]):
        left, counts = rows[start:end], reach[start:end]
        right = (left + 1 - offsets[start:end]).repeat(counts)
        right += np.arange(offsets[start], offsets[end])
        xors = fingerprints.take(right, axis=0)
        xors ^= fingerprints.take(left, axis=0).repeat(counts, axis=0)
        close_indices = np.flatnonzero(
            count_set_bits(xors) <= radii[start:end].repeat(counts)
        )
        yield np.array(
            [
                left[
                    offsets[start + 1 : end].searchsorted(
                        offsets[start] + close_indices, "right"
                    )
                ],
                right[close_indices],
            ]
        )


def _find_close_pairs_by_matmul(
    fingerprints: np.ndarray, radii: np.ndarray, reach: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the close pairs in a dense run using matrix multiplication.

    The Hamming distance is `popcount(a) - dot(a, b)`, with the bits of `a` encoded as +1/-1 and those of `b` as 1/0.
    """
    bits = (
        np.unpackbits(fingerprints.view(np.uint8))
        .reshape(len(reach), -1)
        .astype(np.float32)
    )
    last_rows = np.arange(len(reach)) + reach
    biases = _CLOSE + radii - count_set_bits(fingerprints)
    packed_biases = (biases[:-1:2] + (biases[1::2] << _RESULT_BITS)).astype(np.int32)
    for start in range(0, len(reach) - 1, _ROWS_PER_PRODUCT):
        end = min(start + _ROWS_PER_PRODUCT, 2 * len(packed_biases))
        signs = bits[start + 1 : end : 2] * 2**_RESULT_BITS
        signs += bits[start:end:2]
        signs *= 2
        signs -= 2**_RESULT_BITS + 1
        results = (bits[start + 1 : last_rows[end - 1] + 1] @ signs.T).astype(np.int32)
        results += packed_biases[start // 2 : end // 2]
        results &= _CLOSE | _CLOSE << _RESULT_BITS
        if len(close_indices := np.flatnonzero(results != 0)):
            bit_field, match_indices = np.nonzero(
                results.take(close_indices) & [[_CLOSE], [_CLOSE << _RESULT_BITS]]
            )
            right, left = np.divmod(close_indices[match_indices], len(signs))
            pairs = np.array([start + 2 * left + bit_field, start + 1 + right])
            yield pairs.compress(
                (pairs[0] < pairs[1]) & (pairs[1] <= last_rows[pairs[0]]), axis=1
            )
