"""Locality-sensitive sketches for finding lines that may be within a given normalized edit distance.

Each line is treated as a set of character n-grams. Two lines are candidates if they match in any LSH band
of two MinHashes and their eight SimHashes are roughly within the Hamming distance expected for that many edits.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillworks.llm import arrays

N_BANDS = 32
N_SIMHASHES = 8
# N-gram length starts at 2 and grows by 1 at each of these line lengths, as long lines share short n-grams by chance.
_NGRAM_LENGTH_THRESHOLDS = (16, 40, 100, 256, 640, 1600)
_SPARE_BITS = 4
_HASH_BATCH_SIZE = 64 << 10
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_BASE = np.uint32(0x9E3779B1)


def gram_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the n-gram length used to compare two lines, given the length of the longer one."""
    return 2 + np.searchsorted(_NGRAM_LENGTH_THRESHOLDS, lengths, "right")


def radius(ngram_length: int, min_similarity: float) -> int:
    """Return the maximum Hamming distance for candidates. Random edits alter more n-grams than word changes do."""
    return (
        int(64 * N_SIMHASHES * np.arccos(min_similarity**ngram_length) / np.pi)
        + _SPARE_BITS
    )


def compute_sketches(
    lines: pa.Array, ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the SimHashes and MinHash bands of non-empty lines. Both arrays have one row per line."""
    simhashes = np.empty((len(lines), N_SIMHASHES), np.int64)
    bands = np.empty((len(lines), N_BANDS), np.uint32)
    line_starts = arrays.lengths_to_offsets(pc.binary_length(lines).to_numpy())[:-1]
    batch_starts = np.flatnonzero(
        arrays.mark_run_starts(line_starts // _HASH_BATCH_SIZE)
    )
    for start, end in itertools.pairwise([*batch_starts, len(lines)]):
        ngrams = _hash_distinct_ngrams(
            lines[start:end].to_numpy(False).tolist(), ngram_length
        )
        simhashes[start:end], bands[start:end] = _compute_simhashes(
            ngrams, end - start
        ), _compute_minhash_bands(ngrams, end - start)
    return simhashes, bands.view(np.int32)


def _hash_distinct_ngrams(lines: list[str], ngram_length: int) -> np.ndarray:
    """Return sorted, distinct values with the line index in the high 32 bits and an n-gram hash in the low 32 bits."""
    padding = " " * (ngram_length - 1)
    code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    )
    hashes = np.zeros(len(code_points) - len(padding), np.uint32)
    for offset in range(ngram_length):
        hashes ^= hashes >> np.uint32(15)
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    line_index_bits = np.arange(len(lines), dtype=np.uint64) << np.uint64(32)
    ngrams = (
        np.repeat(line_index_bits, [len(line) + len(padding) for line in lines])
        | hashes
    )
    ngrams.sort()
    return ngrams.compress(arrays.mark_run_starts(ngrams))


def _compute_simhashes(ngrams: np.ndarray, n_lines: int) -> np.ndarray:
    """Compute each line's SimHashes. N-grams are partitioned among them by hash, so all cost little more than one."""
    offsets = ngrams.searchsorted(
        np.arange(n_lines * N_SIMHASHES + 1, dtype=np.uint64) * (2**32 // N_SIMHASHES)
    )
    hashes = _mix_bits(ngrams & np.uint64(0xFFFFFFFF))
    counts = np.diff(offsets)
    # Add a tie-breaker hash, since tied bits would all resolve to 0 and make unrelated lines look similar.
    may_tie = (counts > 0) & (counts % 2 == 0)
    starts = offsets[:-1][may_tie]
    hashes = np.insert(hashes, starts, _mix_bits(hashes[starts]))
    return arrays.compute_simhash(
        hashes, arrays.lengths_to_offsets(counts + may_tie)
    ).reshape(n_lines, N_SIMHASHES)


def _compute_minhash_bands(ngrams: np.ndarray, n_lines: int) -> np.ndarray:
    line_starts = ngrams.searchsorted(
        np.arange(n_lines, dtype=np.uint64) << np.uint64(32)
    )
    hashes = ngrams.astype(np.uint32)
    seeds = _mix_bits(np.arange(1, 2 * N_BANDS + 1, dtype=np.uint64)).astype(np.uint32)
    minhashes = np.stack(
        [np.minimum.reduceat(hashes * seed, line_starts) for seed in seeds | 1], axis=1
    )
    return minhashes[:, :N_BANDS] * _HASH_BASE + minhashes[:, N_BANDS:]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(31)
    return values
