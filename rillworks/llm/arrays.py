"""Vectorised helpers for NumPy and Arrow arrays. Nested lists are represented as flat values plus `offsets`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else ord(" ")
    for byte in range(256)
)
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_UINT8_MAX = 255


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array. The array must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything but letters, digits, combining marks and line feeds with spaces."""
    data, offsets = to_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    return to_strings(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)


def compute_simhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the SimHash (bitwise strict majority) of each list of 64-bit hashes as a signed integer.

    Each addition updates eight one-byte counters packed into a 64-bit word, so lists are summed in
    chunks small enough that no counter overflows.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    lengths = np.diff(offsets)[non_empty]
    n_chunks = -(-lengths // _UINT8_MAX)
    chunk_starts = np.repeat(offsets[non_empty], n_chunks) + _UINT8_MAX * ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    packed_counts = np.empty((8, len(chunk_starts)), np.uint64)
    bits = np.empty_like(hashes)
    for shift in range(8):
        np.right_shift(hashes, np.uint64(shift), out=bits)
        bits &= _LOWEST_BIT_OF_EACH_BYTE
        np.add.reduceat(bits, chunk_starts, out=packed_counts[shift])
    first_chunks = lengths_to_offsets(n_chunks)[:-1]
    thresholds = lengths // 2
    is_majority = (
        packed_counts.take(first_chunks, axis=1).view(np.uint8)
        > thresholds.astype(np.uint8).repeat(8)
    ).reshape(8, -1, 8)
    if len(long_lists := np.flatnonzero(n_chunks > 1)):
        chunk_counts = (
            packed_counts.take(
                ranges(first_chunks[long_lists], n_chunks[long_lists]), axis=1
            )
            .view(np.uint8)
            .reshape(8, -1, 8)
        )
        bit_counts = np.add.reduceat(
            chunk_counts,
            lengths_to_offsets(n_chunks[long_lists])[:-1],
            axis=1,
            dtype=np.int32,
        )
        is_majority[:, long_lists] = bit_counts > thresholds[long_lists, None]
    simhashes = np.zeros(len(offsets) - 1, np.uint64)
    simhashes[non_empty] = np.bitwise_or.reduce(
        is_majority.view(np.uint64)[..., 0] << np.arange(8, dtype=np.uint64)[:, None]
    )
    return simhashes.view(np.int64)
