"""Hamming distance search over fingerprints that share a posting list, without materializing all pairs.

A fingerprint is either a long or a binary value that packs several longs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.arrays import mark_run_starts, to_bytes
from rillworks.llm.expressions import bit_mask
from rillworks.llm.groups import union_pairs
from rillworks.llm.steps import saved
from rillworks.llm.tasks import prepare_workers, spool_batches
from rillworks.plans.joins import splittable_join

# Masks are sized so that posting lists of unrelated fingerprints stay within this length.
USUAL_LIST_LENGTH = 512
TILE_LENGTH = 4096
_CELLS_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 18

# Takes the XORs of pairs of longs, and returns the indices of the close pairs.
DistanceFilter = Callable[[np.ndarray], np.ndarray]
# Takes a batch of postings and two arrays of row indices, and returns a mask of the pairs that are true matches.
PairVerifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def postings(
    df: DataFrame,
    masks: Sequence[int],
    tile_length: int = TILE_LENGTH,
    counts_as: Column | int = 1,
) -> DataFrame:
    """Explode each row into one posting per `list`. Rows whose `fingerprint` is equal under a mask share a list."""
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(bit_mask(mask)))
        for i, mask in enumerate(masks)
    ]
    return tile_posting_lists(
        df.withColumn("list", F.explode(F.array(*keys))), tile_length, counts_as
    )


def tile_posting_lists(
    listed: DataFrame,
    tile_length: int = TILE_LENGTH,
    counts_as: Column | int = 1,
    n_tasks: int | None = None,
) -> DataFrame:
    """Build postings from rows keyed by `list`, splitting oversized lists into tiles.

    A list of more than `tile_length` rows is split into parts by hashing each row's unique `node`. Every
    pair of parts becomes its own list, which spreads a skewed list across tasks without losing any pairs.
    `counts_as` is the row weight, so a large row can count as several. The output is partitioned by `list`,
    into `n_tasks` partitions if given, and sorted by `list` within each partition.
    """
    members = listed.drop("list")
    skewed_lists = saved(
        listed.groupBy("list")
        .agg(
            F.least(F.ceil(2 * F.sum(F.lit(counts_as)) / tile_length), F.count("*"))
            .cast("int")
            .alias("n_parts")
        )
        .filter("n_parts > 2")
        .hint("rebalance")
    )
    n_parts = F.col("n_parts")
    part = F.pmod(F.xxhash64("node"), n_parts)
    other_part = (part + F.col("step")) % n_parts
    tiles = (
        splittable_join(listed, skewed_lists, "list", "left")
        .withColumn("step", F.explode_outer(F.sequence(F.lit(1), n_parts - 1)))
        .select(
            F.xxhash64(
                "list", F.least(part, other_part), F.greatest(part, other_part)
            ).alias("list"),
            *members.columns,
        )
    )
    return (
        tiles.repartition(n_tasks, "list") if n_tasks else tiles.repartition("list")
    ).sortWithinPartitions("list")


def find_spanning_pairs(
    postings: DataFrame,
    distance_filter: DistanceFilter | None,
    verifier: PairVerifier | None = None,
) -> DataFrame:
    """Return edges `a, b` with the same connectivity as all close pairs, using fewer edges per list than it has nodes.

    If `verifier` is given, only pairs that pass it are used. It is skipped for nodes already known to be connected.
    Without `distance_filter`, the maximum Hamming distance is the `radius` column, which must be constant per list.
    """

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_list(batches):
            nodes, node_indices = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            roots, n_rejected = np.arange(len(nodes)), 0
            for pairs in _iter_close_pairs(batch, distance_filter):
                while (
                    pairs := pairs[:, np.not_equal(*roots[node_indices[pairs]])]
                ).size:
                    candidates = union_pairs(roots.copy(), *node_indices[pairs])
                    # When most pairs are rejected, verifying one spanning forest at a time takes too many iterations.
                    candidates = np.union1d(
                        candidates, np.arange(min(n_rejected, pairs.shape[1]))
                    )
                    edges = node_indices[
                        pairs[
                            :,
                            (
                                candidates[verifier(batch, *pairs[:, candidates])]
                                if verifier
                                else candidates
                            ),
                        ]
                    ]
                    n_rejected += len(candidates) - edges.shape[1]
                    pairs = np.delete(pairs, candidates, axis=1)
                    if edges.size:
                        edges = edges[:, union_pairs(roots, *edges)]
                        yield pa.record_batch(
                            {"a": nodes[edges[0]], "b": nodes[edges[1]]}
                        )

    prepare_workers(postings.sparkSession)
    return postings.mapInArrow(
        lambda batches: spool_batches(find_edges(batches)), "a long, b long"
    )


def rebatch_by_list(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no posting list spans batches, by carrying each batch's last list over to the next."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        keys = batch["list"].to_numpy()
        last_list_start = keys.searchsorted(keys[-1])
        carryover = [batch.slice(last_list_start)]
        yield batch.slice(0, last_list_start)
    yield from carryover


def _to_long_matrix(fingerprints: pa.Array) -> np.ndarray:
    """Convert fingerprints to a matrix with one column per fingerprint and one row per long."""
    if pa.types.is_integer(fingerprints.type):
        return fingerprints.to_numpy().view(np.uint64)[None]
    return (
        to_bytes(fingerprints)[0]
        .view(np.uint64)
        .reshape(len(fingerprints), -1)
        .T.copy()
    )


def _iter_close_pairs(
    batch: pa.RecordBatch, distance_filter: DistanceFilter | None
) -> Iterator[np.ndarray]:
    """Yield the row indices of close pairs as `(2, n_pairs)` arrays of bounded size."""
    if not len(batch):
        return
    fingerprints = _to_long_matrix(batch["fingerprint"])
    radii = None if distance_filter else batch["radius"].to_numpy().astype(np.uint16)
    starts = np.flatnonzero(mark_run_starts(batch["list"].to_numpy()))
    lengths = np.diff(starts, append=len(batch))
    buffer, n_buffered = [], 0
    for length in np.unique(lengths):
        row_indices = starts[lengths == length][:, None] + np.arange(length)
        values = fingerprints.take(row_indices, axis=1)
        step = max(1, _CELLS_AT_ONCE // row_indices.size)
        for start in range(0, length - 1, step):
            xors = (
                longs[:, start : start + step, None] ^ longs[:, None, start + 1 :]
                for longs in values
            )
            shape = len(row_indices), min(step, length - start), length - start - 1
            if distance_filter:
                close_indices = distance_filter(next(xors).ravel())
            else:
                distances = sum(map(np.bitwise_count, xors), np.zeros(shape, np.uint16))
                close_indices = np.flatnonzero(
                    distances <= radii[row_indices[:, :1, None]]
                )
            list_index, left, right = np.unravel_index(close_indices, shape)
            if (in_upper_triangle := left <= right).any():
                buffer.append(
                    np.stack(
                        [
                            row_indices[list_index, start + left],
                            row_indices[list_index, start + 1 + right],
                        ]
                    )[:, in_upper_triangle]
                )
                n_buffered += buffer[-1].shape[1]
            if n_buffered >= _PAIRS_AT_ONCE:
                yield np.concatenate(buffer, axis=1)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, axis=1)
