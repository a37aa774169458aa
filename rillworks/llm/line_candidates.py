"""Find candidate line pairs that share an LSH band and have close SimHashes and similar lengths.

Each line has one posting per band, and few postings produce a pair. To limit overhead, sketches are stored in blocks,
postings are shuffled as one packed row per bucket of posting lists, and SimHashes are compared only between lines
of similar length. False positives grow quadratically with posting list size, so postings carry their line's outline.
This lets the task that finds such pairs prove they exceed the edit distance limit before they are stored or joined.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from rillworks.llm import arrays, hamming
from rillworks.llm.close_sketches import find_close_pairs, count_set_bits
from rillworks.llm.groups import union_pairs
from rillworks.llm.line_sketches import N_BANDS, N_SIMHASHES
from rillworks.llm.outlines import compute_outline_sizes, passes_outline_filter
from rillworks.llm.steps import broadcast_if_small, saved
from rillworks.llm.tasks import map_slices, spool_batches
from rillworks.plans.lineage import release
from rillworks.session import overridden

BAND_COLUMNS = [f"band_{band_idx}" for band_idx in range(N_BANDS)]
# A block holds the sketches of many lines with the same radius. Every other column stores their concatenated values.
SKETCH_BLOCK_SCHEMA = ", ".join(
    ["radius int, nodes binary, lengths binary, simhashes binary, outlines binary"]
    + [f"{band} binary" for band in BAND_COLUMNS]
)
_SKETCHES_PER_BLOCK = 1024
# By default, Spark reads thousands of rows per batch regardless of row size.
_SMALL_READER_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 4}
_BYTES_PER_BUCKET = 6 << 20
# The outline filter is vectorized across a task's buckets, so more buckets per task lower the cost per pair.
_BUCKETS_PER_TASK = 18
# Similar lines match in most bands, so results are merged and deduplicated after this many passes.
_PASSES_PER_MERGE = 4
# Unrelated lines almost never fall within this fraction of the radius, so closer pairs skip the outline filter.
_BORDERLINE_THRESHOLD = 0.7
_BORDERLINE_BATCH_BYTES = 4 << 20
# Lines with more matches than this in a posting list are clustered to avoid emitting every near-duplicate pair.
_MAX_PARTNERS = 32
_COMPARED_AT_ONCE = 1 << 13
_POSTING_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8", N_SIMHASHES),
        ("node", "<i8"),
        ("band", "<u4"),
        ("length", "<i4"),
        ("radius", "<i2"),
    ]
)
_CANDIDATE_SCHEMA = "node long, partner long, radius int, cluster long, crowd long, posting binary, outline binary"


def pack_sketch_blocks(
    radius: int,
    nodes: np.ndarray,
    lengths: np.ndarray,
    simhashes: np.ndarray,
    outlines: pa.Array,
    bands: np.ndarray,
) -> list:
    """Pack arrays with one row per line into the columns of `SKETCH_BLOCK_SCHEMA`."""
    bounds = np.append(np.arange(0, len(nodes), _SKETCHES_PER_BLOCK), len(nodes))
    columns = nodes, lengths.astype(np.int32), simhashes, outlines, *bands.T
    return [
        np.full(len(bounds) - 1, radius, np.int32),
        *(_pack_row_ranges(values, bounds) for values in columns),
    ]


def count_sketches(sketches_df: DataFrame) -> int:
    return _total_bytes(sketches_df, "nodes")[0] // 8


def lookup_simhashes(sketches_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return `node, radius, fingerprint` for the sketches whose `node, radius` key is in `requested_df`."""
    keys_df = broadcast_if_small(requested_df.select("node", "radius").distinct())
    blocks_df = sketches_df.select("radius", "nodes", "simhashes")
    simhashes_df = map_slices(
        blocks_df,
        _unpack_simhash_rows,
        "node long, radius int, fingerprint binary",
        spool="input",
    )
    with overridden(sketches_df.sparkSession, _SMALL_READER_BATCH_CONF):
        return saved(simhashes_df.join(keys_df, ["node", "radius"], "left_semi"))


def candidates(
    sketches_df: DataFrame, passes: Sequence[Sequence[str]], min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return pairs `a, b` and clusters `list, node, radius`. Every candidate is an explicit pair or within a cluster.

    `sketches_df` must match `SKETCH_BLOCK_SCHEMA`. Each entry of `passes` lists the bands shuffled in that pass.
    """
    node_bytes, outline_bytes = _total_bytes(sketches_df, "nodes", "outlines")
    n_bytes = max(1, node_bytes // 8 * _POSTING_DTYPE.itemsize + outline_bytes)
    n_buckets = math.ceil(n_bytes / _BYTES_PER_BUCKET)
    tile_length = hamming.TILE_LENGTH
    schema = to_arrow_schema(DataType.fromDDL(_CANDIDATE_SCHEMA))

    def search_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, packed_batch in _rebatch_by_bucket(batches):
            postings, outlines = _unpack_postings(packed_batch, min_similarity)
            list_ids = (
                bucket // n_buckets << 48
                | postings["radius"].astype(np.int64) << 32
                | postings["band"]
            )
            yield from _search_posting_lists(
                list_ids, postings, outlines, min_similarity, tile_length
            )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in filter(len, hamming.rebatch_by_list(batches)):
            yield from _search_posting_lists(
                tiles["list"].to_numpy(),
                *_unpack_postings(tiles, min_similarity),
                min_similarity,
            )

    def run_search(
        df: DataFrame, search_fn: Callable[..., Iterable[pa.RecordBatch]]
    ) -> DataFrame:
        return saved(
            df.mapInArrow(
                lambda batches: spool_batches(
                    _filter_candidates(search_fn(batches), schema, min_similarity)
                ),
                _CANDIDATE_SCHEMA,
            )
        )

    def search_bands(bands: Sequence[str]) -> DataFrame:
        first_buckets = [BAND_COLUMNS.index(band) * n_buckets for band in bands]
        pack_fn = partial(
            _pack_postings,
            first_buckets=first_buckets,
            n_buckets=n_buckets,
            min_similarity=min_similarity,
        )
        n_pass_buckets = n_buckets * len(bands)
        n_cores = sketches_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_pass_buckets, n_cores), math.ceil(n_pass_buckets / _BUCKETS_PER_TASK)
        )
        blocks_df = sketches_df.select(
            "radius", "nodes", "lengths", "simhashes", "outlines", *bands
        ).coalesce(n_tasks)
        packed_df = map_slices(
            blocks_df,
            pack_fn,
            "bucket long, posting binary, outline binary",
            spool="input",
        )
        with overridden(sketches_df.sparkSession, _SMALL_READER_BATCH_CONF):
            return run_search(
                packed_df.repartition(n_tasks, "bucket").sortWithinPartitions("bucket"),
                search_buckets,
            )

    result_dfs = []
    for pass_group in itertools.batched(passes, _PASSES_PER_MERGE):
        partial_dfs = [*result_dfs, *map(search_bands, pass_group)]
        result_dfs = [saved(reduce(DataFrame.union, partial_dfs).distinct())]
        release(*partial_dfs)
    oversized_df = (
        result_dfs[0]
        .where("crowd IS NOT NULL")
        .selectExpr("crowd AS list", "node", "posting", "outline")
    )
    result_dfs.append(
        run_search(hamming.tile_posting_lists(oversized_df, tile_length), search_tiles)
    )
    candidates_df = reduce(DataFrame.union, result_dfs)
    pairs_df = saved(
        candidates_df.selectExpr("node AS a", "partner AS b").where("a != b").distinct()
    )
    clusters_df = saved(
        candidates_df.selectExpr("cluster AS list", "node", "radius")
        .dropna()
        .distinct()
    )
    release(*result_dfs)
    return pairs_df, clusters_df


def _total_bytes(sketches_df: DataFrame, *columns: str) -> list[int]:
    with overridden(sketches_df.sparkSession, _SMALL_READER_BATCH_CONF):
        return list(
            sketches_df.agg(
                *(F.zeroifnull(F.sum(F.octet_length(column))) for column in columns)
            ).first()
        )


def _pack_row_ranges(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Pack the rows between each pair of consecutive bounds into one binary value."""
    if isinstance(values, pa.Array):
        data, offsets = arrays.to_bytes(values)
        return arrays.to_strings(data, offsets[bounds]).view(pa.binary())
    return arrays.to_strings(
        values.ravel().view(np.uint8), bounds * values[:1].nbytes
    ).view(pa.binary())


def _values(packed: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    return arrays.to_bytes(packed)[0].view(dtype)


def _unpack_outlines(
    packed: pa.Array, lengths: np.ndarray, min_similarity: float
) -> pa.Array:
    offsets = arrays.lengths_to_offsets(compute_outline_sizes(lengths, min_similarity))
    return arrays.to_strings(arrays.to_bytes(packed)[0], offsets).view(pa.binary())


def _unpack_nodes_and_radii(
    radii: pa.Array, nodes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_bytes(nodes)
    return data.view("<i8"), radii.to_numpy().repeat(np.diff(offsets) // 8)


def _unpack_simhash_rows(
    radii: pa.Array, nodes: pa.Array, simhashes: pa.Array
) -> Iterator[list]:
    rows = _values(simhashes, "<u8").reshape(-1, N_SIMHASHES)
    yield [
        *_unpack_nodes_and_radii(radii, nodes),
        _pack_row_ranges(rows, np.arange(len(rows) + 1)),
    ]


def _pack_postings(
    radii: pa.Array,
    nodes: pa.Array,
    lengths: pa.Array,
    simhashes: pa.Array,
    outlines: pa.Array,
    *bands: pa.Array,
    first_buckets: list[int],
    n_buckets: int,
    min_similarity: float,
) -> Iterator[list]:
    lengths = _values(lengths, "<i4")
    postings = np.empty(len(lengths), _POSTING_DTYPE)
    outlines = _unpack_outlines(outlines, lengths, min_similarity)
    postings["node"], postings["radius"] = _unpack_nodes_and_radii(radii, nodes)
    postings["length"], postings["fingerprint"] = lengths, _values(
        simhashes, "<u8"
    ).reshape(-1, N_SIMHASHES)
    for first_bucket, band in zip(first_buckets, bands):
        postings["band"] = band_hashes = _values(band, "<u4")
        buckets = (band_hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
        counts = np.bincount(buckets)
        nonempty_buckets = np.flatnonzero(counts)
        order = np.argsort(buckets, kind="stable")
        bounds = arrays.lengths_to_offsets(counts[nonempty_buckets])
        yield [
            first_bucket + nonempty_buckets,
            _pack_row_ranges(postings.take(order), bounds),
            _pack_row_ranges(outlines.take(order), bounds),
        ]


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each bucket ID with a single batch of all its rows. The input must be sorted by bucket."""
    runs = (
        (int(bucket), batch.slice(start, count))
        for batch in batches
        for bucket, start, count in zip(
            *np.unique(
                batch["bucket"].to_numpy(), return_index=True, return_counts=True
            )
        )
    )
    for bucket, bucket_runs in itertools.groupby(runs, lambda run: run[0]):
        yield bucket, pa.concat_batches([batch_slice for _, batch_slice in bucket_runs])


def _unpack_postings(
    packed_batch: pa.RecordBatch, min_similarity: float
) -> tuple[np.ndarray, pa.Array]:
    """Unpack a batch into postings and their outlines."""
    postings = _values(packed_batch["posting"], _POSTING_DTYPE)
    return postings, _unpack_outlines(
        packed_batch["outline"], postings["length"], min_similarity
    )


def _search_posting_lists(
    list_ids: np.ndarray,
    postings: np.ndarray,
    outlines: pa.Array,
    min_similarity: float,
    tile_length: float = math.inf,
) -> Iterator[pa.RecordBatch]:
    """Yield nodes with a `partner`, a `cluster` or a `crowd` (the ID of an oversized posting list to tile later).

    A list is oversized if it has more length-compatible pairs than fit in a tile. Borderline pairs are yielded in
    separate batches that include the lengths and outlines of both nodes.
    """
    _, list_idx, list_sizes = np.unique(
        list_ids, return_inverse=True, return_counts=True
    )
    sort_keys = list_idx << 32 | postings["length"]
    row_idx = np.flatnonzero(list_sizes[list_idx] > 1)
    row_idx = row_idx[np.argsort(sort_keys[row_idx])]
    window_sizes = _count_length_compatible_rows(sort_keys[row_idx], min_similarity)
    is_oversized = (
        np.bincount(list_idx[row_idx], window_sizes) > tile_length**2 / 2
    )[list_idx[row_idx]]
    oversized_idx = row_idx[is_oversized]
    row_idx = row_idx[~is_oversized]
    window_sizes = window_sizes[~is_oversized]
    oversized_columns = {
        "node": postings["node"][oversized_idx],
        "crowd": list_ids[oversized_idx],
        "posting": _pack_row_ranges(
            postings.take(oversized_idx), np.arange(len(oversized_idx) + 1)
        ),
        "outline": outlines.take(oversized_idx),
    }
    postings = postings.take(row_idx)
    nodes = postings["node"].copy()
    radii = postings["radius"].astype(np.int32)
    fingerprints = postings["fingerprint"].copy()

    roots = np.arange(len(row_idx))
    degrees = np.zeros(len(row_idx), np.int64)
    pairs = np.empty((2, 0), np.int64)
    for new_pairs in find_close_pairs(fingerprints, radii, window_sizes):
        degrees += np.bincount(new_pairs.ravel(), minlength=len(row_idx))
        pairs = np.concatenate(
            [pairs, new_pairs.compress(np.not_equal(*roots.take(new_pairs)), axis=1)],
            axis=1,
        )
        is_dense = np.minimum(*degrees.take(pairs)) > _MAX_PARTNERS
        union_pairs(roots, *pairs.compress(is_dense, axis=1))
        pairs = pairs.compress(~is_dense, axis=1)

    # Derive the cluster ID from the sum of its node IDs so it is the same in every posting list with that cluster.
    cluster_ids = radii.astype(np.int64)
    is_member = np.bincount(roots)[roots] > 1
    np.add.at(cluster_ids, roots, nodes)
    cluster_columns = {
        "node": nodes[is_member],
        "radius": radii[is_member],
        "cluster": cluster_ids[roots[is_member]],
    }
    pairs = np.where(np.less(*nodes[pairs]), pairs, pairs[::-1])
    yield from map(pa.record_batch, (cluster_columns, oversized_columns))
    for start in range(0, pairs.shape[1], _COMPARED_AT_ONCE):
        a, b = pairs[:, start : start + _COMPARED_AT_ONCE]
        is_borderline = (
            count_set_bits(fingerprints.take(a, axis=0) ^ fingerprints.take(b, axis=0))
            > _BORDERLINE_THRESHOLD * radii[a]
        )
        yield pa.record_batch(
            {"node": nodes[a[~is_borderline]], "partner": nodes[b[~is_borderline]]}
        )
        borderline_columns = {}
        for side, side_idx in (
            ("node", a[is_borderline]),
            ("partner", b[is_borderline]),
        ):
            borderline_columns[side], borderline_columns[f"{side}_length"] = (
                nodes[side_idx],
                postings["length"][side_idx],
            )
            borderline_columns[f"{side}_outline"] = outlines.take(row_idx[side_idx])
        yield pa.record_batch(borderline_columns)


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield `_CANDIDATE_SCHEMA` batches, applying the outline filter to borderline pairs buffered across buckets."""
    buffer, buffered_bytes = [], 0

    def align_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(batch), field.type) for field in schema
        }
        return pa.record_batch(
            null_columns | dict(zip(batch.column_names, batch.columns)), schema
        )

    for batch in filter(len, batches):
        if "node_outline" not in batch.column_names:
            yield align_to_schema(batch)
            continue
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BORDERLINE_BATCH_BYTES:
            yield align_to_schema(
                _filter_pairs_by_outline(pa.concat_batches(buffer), min_similarity)
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield align_to_schema(
            _filter_pairs_by_outline(pa.concat_batches(buffer), min_similarity)
        )


def _filter_pairs_by_outline(
    pairs: pa.RecordBatch, min_similarity: float
) -> pa.RecordBatch:
    outlines = pa.concat_arrays([pairs["node_outline"], pairs["partner_outline"]])
    lengths = np.concatenate(
        [pairs["node_length"].to_numpy(), pairs["partner_length"].to_numpy()],
        dtype=np.int64,
    )
    passed = passes_outline_filter(
        outlines, lengths, np.arange(len(lengths)).reshape(2, -1), min_similarity
    )
    return pairs.select(["node", "partner"]).filter(passed)


def _count_length_compatible_rows(
    sort_keys: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Count the later rows of similar length in each row's list. `sort_keys` are sorted `list_idx << 32 | length`."""
    lengths = sort_keys & 0xFFFFFFFF
    max_lengths = np.minimum(
        (lengths + 1e-6) / max(min_similarity, 1e-9), 2**31
    ).astype(np.int64)
    return (
        sort_keys.searchsorted(sort_keys - lengths + max_lengths, "right")
        - np.arange(len(sort_keys))
        - 1
    )
