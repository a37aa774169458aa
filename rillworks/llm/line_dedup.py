"""Remove exact and near-duplicate lines across a corpus.

A line's normalized *form* is its lowercased words without punctuation or incidental numbers. Two forms share
an edge when their edit similarity is high; `line_candidates` generates the pairs to compare. Only the first
line in each connected component is kept.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm import arrays, hamming, line_sketches
from rillworks.llm.documents import (
    DOC_KEY,
    transform_documents,
    add_doc_key,
    select_texts,
    join_findings,
)
from rillworks.llm.edit_distance import (
    HEAD_MARGIN,
    prefix_fraction,
    which_are_similar,
    passes_prefix_filter,
)
from rillworks.llm.expressions import block_masks, let, positions
from rillworks.llm.groups import connected_components, find_first_per_group
from rillworks.llm.line_candidates import (
    BAND_COLUMNS,
    SKETCH_BLOCK_SCHEMA,
    candidates,
    count_sketches,
    pack_sketch_blocks,
    lookup_simhashes,
)
from rillworks.llm.outlines import compute_outlines, passes_outline_filter
from rillworks.llm.steps import broadcast_if_small, saved
from rillworks.llm.tasks import map_slices
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import release

MIN_SIMILARITY = 0.8
# Digits up to this fraction of a line are treated as dates or counters. Above it they are content, as in a table.
INCIDENTAL_DIGITS = 0.2
# Hashing uses eight bytes per byte of text and is fastest when the batch fits in the CPU cache.
_HASHED_AT_ONCE = 64 << 10
# This many bytes of normalized text count as one extra row when sizing a posting list.
_BYTES_PER_ROW = 1024
# Search a few bands per pass to avoid having the postings of every band on disk at once.
_FEWEST_BANDS_AT_ONCE = 2
_POSTINGS_AT_ONCE = 2_000_000
# Minimum number of bands whose clusters are verified before those of the remaining bands.
_FEWEST_FIRST_BANDS = 3
_HASHED_LINES = (
    "doc_order long, text_hash long, line_no int, node long, fingerprint long"
)
# The multipliers of the SplitMix64 finalizer.
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def dedup_lines(
    docs: DataFrame,
    max_distance: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id, text, n_lines, n_removed, removed_lines` for every row, with duplicate lines removed from `text`.

    Lines are split on line feeds and numbered from 0. Normalized lines match when `1 - edits / longer length`
    is at least `min_similarity`. The search is approximate and can miss pairs, mostly those near the threshold
    with edits scattered throughout. If `max_distance` is set, only lines whose 64-bit SimHashes are within
    that Hamming distance are compared. For small distances this is faster but has much lower recall.
    Lines without a letter or digit are always kept. A null text, or one with all its lines removed, becomes
    an empty string.
    """
    annotated_df = join_findings(
        select_texts(docs), _find_duplicate_lines(docs, max_distance, min_similarity)
    )
    removed_lines = F.coalesce("removed_lines", F.array())
    return annotated_df.select(
        "doc_id",
        _remaining_text().alias("text"),
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1)
        .cast("long")
        .alias("n_lines"),
        F.size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_distance: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return every row of `docs` with `text` deduplicated as in `dedup_lines`. A null text stays null."""
    duplicates_df = _find_duplicate_lines(docs, max_distance, min_similarity)
    return transform_documents(
        docs,
        lambda df: join_findings(df, duplicates_df).withColumn(
            "text", _remaining_text()
        ),
    )


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Join each line's lowercased words with single spaces, masking digits as 0 if they are a small fraction of it."""
    joined = pc.binary_join(
        pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(arrays.normalize_text(lines))
        ),
        " ",
    )
    data, offsets = arrays.to_bytes(joined)
    digit_idx = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    line_idx = np.searchsorted(offsets, digit_idx, "right") - 1
    masked = data.copy()
    masked[
        digit_idx[
            np.bincount(line_idx)[line_idx]
            <= INCIDENTAL_DIGITS * np.diff(offsets)[line_idx]
        ]
    ] = ord("0")
    return arrays.to_strings(masked, offsets)


def fingerprint_normalized_lines(normalized_lines: pa.Array) -> np.ndarray:
    """Compute the SimHash of each space-padded normalized line's distinct byte 4-grams."""
    data, offsets = arrays.to_bytes(
        pc.binary_join_element_wise("   ", normalized_lines, "")
    )
    ngrams = np.ndarray(
        len(data), "<u4", np.append(data, np.frombuffer(b"   ", np.uint8)), strides=1
    )
    fingerprints = np.empty(len(normalized_lines), np.int64)
    batch_starts = np.flatnonzero(
        arrays.mark_run_starts(offsets[:-1] // _HASHED_AT_ONCE)
    )
    for start, end in itertools.pairwise([*batch_starts, len(normalized_lines)]):
        batch_offsets = offsets[start : end + 1]
        fingerprints[start:end] = _simhash_of_distinct(
            ngrams[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
        )
    return fingerprints


def pigeonhole_masks(n_distinct_lines: int, max_distance: int) -> list[int]:
    """Return a mask for every choice of `n` out of `max_distance + n` blocks.

    Close fingerprints match in at least `n` blocks. `n` is chosen large enough to keep posting lists short.
    """
    n_blocks = next(
        n
        for n in itertools.count(1)
        if n_distinct_lines
        <= hamming.USUAL_LIST_LENGTH * 2 ** (64 * n / (max_distance + n))
    )
    return [
        sum(masks)
        for masks in itertools.combinations(
            block_masks(max_distance + n_blocks), n_blocks
        )
    ]


def _find_duplicate_lines(
    docs: DataFrame, max_distance: int | None, min_similarity: float
) -> DataFrame:
    """Return `DOC_KEY, removed_lines` for the documents that have lines to remove."""
    docs = add_doc_key(select_texts(docs))
    has_max_distance = max_distance is not None
    hash_fn = partial(_hash_lines, fingerprinted=has_max_distance)
    lines = saved(
        map_slices(
            docs.select("text", *DOC_KEY), hash_fn, _HASHED_LINES, spool="output"
        )
    )
    line_key = F.struct(*DOC_KEY, "line_no")
    nodes_df = saved(
        lines.groupBy("node").agg(
            F.min("fingerprint").alias("fingerprint"),
            F.min(line_key).alias("first"),
            F.count("*").alias("occurrences"),
        )
    )
    if has_max_distance:
        edges_df = _find_pairs_within_distance(
            docs, nodes_df, max_distance, min_similarity
        )
    else:
        edges_df = _find_similar_pairs(docs, lines, nodes_df, min_similarity)
    removed_df = _collect_removed_lines(
        lines, find_first_per_group(nodes_df, connected_components(edges_df))
    )
    release(lines, nodes_df)
    return removed_df


def _collect_removed_lines(
    lines: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Return `DOC_KEY, removed_lines`, listing the lines that are not the `first` occurrence for their `node`."""
    duplicates_df = splittable_join(lines, first_occurrences_df, "node").filter(
        F.struct(*DOC_KEY, "line_no") != F.col("first")
    )
    return saved(
        duplicates_df.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("removed_lines")
        )
    )


def _find_similar_pairs(
    docs: DataFrame, lines: DataFrame, nodes_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return edges `a, b` connecting similar lines. Text is fetched only for the candidates found via sketches."""
    sketches_df = _build_sketch_blocks(docs, lines, nodes_df, min_similarity)
    n_sketches = max(1, count_sketches(sketches_df))
    bands_per_pass = min(
        max(_FEWEST_BANDS_AT_ONCE, _POSTINGS_AT_ONCE // n_sketches), len(BAND_COLUMNS)
    )
    n_initial_bands = max(_FEWEST_FIRST_BANDS, bands_per_pass)
    initial_passes, remaining_passes = (
        list(itertools.batched(bands, bands_per_pass))
        for bands in (BAND_COLUMNS[:n_initial_bands], BAND_COLUMNS[n_initial_bands:])
    )
    pair_dfs, cluster_dfs = zip(
        *[
            candidates(sketches_df, passes, min_similarity)
            for passes in (initial_passes, remaining_passes)
            if passes
        ]
    )
    members_df = lookup_simhashes(sketches_df, reduce(DataFrame.union, cluster_dfs))
    release(sketches_df)
    pairs_df = saved(reduce(DataFrame.union, pair_dfs).distinct())
    release(*pair_dfs)
    candidate_ids_df = (
        pairs_df.select(F.explode(F.array("a", "b")).alias("node"))
        .union(members_df.select("node"))
        .distinct()
    )
    candidate_nodes_df = saved(nodes_df.join(candidate_ids_df, "node", "left_semi"))
    normalized_df = saved(
        _fetch_normalized_lines(docs, candidate_nodes_df)
        .drop("fingerprint")
        .withColumn("length", F.length("form"))
    )
    member_texts_df = saved(members_df.join(normalized_df.drop("length"), "node"))
    release(candidate_nodes_df, members_df)
    edges_df = _similar_pairs(
        pairs_df, normalized_df, min_similarity, max(n_sketches, _POSTINGS_AT_ONCE)
    )
    release(pairs_df, normalized_df)

    def find_cluster_edges(clusters_df: DataFrame) -> DataFrame:
        postings_df = splittable_join(clusters_df, member_texts_df, ["node", "radius"])
        # Clusters are small but CPU-intensive, so Spark's size-based partitioning would use too few tasks.
        n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiles_df = hamming.tile_posting_lists(
            postings_df,
            counts_as=1 + F.octet_length("form") / _BYTES_PER_ROW,
            n_tasks=n_tasks,
        )
        verify_fn = partial(_verify_pairs, min_similarity=min_similarity)
        return saved(
            hamming.find_spanning_pairs(
                tiles_df.withColumn("node", F.col("root")), None, verify_fn
            )
        )

    # Similar lines collide in many bands. Skip verifying those that the initial bands already connected.
    edges_df = edges_df.union(
        find_cluster_edges(cluster_dfs[0].withColumn("root", F.col("node")))
    )
    if remaining_passes:
        edges_df = edges_df.union(
            find_cluster_edges(
                _find_unresolved_clusters(
                    cluster_dfs[1], connected_components(edges_df)
                )
            )
        )
    release(member_texts_df, *cluster_dfs)
    return edges_df


def _build_sketch_blocks(
    docs: DataFrame, lines: DataFrame, nodes_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Build sketch blocks from the first occurrence of each normalized line."""
    duplicates_df = _collect_removed_lines(
        lines,
        broadcast_if_small(nodes_df.filter("occurrences > 1").select("node", "first")),
    )
    annotated_df = splittable_join(
        docs, duplicates_df.hint("shuffle_hash"), DOC_KEY, "left"
    ).select("text", "removed_lines")
    sketch_fn = partial(_sketch_lines, min_similarity=min_similarity)
    sketches_df = saved(
        map_slices(annotated_df, sketch_fn, SKETCH_BLOCK_SCHEMA, spool="input")
    )
    release(duplicates_df)
    return sketches_df


def _similar_pairs(
    pairs: DataFrame, wording: DataFrame, min_similarity: float, pairs_at_once: int
) -> DataFrame:
    """Return the pairs `a, b` with similar normalized text, prefiltering on prefixes if too many to join at once."""

    def filter_pairs(
        pairs_df: DataFrame, left_df: DataFrame, right_df: DataFrame, are_heads: bool
    ) -> DataFrame:
        for join_key, side_df in (("a", left_df), ("b", right_df)):
            pairs_df = splittable_join(
                pairs_df,
                side_df.toDF(join_key, f"form_{join_key}", f"length_{join_key}").hint(
                    "shuffle_hash"
                ),
                join_key,
            )
        filter_fn = partial(
            _filter_similar_pairs, min_similarity=min_similarity, are_heads=are_heads
        )
        # Sort by length because comparisons are vectorized across pairs of the same length.
        sorted_df = pairs_df.sortWithinPartitions(F.greatest("length_a", "length_b"))
        return saved(map_slices(sorted_df, filter_fn, "a long, b long", spool="output"))

    n_shards = math.ceil(pairs.count() / pairs_at_once)
    if n_shards <= 1:
        return filter_pairs(pairs, wording, wording, False)
    prefix = F.left(
        "form",
        (F.col("length") * prefix_fraction(min_similarity)).cast("int")
        + HEAD_MARGIN
        + 1,
    )
    prefixes_df = wording.withColumn("form", prefix)
    shard_dfs = [
        filter_pairs(
            pairs.filter(F.pmod("a", n_shards) == shard),
            prefixes_df.filter(F.pmod("node", n_shards) == shard),
            prefixes_df,
            True,
        )
        for shard in range(n_shards)
    ]
    candidates_df = reduce(DataFrame.union, shard_dfs)
    candidate_ids_df = broadcast_if_small(
        candidates_df.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    )
    full_texts_df = wording.join(candidate_ids_df, "node", "left_semi")
    edges_df = filter_pairs(candidates_df, full_texts_df, full_texts_df, False)
    release(*shard_dfs)
    return edges_df


def _filter_similar_pairs(
    a: pa.Array, b: pa.Array, *sides: pa.Array, min_similarity: float, are_heads: bool
) -> Iterator[list]:
    texts, lengths = (
        pa.concat_arrays(sides[offset::2]).to_numpy(False) for offset in range(2)
    )
    left, right = np.arange(len(texts)).reshape(2, -1)
    if are_heads:
        passed = passes_prefix_filter(
            texts.tolist(), lengths, left, right, min_similarity
        )
    else:
        passed = which_are_similar(texts.tolist(), left, right, min_similarity)
    yield [a.filter(passed), b.filter(passed)]


def _find_unresolved_clusters(
    clusters_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the clusters that span multiple connected components, with each member's `root`.

    Clusters with the same minimum root are merged so that a rejected pair is not verified again for every band.
    """
    members_df = (
        clusters_df.join(components_df, "node", "left")
        .distinct()
        .withColumn("root", F.coalesce("root", "node"))
    )
    root_ranges_df = members_df.groupBy("list").agg(
        F.min("root").alias("least"), F.max("root").alias("most")
    )
    unresolved_df = splittable_join(
        members_df, root_ranges_df.filter("least != most"), "list"
    )
    return saved(
        unresolved_df.select(
            F.xxhash64("least", "radius").alias("list"), "node", "radius", "root"
        ).distinct()
    )


def _find_pairs_within_distance(
    docs: DataFrame, nodes_df: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return edges `a, b` connecting similar lines whose fingerprints are within `max_distance` bits.

    Fingerprints are joined twice: first without text, to find the few lines that have a near neighbor,
    and then with the normalized text of those lines, to verify the matches.
    """
    find_close = partial(_find_within_distance, max_distance=max_distance)
    masks = pigeonhole_masks(nodes_df.count(), max_distance)
    candidates_df = hamming.find_spanning_pairs(
        hamming.postings(nodes_df.select("node", "fingerprint"), masks), find_close
    )
    candidate_ids_df = candidates_df.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    normalized_df = saved(
        _fetch_normalized_lines(docs, saved(nodes_df.join(candidate_ids_df, "node")))
    )
    postings_df = hamming.postings(
        normalized_df, masks, counts_as=1 + F.octet_length("form") / _BYTES_PER_ROW
    )
    return hamming.find_spanning_pairs(
        postings_df, find_close, partial(_verify_pairs, min_similarity=min_similarity)
    )


def _verify_pairs(
    lists: pa.RecordBatch, left: np.ndarray, right: np.ndarray, min_similarity: float
) -> np.ndarray:
    row_idx, inverse_idx = np.unique(np.stack([left, right]), return_inverse=True)
    texts = lists["form"].take(row_idx).to_pylist()
    pairs = inverse_idx.reshape(2, -1)
    if len(left) < len(texts):
        return which_are_similar(texts, *pairs, min_similarity)
    # Pairs beyond a spanning tree are only tried when many fail, and the outline filter rejects those faster.
    lengths = np.array([len(text) for text in texts])
    passed = passes_outline_filter(
        compute_outlines(texts, min_similarity), lengths, pairs, min_similarity
    )
    if len(candidate_idx := np.flatnonzero(passed)):
        passed[candidate_idx] = which_are_similar(
            texts, *pairs[:, candidate_idx], min_similarity
        )
    return passed


def _fetch_normalized_lines(docs: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return `node, fingerprint, form` from each node's first occurrence. Earlier stages carry only the two hashes."""
    line_refs = F.collect_list(F.struct("node", "fingerprint", "line_no"))
    line_refs_df = (
        nodes_df.select("first.*", "node", "fingerprint")
        .groupBy(*DOC_KEY)
        .agg(line_refs.alias("picks"))
    )
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "picks", lambda ref: ref.withField("line", lines[ref["line_no"]])
        ),
    )
    source_docs_df = docs.join(
        broadcast_if_small(line_refs_df.select(*DOC_KEY)), list(DOC_KEY), "left_semi"
    ).dropDuplicates(list(DOC_KEY))
    lines = source_docs_df.join(
        line_refs_df.hint("shuffle_hash"), list(DOC_KEY)
    ).select(F.inline(selected_lines))
    return map_slices(
        lines.drop("line_no"),
        _normalize_line_batch,
        "node long, fingerprint long, form string",
        spool="input",
    )


def _normalize_line_batch(
    nodes: pa.Array, fingerprints: pa.Array, lines: pa.Array
) -> Iterator[list]:
    yield [nodes, fingerprints, normalize_lines(lines)]


def _remaining_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_idx = F.array_except(positions(F.size(lines)), "removed_lines")
        return F.array_join(
            F.transform(retained_idx, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_retained_lines)
    )


def _hash_lines(
    texts: pa.Array, *keys: pa.Array, fingerprinted: bool
) -> Iterator[list]:
    """Yield the columns of `_HASHED_LINES` for the lines that are non-empty after normalization."""
    lines = pc.split_pattern(texts, "\n")
    offsets = arrays.get_list_offsets(lines)
    normalized_lines = normalize_lines(lines.flatten())
    nonempty_idx = np.flatnonzero(pc.binary_length(normalized_lines).to_numpy())
    normalized_lines = normalized_lines.take(nonempty_idx)
    doc_idx = np.searchsorted(offsets, nonempty_idx, "right") - 1
    fingerprints = (
        fingerprint_normalized_lines(normalized_lines)
        if fingerprinted
        else pa.nulls(len(normalized_lines), pa.int64())
    )
    line_numbers = (nonempty_idx - offsets[doc_idx]).astype(np.int32)
    yield [
        *(key.take(doc_idx) for key in keys),
        line_numbers,
        _hash_to_node_ids(normalized_lines),
        fingerprints,
    ]


def _sketch_lines(
    texts: pa.Array, copies: pa.Array, min_similarity: float
) -> Iterator[list]:
    """Yield the columns of `SKETCH_BLOCK_SCHEMA`, skipping each text's duplicate line numbers listed in `copies`.

    A normalized line gets one sketch for each n-gram length that it or a longer matching line would use.
    """
    lines = pc.split_pattern(texts, "\n")
    offsets = arrays.get_list_offsets(lines)
    is_first = np.ones(offsets[-1], bool)
    is_first[
        offsets[:-1].repeat(np.diff(arrays.get_list_offsets(copies)))
        + copies.flatten().to_numpy()
    ] = False
    if not is_first.any():
        return
    normalized_lines = normalize_lines(lines.flatten().filter(is_first)).unique()
    lengths = pc.utf8_length(normalized_lines).to_numpy()
    outlines = compute_outlines(
        normalized_lines.to_numpy(False).tolist(), min_similarity
    )
    min_ngram_lengths, max_ngram_lengths = map(
        line_sketches.gram_lengths,
        (lengths, lengths / max(min_similarity, 1e-9) + 1e-6),
    )
    for ngram_length in range(min_ngram_lengths.min(), max_ngram_lengths.max() + 1):
        if len(
            row_idx := np.flatnonzero(
                (lengths > 0)
                & (min_ngram_lengths <= ngram_length)
                & (ngram_length <= max_ngram_lengths)
            )
        ):
            selected_lines = normalized_lines.take(row_idx)
            simhashes, bands = line_sketches.compute_sketches(
                selected_lines, ngram_length
            )
            radius = line_sketches.radius(ngram_length, min_similarity)
            yield pack_sketch_blocks(
                radius,
                _hash_to_node_ids(selected_lines),
                lengths[row_idx],
                simhashes,
                outlines.take(row_idx),
                bands,
            )


def _hash_to_node_ids(normalized_lines: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, normalized_lines.cast(pa.binary()).to_numpy(False)
        ),
        np.uint64,
    ).view(np.int64)


def _simhash_of_distinct(ngrams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the SimHash of the distinct values in each list of 32-bit values."""
    list_prefixes = np.arange(len(lengths) + 1, dtype=np.uint64) << np.uint64(32)
    hashes = np.repeat(list_prefixes[:-1], lengths) | ngrams
    hashes.sort()
    hashes = hashes.compress(arrays.mark_run_starts(hashes))
    offsets = np.searchsorted(hashes, list_prefixes)
    hashes &= np.uint64(0xFFFFFFFF)
    for multiplier in _MIXERS:
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(31)
    return arrays.compute_simhash(hashes, offsets)


def _find_within_distance(differences: np.ndarray, max_distance: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(differences) <= max_distance)
