"""Group near-duplicate documents using SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight byte positions.
The index maps (position, byte) keys to fingerprints. Within a posting list, each pair's matching
bytes are counted, pairs below that minimum are dropped, and the rest are verified by exact Hamming distance.

A posting list for a single byte would hold 1/256 of the corpus, so lists are intersected before
counting: each pair is looked up by a composite key of its first few matching bytes.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm import hamming
from rillworks.llm.arrays import compute_simhash, lengths_to_offsets
from rillworks.llm.documents import (
    DOC_KEY,
    transform_documents,
    add_doc_key,
    select_texts,
)
from rillworks.llm.expressions import block_masks
from rillworks.llm.groups import connected_components, find_first_per_group
from rillworks.llm.steps import saved
from rillworks.llm.tasks import make_arrow_udf
from rillworks.plans.joins import splittable_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id, is_first` for every row.

    Documents share an edge when their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest ID in the connected component (null if it has no IDs). Words are
    split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words` words is
    a single shingle. Null texts and texts without words have fingerprint 0, so they form one group.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "own.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "own = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first document of each near-duplicate group, deduplicating any repeated rows of it."""
    duplicates_df = saved(
        _assign_groups(docs, shingle_words, max_distance)
        .filter("own != first")
        .select("own.*")
        .select(*DOC_KEY)
    )
    return transform_documents(
        docs,
        lambda df: add_doc_key(df)
        .dropDuplicates(list(DOC_KEY))
        .join(duplicates_df, list(DOC_KEY), "left_anti"),
    )


def link_close_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_length: int = hamming.TILE_LENGTH,
) -> DataFrame:
    """Return enough edges `a, b` to connect all distinct `fingerprint` values within `max_distance` bits."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be 0 to 7, or close fingerprints need not share a byte"
        )
    nodes_df = fingerprints_df.selectExpr("fingerprint AS node", "fingerprint")
    postings_df = hamming.postings(
        nodes_df, byte_masks(fingerprints_df.count(), max_distance), tile_length
    )
    return hamming.find_spanning_pairs(
        postings_df, partial(_count_filter_and_verify, max_distance=max_distance)
    )


def byte_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return a mask for each possible set of a close pair's first matching bytes, sized to keep posting lists short."""
    target_bytes = next(
        n
        for n in itertools.count(2)
        if n_fingerprints <= hamming.USUAL_LIST_LENGTH * 256**n
    )
    n_bytes = min(target_bytes, 8 - max_distance)
    return [
        sum(masks)
        for masks in itertools.combinations(
            block_masks(8)[: max_distance + n_bytes], n_bytes
        )
    ]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `fingerprint`, its document key (`own`) and the key of its group's first document (`first`)."""
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints_df = saved(
        add_doc_key(select_texts(docs)).select(
            F.struct(*DOC_KEY, "doc_id").alias("own"),
            fingerprint_udf("text").alias("node"),
        )
    )
    nodes_df = saved(
        fingerprints_df.groupBy("node").agg(
            F.min("own").alias("first"), F.count("*").alias("occurrences")
        )
    )
    components_df = connected_components(
        link_close_fingerprints(
            nodes_df.selectExpr("node AS fingerprint"), max_distance
        )
    )
    return splittable_join(
        fingerprints_df, find_first_per_group(nodes_df, components_df), "node", "left"
    ).selectExpr("own", "node AS fingerprint", "coalesce(first, own) AS first")


def _count_filter_and_verify(differences: np.ndarray, max_distance: int) -> np.ndarray:
    shared_bytes = np.bitwise_count((differences.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
    return candidates[np.bitwise_count(differences[candidates]) <= max_distance]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        start = len(hashes)
        hashes.extend(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
        )
        counts.append(len(hashes) - start)
    return compute_simhash(np.array(hashes, np.uint64), lengths_to_offsets(counts))
