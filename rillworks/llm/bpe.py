"""Byte-level BPE encoding and decoding, with long texts encoded in parallel chunks and merged as a tree.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaf chunks
are encoded by separate tasks. Adjacent chunks are then merged bottom-up. Tokens near a boundary may be
wrong, so a window around it is re-encoded, doubling in size until the tokens at both ends are unchanged.

The result is exact: a token sequence is the BPE encoding of its text if every adjacent pair is, and
pre-tokenization uses only a few characters of context, so changes cannot propagate past an unchanged span.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm import arrays, tokenizer
from rillworks.llm.documents import DOC_KEY, add_doc_key, select_texts
from rillworks.llm.tasks import make_arrow_udf, map_slices

LEAF_CHARS = 32_768
# Tokens that must be unchanged at each end of a window: enough to cover eight characters and any special token.
MIN_MATCHING_TOKENS = 32


def encode(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    round_trip: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode every row to `doc_id, token_ids` with the byte-level tokenizer defined by `tokenizer_json`.

    With `round_trip`, a `decoded` column holds the text decoded from the ids. Null or empty text yields
    no ids. No special tokens are added, but those that appear literally in the text are recognised.
    Only texts longer than `leaf_chars` characters are shuffled.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_json)
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )

    def build_output_columns(ids: np.ndarray, offsets: np.ndarray) -> list:
        decoded = (
            [tokenizer.load(tokenizer_bc).decode(ids, offsets)] if round_trip else []
        )
        return [arrays.to_lists(ids, offsets), *decoded]

    def encode_short_texts(doc_ids: pa.Array, texts: pa.Array) -> Iterator[list]:
        yield [
            doc_ids,
            *build_output_columns(*tokenizer.load(tokenizer_bc).encode(texts)),
        ]

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return arrays.to_lists(*tokenizer.load(tokenizer_bc).encode(chunks))

    def merge_doc_chunks(
        doc_ids: pa.Array, copy_counts: pa.Array, chunks: pa.Array
    ) -> Iterator[list]:
        for doc_id, n_copies, doc_chunks in zip(
            doc_ids.to_pylist(), copy_counts.to_pylist(), chunks
        ):
            ids = merge_encoded_chunks(
                [chunk.values.to_numpy() for chunk in doc_chunks.values],
                tokenizer.load(tokenizer_bc),
            )
            yield from [
                [[doc_id], *build_output_columns(ids, np.array([0, len(ids)]))]
            ] * n_copies

    spark = docs.sparkSession
    texts_df = select_texts(docs)
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    split_udf = make_arrow_udf(
        spark,
        lambda texts: [split_recursively(t, leaf_chars) for t in texts.to_pylist()],
        "array<string>",
    )
    chunks_df = (
        add_doc_key(texts_df.filter(is_long))
        .select(
            "doc_id", *DOC_KEY, F.posexplode(split_udf("text")).alias("place", "leaf")
        )
        .groupBy("doc_id", *DOC_KEY, "place", "leaf")
        .agg(F.count("*").alias("copies"))
        .withColumn("ids", make_arrow_udf(spark, encode_chunks, "array<int>")("leaf"))
        .groupBy("doc_id", *DOC_KEY, "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias(
                "leaves"
            )
        )
        .select("doc_id", "copies", "leaves")
    )
    return map_slices(texts_df.filter(~is_long), encode_short_texts, schema).union(
        map_slices(chunks_df, merge_doc_chunks, schema)
    )


def decode(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode every row of `doc_id, token_ids` to `doc_id, text`.

    Special tokens are kept as literal text, null and unknown ids are skipped, and a null list yields an empty string.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, tokenizer_json)

    def decode_batch(id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return tokenizer.load(tokenizer_bc).decode(
            ids, arrays.get_list_offsets(id_lists)
        )

    return encoded_df.select(
        "doc_id",
        make_arrow_udf(encoded_df.sparkSession, decode_batch, "string")(
            "token_ids"
        ).alias("text"),
    )


def split_recursively(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_recursively(text[:middle], leaf_chars) + split_recursively(
        text[middle:], leaf_chars
    )


def merge_encoded_chunks(
    chunks: Sequence[np.ndarray], codec: tokenizer.ColumnTokenizer
) -> np.ndarray:
    """Merge the token ids of consecutive chunks into the token ids of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _merge_at_boundary(
        merge_encoded_chunks(chunks[:middle], codec),
        merge_encoded_chunks(chunks[middle:], codec),
        codec,
    )


def _merge_at_boundary(
    left: np.ndarray, right: np.ndarray, codec: tokenizer.ColumnTokenizer
) -> np.ndarray:
    ids = np.concatenate([left, right])
    window_radius = 2 * MIN_MATCHING_TOKENS
    while True:
        start = max(0, len(left) - window_radius)
        end = min(len(ids), len(left) + window_radius)
        while start > 0 and not codec.starts_character(ids[start]):
            start -= 1
        while end < len(ids) and not codec.starts_character(ids[end]):
            end += 1
        old_ids = ids[start:end]
        new_ids, _ = codec.encode(
            pa.array(codec.decode(old_ids, np.array([0, len(old_ids)])))
        )
        left_matches = start == 0 or np.array_equal(
            new_ids[:MIN_MATCHING_TOKENS], old_ids[:MIN_MATCHING_TOKENS]
        )
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-MIN_MATCHING_TOKENS:], old_ids[-MIN_MATCHING_TOKENS:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        window_radius *= 2


def _broadcast_tokenizer(df: DataFrame, tokenizer_json: str) -> Broadcast:
    if not tokenizer.is_lossless(tokenizer_json):
        raise ValueError(
            "the tokenizer must be byte-level, without a normalizer or an added leading space"
        )
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)
