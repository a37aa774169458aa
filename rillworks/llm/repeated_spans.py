"""Corpus-wide passage deduplication using hashes of sliding sentence windows."""

import bisect
import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm import arrays
from rillworks.llm.documents import DOC_KEY, add_doc_key, select_texts, join_findings
from rillworks.llm.steps import saved
from rillworks.llm.tasks import make_arrow_udf, map_slices
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import release

# Matches closing punctuation before whitespace, a full-width terminator or a newline, plus any trailing whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?\n。！？](?:(?<=[.!?])["')\]»”’]*\s+|(?<![.!?])\s*)"""
)
_RESULT_SCHEMA = "doc_id long, text string, n_removed long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SpanSize:
    """Window size: `sentences` sentences, extended to reach `fewest_words` or ended early at `enough_words`.

    Three short sentences can repeat by chance, whereas one or two very long ones do not.
    """

    sentences: int = 3
    fewest_words: int = 20
    enough_words: int = 30


def dedup_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove duplicate passages and return `doc_id, text, n_removed, removed_spans` for every row.

    Spans match if they have the same word sequence. A sentence is removed if any span covering it has
    a match that starts earlier, in this document or a previous one. `n_removed` counts those sentences,
    and `removed_spans` gives their `[start, end)` code point ranges in the original text. Text too
    short for one span is unchanged, and null text becomes an empty string.
    """
    texts_df = select_texts(docs)
    hash_spans_udf = make_arrow_udf(
        docs.sparkSession,
        lambda column: _hash_spans(column, size),
        "array<struct<digest: long, n_bytes: int, first: int, last: int>>",
    )
    spans = saved(
        add_doc_key(texts_df).select(*DOC_KEY, F.inline(hash_spans_udf("text")))
    )
    position = F.struct(*DOC_KEY, "first")
    repeated_hashes = saved(
        spans.groupBy("digest", "n_bytes")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = splittable_join(spans, repeated_hashes, ["digest", "n_bytes"]).filter(
        position != F.col("earliest")
    )
    covered = saved(
        duplicates.groupBy(*DOC_KEY).agg(
            F.collect_set(F.array("first", "last")).alias("covered")
        )
    )
    release(spans, repeated_hashes)
    return map_slices(
        join_findings(texts_df, covered), _remove_spans_from_batch, _RESULT_SCHEMA
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that they concatenate back to the original."""
    boundaries = [
        0,
        *(
            match.end()
            for match in _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
        ),
        len(text),
    ]
    return [
        text[start:end] for start, end in itertools.pairwise(boundaries) if start < end
    ]


def sliding_spans(word_counts: list[int], size: SpanSize) -> list[tuple[int, int]]:
    """Return the shortest span starting at each sentence and the shortest ending there, as `[start, end)` ranges."""
    word_offsets = list(itertools.accumulate(word_counts, initial=0))
    spans = set()
    for boundary, offset in enumerate(word_offsets):
        default_bound = max(
            boundary + size.sentences,
            bisect.bisect_left(word_offsets, offset + size.fewest_words),
        )
        spans.add(
            (
                boundary,
                min(
                    default_bound,
                    bisect.bisect_left(word_offsets, offset + size.enough_words),
                ),
            )
        )
        default_bound = min(
            boundary - size.sentences,
            bisect.bisect_right(word_offsets, offset - size.fewest_words) - 1,
        )
        spans.add(
            (
                max(
                    default_bound,
                    bisect.bisect_right(word_offsets, offset - size.enough_words) - 1,
                ),
                boundary,
            )
        )
    return sorted(
        (start, end) for start, end in spans if start >= 0 and end < len(word_offsets)
    )


def _hash_spans(column: pa.Array, size: SpanSize) -> pa.Array:
    digests, span_metadata, span_counts = [], [], []
    for text in column.to_pylist():
        sentence_words = [sentence.split() for sentence in split_sentences(text)]
        sentences = [" ".join(words).encode() for words in sentence_words]
        spans = sliding_spans(list(map(len, sentence_words)), size)
        span_counts.append(len(spans))
        for start, end in spans:
            passage = b" ".join(sentences[start:end])
            digests.append(xxhash.xxh3_64_intdigest(passage))
            span_metadata += (len(passage), start, end - 1)
    fields = [
        np.array(digests, np.uint64).view(np.int64),
        *np.array(span_metadata, np.int32).reshape(-1, 3).T,
    ]
    spans = pa.StructArray.from_arrays(
        fields, names=["digest", "n_bytes", "first", "last"]
    )
    return arrays.to_lists(spans, arrays.lengths_to_offsets(span_counts))


def _remove_spans_from_batch(
    doc_ids: pa.Array, column: pa.Array, covered: pa.Array
) -> list[list]:
    return [
        [doc_ids, *zip(*map(_remove_spans, column.to_pylist(), covered.to_pylist()))]
    ]


def _remove_spans(
    text: str, covered: list[list[int]] | None
) -> tuple[str, int, list[tuple[int, int]]]:
    if not covered:
        return text, 0, []
    drop_indices = {
        index for first, last in covered for index in range(first, last + 1)
    }
    kept_segments, removed_spans, start = [], [], 0
    for should_drop, group in itertools.groupby(
        enumerate(split_sentences(text)), key=lambda item: item[0] in drop_indices
    ):
        segment = "".join(sentence for _, sentence in group)
        if should_drop:
            removed_spans.append((start, start + len(segment)))
        else:
            kept_segments.append(segment)
        start += len(segment)
    return "".join(kept_segments), len(drop_indices), removed_spans
