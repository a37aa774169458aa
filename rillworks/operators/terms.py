"""Literal, case-sensitive substring search for terms."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# An automaton uses roughly 50 times as much memory as its terms.
BYTES_PER_SHARD = 2 << 20
MOST_BROADCAST_BYTES = 2 << 20
BYTES_PER_BLOCK = 16 << 20
# Approximate per-row overhead, excluding the text.
_ROW_BYTES = 64
# Longer terms are indexed by a prefix of this length and verified in full when the prefix matches.
_INDEXED_CHARS = 64


def count_matching_lines(lines: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return `term, matching_lines` for a small list of terms in a single scan."""
    text = F.col("line_text")
    counts = [
        F.struct(
            F.lit(term).alias("term"),
            F.count_if(text.contains(term)).alias("matching_lines"),
        )
        for term in dict.fromkeys(terms)
    ]
    return lines.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_lines_per_term(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return `term, matching_lines, matching_files` for a DataFrame of terms. Unmatched terms get zero counts."""
    matches = match_terms(lines.select("file_name", "line_text"), "line_text", terms)
    per_file_counts = matches.groupBy("term", "file_name").agg(
        F.count("*").alias("n_lines")
    )
    zero_counts = terms.select("term", F.lit(0).alias("n_lines")).dropna()
    return (
        per_file_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.sum("n_lines").alias("matching_lines"),
            F.count("file_name").alias("matching_files"),
        )
    )


def match_terms(
    df: DataFrame, text: str, terms: DataFrame, bytes_per_shard: int = BYTES_PER_SHARD
) -> DataFrame:
    """Return each row once per distinct `term` found in the column named by `text`.

    To avoid comparing every text with every term, terms are sent to tasks in shards of bounded size.
    One pass over a text finds all matches in a shard, regardless of term length. Small term sets are
    broadcast, while large ones stay distributed as a DataFrame.
    """
    term_bytes = terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    if term_bytes > MOST_BROADCAST_BYTES:
        return _match_terms_sharded(
            df, text, terms, math.ceil(term_bytes / bytes_per_shard)
        )
    broadcast = df.sparkSession.sparkContext.broadcast
    matchers = [
        _make_term_matcher(broadcast(shard))
        for shard in _shard_terms(terms, bytes_per_shard)
    ]
    return reduce(
        DataFrame.union,
        [df.withColumn("term", F.explode(matcher(text))) for matcher in matchers],
    )


def _match_terms_sharded(
    df: DataFrame, text: str, terms: DataFrame, n_shards: int
) -> DataFrame:
    """Hash-partition terms into shards and rows into blocks, then cogroup and search every shard-block pair."""
    row_bytes = df.agg(F.sum(F.octet_length(text) + _ROW_BYTES)).first()[0] or 1
    bucket_counts = {
        "_shard": n_shards,
        "_block": math.ceil(row_bytes / BYTES_PER_BLOCK),
    }
    schema = StructType([*df.schema, StructField("_found", ArrayType(StringType()))])
    columns = df.columns
    search_factory = _make_search_factory()
    arrow_schema = to_arrow_schema(schema)

    def bucket_and_replicate(
        side: DataFrame, row_hash: Column, bucket_col: str, replica_col: str
    ):
        bucketed = side.withColumn(
            bucket_col, F.pmod(row_hash, F.lit(bucket_counts[bucket_col])).cast("int")
        )
        return bucketed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))),
        ).groupBy(*bucket_counts)

    def match_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = search_factory(shard["term"].to_pylist())(block[text])
        return block.select(columns).append_column("_found", matches).cast(arrow_schema)

    blocks = bucket_and_replicate(
        df.dropna(subset=text),
        F.xxhash64(F.struct(*columns).cast("string")),
        "_block",
        "_shard",
    )
    shards = bucket_and_replicate(
        terms.select("term").dropna().distinct(), F.xxhash64("term"), "_shard", "_block"
    )
    return (
        blocks.cogroup(shards)
        .applyInArrow(match_block, schema)
        .withColumn("term", F.explode("_found"))
        .drop("_found")
    )


def _shard_terms(terms: DataFrame, max_bytes: int) -> Iterator[list[str]]:
    """Yield the distinct terms in shards of at most `max_bytes`.

    An oversized term gets its own shard. Always yields at least one shard.
    """
    shard, shard_bytes = [], 0
    for (term,) in terms.select("term").dropna().distinct().toLocalIterator():
        if shard and shard_bytes + len(term.encode()) > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append(term)
        shard_bytes += len(term.encode())
    yield shard


def _make_term_matcher(terms: Broadcast):
    """Create a UDF that returns the terms found in a text, using one Aho-Corasick automaton per task."""
    search_factory = _make_search_factory()

    @F.arrow_udf("array<string>")
    def match_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(search_factory(terms.value), batches)

    return match_terms_udf


def _make_search_factory() -> Callable:
    """Return a factory that builds a search function from terms.

    The factory is nested so it is pickled by value and can run on executors without this library installed.
    """

    def build_searcher(terms: Iterable[str]) -> Callable[[pa.Array], pa.Array]:
        import ahocorasick

        terms_by_prefix: dict[str, list[str]] = {"": []}
        for term in terms:
            terms_by_prefix.setdefault(term[:_INDEXED_CHARS], []).append(term)
        automaton = ahocorasick.Automaton()
        for prefix in filter(None, terms_by_prefix):
            automaton.add_word(prefix, prefix)
        automaton.make_automaton()
        scan = automaton.iter if len(automaton) else lambda text: ()

        def find_terms(text: str) -> list[str]:
            prefixes = {"", *(prefix for _, prefix in scan(text))}
            return [
                term
                for prefix in prefixes
                for term in terms_by_prefix[prefix]
                if term == prefix or term in text
            ]

        def search(texts: pa.Array) -> pa.Array:
            matches = [
                None if text is None else find_terms(text) for text in texts.to_pylist()
            ]
            return pa.array(matches, pa.list_(pa.string()))

        return search

    return build_searcher
