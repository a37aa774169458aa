"""Benchmark contamination detection using only built-in Spark functions.

Texts are tokenized into shingles of lowercase words, without punctuation. A *window* is a document
span with the length of a benchmark item, or the whole document if it is shorter. Its SimHash is looked
up in a multi-index of item fingerprints, which returns every item of that length within a Hamming
radius. Each candidate is then verified by its exact weighted Jaccard similarity.

Shingles that occur in many items are down-weighted, so a shared template is weak evidence of a match.
Shingles that occur in no item are excluded from fingerprints and count against a match at full weight.
A window is therefore fully described by its *hits*, the benchmark shingles it contains, and no other
document content is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.documents import (
    DOC_KEY,
    transform_documents,
    add_doc_key,
    select_texts,
    join_findings,
)
from rillworks.llm.expressions import bit_mask, block_masks, let, positions
from rillworks.llm.steps import join_on_hash, broadcast_if_small, saved
from rillworks.plans.joins import splittable_join

FULL_WEIGHT = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to an item. At the minimum similarity, fingerprints differ by about seven bits.

    Upstream cleaning may have removed lines from a leaked item, so a line that is unique to one item is
    also matched on its own if it has at least `line_words` words.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    line_words: int = 10


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id, contaminated, matches` for every row, given a `benchmark` of `item_id, text`.

    A match is a struct of `item_id, similarity, first_word, n_words` for the window most similar to
    the item, falling back to the item's longest matched line. Ties go to the earliest window. Null
    and empty texts are never contaminated. Items with null text or fewer words than one shingle match
    nothing. Duplicate items are reported once, and a null `item_id` is reported as null.
    """
    matches = F.sort_array(
        F.collect_list(F.struct("item_id", "similarity", "first_word", "n_words"))
    )
    matches_by_doc = saved(
        _find_best_windows(docs, benchmark, config)
        .groupBy(*DOC_KEY)
        .agg(matches.alias("matches"))
    )
    return join_findings(select_texts(docs), matches_by_doc).select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated."""
    contaminated_keys = broadcast_if_small(
        _find_best_windows(docs, benchmark, config).select(*DOC_KEY).distinct()
    )
    return transform_documents(
        docs,
        lambda df: add_doc_key(df).join(contaminated_keys, list(DOC_KEY), "left_anti"),
    )


def _find_best_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `DOC_KEY, item_id, similarity, first_word, n_words` for each item found in a document."""
    items = benchmark.select(
        "item_id", "text", F.xxhash64(_tokenize("text")).alias("whole")
    )
    item_shingles = saved(
        _build_item_shingles(
            _expand_benchmark_items(items, config.line_words), config.shingle_words
        )
    )
    windows = _build_windows(add_doc_key(select_texts(docs)), item_shingles, config)
    scored = _compute_weighted_jaccard(
        _find_candidate_matches(windows, item_shingles, config.radius), item_shingles
    )
    span = F.least("size", F.col("length") - F.col("start")).alias("span")
    best_windows = (
        scored.filter(F.col("similarity") >= config.min_similarity)
        .groupBy(*DOC_KEY, "whole")
        .agg(
            F.min(
                F.struct(
                    -F.col("size"),
                    (-F.col("similarity")).alias("negated"),
                    "start",
                    span,
                )
            ).alias("best")
        )
    )
    return splittable_join(
        best_windows,
        broadcast_if_small(items.select("whole", "item_id").distinct()),
        "whole",
    ).select(
        *DOC_KEY,
        "item_id",
        (-F.col("best.negated")).alias("similarity"),
        F.col("best.start").alias("first_word"),
        (F.col("best.span") + config.shingle_words - 1).alias("n_words"),
    )


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `words` with one row per shingle: its `position`, its `shingle` hash and the shingle count `size`."""
    words = F.col("words")
    position = F.col("position")
    size = F.size(words) - shingle_words + 1
    shingle = F.xxhash64(*[words[position + offset] for offset in range(shingle_words)])
    exploded = df.withColumn("position", F.explode(positions(size)))
    return exploded.withColumns({"size": size, "shingle": shingle}).drop("words")


def _expand_benchmark_items(items: DataFrame, line_words: int) -> DataFrame:
    """Return `item, whole, words` for each item and eligible line. A line is its own item, with parent `whole`."""
    lines = (
        items.select("whole", F.explode(F.split("text", "\n")).alias("line"))
        .select("whole", _tokenize("line").alias("words"))
        .filter(F.size("words") >= line_words)
    )
    expanded = (
        items.select("whole", _tokenize("text").alias("words"))
        .union(lines)
        .withColumn("item", F.xxhash64("words"))
    )
    parent = F.expr(
        "CASE WHEN bool_or(item = whole) THEN item WHEN min(whole) = max(whole) THEN min(whole) END"
    )
    return expanded.groupBy("item", "words").agg(parent.alias("whole")).dropna()


def _build_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return `item, whole, size, shingle, count, weight` for the distinct shingles of each item."""
    shingle_counts = (
        _explode_shingles(items, shingle_words)
        .groupBy("item", "whole", "size", "shingle")
        .count()
    )
    weight = F.round(
        FULL_WEIGHT / (1 + F.log(F.count_if(F.col("item") == F.col("whole"))))
    ).cast("int")
    return splittable_join(
        shingle_counts,
        shingle_counts.groupBy("shingle").agg(weight.alias("weight")),
        "shingle",
    )


def _simhash_agg() -> Column:
    """Return an aggregate expression that computes the SimHash of `shingle, weight` rows."""
    bits = [
        f"shiftleft(bigint(2 * sum(getbit(shingle, {bit}) * weight) > sum(weight)), {bit})"
        for bit in range(64)
    ]
    return F.expr(" | ".join(bits))


def _build_windows(
    docs: DataFrame, item_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `DOC_KEY, length, start, size, fingerprint, shingles` for each candidate window.

    `length` is the number of shingles in the document.
    """
    sizes_by_shingle = item_shingles.groupBy("shingle", "weight").agg(
        F.sort_array(F.collect_set("size")).alias("sizes")
    )
    doc_shingles = _explode_shingles(
        docs.select(*DOC_KEY, _tokenize("text").alias("words")), config.shingle_words
    )
    hit = F.struct("position", "shingle", "weight", "sizes")
    return (
        join_on_hash(doc_shingles, sizes_by_shingle, "shingle")
        .groupBy(*DOC_KEY)
        .agg(
            F.max("size").alias("length"),
            F.sort_array(F.collect_set(hit)).alias("hits"),
        )
        .select(
            "*",
            F.inline(_select_candidate_windows(F.col("hits"), config.min_similarity)),
        )
        .select(*DOC_KEY, "length", "start", "size", F.inline("inside"))
        .groupBy(*DOC_KEY, "length", "start", "size")
        .agg(
            _simhash_agg().alias("fingerprint"),
            F.collect_list("shingle").alias("shingles"),
        )
    )


def _select_candidate_windows(hits: Column, min_similarity: float) -> Column:
    """Return the `start`, `size` and hits (`inside`) of every window that could be an item's best match.

    The pruning is lossless. Hits must cover at least `min_similarity` of a matching window. Similarity
    never decreases when a window slides forward to the first shingle it shares with the item, or when
    it slides back and replaces a trailing miss with a hit.
    """

    def build_window(hit_index: Column, size: Column) -> Column:
        start = hits[hit_index]["position"]
        prev_hit = F.get(hits, hit_index - 1)
        follows_hit = prev_hit["position"].eqNullSafe(start - 1) & F.array_contains(
            prev_hit["sizes"], size
        )

        def keep_if_candidate(n_hits: Column) -> Column:
            ends_in_hit = hits[hit_index + n_hits - 1]["position"] == start + size - 1
            window_hits = F.transform(
                positions(n_hits), lambda offset: hits[hit_index + offset]
            ).alias("inside")
            is_candidate = (n_hits >= size * min_similarity - 1e-9) & (
                ends_in_hit | ~follows_hit
            )
            return F.when(
                is_candidate,
                F.struct(start.alias("start"), size.alias("size"), window_hits),
            )

        def bisect(n_hits: Column, bit: Column) -> Column:
            probe_count = n_hits + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(hits, hit_index + probe_count - 1)["position"] < start + size,
                probe_count,
            ).otherwise(n_hits)

        return let(
            F.aggregate(
                F.sequence(F.log2(size).cast("int"), F.lit(0)), F.lit(1), bisect
            ),
            keep_if_candidate,
        )

    windows = F.transform(
        hits,
        lambda hit, hit_index: F.transform(
            hit["sizes"], lambda size: build_window(hit_index, size)
        ),
    )
    return F.array_compact(F.flatten(windows))


def _find_candidate_matches(
    windows: DataFrame, item_shingles: DataFrame, radius: int
) -> DataFrame:
    """Join each window to every item of the same size whose fingerprint is within Hamming distance `radius`.

    With `radius // 2 + 1` blocks, at least one block differs by at most one bit. Each item is therefore
    indexed by its blocks and their one-bit variants. Pairs are deduplicated by keeping the first matching block.
    """
    masks = block_masks(radius // 2 + 1)
    items = (
        item_shingles.withColumn("weight", F.col("count") * F.col("weight"))
        .groupBy("item", "size")
        .agg(
            _simhash_agg().alias("item_fingerprint"),
            F.sum("weight").alias("item_weight"),
        )
    )
    variants = [
        F.struct(
            F.lit(block).alias("block"),
            bit_mask(mask).alias("mask"),
            bit_mask(flip).alias("flip"),
        )
        for block, mask in enumerate(masks)
        for flip in sorted({0, *(mask & 1 << bit for bit in range(64))})
    ]
    index = items.select("*", F.inline(F.array(*variants))).selectExpr(
        "size",
        "block",
        "(item_fingerprint & mask) ^ flip AS bits",
        "item",
        "item_fingerprint",
        "item_weight",
    )

    def split_blocks(fingerprint: Column) -> Column:
        return F.array(*[fingerprint.bitwiseAND(bit_mask(mask)) for mask in masks])

    window_blocks = windows.select(
        "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "bits")
    )
    xor = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    first_matching_block = (
        F.array_position(
            F.transform(split_blocks(xor), lambda bits: F.bit_count(bits) <= 1), True
        )
        - 1
    )
    return splittable_join(
        window_blocks, broadcast_if_small(index), ["size", "block", "bits"]
    ).filter((F.bit_count(xor) <= radius) & (F.col("block") == first_matching_block))


def _compute_weighted_jaccard(
    candidates: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute each candidate's `similarity`: shared shingle weight over total weight, counting duplicates."""
    pair_columns = [*DOC_KEY, "item", "item_weight", "length", "start", "size"]
    window_counts = (
        candidates.withColumn("shingle", F.explode("shingles"))
        .groupBy(*pair_columns, "shingle")
        .count()
    )
    item_counts = broadcast_if_small(
        item_shingles.selectExpr(
            "item", "whole", "shingle", "weight", "count AS item_count"
        )
    )
    shared_count = F.least("count", "item_count")
    unmatched_weight = (F.least("size", "length") - F.sum(shared_count)) * FULL_WEIGHT
    return (
        splittable_join(window_counts, item_counts, ["item", "shingle"])
        .groupBy(*pair_columns, "whole")
        .agg(
            (
                F.sum(shared_count * F.col("weight"))
                / (F.col("item_weight") + unmatched_weight)
            ).alias("similarity")
        )
    )
