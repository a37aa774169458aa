"""Approximate aggregations based on sampling and fixed-size, mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.sampling import deterministic_uniform
from rillworks.functions.text import words
from rillworks.operators.readings import filter_valid_readings
from rillworks.operators.windows import aggregate_by_period

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000
READING_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_share(
    df: DataFrame,
    predicate: Column,
    key_columns: Sequence[str],
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Estimate the proportion of rows that satisfy `predicate` by evaluating it on a deterministic sample.

    Returns one row: `total_rows, samples, hits, estimate, std_error`.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    outcome = F.when(
        deterministic_uniform(key_columns, seed) < fraction, predicate.eqNullSafe(True)
    )
    counts = df.select(outcome.alias("outcome")).agg(
        F.count("*").alias("total_rows"),
        F.count("outcome").alias("samples"),
        F.count_if("outcome").alias("hits"),
    )
    proportion = F.try_divide("hits", "samples")
    std_error = F.sqrt(F.try_divide(proportion * (1 - proportion), "samples"))
    return counts.withColumns({"estimate": proportion, "std_error": std_error})


def build_vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return `file_name, n_words, sketch` with an HLL sketch of each file's words, including files with no words."""
    file_words = lines.select(
        "file_name", F.explode_outer(words(F.col("line_text"))).alias("word")
    )
    return file_words.groupBy("file_name").agg(
        F.count("word").alias("n_words"),
        F.hll_sketch_agg("word", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per file and overall, using only the output of `build_vocabulary_sketches`."""
    global_estimate = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    file_estimate = F.hll_sketch_estimate("sketch").alias("distinct_words")
    return sketches.select(
        "file_name",
        "n_words",
        file_estimate,
        global_estimate.alias("all_distinct_words"),
    )


def active_keys(records: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Count records and estimate distinct keys per period for a batch or streaming DataFrame."""
    # Hash the keys because the sketch ignores empty strings.
    key_hash = F.when(F.col("rec_key").isNotNull(), F.xxhash64("rec_key"))
    n_distinct_keys = F.hll_sketch_estimate(
        F.hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS)
    )
    return aggregate_by_period(
        records, period_seconds, n_records=F.count("*"), active_keys=n_distinct_keys
    )


def estimate_reading_quantiles(
    records: DataFrame, quantiles: Mapping[str, float] = READING_QUANTILES
) -> DataFrame:
    """Estimate reading quantiles for each key, returning `rec_key, n_valid` and one column per quantile.

    The sketch stores 64-bit integers, so every estimate is an actual reading for that key;
    `percentile_approx` would convert the readings to doubles and could lose precision.
    """
    sketches = (
        filter_valid_readings(records)
        .groupBy("rec_key")
        .agg(
            F.count("*").alias("n_valid"),
            F.kll_sketch_agg_bigint("reading", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return sketches.select("rec_key", "n_valid", *estimates)


def prune_to_heavy_hitters(counts: DataFrame, capacity: int) -> DataFrame:
    """Prune `word, estimate` rows to a Misra-Gries summary of at most `capacity` words.

    The highest count among the evicted words is subtracted from the remaining counts. After any
    number of merge-and-prune rounds, an estimate never overcounts, and undercounts by at most
    `total occurrences / (capacity + 1)` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    top_words = counts.orderBy(F.desc("estimate"), "word").limit(capacity + 1)
    summary = top_words.agg(
        F.collect_list(F.struct("word", "estimate")).alias("entries"),
        F.when(F.count("*") > capacity, F.min("estimate")).otherwise(0).alias("cut"),
    )
    heavy_hitters = summary.select(F.inline("entries"), "cut").filter("estimate > cut")
    return heavy_hitters.select(
        "word", (F.col("estimate") - F.col("cut")).alias("estimate")
    )
