"""Event-time windows over topic records. Records are assigned by timestamp, no matter how late they arrive.

Several operators are split into two stages: an aggregation that a streaming query can maintain
incrementally, and an inexpensive post-processing step on its result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.text import words
from rillworks.functions.times import add_seconds, millis_between, period_start
from rillworks.operators.messages import tokenize
from rillworks.plans.ranking import top_per_group


def _drop_null_times(records: DataFrame) -> DataFrame:
    return records.filter("rec_time IS NOT NULL")


def _record_period_start(seconds: int) -> Column:
    return period_start(F.col("rec_time"), seconds)


def aggregate_by_period(
    records: DataFrame, seconds: int, *keys: str, **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per key and `period_start`. A watermark on `rec_time` evicts old streaming state."""
    grouped = records.groupBy(*keys, F.window("rec_time", f"{seconds} seconds"))
    aggregated = grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return aggregated.select(
        *keys, F.col("window.start").alias("period_start"), *aggregates
    )


def interval_token_counts(
    records: DataFrame, seconds: int = 2, delimiter: str = ","
) -> DataFrame:
    """Count tokens per tumbling window, returning `interval_start, token, occurrences`."""
    tokens = tokenize(
        _drop_null_times(records).withColumn(
            "interval_start", _record_period_start(seconds)
        ),
        F.col("rec_value"),
        delimiter,
    )
    return tokens.groupBy("interval_start", "token").agg(
        F.count("*").alias("occurrences")
    )


def get_preview_candidates(
    records: DataFrame, seconds: int = 1, k: int = 10
) -> DataFrame:
    """Return the first `k + 1` records per interval, which is all `preview` needs from any subset of the input."""
    windowed = _drop_null_times(records).select(
        _record_period_start(seconds).alias("interval_start"),
        "rec_partition",
        "rec_offset",
        "rec_key",
        "rec_value",
    )
    return top_per_group(
        windowed, ["interval_start"], ["rec_partition", "rec_offset"], k + 1
    ).drop("place")


def preview(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return the first `k` records per interval by partition and offset, with a `has_more` flag."""
    ranked = top_per_group(
        candidates, ["interval_start"], ["rec_partition", "rec_offset"], k + 1
    )
    has_more = F.max("place").over(Window.partitionBy("interval_start")) > k
    return ranked.select(
        "interval_start",
        "place",
        "rec_partition",
        "rec_offset",
        "rec_key",
        "rec_value",
        has_more.alias("has_more"),
    ).filter(F.col("place") <= k)


def count_matches_per_pane(
    records: DataFrame, term: str, slide_seconds: int = 10
) -> DataFrame:
    """Count records and matches per slide interval (pane), so each record is processed once, not once per window."""
    n_matches = F.count_if(F.col("rec_value").contains(term))
    return aggregate_by_period(
        records, slide_seconds, n_records=F.count("*"), n_matches=n_matches
    )


def sliding_match_rate(
    panes: DataFrame, window_seconds: int = 60, slide_seconds: int = 10
) -> DataFrame:
    """Roll up `count_matches_per_pane` output into sliding windows and compute each window's `match_share`."""
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    window_starts = [
        add_seconds(F.col("period_start"), -shift)
        for shift in range(0, window_seconds, slide_seconds)
    ]
    return (
        panes.withColumn("window_start", F.explode(F.array(*window_starts)))
        .groupBy("window_start")
        .agg(
            F.sum("n_records").alias("n_records"), F.sum("n_matches").alias("n_matches")
        )
        .withColumn("match_share", F.col("n_matches") / F.col("n_records"))
    )


def count_words_per_minute(records: DataFrame) -> DataFrame:
    """Count lowercased words per minute, returning `minute_start, word, occurrences`."""
    occurrences = _drop_null_times(records).select(
        _record_period_start(60).alias("minute_start"),
        F.explode(words(F.col("rec_value"))).alias("word"),
    )
    return occurrences.groupBy("minute_start", "word").agg(
        F.count("*").alias("occurrences")
    )


def find_trending_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each minute's top `k` words by positive `gain` over the previous minute.

    Expects the output of `count_words_per_minute`.
    """
    previous_counts = counts.select(
        add_seconds(F.col("minute_start"), 60).alias("minute_start"),
        "word",
        F.col("occurrences").alias("before"),
    )
    gains = (
        counts.join(previous_counts, ["minute_start", "word"], "left")
        .withColumn("gain", F.col("occurrences") - F.coalesce("before", F.lit(0)))
        .filter("gain > 0")
    )
    top_words = top_per_group(gains, ["minute_start"], [F.desc("gain"), "word"], k)
    return top_words.select("minute_start", "place", "word", "occurrences", "gain")


def aggregate_activity_slots(records: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Aggregate messages per key into tumbling windows (slots) of `gap_seconds`. A slot never spans two sessions."""
    messages = records.filter("rec_key IS NOT NULL AND rec_value IS NOT NULL")
    return aggregate_by_period(
        messages,
        gap_seconds,
        "rec_key",
        first_at=F.min("rec_time"),
        last_at=F.max("rec_time"),
        n_messages=F.count("*"),
    )


def sessionize(slots: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Merge `aggregate_activity_slots` output into sessions, splitting on gaps longer than `gap_seconds`.

    The window function processes one row per slot, so high-volume senders do not cause skew.
    """
    key_window = Window.partitionBy("rec_key").orderBy("period_start")
    is_new_session = F.col("first_at") > add_seconds(
        F.lag("last_at").over(key_window), gap_seconds
    )
    return (
        slots.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(key_window))
        .groupBy("rec_key", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("session")
    )


def get_last_seen(records: DataFrame) -> DataFrame:
    """Return the latest timestamp per key. Includes the null key, since its records also advance stream time."""
    return (
        _drop_null_times(records)
        .groupBy("rec_key")
        .agg(F.max("rec_time").alias("last_seen"))
    )


def silent_keys(last_seen: DataFrame, timeout_seconds: int = 60) -> DataFrame:
    """Return keys from `get_last_seen` more than `timeout_seconds` behind the latest record, with `silent_ms`."""
    stream_time = F.col("stream_time")
    return (
        last_seen.withColumn("stream_time", last_seen.agg(F.max("last_seen")).scalar())
        .filter(
            F.col("rec_key").isNotNull()
            & (add_seconds(F.col("last_seen"), timeout_seconds) < stream_time)
        )
        .select(
            "rec_key",
            "last_seen",
            millis_between(F.col("last_seen"), stream_time).alias("silent_ms"),
        )
    )
