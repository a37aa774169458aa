"""Log-level operators for topics: offsets, consumer positions, and data quality checks on ingested records.

Delivery is at-least-once, so a record may appear multiple times. Duplicates are identical in every
column, so a plain `distinct` can remove them before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.times import add_seconds, timestamp_literal, millis_between
from rillworks.plans.joins import splittable_join
from rillworks.plans.ranking import top_per_group
from rillworks.plans.scans import (
    Measure,
    expand_copies,
    offset_chunk,
    with_running_aggregates,
)

PARTITION_COLUMNS = ("topic", "rec_partition")
LOG_ORDER_COLUMNS = ("rec_offset", "rec_partition")
_AUDIT_CHUNK_BITS = 22


def with_log_row_number(
    df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add `number`, a 1-based row number per key in log order, and the running `measures`.

    Duplicates are scanned as a single row with a count, so heavy duplication cannot overload a task.
    """
    running_measures = {"number": (F.sum, F.col("count")), **measures}
    counted = df.groupBy(*df.columns).count()
    scanned = with_running_aggregates(
        counted,
        running_measures,
        keys=keys,
        order=LOG_ORDER_COLUMNS,
        chunk=offset_chunk(),
    )
    numbered = expand_copies(scanned, "count", "copy_no").withColumn(
        "number", F.expr("number - count + copy_no")
    )
    return numbered.drop("count", "copy_no")


def message_digest() -> Column:
    """Return a SHA-256 deduplication key shared only by a message, its redeliveries and its producer retries.

    A retry has the same key, value and timestamp at a new offset. A record without a timestamp is
    identified by its offset instead.
    """
    time_or_offset = F.coalesce(
        F.unix_micros("rec_time").cast("string"), F.concat_ws(":", *LOG_ORDER_COLUMNS)
    )
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(-1)) for name in ("rec_key", "rec_value")
    ]
    return F.unhex(
        F.sha2(F.concat_ws(",", time_or_offset, *lengths, "rec_key", "rec_value"), 256)
    )


def join_offset_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each record once per matching range, where `from_offset <= rec_offset < until_offset`."""
    matched = splittable_join(records, ranges, PARTITION_COLUMNS).filter(
        "from_offset <= rec_offset AND rec_offset < until_offset"
    )
    return matched.select(
        "range_id", "rec_partition", "rec_offset", "rec_key", "rec_value"
    ).distinct()


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return `next_offset` per consumer group and partition. Uses the latest commit, so rewinds are respected."""
    return commits.groupBy("group_name", *PARTITION_COLUMNS).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_end_offsets_at(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each partition's end offset at `as_of` (default: now), the `next_offset` of a consumer joining then.

    This is the first offset with a timestamp at or after `as_of`, or the log end offset if there is none.
    """
    end_offset = F.max("rec_offset") + 1
    if as_of is not None:
        end_offset = F.coalesce(
            F.min(
                F.when(
                    F.col("rec_time") >= timestamp_literal(as_of), F.col("rec_offset")
                )
            ),
            end_offset,
        )
    return records.groupBy(*PARTITION_COLUMNS).agg(end_offset.alias("next_offset"))


def offset_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that contains `rec_offset`."""
    return F.shiftright("rec_offset", 6)


def offset_bit() -> Column:
    """Return the single-bit mask for `rec_offset` within its bitmap word."""
    return F.expr("shiftleft(1L, int(rec_offset & 63))")


def build_offset_bitmasks(
    records: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Encode distinct offsets as one `present` bitmask per `word`, shuffling 1/64 as many rows as `distinct`."""
    return records.groupBy(*keys, offset_word_index().alias("word")).agg(
        F.bit_or(offset_bit()).alias("present"), *aggregates
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset, end offset, unread count and oldest unread time per group and partition.

    The committed offsets split a partition into segments. Each record is counted once, in its
    segment, and a consumer group's lag is the sum of the segments from its committed offset onward.
    """
    committed_offsets = get_committed_offsets(commits)
    boundaries = committed_offsets.groupBy(*PARTITION_COLUMNS).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("rec_offset"))
    )
    segmented = splittable_join(records, boundaries, PARTITION_COLUMNS).withColumn(
        "next_offset", segment_start
    )
    segment_keys = [*PARTITION_COLUMNS, "next_offset"]
    segment_stats = (
        build_offset_bitmasks(
            segmented,
            segment_keys,
            F.max("rec_offset").alias("last"),
            F.min("rec_time").alias("oldest"),
        )
        .groupBy(*segment_keys)
        .agg(
            F.sum(F.bit_count("present")).alias("n_records"),
            F.max("last").alias("last"),
            F.min("oldest").alias("oldest"),
        )
    )
    partition_window = Window.partitionBy(*PARTITION_COLUMNS)
    backlog_window = partition_window.orderBy(F.desc("next_offset"))
    return (
        committed_offsets.unionByName(segment_stats, allowMissingColumns=True)
        .select(
            "group_name",
            *segment_keys,
            (F.max("last").over(partition_window) + 1).alias("end_offset"),
            F.coalesce(F.sum("n_records").over(backlog_window), F.lit(0)).alias(
                "unread_records"
            ),
            F.min("oldest").over(backlog_window).alias("oldest_unread_at"),
        )
        .dropna(subset="group_name")
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, delivery count, distinct record count and offset gap statistics.

    Statistics are computed per 64 offsets, then merged by chunk and finally by partition,
    which avoids sorting an entire partition.
    """
    bitmasks = build_offset_bitmasks(
        records,
        PARTITION_COLUMNS,
        F.min("rec_offset").alias("first_offset"),
        F.max("rec_offset").alias("last_offset"),
        F.count("*").alias("deliveries"),
    )
    zero_runs = F.split(F.rtrim(F.bin("present"), F.lit("0")), "1+")
    ranges = bitmasks.withColumns(
        {
            "chunk": F.shiftright("first_offset", _AUDIT_CHUNK_BITS),
            "n_records": F.bit_count("present"),
            "gaps": F.size(F.array_remove(zero_runs, "")),
            "widest_gap": F.length(F.array_max(zero_runs)),
        }
    )
    partition_stats = _merge_offset_ranges(
        _merge_offset_ranges(ranges, [*PARTITION_COLUMNS, "chunk"]), PARTITION_COLUMNS
    )
    n_missing = F.col("last_offset") - F.col("first_offset") - F.col("n_records") + 1
    return partition_stats.select(
        *partition_stats.columns[:-1], n_missing.alias("missing_offsets"), "widest_gap"
    )


def _merge_offset_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_last_offset = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn(
            "gap_before", F.col("first_offset") - previous_last_offset - 1
        )
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("n_records").alias("n_records"),
            (F.sum("gaps") + F.count_if(F.col("gap_before") > 0)).alias("gaps"),
            F.max(F.greatest("widest_gap", "gap_before")).alias("widest_gap"),
        )
    )


def with_stream_time(records: DataFrame) -> DataFrame:
    """Deduplicate records and add `stream_time`, the running maximum of `rec_time` within each partition."""
    return with_running_aggregates(
        records.distinct(),
        {"stream_time": (F.max, F.col("rec_time"))},
        keys=["rec_partition"],
        order=["rec_offset"],
        chunk=offset_chunk(),
    )


def late_records(records: DataFrame, allowed_lateness_seconds: int = 30) -> DataFrame:
    """Return records more than `allowed_lateness_seconds` behind stream time, with their lateness in `late_ms`."""
    timestamped = records.select(
        "rec_partition", "rec_offset", "rec_key", "rec_time"
    ).filter("rec_time IS NOT NULL")
    event_time = F.col("rec_time")
    stream_time = F.col("stream_time")
    late_records = with_stream_time(timestamped).filter(
        add_seconds(event_time, allowed_lateness_seconds) < stream_time
    )
    return late_records.withColumn("late_ms", millis_between(event_time, stream_time))


def hot_keys(records: DataFrame, k: int = 20) -> DataFrame:
    """Return each topic's top `k` keys by delivery count, with their traffic share and partition count."""
    counts = records.groupBy(*PARTITION_COLUMNS, "rec_key").agg(
        F.count("*").alias("deliveries")
    )
    topic_totals = counts.groupBy("topic").agg(F.sum("deliveries").alias("total"))
    key_totals = counts.groupBy("topic", "rec_key").agg(
        F.sum("deliveries").alias("deliveries"), F.count("*").alias("n_partitions")
    )
    null_keys_last = [F.col("rec_key").isNull(), F.desc("deliveries"), "rec_key"]
    hot_keys = top_per_group(key_totals, ["topic"], null_keys_last, k).dropna(
        subset="rec_key"
    )
    share = (F.col("deliveries") / F.col("total")).alias("traffic_share")
    return hot_keys.join(topic_totals, "topic").select(
        "topic", "place", "rec_key", "deliveries", share, "n_partitions"
    )
