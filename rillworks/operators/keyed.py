"""Changelog operators for keyed topics: a record upserts its key, and a null value (tombstone) deletes it.

Records are applied in log order (offset, then partition), regardless of their timestamps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.times import timestamp_literal, period_index
from rillworks.operators.logs import (
    LOG_ORDER_COLUMNS,
    with_log_row_number,
    with_stream_time,
)
from rillworks.operators.messages import tokenize
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import checkpoint, checkpoint_with_count
from rillworks.plans.scans import Measure, offset_chunk, with_running_aggregates
from rillworks.plans.sizing import estimate_task_count

TICKS_PER_PAGE = 256
_USUAL_TICKS_PER_VALUE = 16
_BEFORE_ALL_TICKS = -(2**63)
_AFTER_ALL_OFFSETS = 2**63 - 1


def get_latest_records(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record per key with any extra `aggregates`. Includes tombstones and the null key."""
    latest = F.max_by(
        F.struct("rec_value", "rec_partition", "rec_offset", "rec_time"),
        F.struct(*LOG_ORDER_COLUMNS),
    )
    return (
        records.groupBy("rec_key")
        .agg(latest.alias("last"), *aggregates)
        .select("*", "last.*")
        .drop("last")
    )


def filter_live_entries(latest_records: DataFrame) -> DataFrame:
    """Drop tombstones and the null key from the output of `get_latest_records`."""
    live = latest_records.filter("rec_key IS NOT NULL AND rec_value IS NOT NULL")
    return live.select(
        "rec_key", "rec_value", "rec_partition", "rec_offset", "rec_time"
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """Return the current state of the table after applying the entire log."""
    return filter_live_entries(get_latest_records(records))


def compact_log(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key, including tombstones, with a `superseded` record count.

    The distinct count uses only offsets, so only the retained values are shuffled.
    """
    group_keys = ["rec_partition", "rec_key"]
    keyed = records.filter("rec_key IS NOT NULL")
    latest = F.max_by(
        F.struct("topic", "rec_offset", "rec_value", "rec_time"), "rec_offset"
    )
    latest_records = keyed.groupBy(*group_keys).agg(latest.alias("last"))
    counts = keyed.groupBy(*group_keys).agg(
        (F.count_distinct("rec_offset") - 1).alias("superseded")
    )
    return latest_records.join(counts, group_keys).select(
        *group_keys, "last.*", "superseded"
    )


def build_value_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of a key's value, with its offset and time bounds."""

    def with_preceding_aggregates(
        df: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        order = ["is_end", *LOG_ORDER_COLUMNS]
        return with_running_aggregates(
            df,
            measures,
            keys=["rec_key"],
            order=order,
            chunk=offset_chunk(),
            include_current=False,
        )

    fields = [*LOG_ORDER_COLUMNS, "rec_value", "rec_time"]
    previous = {"previous": (F.max, F.struct(*fields))}
    log = records.select("rec_key", *fields).filter("rec_key IS NOT NULL").distinct()
    changes = checkpoint(
        with_preceding_aggregates(log.withColumn("is_end", F.lit(False)), previous)
        .filter("NOT (rec_value <=> previous.rec_value)")
        .drop("previous")
    )
    # Each change closes the previous version, and a sentinel row closes the key's final version.
    sentinels = changes.select(
        "rec_key",
        F.lit(_AFTER_ALL_OFFSETS).alias("rec_offset"),
        F.lit(True).alias("is_end"),
    )
    version_ends = with_preceding_aggregates(
        changes.unionByName(sentinels.distinct(), allowMissingColumns=True),
        {
            **previous,
            "version_no": (F.sum, F.col("rec_value").isNotNull().cast("long")),
        },
    )
    return version_ends.filter("previous.rec_value IS NOT NULL").select(
        "rec_key",
        "version_no",
        "previous.rec_value",
        F.col("previous.rec_offset").alias("from_offset"),
        F.col("previous.rec_time").alias("from_time"),
        F.when(~F.col("is_end"), F.col("rec_offset")).alias("until_offset"),
        F.col("rec_time").alias("until_time"),
    )


def get_changes_since(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the keys whose final value differs from their latest value among records timestamped before `cutoff`."""
    position = F.struct(*LOG_ORDER_COLUMNS)
    states = (
        records.filter("rec_key IS NOT NULL")
        .groupBy("rec_key")
        .agg(
            F.max_by(
                "rec_value",
                F.when(F.col("rec_time") < timestamp_literal(cutoff), position),
            ).alias("old_value"),
            F.max_by("rec_value", position).alias("new_value"),
        )
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return states.filter(~old.eqNullSafe(new)).select(
        "rec_key", change_kind.alias("change_kind"), old, new
    )


def snapshots(records: DataFrame, period_seconds: int = 1) -> DataFrame:
    """Snapshot each partition's full state at the end of every non-empty stream-time period (tick).

    Returns `rec_partition, tick, rec_key, rec_value` and `is_open`, which flags the partition's latest
    tick because later records could still change it.

    The log is not replayed. Each value is stored once with the range of ticks for which it is valid, and
    is expanded only after the final shuffle. Ticks are numbered by `age`, latest first, so empty periods
    add no cost. The two window functions process one row per tick, regardless of its record count.
    """
    log = with_stream_time(
        records.select(
            "rec_partition", "rec_offset", "rec_key", "rec_value", "rec_time"
        )
    )
    period = F.coalesce(
        period_index(F.col("stream_time"), period_seconds), F.lit(_BEFORE_ALL_TICKS)
    )
    changes, n_changes = checkpoint_with_count(
        log.groupBy("rec_partition", "rec_key", period.alias("period")).agg(
            F.max_by("rec_value", "rec_offset").alias("rec_value")
        )
    )
    latest_first_window = Window.partitionBy("rec_partition").orderBy(F.desc("period"))
    ticks = changes.select("rec_partition", "period").distinct()
    ticks = ticks.withColumn("age", F.row_number().over(latest_first_window) - 1)

    next_change_age = F.lag("age", default=-1).over(
        Window.partitionBy("rec_partition", "rec_key").orderBy("age")
    )
    validity_ranges = (
        splittable_join(
            changes.filter("rec_key IS NOT NULL"), ticks, ["rec_partition", "period"]
        )
        .withColumn("youngest", next_change_age + 1)
        .filter("rec_value IS NOT NULL")
        .select(
            "rec_partition",
            "rec_key",
            "rec_value",
            "youngest",
            F.col("age").alias("oldest"),
        )
    )
    n_tasks = estimate_task_count(
        records.sparkSession, n_changes * _USUAL_TICKS_PER_VALUE
    )
    tick_start = F.timestamp_seconds(
        F.nullif("period", F.lit(_BEFORE_ALL_TICKS)) * period_seconds
    )
    expanded = _range_join_ticks(
        validity_ranges, ticks.withColumn("tick", tick_start), n_tasks
    ).filter("tick IS NOT NULL")
    return expanded.select(
        "rec_partition",
        "tick",
        "rec_key",
        "rec_value",
        (F.col("age") == 0).alias("is_open"),
    )


def _range_join_ticks(
    validity_ranges: DataFrame, ticks: DataFrame, n_tasks: int
) -> DataFrame:
    """Range join values to ticks on `youngest <= age <= oldest`, using an equi-join on pages (bins) of ticks."""
    pages = ticks.groupBy(
        "rec_partition", F.expr(f"age div {TICKS_PER_PAGE}").alias("page")
    ).agg(F.sort_array(F.collect_list(F.struct("age", "tick"))).alias("ticks"))
    page_ids = F.expr(
        f"sequence(youngest div {TICKS_PER_PAGE}, oldest div {TICKS_PER_PAGE})"
    )
    repartitioned = validity_ranges.withColumn("page", F.explode(page_ids)).repartition(
        n_tasks, "rec_key", "page"
    )
    joined = splittable_join(repartitioned, pages, ["rec_partition", "page"])
    page_start = F.col("ticks")[0]["age"]
    first_age = F.greatest("youngest", page_start)
    ticks_in_range = F.slice(
        "ticks", first_age - page_start + 1, F.col("oldest") - first_age + 1
    )
    return joined.select(
        "rec_partition", "rec_key", "rec_value", F.inline(ticks_in_range)
    )


def word_count_changelog(records: DataFrame) -> DataFrame:
    """Return `word, running_count` for each occurrence of a lowercased word, with its source partition and offset."""
    occurrences = tokenize(records, F.lower("rec_value")).select(
        F.col("token").alias("word"), *LOG_ORDER_COLUMNS
    )
    numbered = with_log_row_number(occurrences, ["word"])
    return numbered.selectExpr(
        "word", "number AS running_count", "rec_partition", "rec_offset"
    )
