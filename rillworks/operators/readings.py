"""Operators for keyed readings with values in the format `<integer>_<tag>`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.encoding import format_minimum_message
from rillworks.functions.parsing import reading_fault, reading_number, reading_tag
from rillworks.operators.logs import LOG_ORDER_COLUMNS, with_log_row_number
from rillworks.operators.windows import aggregate_by_period
from rillworks.plans.projection import with_columns_no_pushdown
from rillworks.plans.scans import offset_chunk, with_running_aggregates


def with_reading(records: DataFrame) -> DataFrame:
    """Parse the value into `reading` and `tag` columns. `reading` is null if the value is invalid."""
    value = F.col("rec_value")
    return with_columns_no_pushdown(records, reading=reading_number(value)).withColumn(
        "tag", reading_tag(value)
    )


def filter_valid_readings(records: DataFrame) -> DataFrame:
    """Return records with a non-null key and a valid reading."""
    return with_reading(records.filter("rec_key IS NOT NULL")).filter(
        "reading IS NOT NULL"
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add `reason`: `null_key`, `null_value`, `bad_number`, `no_tag`, or null for a valid record."""
    reason = F.when(F.col("rec_key").isNull(), "null_key").otherwise(
        reading_fault(F.col("rec_value"))
    )
    return records.withColumn("reason", reason)


def _min_candidate() -> Column:
    """Return a struct that sorts by reading, with log order as the tiebreaker, or null for an invalid reading."""
    return F.when(
        F.col("reading").isNotNull(), F.struct("reading", *LOG_ORDER_COLUMNS, "tag")
    )


def running_min(records: DataFrame) -> DataFrame:
    """Return the minimum reading and its tag per key, including the null key. Supports batch and streaming.

    An invalid value flags its key as `poisoned`; the minimum is still computed over the valid readings.
    """
    return format_min_report(aggregate_min_states(records))


def aggregate_min_states(records: DataFrame) -> DataFrame:
    """Aggregate records into the per-key state needed to maintain the running minimum."""
    return (
        with_reading(records)
        .groupBy("rec_key")
        .agg(
            F.min(_min_candidate()).alias("best"),
            F.count("*").alias("n_records"),
            F.max("rec_time").alias("updated_at"),
            F.bool_or(F.col("reading").isNull()).alias("poisoned"),
        )
    )


def merge_minimum_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    merge_functions = {
        "best": F.min,
        "n_records": F.sum,
        "updated_at": F.max,
        "poisoned": F.bool_or,
    }
    return states.groupBy(*keys).agg(
        *[aggregate(name).alias(name) for name, aggregate in merge_functions.items()]
    )


def format_min_report(states: DataFrame) -> DataFrame:
    min_columns = [F.col("best.reading").alias("min_value"), "best.tag"]
    return states.select("rec_key", *min_columns, "n_records", "updated_at", "poisoned")


def running_min_changelog(records: DataFrame) -> DataFrame:
    """Return one running minimum update per valid delivery, with its output message.

    The first message for a key is the original value, since there is nothing to compare it with yet.
    """
    valid = filter_valid_readings(records).select(
        "rec_key", "rec_value", "rec_time", "reading", "tag", *LOG_ORDER_COLUMNS
    )
    scanned = with_log_row_number(valid, ["rec_key"], best=(F.min, _min_candidate()))
    running_mins = scanned.withColumns(
        {"min_value": F.col("best.reading"), "tag": F.col("best.tag")}
    )
    message = format_minimum_message(
        F.col("min_value"), F.col("tag"), F.col("rec_time")
    )
    return running_mins.select(
        "rec_key",
        F.col("number").alias("update_no"),
        "rec_offset",
        "min_value",
        "tag",
        F.when(F.col("number") == 1, F.col("rec_value"))
        .otherwise(message)
        .alias("out_value"),
    )


def find_new_minimums(
    readings: DataFrame, prior_minimums: DataFrame | None = None
) -> DataFrame:
    """Return rows from `filter_valid_readings` that are below the previous minimum for their partition and key.

    `prior_minimums` (`rec_partition, rec_key, reading`) holds the minimums from before these readings.
    """
    group_keys = ["rec_partition", "rec_key"]
    log = readings.select(*group_keys, "rec_offset", "reading", "tag").distinct()
    if prior_minimums is not None:
        log = log.unionByName(prior_minimums, allowMissingColumns=True)
    scanned = with_running_aggregates(
        log,
        {"previous_min": (F.min, F.col("reading"))},
        keys=group_keys,
        order=["rec_offset"],
        chunk=offset_chunk(),
        include_current=False,
    )
    return scanned.filter("reading < previous_min").select(
        "rec_partition",
        "rec_offset",
        "rec_key",
        F.col("reading").alias("min_value"),
        "tag",
        "previous_min",
    )


def reading_stats(records: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Compute valid and invalid counts, minimum, maximum and an overflow-safe sum per key and period."""
    return aggregate_by_period(
        with_reading(records.filter("rec_key IS NOT NULL")),
        period_seconds,
        "rec_key",
        n_valid=F.count("reading"),
        n_invalid=F.count_if(F.col("reading").isNull()),
        min_value=F.min("reading"),
        max_value=F.max("reading"),
        sum_value=F.sum(F.col("reading").cast("decimal(38,0)")),
    )
