"""Operators for job run events: `start`, heartbeats (`beat`), then `done` or `fail`. Any event may be missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.functions.parsing import parse_job_message
from rillworks.functions.times import add_seconds, millis_between, period_index
from rillworks.operators.logs import LOG_ORDER_COLUMNS
from rillworks.operators.readings import filter_valid_readings, with_reading
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import checkpoint
from rillworks.plans.projection import with_columns_no_pushdown
from rillworks.plans.scans import offset_chunk, with_running_aggregates

_AS_OF_CHUNK_SECONDS = 5
# 2**20 microseconds is about one second.
_TIMELINE_CHUNK_BITS = 20
_MAX_TIME_SENTINEL = 2**63 - 1


def parse_run_events(records: DataFrame, *states: str) -> DataFrame:
    """Parse `job_kind, state, run_id`, keeping messages with a timestamp, a run ID and a state in `states`."""
    message = parse_job_message(F.col("rec_value"))
    timestamped = records.filter("rec_time IS NOT NULL")
    parsed = with_columns_no_pushdown(
        timestamped, job_kind=message.kind, state=message.state, run_id=message.run
    )
    return parsed.filter(F.col("state").isin(*states) & F.col("run_id").isNotNull())


def run_outcomes(records: DataFrame) -> DataFrame:
    """Return each run's earliest start, latest end, duration and outcome. `fail` takes precedence over `done`."""
    state = F.col("state")
    event_time = F.col("rec_time")
    runs = (
        parse_run_events(records, "start", "done", "fail")
        .groupBy("run_id")
        .agg(
            F.min(F.when(state == "start", event_time)).alias("started_at"),
            F.max(F.when(state != "start", event_time)).alias("ended_at"),
            F.bool_or(state == "fail").alias("failed"),
        )
    )
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    outcome = (
        F.when(F.col("failed"), "fail")
        .when(ended_at.isNotNull(), "done")
        .otherwise("open")
    )
    return runs.select(
        "run_id",
        started_at,
        ended_at,
        outcome.alias("outcome"),
        millis_between(started_at, ended_at).alias("duration_ms"),
    )


def compute_queue_load(records: DataFrame) -> DataFrame:
    """Return `queue_name, changed_at, active_runs, until_at` for every change in a queue's active run count.

    A run is active from its earliest start to its latest end, or indefinitely if it has no end event.
    """
    is_start = F.col("state") == "start"
    micros = F.unix_micros("rec_time")
    changes = checkpoint(
        parse_run_events(records, "start", "done", "fail")
        .withColumn("queue_name", parse_job_message(F.col("rec_value")).queue)
        .filter("queue_name <> ''")
        .groupBy("queue_name", "run_id")
        .agg(
            F.min(F.when(is_start, micros)).alias("started"),
            F.max(F.when(~is_start, micros)).alias("ended"),
        )
        .filter("started IS NOT NULL AND (ended IS NULL OR ended > started)")
        .selectExpr("queue_name", "stack(2, started, 1, ended, -1) AS (moment, change)")
        .dropna()
        .groupBy("queue_name", "moment")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    # Each change closes the previous interval, and a sentinel row closes the queue's final interval.
    sentinels = changes.select(
        "queue_name", F.lit(_MAX_TIME_SENTINEL).alias("moment")
    ).distinct()
    interval_ends = with_running_aggregates(
        changes.unionByName(sentinels, allowMissingColumns=True),
        {"since": (F.max, F.col("moment")), "active_runs": (F.sum, F.col("change"))},
        keys=["queue_name"],
        order=["moment"],
        chunk=F.shiftright("moment", _TIMELINE_CHUNK_BITS),
        include_current=False,
    )
    return interval_ends.filter("since IS NOT NULL").select(
        "queue_name",
        F.timestamp_micros("since").alias("changed_at"),
        "active_runs",
        F.timestamp_micros(F.nullif("moment", F.lit(_MAX_TIME_SENTINEL))).alias(
            "until_at"
        ),
    )


def run_ends(records: DataFrame) -> DataFrame:
    """Return `done` and `fail` messages with a non-null key, adding a `failed` flag."""
    parsed = with_columns_no_pushdown(
        records.filter("rec_key IS NOT NULL"),
        state=parse_job_message(F.col("rec_value")).state,
    )
    return (
        parsed.filter("state IN ('done', 'fail')")
        .withColumn("failed", F.col("state") == "fail")
        .drop("state")
    )


def failure_streaks(run_ends: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per partition and key, with the `done` that ended each streak.

    Expects deduplicated output from `run_ends`. A streak's failures and its closing `done`
    share the same preceding `done`, so that offset is used as the grouping key.
    """
    offset = F.col("rec_offset")
    failed = F.col("failed")
    group_keys = ["rec_partition", "rec_key"]
    scanned = with_running_aggregates(
        run_ends,
        {"last_done": (F.max, F.when(~failed, offset))},
        keys=group_keys,
        order=["rec_offset"],
        chunk=offset_chunk(),
        include_current=False,
    )
    streaks = scanned.groupBy(*group_keys, "last_done").agg(
        F.min(F.when(failed, offset)).alias("first_offset"),
        F.max(F.when(failed, offset)).alias("last_offset"),
        F.count_if(failed).alias("n_failures"),
        F.max(F.when(~failed, offset)).alias("recovered_offset"),
    )
    return streaks.filter(F.col("n_failures") >= min_failures).drop("last_done")


def get_run_starts(records: DataFrame) -> DataFrame:
    """Return `rec_partition, rec_offset, rec_time, run_id, job_kind` for `start` messages."""
    return parse_run_events(records, "start").select(
        "rec_partition", "rec_offset", "rec_time", "run_id", "job_kind"
    )


def get_run_readings(records: DataFrame) -> DataFrame:
    """Return `rec_partition, rec_offset, rec_time, run_id, reading` for valid readings with a timestamp and a tag."""
    tagged = with_reading(records.filter("rec_time IS NOT NULL")).filter(
        "reading IS NOT NULL AND tag <> ''"
    )
    return tagged.select(
        "rec_partition",
        "rec_offset",
        "rec_time",
        F.col("tag").alias("run_id"),
        "reading",
    )


def join_readings_to_starts(
    readings: DataFrame, starts: DataFrame, within_seconds: int = 10
) -> DataFrame:
    """Interval join each reading to the starts of its run that occurred 0 to `within_seconds` earlier.

    Expects the output of `get_run_readings` and `get_run_starts`. The join key includes a time bucket,
    so only events close in time are compared, even for a long-lived run.
    """
    time_bucket = period_index(F.col("rec_time"), max(within_seconds, 1))
    left = readings.select(
        F.col("rec_partition").alias("reading_partition"),
        F.col("rec_offset").alias("reading_offset"),
        "run_id",
        "reading",
        "rec_time",
        time_bucket.alias("slot"),
    )
    right = starts.select(
        F.col("rec_partition").alias("start_partition"),
        F.col("rec_offset").alias("start_offset"),
        "run_id",
        "job_kind",
        F.col("rec_time").alias("started_at"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    started_at = F.col("started_at")
    joined = splittable_join(left, right, ["run_id", "slot"])
    return joined.filter(
        F.col("rec_time").between(started_at, add_seconds(started_at, within_seconds))
    ).select(
        "reading_partition",
        "reading_offset",
        "start_partition",
        "start_offset",
        "run_id",
        "job_kind",
        "reading",
    )


def join_failures_to_latest_reading(
    job_records: DataFrame, reading_records: DataFrame
) -> DataFrame:
    """Join each `fail` message to its key's latest valid reading at or before the failure, with no lookback limit.

    This as-of join avoids generating candidate pairs. Readings and failure times are unioned into one
    timeline per key, with at most one of each per timestamp, and the latest reading is forward-filled.
    """
    join_keys = ["rec_key", "rec_time"]
    failures = checkpoint(
        job_records.filter(
            F.col("rec_value").contains(",fail")
            & (parse_job_message(F.col("rec_value")).state == "fail")
        )
        .select("rec_partition", "rec_offset", *join_keys)
        .distinct()
    )
    readings = (
        filter_valid_readings(reading_records.filter("rec_time IS NOT NULL"))
        .groupBy(*join_keys)
        .agg(F.max_by("reading", F.struct(*LOG_ORDER_COLUMNS)).alias("reading"))
    )
    failure_times = (
        failures.select(*join_keys, F.lit(True).alias("is_question"))
        .dropna()
        .distinct()
    )
    reading_struct = F.when(
        F.col("reading").isNotNull(),
        F.struct(F.col("rec_time").alias("reading_at"), "reading"),
    )
    timeline = with_running_aggregates(
        readings.unionByName(failure_times, allowMissingColumns=True),
        {"latest": (F.max, reading_struct)},
        keys=["rec_key"],
        order=["rec_time", "is_question"],
        chunk=period_index(F.col("rec_time"), _AS_OF_CHUNK_SECONDS),
    )
    as_of_readings = timeline.filter("is_question").select(
        *join_keys, "latest.reading", "latest.reading_at"
    )
    return splittable_join(failures, as_of_readings, join_keys, "left")
