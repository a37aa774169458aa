"""Queries that run a streaming job with per-key state (counts, minima, latest values) and return its results."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs.launcher import Application
from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import OutputPaths
from rillworks.streaming import counting, forwarding, keyed_state, minimum

_MESSAGE_WORDS = (
    f"(SELECT unnest({sql.tokens_sql('lower(rec_value)')}) AS word FROM text_messages)"
)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published count per lowercased word in the text messages, with its 8-byte payload in hex."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "text_messages")
    job = counting.RunningWordCount(
        source=source, target=paths.topic("counts"), checkpoint=paths.checkpoint
    )
    job.drain(spark)
    return job.result(spark).selectExpr(
        "word", "occurrences", "hex(payload) AS payload_hex"
    )


RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences, printf('%016X', count(*)) AS payload_hex FROM {_MESSAGE_WORDS} GROUP BY word
"""


def rewrite_then_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two jobs through a topic: rewrite the small-job messages, then count their tokens."""
    paths = OutputPaths(spark)
    rewrite_job = forwarding.FilterRewrite(
        source=tables.topic(data_dir, "job_messages"),
        target=paths.topic("test_topic"),
        checkpoint=paths.path("rewrite"),
    )
    count_job = counting.RunningWordCount(
        source=rewrite_job.target,
        delimiter=",",
        lower_case=False,
        target=paths.topic("tokens"),
        checkpoint=paths.path("count"),
    )
    rewrite_job.drain(spark)
    count_job.drain(spark)
    return count_job.result(spark).selectExpr("word AS token", "occurrences")


REWRITE_THEN_COUNT_SQL = f"""
SELECT token, count(*) AS occurrences
FROM (SELECT unnest({sql.tokens_sql("replace(rec_value, 'job', 'WORKER')", ",")}) AS token
      FROM job_messages WHERE contains(rec_value, 'job-sm'))
GROUP BY token
"""


def word_count_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a word count table from the text files, then merge in counts from the message stream."""
    paths = OutputPaths(spark)
    job = counting.BackfilledWordCount(
        files=tables.path(data_dir, "text_lines"),
        source=tables.topic(data_dir, "text_messages"),
        table=paths.table,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.result(spark)


WORD_COUNT_BACKFILL_MERGE_SQL = f"""
SELECT word, count(*) FILTER (in_file) AS from_files, count(*) FILTER (NOT in_file) AS from_stream,
       count(*) AS occurrences
FROM (SELECT unnest({sql.tokens_sql("lower(line_text)")}) AS word, true AS in_file FROM text_lines
      UNION ALL SELECT word, false FROM {_MESSAGE_WORDS})
GROUP BY word
"""


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's minimum reading and its tag, flagging nodes that ever sent an invalid value."""
    paths = OutputPaths(spark)
    job = minimum.RunningMinimum(
        source=tables.topic(data_dir, "reading_messages"),
        target=paths.topic("minima"),
        table=paths.table,
        rejects=paths.path("rejects"),
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.result(spark)


RUNNING_MIN_SQL = f"""
SELECT rec_key, min(reading) AS min_value,
       first(tag ORDER BY reading, rec_offset, rec_partition) FILTER (reading IS NOT NULL) AS tag,
       count(*) AS n_records, max(rec_time) AS updated_at, bool_or(reading IS NULL) AS poisoned
FROM {sql.READINGS} WHERE rec_key IS NOT NULL GROUP BY rec_key
"""


def invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings routed to the reject table, each with its rejection reason."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "reading_messages")
    valid_topic = paths.topic("valid")
    job = minimum.ValidateReadings(
        source=source,
        rejects=paths.table,
        valid=valid_topic,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.result(spark)


INVALID_READINGS_SQL = f"""
SELECT rec_partition, rec_offset, rec_key, rec_value,
       CASE WHEN rec_key IS NULL THEN 'null_key' WHEN rec_value IS NULL THEN 'null_value'
            WHEN {sql.parse_integer_sql("parts[1]")} IS NULL THEN 'bad_number' ELSE 'no_tag' END AS reason
FROM {sql.READINGS} WHERE rec_key IS NULL OR reading IS NULL
"""


def new_minimum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reading below the previous minimum for its node and partition."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "reading_messages")
    job = minimum.MinimumAlerts(
        source=source,
        target=paths.topic("alerts"),
        state=paths.table,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.result(spark)


NEW_MINIMUM_ALERTS_SQL = f"""
SELECT rec_partition, rec_offset, rec_key, reading AS min_value, tag,
       min(reading) OVER (PARTITION BY rec_partition, rec_key ORDER BY rec_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_min
FROM {sql.READINGS} WHERE rec_key IS NOT NULL QUALIFY reading < previous_min
"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's latest message from a table maintained by upserts and deletes."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "text_messages")
    job = keyed_state.LatestPerKey(
        source=source, table=paths.table, checkpoint=paths.checkpoint
    )
    job.drain(spark)
    return job.result(spark)


LATEST_PER_KEY_SQL = """
SELECT rec_key, rec_value, rec_partition, rec_offset, rec_time FROM text_messages WHERE rec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY rec_offset DESC, rec_partition DESC) = 1
    AND rec_value IS NOT NULL
"""


def periodic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots of the senders' latest messages, one per partition and second of stream time."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "text_messages")
    job = keyed_state.PeriodicSnapshot(
        source=source,
        target=paths.topic("snapshots"),
        state=paths.table,
        checkpoint=paths.checkpoint,
        publish_open_periods=True,
    )
    job.drain(spark)
    return job.result(spark)


PERIODIC_SNAPSHOT_SQL = f"""
WITH log AS (
    SELECT *, max(rec_time) OVER (PARTITION BY rec_partition ORDER BY rec_offset) AS stream_time,
           lead(rec_offset) OVER (PARTITION BY rec_partition, rec_key ORDER BY rec_offset) AS replaced_at
    FROM (SELECT DISTINCT * FROM text_messages)),
ticks AS (
    SELECT rec_partition, {sql.period_start_sql("stream_time", 1)} AS tick, max(rec_offset) AS taken_at
    FROM log WHERE stream_time IS NOT NULL GROUP BY ALL)
SELECT rec_partition, tick, rec_key, rec_value FROM ticks JOIN log USING (rec_partition)
WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL
    AND rec_offset <= taken_at AND (replaced_at IS NULL OR taken_at < replaced_at)
"""


def launch_topic_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four keyed jobs concurrently in one application and return each job's input and result row counts."""
    paths = OutputPaths(spark)
    texts_path = tables.path(data_dir, "text_messages")
    readings_path = tables.path(data_dir, "reading_messages")

    def build_job_paths(job_name: str, *settings: str) -> dict[str, str]:
        return {
            setting: paths.path(f"{job_name}/{setting}")
            for setting in ("checkpoint", *settings)
        }

    application = Application(
        spark,
        {
            "word_count": {
                "source": texts_path,
                **build_job_paths("word_count", "target", "table"),
            },
            "minimum": {
                "source": readings_path,
                **build_job_paths("minimum", "target", "table"),
            },
            "latest": {"source": texts_path, **build_job_paths("latest", "table")},
            "suffix": {"source": texts_path, **build_job_paths("suffix", "target")},
        },
    )
    application.run(drain=True)
    return application.status()


LAUNCH_TOPIC_JOBS_SQL = f"""
SELECT 'suffix' AS job_name, count(*) AS records_read, count(*) AS result_rows FROM text_messages
UNION ALL SELECT 'word_count', count(*), (SELECT count(DISTINCT word) FROM {_MESSAGE_WORDS}) FROM text_messages
UNION ALL SELECT 'latest', count(*), (SELECT count(*) FROM ({LATEST_PER_KEY_SQL})) FROM text_messages
UNION ALL SELECT 'minimum', count(*), count(DISTINCT rec_key) FROM reading_messages
"""
