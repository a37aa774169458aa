"""Queries that run a stream monitoring job and return its final results."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import OutputPaths
from rillworks.streaming import counting, monitors, streaks
from rillworks.streaming.job import StreamJob
from rillworks.streaming.joins import ReadingsToRunStarts


def _run_job_to_table(
    spark: SparkSession, kind: type[StreamJob], **settings
) -> DataFrame:
    paths = OutputPaths(spark)
    job = kind(
        table=paths.table, checkpoint=paths.checkpoint, echo=tables.log, **settings
    )
    job.drain(spark)
    return job.result(spark)


def interval_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comma-separated tokens of the job messages in 2-second tumbling windows."""
    return _run_job_to_table(
        spark,
        counting.IntervalTokenCounts,
        source=tables.topic(data_dir, "job_messages"),
    )


INTERVAL_TOKEN_COUNTS_SQL = f"""
SELECT interval_start, token, count(*) AS occurrences
FROM (SELECT {sql.period_start_sql("rec_time", 2)} AS interval_start, unnest({sql.tokens_sql("rec_value", ",")}) AS token
      FROM job_messages WHERE rec_time IS NOT NULL)
GROUP BY ALL
"""


def stream_filter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 small-job messages per 1-second window, flagging windows that have more."""
    return _run_job_to_table(
        spark, monitors.FilterPreview, source=tables.topic(data_dir, "job_messages")
    )


STREAM_FILTER_PREVIEW_SQL = f"""
SELECT interval_start,
       (row_number() OVER (PARTITION BY interval_start ORDER BY rec_partition, rec_offset))::INT AS place,
       rec_partition, rec_offset, rec_key, rec_value, count(*) OVER (PARTITION BY interval_start) > 10 AS has_more
FROM (SELECT *, {sql.period_start_sql("rec_time", 1)} AS interval_start FROM job_messages)
WHERE rec_time IS NOT NULL AND contains(rec_value, 'job-sm') QUALIFY place <= 10
"""


def sliding_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of small-job messages in 1-minute windows sliding every 10 seconds."""
    return _run_job_to_table(
        spark, monitors.SlidingMatchRate, source=tables.topic(data_dir, "job_messages")
    )


SLIDING_MATCH_RATE_SQL = f"""
SELECT {sql.period_start_sql("rec_time", 10)} - to_seconds(back) AS window_start, count(*) AS n_records,
       count(*) FILTER (contains(rec_value, 'job-sm')) AS n_matches, n_matches / n_records AS match_share
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM job_messages WHERE rec_time IS NOT NULL)
GROUP BY window_start
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per minute in the text messages, by count increase over the previous minute."""
    return _run_job_to_table(
        spark, counting.TrendingWords, source=tables.topic(data_dir, "text_messages")
    )


TRENDING_WORDS_SQL = f"""
WITH counts AS (
    SELECT minute_start, word, count(*) AS occurrences
    FROM (SELECT {sql.period_start_sql("rec_time", 60)} AS minute_start, unnest(string_split(lower(rec_value), ' ')) AS word
          FROM text_messages WHERE rec_time IS NOT NULL)
    WHERE word <> '' GROUP BY ALL),
gains AS (
    SELECT now.*, now.occurrences - coalesce(earlier.occurrences, 0) AS gain
    FROM counts now LEFT JOIN counts earlier
        ON earlier.word = now.word AND earlier.minute_start = now.minute_start - INTERVAL 60 SECOND)
SELECT minute_start, (row_number() OVER (PARTITION BY minute_start ORDER BY gain DESC, word))::INT AS place,
       word, occurrences, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10
"""


def windowed_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, exact sum and valid/invalid counts of each node's readings per minute."""
    stats = _run_job_to_table(
        spark, monitors.ReadingStats, source=tables.topic(data_dir, "reading_messages")
    )
    return stats.withColumnRenamed("period_start", "minute_start")


WINDOWED_READING_STATS_SQL = f"""
SELECT rec_key, {sql.period_start_sql("rec_time", 60)} AS minute_start, count(reading) AS n_valid,
       count(*) - count(reading) AS n_invalid, min(reading) AS min_value, max(reading) AS max_value,
       sum(reading)::DECIMAL(38, 0) AS sum_value
FROM {sql.READINGS} WHERE rec_key IS NOT NULL AND rec_time IS NOT NULL GROUP BY ALL
"""


def sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's messages, starting a new session after a gap of more than 30 seconds."""
    return _run_job_to_table(
        spark, monitors.SenderSessions, source=tables.topic(data_dir, "text_messages")
    )


SENDER_SESSIONS_SQL = """
SELECT rec_key, min(rec_time) AS first_at, max(rec_time) AS last_at, count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (pause > 30e6) OVER (PARTITION BY rec_key ORDER BY rec_time) AS session_no
      FROM (SELECT rec_key, rec_time,
                   epoch_us(rec_time) - lag(epoch_us(rec_time)) OVER (PARTITION BY rec_key ORDER BY rec_time) AS pause
            FROM text_messages WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL AND rec_time IS NOT NULL))
GROUP BY rec_key, session_no
"""


def silent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive nodes that have sent no job message or reading for more than a minute."""
    sources = tables.topic(data_dir, "job_messages"), tables.topic(
        data_dir, "reading_messages"
    )
    return _run_job_to_table(spark, monitors.SilentKeys, sources=sources)


SILENT_KEYS_SQL = f"""
SELECT rec_key, last_seen, {sql.millis_between_sql("last_seen", "stream_time")} AS silent_ms
FROM (SELECT rec_key, max(rec_time) AS last_seen, max(max(rec_time)) OVER () AS stream_time
      FROM (FROM job_messages UNION ALL FROM reading_messages) GROUP BY rec_key)
WHERE rec_key IS NOT NULL AND last_seen < stream_time - INTERVAL 60 SECOND
"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's start time, end time, duration and outcome (`done`, `fail` or `open`)."""
    return _run_job_to_table(
        spark, monitors.RunOutcomes, source=tables.topic(data_dir, "job_messages")
    )


RUN_OUTCOMES_SQL = f"""
SELECT run_id, min(rec_time) FILTER (state = 'start') AS started_at,
       max(rec_time) FILTER (state <> 'start') AS ended_at,
       coalesce(max(state) FILTER (state <> 'start'), 'open') AS outcome,
       {sql.millis_between_sql("started_at", "ended_at")} AS duration_ms
FROM {sql.JOB_EVENTS}
WHERE rec_time IS NOT NULL AND run_id IS NOT NULL AND state IN ('start', 'done', 'fail') GROUP BY run_id
"""


def readings_to_run_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join each reading to run start events up to 10 seconds earlier, on `tag = run_id`."""
    readings = tables.topic(data_dir, "reading_messages")
    jobs = tables.topic(data_dir, "job_messages")
    return _run_job_to_table(
        spark,
        ReadingsToRunStarts,
        readings=readings,
        jobs=jobs,
        state=OutputPaths(spark).table,
    )


READINGS_TO_RUN_STARTS_SQL = f"""
SELECT DISTINCT r.rec_partition AS reading_partition, r.rec_offset AS reading_offset,
       s.rec_partition AS start_partition, s.rec_offset AS start_offset, run_id, job_kind, reading
FROM {sql.READINGS} r JOIN {sql.JOB_EVENTS} s ON tag = run_id
WHERE reading IS NOT NULL AND state = 'start' AND r.rec_time BETWEEN s.rec_time AND s.rec_time + INTERVAL 10 SECOND
"""


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job message count and approximate distinct node count per minute."""
    active_keys = _run_job_to_table(
        spark, monitors.ActiveKeys, source=tables.topic(data_dir, "job_messages")
    )
    return active_keys.withColumnRenamed("period_start", "minute_start")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter words (frequency of at least 0.1%) in the text messages, using bounded state."""
    return _run_job_to_table(
        spark, counting.FrequentWords, source=tables.topic(data_dir, "text_messages")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive failures per node, using two jobs chained through a topic."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "job_messages")
    forward_job = streaks.ForwardRunEnds(
        source=source, target=paths.topic("run_ends"), checkpoint=paths.checkpoint
    )
    forward_job.drain(spark)
    return _run_job_to_table(spark, streaks.FailureStreaks, source=forward_job.target)


FAILURE_STREAKS_SQL = f"""
SELECT rec_partition, rec_key, min(rec_offset) FILTER (failed) AS first_offset,
       max(rec_offset) FILTER (failed) AS last_offset, count(*) FILTER (failed) AS n_failures,
       max(rec_offset) FILTER (NOT failed) AS recovered_offset
FROM (SELECT *, count(*) FILTER (NOT failed)
                    OVER (PARTITION BY rec_partition, rec_key ORDER BY rec_offset DESC) AS ahead
      FROM (SELECT DISTINCT rec_partition, rec_key, rec_offset, state = 'fail' AS failed
            FROM {sql.JOB_EVENTS} WHERE rec_key IS NOT NULL AND state IN ('done', 'fail')))
GROUP BY rec_partition, rec_key, ahead HAVING n_failures >= 2
"""
