"""Batch queries that replay, audit or join the stored topics."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs import topics as jobs
from rillworks.jobs.purge import PurgeDepartedUsers
from rillworks.operators import estimates, keyed, logs, readings, runs, social
from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import MESSAGE_TABLES, OutputPaths
from rillworks.sources.parquet import read_table
from rillworks.sources.topics import COMMIT_SCHEMA


def offset_range_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the small-job messages in each of `offset_ranges` to text files and return the exported records."""
    source = tables.topic(data_dir, "job_messages")
    ranges = tables.path(data_dir, "offset_ranges")
    output = OutputPaths(spark).path("export")
    return jobs.ExportRanges(
        source=source, ranges=ranges, output=output, echo=tables.log
    ).run(spark)


OFFSET_RANGE_EXPORT_SQL = """
SELECT DISTINCT range_id, rec_partition, rec_offset, rec_key, rec_value
FROM job_messages JOIN offset_ranges USING (topic, rec_partition)
WHERE from_offset <= rec_offset AND rec_offset < until_offset AND contains(rec_value, 'job-sm')
"""


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of the running word count: one update per word occurrence, in log order."""
    return keyed.word_count_changelog(tables.records(spark, data_dir, "text_messages"))


WORD_COUNT_CHANGELOG_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word ORDER BY rec_offset, rec_partition) AS running_count,
       rec_partition, rec_offset
FROM (SELECT rec_partition, rec_offset, unnest({sql.tokens_sql("lower(rec_value)")}) AS word FROM text_messages)
"""


def running_min_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of the running minimum: one update per valid reading, with its output message."""
    return readings.running_min_changelog(
        tables.records(spark, data_dir, "reading_messages")
    )


RUNNING_MIN_CHANGELOG_SQL = f"""
SELECT rec_key, update_no, rec_offset, best.reading AS min_value, best.tag AS tag,
       CASE WHEN update_no = 1 THEN rec_value
            ELSE concat(best.reading, '_', best.tag, '_end:',
                        strftime(make_timestamp(epoch_us(rec_time)), '%d-%m-%Y %I:%M:%S')) END AS out_value
FROM (SELECT *, row_number() OVER so_far AS update_no,
             min(struct_pack(reading, rec_offset, rec_partition, tag)) OVER so_far AS best
      FROM {sql.READINGS} WHERE rec_key IS NOT NULL AND reading IS NOT NULL
      WINDOW so_far AS (PARTITION BY rec_key ORDER BY rec_offset, rec_partition))
"""


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the job messages: the latest record per key and partition, including tombstones."""
    job = jobs.CompactTopic(
        source=tables.topic(data_dir, "job_messages"), output=OutputPaths(spark).table
    )
    return job.run(spark).drop("topic")


TOPIC_COMPACTION_SQL = """
SELECT rec_partition, rec_key, rec_offset, rec_value, rec_time, count(*) OVER slot - 1 AS superseded
FROM (SELECT DISTINCT * FROM job_messages WHERE rec_key IS NOT NULL)
WINDOW slot AS (PARTITION BY rec_partition, rec_key) QUALIFY rec_offset = max(rec_offset) OVER slot
"""


def key_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sender's message history (SCD Type 2), with the offset range in which each version was current."""
    return jobs.WriteHistory(
        source=tables.topic(data_dir, "text_messages"), output=OutputPaths(spark).table
    ).run(spark)


KEY_VALUE_HISTORY_SQL = """
SELECT rec_key, count(rec_value) OVER log_order AS version_no, rec_value,
       rec_offset AS from_offset, rec_time AS from_time,
       lead(rec_offset) OVER log_order AS until_offset, lead(rec_time) OVER log_order AS until_time
FROM (FROM text_messages WHERE rec_key IS NOT NULL
      QUALIFY rec_value IS DISTINCT FROM lag(rec_value) OVER (PARTITION BY rec_key ORDER BY rec_offset, rec_partition))
WINDOW log_order AS (PARTITION BY rec_key ORDER BY rec_offset, rec_partition) QUALIFY rec_value IS NOT NULL
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the senders whose latest message was inserted, updated or deleted since the cutoff."""
    return keyed.get_changes_since(
        tables.records(spark, data_dir, "text_messages"), tables.CUTOFF
    )


SNAPSHOT_DIFF_SQL = f"""
SELECT rec_key,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_value, new_value
FROM (SELECT rec_key,
             last(rec_value ORDER BY rec_offset, rec_partition) FILTER (rec_time < {sql.CUTOFF}) AS old_value,
             last(rec_value ORDER BY rec_offset, rec_partition) AS new_value
      FROM text_messages WHERE rec_key IS NOT NULL GROUP BY rec_key)
WHERE old_value IS DISTINCT FROM new_value
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition, from its committed offset to the log end offset."""
    commits = read_table(spark, tables.path(data_dir, "offset_commits"), COMMIT_SCHEMA)
    return logs.compute_consumer_lag(
        tables.records(spark, data_dir, *MESSAGE_TABLES), commits
    )


CONSUMER_LAG_SQL = f"""
SELECT group_name, topic, rec_partition, next_offset, max(rec_offset) + 1 AS end_offset,
       count(DISTINCT rec_offset) FILTER (rec_offset >= next_offset) AS unread_records,
       min(rec_time) FILTER (rec_offset >= next_offset) AS oldest_unread_at
FROM (SELECT group_name, topic, rec_partition, arg_max(next_offset, commit_id) AS next_offset
      FROM offset_commits GROUP BY ALL)
LEFT JOIN {sql.ALL_MESSAGES} USING (topic, rec_partition) GROUP BY ALL
"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and duplicate deliveries in each partition of the three topics."""
    return logs.find_offset_gaps(tables.records(spark, data_dir, *MESSAGE_TABLES))


OFFSET_GAP_AUDIT_SQL = f"""
SELECT topic, rec_partition, min(rec_offset) AS first_offset, max(rec_offset) AS last_offset,
       count(*) AS deliveries, count(DISTINCT rec_offset) AS n_records, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS widest_gap
FROM (SELECT *, greatest(rec_offset - lag(rec_offset) OVER in_order - 1, 0) AS gap FROM {sql.ALL_MESSAGES}
      WINDOW in_order AS (PARTITION BY topic, rec_partition ORDER BY rec_offset))
GROUP BY ALL
"""


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job messages that would be dropped with an allowed lateness of 30 seconds."""
    return logs.late_records(tables.records(spark, data_dir, "job_messages"))


LATE_RECORDS_SQL = f"""
SELECT DISTINCT rec_partition, rec_offset, rec_key, rec_time, stream_time,
       {sql.millis_between_sql("rec_time", "stream_time")} AS late_ms
FROM (SELECT *, max(rec_time) OVER (PARTITION BY rec_partition ORDER BY rec_offset) AS stream_time FROM job_messages)
WHERE rec_time < stream_time - INTERVAL 30 SECOND
"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top 20 keys by delivery count, with their share of its traffic."""
    return logs.hot_keys(tables.records(spark, data_dir, *MESSAGE_TABLES))


HOT_KEYS_SQL = f"""
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY deliveries DESC, rec_key))::INT AS place,
       rec_key, deliveries, traffic_share, n_partitions
FROM (SELECT topic, rec_key, count(*) AS deliveries, count(DISTINCT rec_partition) AS n_partitions,
             count(*) / sum(count(*)) OVER (PARTITION BY topic) AS traffic_share
      FROM {sql.ALL_MESSAGES} GROUP BY topic, rec_key)
WHERE rec_key IS NOT NULL QUALIFY place <= 20
"""


def failures_with_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure message to its node's latest reading at or before the failure (as-of join)."""
    return runs.join_failures_to_latest_reading(
        tables.records(spark, data_dir, "job_messages"),
        tables.records(spark, data_dir, "reading_messages"),
    )


FAILURES_WITH_LAST_READING_SQL = f"""
SELECT f.rec_partition, f.rec_offset, f.rec_key, f.rec_time, reading, r.rec_time AS reading_at
FROM (FROM {sql.JOB_EVENTS} WHERE state = 'fail') f
LEFT JOIN (FROM {sql.READINGS} WHERE reading IS NOT NULL) r ON r.rec_key = f.rec_key AND r.rec_time <= f.rec_time
QUALIFY row_number() OVER (PARTITION BY f.rec_partition, f.rec_offset
                           ORDER BY r.rec_time DESC, r.rec_offset DESC, r.rec_partition DESC) = 1
"""


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `@name` mentions in the text messages by sender and mentioned user."""
    return social.build_mention_edges(
        tables.records(spark, data_dir, "text_messages"),
        tables.read_user_names(spark, data_dir),
    )


MENTION_EDGES_SQL = f"""
SELECT rec_key AS sender_key, user_id, count(*) AS mentions
FROM (SELECT rec_key, unnest(string_split(rec_value, ' ')) AS piece FROM text_messages WHERE rec_key IS NOT NULL)
JOIN (SELECT DISTINCT user_id, user_name FROM {sql.NAMES} WHERE user_name <> '') ON piece = '@' || user_name
GROUP BY ALL
"""


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each node's readings."""
    return estimates.estimate_reading_quantiles(
        tables.records(spark, data_dir, "reading_messages")
    )


def queue_load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's active run count over time, with one row per interval between changes."""
    return runs.compute_queue_load(tables.records(spark, data_dir, "job_messages"))


QUEUE_LOAD_TIMELINE_SQL = f"""
WITH runs AS (
    SELECT split_part(rec_value, ',', 4) AS queue_name, run_id, min(rec_time) FILTER (state = 'start') AS started,
           max(rec_time) FILTER (state IN ('done', 'fail')) AS ended
    FROM {sql.JOB_EVENTS} WHERE run_id IS NOT NULL AND queue_name <> '' GROUP BY ALL),
changes AS (
    SELECT queue_name, unnest([started, ended]) AS changed_at, unnest([1, -1]) AS change
    FROM runs WHERE started IS NOT NULL AND (ended IS NULL OR ended > started))
SELECT queue_name, changed_at, (sum(sum(change)) OVER timeline)::BIGINT AS active_runs,
       lead(changed_at) OVER timeline AS until_at
FROM changes WHERE changed_at IS NOT NULL GROUP BY queue_name, changed_at HAVING sum(change) <> 0
WINDOW timeline AS (PARTITION BY queue_name ORDER BY changed_at)
"""


def purge_departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the messages, follow edges and names, excluding tombstoned users, and return the retained rows."""
    sources = {
        "messages": "text_messages",
        "edges": "follower_lines",
        "names": "user_lines",
    }
    job = PurgeDepartedUsers(
        messages=tables.topic(data_dir, sources["messages"]),
        edges=tables.path(data_dir, sources["edges"]),
        names=tables.path(data_dir, sources["names"]),
        output=OutputPaths(spark).table,
        echo=tables.log,
    )
    return (
        job.run(spark)
        .replace(sources, subset=["part"])
        .withColumnRenamed("part", "source_table")
    )


PURGE_DEPARTED_USERS_SQL = f"""
WITH departed AS (
    SELECT TRY_CAST(rec_key AS BIGINT) AS id, rec_key FROM text_messages WHERE id::VARCHAR = rec_key
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY rec_offset DESC, rec_partition DESC) = 1
        AND rec_value IS NULL),
their_edges AS (FROM {sql.EDGES} WHERE src IN (SELECT id FROM departed) OR dst IN (SELECT id FROM departed))
SELECT DISTINCT 'text_messages' AS source_table, rec_partition::VARCHAR AS segment, rec_offset AS place, rec_key,
       rec_value AS content
FROM text_messages ANTI JOIN departed USING (rec_key)
UNION ALL SELECT 'follower_lines', file_name, line_no, NULL, line_text
FROM follower_lines ANTI JOIN their_edges USING (file_name, line_no)
UNION ALL SELECT 'user_lines', file_name, line_no, NULL, line_text
FROM user_lines ANTI JOIN departed ON id = {sql.parse_integer_sql("split_part(line_text, ',', 1)")}
"""
