"""Queries that run a topic-to-topic job over a message table and return the published records."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs.launcher import Application
from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import OutputPaths
from rillworks.sources.topics import FileTopic
from rillworks.streaming import forwarding
from rillworks.streaming.archive import TopicArchive
from rillworks.streaming.migration import MigrateTopic

_OUTPUT = ("topic AS out_topic", "rec_key AS out_key", "rec_value AS out_value")


def stream_filter_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the small-job messages under a constant key, replacing `job` with `WORKER`."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "job_messages")
    job = forwarding.FilterRewrite(
        source=source, target=paths.topic("test_topic"), checkpoint=paths.checkpoint
    )
    job.drain(spark)
    return job.result(spark).selectExpr(*_OUTPUT)


STREAM_FILTER_REWRITE_SQL = """
SELECT 'test_topic' AS out_topic, 'my_key' AS out_key, replace(rec_value, 'job', 'WORKER') AS out_value
FROM job_messages WHERE contains(rec_value, 'job-sm')
"""


def stream_append_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the text messages with ` TEST` appended to each."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "text_messages")
    job = forwarding.AppendSuffix(
        source=source, target=paths.topic("test_output"), checkpoint=paths.checkpoint
    )
    job.drain(spark)
    return job.result(spark).selectExpr(*_OUTPUT)


STREAM_APPEND_SUFFIX_SQL = """
SELECT 'test_output' AS out_topic, rec_key AS out_key, coalesce(rec_value, 'null') || ' TEST' AS out_value
FROM text_messages
"""


def stream_prepend_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the text messages without keys, each prefixed with `Do it `."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "text_messages")
    target = paths.topic("words")
    Application(
        spark,
        {
            "prefix": {
                "source": source,
                "target": target,
                "checkpoint": paths.checkpoint,
            }
        },
    ).run(drain=True)
    return target.read(spark).selectExpr(*_OUTPUT)


STREAM_PREPEND_PREFIX_SQL = """
SELECT 'words' AS out_topic, NULL::VARCHAR AS out_key, 'Do it ' || coalesce(rec_value, 'null') AS out_value
FROM text_messages
"""


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the text messages, resuming from the committed offsets of the consumer group `prefixer`."""
    paths = OutputPaths(spark)
    job = forwarding.ResumePrefix(
        source=tables.topic(data_dir, "text_messages"),
        group="prefixer",
        commits=tables.path(data_dir, "offset_commits"),
        target=paths.topic("words"),
        positions=paths.table,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.published_by_origin(spark).selectExpr(
        "rec_partition", "rec_offset", "rec_value AS out_value"
    )


RESUME_FROM_COMMITS_SQL = """
SELECT DISTINCT rec_partition, rec_offset, 'Do it ' || coalesce(rec_value, 'null') AS out_value
FROM text_messages LEFT JOIN (
    SELECT topic, rec_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits WHERE group_name = 'prefixer' GROUP BY ALL) USING (topic, rec_partition)
WHERE next_offset IS NULL OR rec_offset >= next_offset
"""


def subscribe_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job messages received by a consumer that subscribes at the cutoff and skips the backlog."""
    paths = OutputPaths(spark)
    job = forwarding.Subscribe(
        source=tables.topic(data_dir, "job_messages"),
        start_at=tables.CUTOFF.isoformat(),
        target=paths.topic("live"),
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.published_by_origin(spark).select(
        "rec_partition", "rec_offset", "rec_key", "rec_value", "rec_time"
    )


SUBSCRIBE_FROM_LATEST_SQL = f"""
SELECT rec_partition, rec_offset, rec_key, rec_value, rec_time FROM job_messages
QUALIFY rec_offset >= min(rec_offset) FILTER (rec_time >= {sql.CUTOFF}) OVER (PARTITION BY rec_partition)
"""


def rekey_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the job messages keyed by run, assigning each run to one of twelve partitions."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "job_messages")
    target = FileTopic(paths.path("runs"), folder_per_partition=True)
    forwarding.RekeyByRun(
        source=source, target=target, checkpoint=paths.checkpoint
    ).drain(spark)
    return target.read(spark, previous_key="string").selectExpr(
        "rec_key AS out_key",
        "rec_value AS out_value",
        "previous_key",
        "rec_partition AS out_partition",
    )


def drop_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and producer retries in the job messages, keeping the offset of any one copy."""
    paths = OutputPaths(spark)
    source = tables.topic(data_dir, "job_messages")
    job = forwarding.DropDuplicates(
        source=source, target=paths.topic("clean"), checkpoint=paths.checkpoint
    )
    job.drain(spark)
    return job.published_by_origin(spark).select(
        "rec_key", "rec_value", "rec_time", "rec_partition", "rec_offset"
    )


def route_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each text message to one output per search term it contains."""
    paths = OutputPaths(spark)
    job = forwarding.RouteByTerms(
        source=tables.topic(data_dir, "text_messages"),
        terms=tables.path(data_dir, "search_terms"),
        output=paths.table,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.result(spark)


ROUTE_BY_TERMS_SQL = """
SELECT term, rec_partition, rec_offset, rec_key, rec_value
FROM text_messages JOIN (SELECT DISTINCT term FROM search_terms) ON contains(rec_value, term)
"""


def messages_with_sender_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every text message enriched with its sender's name from `user_lines`."""
    paths = OutputPaths(spark)
    job = forwarding.AddSenderNames(
        source=tables.topic(data_dir, "text_messages"),
        names=tables.path(data_dir, "user_lines"),
        target=paths.topic("named"),
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    enriched = job.published_by_origin(spark, user_name="string")
    return enriched.select(
        "rec_partition", "rec_offset", "rec_key", "rec_value", "user_name"
    )


MESSAGES_WITH_SENDER_NAMES_SQL = f"""
SELECT rec_partition, rec_offset, rec_key, rec_value, user_name
FROM text_messages
LEFT JOIN (SELECT user_id, min(user_name) AS user_name FROM {sql.NAMES} GROUP BY user_id)
    ON user_id::VARCHAR = rec_key
"""


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all three topics without duplicates and return archive statistics per topic and day."""
    paths = OutputPaths(spark)
    sources = tuple(tables.topic(data_dir, table) for table in tables.MESSAGE_TABLES)
    job = TopicArchive(sources=sources, table=paths.table, checkpoint=paths.checkpoint)
    job.drain(spark)
    return job.result(spark)


TOPIC_ARCHIVE_SQL = """
SELECT topic, coalesce(strftime(make_timestamp(epoch_us(rec_time)), '%Y-%m-%d'), 'unknown') AS rec_day,
       count(*) AS n_records, count(*) - count(rec_value) AS null_values,
       coalesce(sum(strlen(rec_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM job_messages UNION ALL SELECT DISTINCT * FROM text_messages
      UNION ALL SELECT DISTINCT * FROM reading_messages)
GROUP BY ALL
"""


def topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the text messages to a 40-partition topic and translate the offsets of the consumer group `prefixer`."""
    paths = OutputPaths(spark)
    job = MigrateTopic(
        source=tables.topic(data_dir, "text_messages"),
        target=paths.topic("notes"),
        partitions=40,
        group="prefixer",
        commits=tables.path(data_dir, "offset_commits"),
        positions=paths.path("positions"),
        state=paths.table,
        checkpoint=paths.checkpoint,
    )
    job.drain(spark)
    return job.result(spark)
