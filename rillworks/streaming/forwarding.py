"""Jobs that filter, rewrite, re-key, enrich or deduplicate a topic's records and forward them."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.parsing import parse_job_message
from rillworks.operators import messages
from rillworks.operators.logs import (
    LOG_ORDER_COLUMNS,
    PARTITION_COLUMNS,
    message_digest,
    get_end_offsets_at,
    get_committed_offsets,
)
from rillworks.operators.social import build_sender_lookup, with_sender_names
from rillworks.operators.terms import match_terms
from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.lineage import held, materialize
from rillworks.plans.pruning import TimeSpans
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.graph_files import parse_names
from rillworks.sources.keyed_table import KeyedTable, merge_by_sum, make_aggregate_merge
from rillworks.sources.lines import read_lines
from rillworks.sources.parquet import read_table
from rillworks.sources.topics import COMMIT_SCHEMA, ORIGIN_TYPES, POSITION_SCHEMA, Topic
from rillworks.streaming.job import RunningJob, TopicJob
from rillworks.streaming.ledger import ProcessedOffsetStore


@dataclass(frozen=True, kw_only=True)
class PublishingJob(TopicJob):
    """A job that publishes to the topic `target`."""

    target: Topic

    def start(self, spark: SparkSession, drain: bool = False) -> RunningJob:
        self.target.create(spark)
        return super().start(spark, drain)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.target.publish(batch_df, batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.target.read(spark)

    def published_by_origin(self, spark: SparkSession, **headers: str) -> DataFrame:
        """Return the published messages with their partition and offset in `source`. Requires source headers."""
        published_df = self.target.read(spark, **ORIGIN_TYPES, **headers)
        return published_df.drop("rec_partition", "rec_offset").withColumnsRenamed(
            {"source_partition": "rec_partition", "source_offset": "rec_offset"}
        )


@dataclass(frozen=True, kw_only=True)
class FilterRewrite(PublishingJob):
    """Keep the messages that contain `term`, replace `old` with `new`, and publish them under `key`."""

    term: str = "job-sm"
    old: str = "job"
    new: str = "WORKER"
    key: str = "my_key"

    def stream(self, spark: SparkSession) -> DataFrame:
        filtered_df = messages.filter_contains(self.records(spark), self.term)
        rewritten_df = messages.replace_text(filtered_df, self.old, self.new)
        return messages.to_messages_with_source_headers(
            messages.rekey(rewritten_df, F.lit(self.key))
        )


@dataclass(frozen=True, kw_only=True)
class AppendSuffix(PublishingJob):
    """Copy a topic, appending `suffix` to every value and keeping the key."""

    suffix: str = " TEST"

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        suffixed_df = messages.to_messages_with_source_headers(
            messages.append_suffix(batch_df, self.suffix)
        )
        input_counts = batch_df.groupBy("rec_partition").agg(
            F.count("*").alias("n_records")
        )
        with held(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.target.publish(suffixed_df, batch),
                lambda: self._taken.upsert(input_counts, batch),
            )

    def status(self, spark: SparkSession) -> DataFrame:
        """Return `records_read` (the input record count) and `result_rows` (the target topic's record count)."""
        published_count = (
            self.target.read(spark).agg(F.count("*")).scalar().alias("result_rows")
        )
        return (
            self._taken.read(spark)
            .selectExpr("coalesce(sum(n_records), 0) AS records_read")
            .select("*", published_count)
        )

    @property
    def _taken(self) -> KeyedTable:
        return KeyedTable(
            f"{self.checkpoint}/taken",
            "rec_partition int, n_records bigint",
            ["rec_partition"],
            merge_by_sum,
        )


@dataclass(frozen=True, kw_only=True)
class PrependPrefix(PublishingJob):
    """Prepend `prefix` to every value and publish it without a key."""

    prefix: str = "Do it "

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.prefixed(self.records(spark))

    def prefixed(self, records: DataFrame) -> DataFrame:
        return messages.to_messages_with_source_headers(
            messages.prepend_prefix(
                messages.values(records, *LOG_ORDER_COLUMNS), self.prefix
            )
        )


@dataclass(frozen=True, kw_only=True)
class ResumePrefix(PrependPrefix):
    """Resume the prefix job from the offsets of consumer group `group`, publishing each unread record once.

    `commits` is the group's commit log and is never modified. The job saves its own offsets in the
    table `positions`, so later runs publish no duplicates, even with a new checkpoint.
    """

    group: str
    commits: str
    positions: str

    def starting_positions(self, spark: SparkSession) -> DataFrame:
        """Return this job's saved offset for each partition, falling back to the group's committed offset."""
        commit_log = read_table(spark, self.commits, COMMIT_SCHEMA).filter(
            F.col("group_name") == self.group
        )
        saved_offsets = self._own_positions.read(spark)
        return saved_offsets.unionByName(
            get_committed_offsets(commit_log)
            .drop("group_name")
            .join(saved_offsets, list(PARTITION_COLUMNS), "left_anti")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select(
            *PARTITION_COLUMNS, "rec_offset", "rec_value", F.lit(0).alias("source_no")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        offset_store = ProcessedOffsetStore(f"{self.checkpoint}/offsets")
        with held(batch_df):
            new_messages = self.prefixed(offset_store.unseen(batch_df, batch))
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.target.publish(new_messages, batch),
                lambda: offset_store.enter(batch_df, batch),
            )
            self._own_positions.upsert(get_end_offsets_at(batch_df), batch)

    @property
    def _own_positions(self) -> KeyedTable:
        return KeyedTable(
            self.positions,
            POSITION_SCHEMA,
            PARTITION_COLUMNS,
            make_aggregate_merge(F.max),
        )


@dataclass(frozen=True, kw_only=True)
class Subscribe(PublishingJob):
    """Subscribe to a topic at its latest offsets, skipping the backlog, and forward new records unchanged."""

    start_at: str = "latest"

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages.to_messages_with_source_headers(self.records(spark), "rec_time")


@dataclass(frozen=True, kw_only=True)
class RekeyByRun(PublishingJob):
    """Re-key job messages by run ID, so each run goes to a single partition. The old key becomes a header."""

    def stream(self, spark: SparkSession) -> DataFrame:
        records = self.records(spark).withColumn("previous_key", F.col("rec_key"))
        rekeyed_df = messages.rekey(
            records, parse_job_message(F.col("rec_value")).run
        ).filter("rec_key IS NOT NULL")
        return messages.to_messages_with_source_headers(rekeyed_df, "previous_key")


@dataclass(frozen=True, kw_only=True)
class AddSenderNames(PublishingJob):
    """Enrich each message with a `user_name` header looked up in `names`, which is reloaded on every start."""

    names: str

    def stream(self, spark: SparkSession) -> DataFrame:
        sender_lookup = materialize(
            build_sender_lookup(parse_names(read_lines(spark, self.names)))
        )
        return messages.to_messages_with_source_headers(
            with_sender_names(self.records(spark), sender_lookup), "user_name"
        )


@dataclass(frozen=True, kw_only=True)
class DropDuplicates(PublishingJob):
    """Deduplicate messages, no matter how far apart redeliveries and producer retries arrive.

    The job stores each message's digest and event time, and each batch looks up only the time ranges
    it spans. If `lateness_seconds` is set, messages more than that far behind the maximum event time
    of earlier batches are dropped, and their digests expire.
    """

    lateness_seconds: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).drop("topic").withColumn("digest", message_digest())

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        max_event_micros = self._digests().note(spark, before=batch) or []
        is_on_time = F.lit(True)
        if max_event_micros and self.lateness_seconds is not None:
            watermark_micros = max_event_micros[0] - self.lateness_seconds * 1_000_000
            is_on_time = F.col("rec_time").isNull() | (
                F.unix_micros("rec_time") >= watermark_micros
            )
        digest_groups = batch_df.filter(is_on_time).groupBy("digest", "rec_time")
        first_record = F.min_by(
            F.struct("rec_key", "rec_value", *LOG_ORDER_COLUMNS),
            F.struct(*LOG_ORDER_COLUMNS),
        ).alias("first")
        with held(
            digest_groups.agg(first_record).select("digest", "rec_time", "first.*")
        ) as deduplicated_df, ExitStack() as cache_stack:
            time_spans = TimeSpans.of(deduplicated_df, "rec_time")
            new_records = deduplicated_df.join(
                self.remembered(spark, time_spans, before=batch), "digest", "left_anti"
            )
            # Cache the join for both writes. With no earlier batches Spark prunes it, and they read `deduplicated_df`.
            if self._digests().version(spark, before=batch):
                cache_stack.enter_context(held(new_records)).count()
                deduplicated_df.unpersist()
            max_event_micros = sorted(
                [*max_event_micros, *(span_end for _, span_end in time_spans.spans)]
            )[-1:]
            run_concurrently(
                spark,
                lambda: self.target.publish(
                    messages.to_messages_with_source_headers(new_records, "rec_time"),
                    batch,
                    is_held=True,
                ),
                lambda: self._digests(is_on_time).upsert(
                    new_records.select("digest", "rec_time"),
                    batch,
                    note=max_event_micros,
                ),
            )

    def remembered(
        self, spark: SparkSession, time_spans: TimeSpans, before: Batch | None = None
    ) -> DataFrame:
        """Return the digests of published messages whose event time is null or within `time_spans`."""
        return (
            self._digests()
            .read(spark, before)
            .filter(F.col("rec_time").isNull() | time_spans.widened(0, 0))
        )

    def _digests(self, retention_filter: Column | str = "true") -> KeyedTable:
        """Return the digest state table. Compaction drops digests that do not match `retention_filter`."""
        return KeyedTable(
            f"{self.checkpoint}/digests",
            "digest binary, rec_time timestamp",
            ["digest"],
            lambda versions, keys: versions.filter(retention_filter),
            sort_by=["rec_time"],
        )


@dataclass(frozen=True, kw_only=True)
class RouteByTerms(TopicJob):
    """Route each message to one partition directory of `output` per term that it contains.

    The table `terms` is reloaded for every batch, so a new term takes effect without a restart.
    """

    terms: str
    output: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select(
            "rec_partition", "rec_offset", "rec_key", "rec_value"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        matched_df = match_terms(
            batch_df,
            "rec_value",
            read_table(batch_df.sparkSession, self.terms, "term string"),
        )
        # Rebalance so that a rare term gets a single file, while a skewed term is still split across tasks.
        routed_df = matched_df.withColumn("route", self._route(F.col("term"))).hint(
            "rebalance", "route"
        )
        BatchFolder(self.output).append(routed_df, batch, partition_by=["route"])

    def result(self, spark: SparkSession, term: str | None = None) -> DataFrame:
        """Return the routed messages. If `term` is given, read only that term's partition."""
        schema = "term string, rec_partition int, rec_offset bigint, rec_key string, rec_value string, route string"
        routed_df = BatchFolder(self.output).read(spark, schema)
        return (
            routed_df
            if term is None
            else routed_df.filter(F.col("route") == self._route(F.lit(term)))
        ).drop("route")

    @staticmethod
    def _route(term: Column) -> Column:
        """Hash a term into a valid directory name, even if the term is empty or very long."""
        return F.sha1(term)
