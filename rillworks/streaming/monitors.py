"""Streaming jobs that maintain tables of monitoring metrics."""

from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from rillworks.operators import estimates, messages, readings, runs, windows
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.keyed_table import KeyedTable
from rillworks.sources.topics import Topic
from rillworks.streaming.job import EventTimeJob, StreamJob, TopicJob


@dataclass(frozen=True, kw_only=True)
class FilterPreview(TopicJob):
    """Show up to ten messages containing `term` per batch and store the first ten per interval in `table`."""

    table: str
    term: str = "job-sm"
    interval_seconds: int = 1
    trigger_seconds: float = 1

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages.filter_contains(self.records(spark), self.term)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        BatchFolder(self.table).append(
            windows.get_preview_candidates(df, self.interval_seconds), batch
        )
        self.preview(
            df.select("rec_partition", "rec_offset", "rec_key", "rec_value"), batch
        )

    def result(self, spark: SparkSession) -> DataFrame:
        schema = "interval_start timestamp, rec_partition int, rec_offset bigint, rec_key string, rec_value string"
        return windows.preview(BatchFolder(self.table).read(spark, schema))


@dataclass(frozen=True, kw_only=True)
class AggregateJob(StreamJob):
    """Base class for streaming aggregations that upsert changed groups into `table` after each batch."""

    table: str
    SCHEMA: ClassVar[str]
    KEYS: ClassVar[tuple[str, ...]]

    def apply(self, df: DataFrame, batch: Batch) -> None:
        KeyedTable(self.table, self.SCHEMA, self.KEYS).upsert(df, batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return KeyedTable(self.table, self.SCHEMA, self.KEYS).read(spark)


@dataclass(frozen=True, kw_only=True)
class SlidingMatchRate(AggregateJob, EventTimeJob):
    """Track the fraction of messages containing `term` over a sliding window."""

    term: str = "job-sm"
    window_seconds: int = 60
    slide_seconds: int = 10
    SCHEMA = "period_start timestamp, n_records bigint, n_matches bigint"
    KEYS = ("period_start",)

    def stream(self, spark: SparkSession) -> DataFrame:
        return windows.count_matches_per_pane(
            self.records(spark), self.term, self.slide_seconds
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return windows.sliding_match_rate(
            super().result(spark), self.window_seconds, self.slide_seconds
        )


@dataclass(frozen=True, kw_only=True)
class ReadingStats(AggregateJob, EventTimeJob):
    """Maintain the min, max, sum, and valid and invalid reading counts per key and period."""

    period_seconds: int = 60
    SCHEMA = (
        "rec_key string, period_start timestamp, n_valid bigint, n_invalid bigint, "
        "min_value bigint, max_value bigint, sum_value decimal(38,0)"
    )
    KEYS = ("rec_key", "period_start")

    def stream(self, spark: SparkSession) -> DataFrame:
        return readings.reading_stats(self.records(spark), self.period_seconds)


@dataclass(frozen=True, kw_only=True)
class SenderSessions(AggregateJob, EventTimeJob):
    """Sessionize messages by sender. A late message may merge two sessions."""

    gap_seconds: int = 30
    SCHEMA = "rec_key string, period_start timestamp, first_at timestamp, last_at timestamp, n_messages bigint"
    KEYS = ("rec_key", "period_start")

    def stream(self, spark: SparkSession) -> DataFrame:
        return windows.aggregate_activity_slots(self.records(spark), self.gap_seconds)

    def result(self, spark: SparkSession) -> DataFrame:
        return windows.sessionize(super().result(spark), self.gap_seconds)


@dataclass(frozen=True, kw_only=True)
class SilentKeys(AggregateJob):
    """List keys that have been inactive across all `sources` for more than `silence_seconds`."""

    sources: tuple[Topic, ...]
    silence_seconds: int = 60
    SCHEMA = "rec_key string, last_seen timestamp"
    KEYS = ("rec_key",)

    def stream(self, spark: SparkSession) -> DataFrame:
        return windows.get_last_seen(
            reduce(DataFrame.union, [source.stream(spark) for source in self.sources])
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return windows.silent_keys(super().result(spark), self.silence_seconds)


@dataclass(frozen=True, kw_only=True)
class RunOutcomes(AggregateJob, TopicJob):
    """Match each run's start and end messages and store its outcome and duration."""

    SCHEMA = "run_id string, started_at timestamp, ended_at timestamp, outcome string, duration_ms bigint"
    KEYS = ("run_id",)

    def stream(self, spark: SparkSession) -> DataFrame:
        return runs.run_outcomes(self.records(spark))


@dataclass(frozen=True, kw_only=True)
class ActiveKeys(AggregateJob, EventTimeJob):
    """Estimate the distinct key count per period. The only state is one small sketch per period."""

    period_seconds: int = 60
    SCHEMA = "period_start timestamp, n_records bigint, active_keys bigint"
    KEYS = ("period_start",)

    def stream(self, spark: SparkSession) -> DataFrame:
        return estimates.active_keys(self.records(spark), self.period_seconds)
