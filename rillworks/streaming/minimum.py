"""Streaming jobs for `<integer>_<tag>` readings: validation, running minimum, and alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.encoding import format_minimum_message
from rillworks.operators import messages, readings
from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.lineage import held
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.keyed_table import KeyedTable, make_aggregate_merge
from rillworks.sources.topics import Topic
from rillworks.streaming.forwarding import PublishingJob
from rillworks.streaming.job import TopicJob
from rillworks.streaming.log_order import LogOrderJob, BatchStep


@dataclass(frozen=True, kw_only=True)
class ValidateReadings(TopicJob):
    """Append invalid readings, with a reason, to the `rejects` table and publish the rest to the `valid` topic."""

    rejects: str
    valid: Topic | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return readings.with_reject_reason(self.records(spark))

    def apply(self, df: DataFrame, batch: Batch) -> None:
        writes = [
            lambda: BatchFolder(self.rejects).append(
                df.filter("reason IS NOT NULL"), batch
            )
        ]
        if self.valid:
            valid_df = messages.to_messages_with_source_headers(
                df.filter("reason IS NULL"), "rec_time"
            )
            writes.append(lambda: self.valid.publish(valid_df, batch))
        with held(df):
            run_concurrently(df.sparkSession, *writes)

    def result(self, spark: SparkSession) -> DataFrame:
        schema = "rec_partition int, rec_offset bigint, rec_key string, rec_value string, reason string"
        return BatchFolder(self.rejects).read(spark, schema)


@dataclass(frozen=True, kw_only=True)
class RunningMinimum(PublishingJob):
    """Maintain the minimum reading per key in `table` and publish each batch's keys as `<min>_<tag>_end:<time>`.

    An invalid value never fails the stream. It sets the key's `poisoned` flag, which is also sent as
    a header on the key's updates, and is appended to the `rejects` table if one is configured.
    """

    table: str
    rejects: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        if self.rejects is None:
            self._update(df, batch)
            return
        with held(df):
            invalid_df = readings.with_reject_reason(df).filter("reason IS NOT NULL")
            write_rejects = BatchFolder(self.rejects).append
            run_concurrently(
                df.sparkSession,
                lambda: self._update(df, batch),
                lambda: write_rejects(invalid_df, batch),
            )

    def result(self, spark: SparkSession) -> DataFrame:
        return readings.format_min_report(self._table.read(spark)).filter(
            "rec_key IS NOT NULL"
        )

    def status(self, spark: SparkSession) -> DataFrame:
        """Return the record count as `records_read` and the distinct key count as `result_rows`."""
        return self._table.read(spark).selectExpr(
            "coalesce(sum(n_records), 0) AS records_read",
            "count(rec_key) AS result_rows",
        )

    def _update(self, df: DataFrame, batch: Batch) -> None:
        states_df = self._table.upsert(readings.aggregate_min_states(df), batch)
        if self._table.version(df.sparkSession, before=batch):
            states_df = self._table.lookup(states_df)
        updates_df = readings.format_min_report(states_df).dropna(
            subset=["rec_key", "min_value"]
        )
        message = format_minimum_message(
            F.col("min_value"), F.col("tag"), F.col("updated_at")
        ).alias("rec_value")
        self.target.publish(updates_df.select("rec_key", message, "poisoned"), batch)

    @property
    def _table(self) -> KeyedTable:
        best_type = "struct<reading: bigint, rec_offset: bigint, rec_partition: int, tag: string>"
        schema = f"rec_key string, best {best_type}, n_records bigint, updated_at timestamp, poisoned boolean"
        return KeyedTable(
            self.table,
            schema,
            ["rec_key"],
            readings.merge_minimum_states,
            lookup_by="rec_key",
        )


@dataclass(frozen=True, kw_only=True)
class MinimumAlerts(LogOrderJob):
    """Publish a `<reading>_<tag>` alert whenever a reading is a new minimum for its key and partition.

    The minima are stored in the `state` table so that a hot key's readings can be scanned in parallel.
    """

    def advance(self, step: BatchStep) -> None:
        valid_df = readings.filter_valid_readings(step.records)
        state_df = self._minima.lookup(step.records, before=step.batch).join(
            step.resumed, "rec_partition", "left_semi"
        )
        alerts_df = step.with_revision(readings.find_new_minimums(valid_df, state_df))
        alerts_df = alerts_df.withColumn(
            "rec_value", F.concat_ws("_", "min_value", "tag")
        )
        alerts_df = messages.to_messages_with_source_headers(
            alerts_df, "min_value", "tag", "previous_min", "revision"
        )
        minima_df = valid_df.groupBy(*self._minima.keys).agg(
            F.min("reading").alias("reading")
        )
        run_concurrently(
            valid_df.sparkSession,
            lambda: self.target.publish(alerts_df, step.batch),
            lambda: self._minima.upsert(minima_df, step.batch),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        header_types = {
            "min_value": "bigint",
            "tag": "string",
            "previous_min": "bigint",
        }
        alerts_df = self.standing(
            self.published_by_origin(spark, **header_types, revision="int")
        )
        return alerts_df.select("rec_partition", "rec_offset", "rec_key", *header_types)

    @property
    def _minima(self) -> KeyedTable:
        schema = "rec_partition int, rec_key string, reading bigint"
        return KeyedTable(
            self.state,
            schema,
            ["rec_partition", "rec_key"],
            make_aggregate_merge(F.min),
            lookup_by="rec_key",
        )
