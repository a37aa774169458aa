"""Jobs that maintain the latest value for each key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.times import period_start
from rillworks.operators import keyed
from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.joins import splittable_join
from rillworks.sources.batch_folder import Batch
from rillworks.sources.keyed_table import KeyedTable
from rillworks.streaming.job import TopicJob
from rillworks.streaming.log_order import LogOrderJob, BatchStep

_ENTRY_SCHEMA = "rec_key string, rec_value string, rec_partition int, rec_offset bigint"


@dataclass(frozen=True, kw_only=True)
class LatestPerKey(TopicJob):
    """Maintain `table` with each key's latest value; a null value deletes the key.

    The latest value is determined by log order, not arrival order. A deleted key keeps a hidden
    tombstone, so redelivering an older record cannot restore it.
    """

    table: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).drop("topic")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._table.upsert(
            keyed.get_latest_records(batch_df, F.count("*").alias("n_records")), batch
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return keyed.filter_live_entries(self._table.read(spark))

    def status(self, spark: SparkSession) -> DataFrame:
        """Return `records_read` and `result_rows` (the key count, excluding deleted keys)."""
        return self._table.read(spark).selectExpr(
            "coalesce(sum(n_records), 0) AS records_read",
            "count(rec_key, rec_value) AS result_rows",
        )

    @property
    def _table(self) -> KeyedTable:
        def merge_latest(versions: DataFrame, keys: list[str]) -> DataFrame:
            return keyed.get_latest_records(
                versions, F.sum("n_records").alias("n_records")
            )

        return KeyedTable(
            self.table,
            f"{_ENTRY_SCHEMA}, rec_time timestamp, n_records bigint",
            ["rec_key"],
            merge_latest,
        )


@dataclass(frozen=True, kw_only=True)
class PeriodicSnapshot(LogOrderJob):
    """Publish a full snapshot of each partition's state for every non-empty period of its stream time.

    Once stream time passes the end of a period, the snapshot is published to the partition it describes,
    with its tick as `rec_time`. With `publish_open_periods`, `drain` also publishes each partition's open
    period. Those rows carry a `draft` number and are invalidated as soon as the job reads more records.

    State is stored in a table, because per-group streaming state would process a whole partition
    in a single task.
    """

    period_seconds: int = 1
    trigger_seconds: float = 1
    publish_open_periods: bool = False

    def drain(self, spark: SparkSession) -> None:
        super().drain(spark)
        if self.publish_open_periods:
            self._publish_drafts(spark)

    def advance(self, step: BatchStep) -> None:
        spark = step.records.sparkSession
        stored_values = self._values.read(spark, before=step.batch).join(
            step.resumed, "rec_partition", "left_semi"
        )
        stream_times = step.resumed.selectExpr(
            "rec_partition",
            "last_offset AS rec_offset",
            "timestamp_micros(newest_micros) AS rec_time",
        )
        changelog = step.records.unionByName(
            stored_values, allowMissingColumns=True
        ).unionByName(stream_times, allowMissingColumns=True)
        latest_values = (
            step.records.filter("rec_key IS NOT NULL")
            .groupBy("rec_partition", "rec_key")
            .agg(
                F.max("rec_offset").alias("rec_offset"),
                F.max_by("rec_value", "rec_offset").alias("rec_value"),
            )
        )

        def publish_closed_periods() -> None:
            closed_snapshots = keyed.snapshots(changelog, self.period_seconds).filter(
                "NOT is_open"
            )
            self._publish(step.with_revision(closed_snapshots), step.batch)

        run_concurrently(
            spark,
            publish_closed_periods,
            lambda: self._values.upsert(latest_values, step.batch),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        published_df = self.standing(
            self.target.read(spark, revision="int", draft="bigint")
        )
        valid_df = published_df.filter(
            F.col("draft").isNull() | (F.col("draft") == self.ledger.version(spark))
        )
        return valid_df.selectExpr(
            "rec_partition", "rec_time AS tick", "rec_key", "rec_value"
        )

    def _publish_drafts(self, spark: SparkSession) -> None:
        tick = period_start(
            F.timestamp_micros("newest_micros"), self.period_seconds
        ).alias("tick")
        open_periods = (
            self.progress_table(spark)
            .select("rec_partition", tick, "revision")
            .dropna()
        )
        draft_snapshots = splittable_join(
            self._values.read(spark).filter("rec_value IS NOT NULL"),
            open_periods,
            "rec_partition",
        )
        draft_number = self.ledger.version(spark)
        self._publish(draft_snapshots, Batch("draft", draft_number), draft=draft_number)

    def _publish(
        self, snapshots: DataFrame, batch: Batch, draft: int | None = None
    ) -> None:
        messages = snapshots.selectExpr(
            "rec_key", "rec_value", "rec_partition", "tick AS rec_time", "revision"
        )
        self.target.publish(
            messages.withColumn("draft", F.lit(draft).cast("long")), batch
        )

    @property
    def _values(self) -> KeyedTable:
        return KeyedTable(self.state, _ENTRY_SCHEMA, ["rec_partition", "rec_key"])
