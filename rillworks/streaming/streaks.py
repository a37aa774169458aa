"""Detect consecutive failures per node: one job forwards run-end events and a second tracks the streaks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.operators import messages, runs
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import held
from rillworks.sources.batch_folder import Batch
from rillworks.sources.keyed_table import KeyedTable
from rillworks.sources.topics import ORIGIN_TYPES
from rillworks.streaming.forwarding import PublishingJob
from rillworks.streaming.job import TopicJob

_STATE_KEY_COLUMNS = ["rec_partition", "rec_key"]


@dataclass(frozen=True, kw_only=True)
class ForwardRunEnds(PublishingJob):
    """Forward keyed `done` and `fail` messages, preserving per-key order."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages.to_messages_with_source_headers(
            runs.run_ends(self.records(spark))
        )


@dataclass(frozen=True, kw_only=True)
class FailureStreaks(TopicJob):
    """Maintain each node's streaks of at least `least_failures` failures in `table`, from `ForwardRunEnds` output.

    Partitions and offsets refer to the original topic. Each node in a batch is recomputed from its last
    `done` before the batch's records, so a late record still extends or splits the correct streak.
    """

    table: str
    least_failures: int = 2

    def stream(self, spark: SparkSession) -> DataFrame:
        df = runs.run_ends(self.records(spark, **ORIGIN_TYPES))
        return df.selectExpr(
            "source_partition AS rec_partition",
            "rec_key",
            "source_offset AS rec_offset",
            "failed",
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        new_df = self._ends.upsert(df.distinct(), batch)
        min_offsets_df = new_df.groupBy(*_STATE_KEY_COLUMNS).agg(
            F.min("rec_offset").alias("earliest")
        )
        history_df = splittable_join(
            self._ends.lookup(new_df), min_offsets_df, _STATE_KEY_COLUMNS
        )
        prior_successes = history_df.filter(
            "NOT failed AND rec_offset < earliest"
        ).groupBy(*_STATE_KEY_COLUMNS)
        joined_df = splittable_join(
            history_df,
            prior_successes.agg(F.max("rec_offset").alias("settled_to")),
            _STATE_KEY_COLUMNS,
            "left",
        )
        with held(
            joined_df.filter("settled_to IS NULL OR rec_offset > settled_to").select(
                new_df.columns
            )
        ) as replay_df:
            # Write a row of nulls for each failure that does not start a streak, to clear any it started before.
            failures_df = replay_df.filter("failed").selectExpr(
                "rec_partition", "rec_offset AS first_offset"
            )
            streaks_df = runs.failure_streaks(replay_df, self.least_failures)
            self._streaks.upsert(
                failures_df.join(streaks_df, failures_df.columns, "left"), batch
            )

    def result(self, spark: SparkSession) -> DataFrame:
        return self._streaks.read(spark).dropna(subset="n_failures")

    @property
    def _ends(self) -> KeyedTable:
        schema = "rec_partition int, rec_key string, rec_offset bigint, failed boolean"
        return KeyedTable(
            f"{self.table}/_ends",
            schema,
            [*_STATE_KEY_COLUMNS, "rec_offset"],
            lookup_by="rec_key",
        )

    @property
    def _streaks(self) -> KeyedTable:
        streak_fields = "first_offset bigint, last_offset bigint, n_failures bigint, recovered_offset bigint"
        return KeyedTable(
            self.table,
            f"rec_partition int, rec_key string, {streak_fields}",
            ["rec_partition", "first_offset"],
        )
