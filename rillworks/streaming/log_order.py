"""Jobs that must process each partition's records in offset order, regardless of delivery order."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import checkpoint_with_count, held, release
from rillworks.plans.sizing import create_literal_df
from rillworks.sources.batch_folder import Batch
from rillworks.sources.topics import RANGE_SCHEMA
from rillworks.streaming.forwarding import PublishingJob
from rillworks.streaming.ledger import ProcessedOffsetStore

_PROGRESS_SCHEMA = "rec_partition int, first_offset bigint, last_offset bigint, newest_micros bigint, revision int"
_MAX_OFFSET = 2**63 - 1


class LostRecordsError(RuntimeError):
    """Raised when a partition must be replayed but the source no longer retains all of its records."""


class PartitionProgress(NamedTuple):
    """A partition's processed offset range, maximum event time and current output `revision`."""

    rec_partition: int
    first_offset: int
    last_offset: int
    newest_micros: int | None
    revision: int


class BatchStep(NamedTuple):
    """The input records and partition progress for one micro-batch.

    `resumed` holds the previous `PartitionProgress` of partitions whose `records` continue from stored
    state. All other partitions start with empty state. `progress` is the progress after this batch.
    """

    records: DataFrame
    resumed: DataFrame
    progress: list[PartitionProgress]
    batch: Batch

    def with_revision(self, df: DataFrame) -> DataFrame:
        progress_df = create_literal_df(
            df.sparkSession, self.progress, _PROGRESS_SCHEMA
        )
        return splittable_join(
            df, progress_df.select("rec_partition", "revision"), "rec_partition"
        )


@dataclass(frozen=True, kw_only=True)
class LogOrderJob(PublishingJob):
    """A job that incrementally updates per-partition state in the table `state`.

    Brokers deliver each partition in order, but captured files may not. A record below its partition's
    last offset is skipped only if that exact offset was already processed. Otherwise the partition is
    replayed from the source and its output is republished with a higher `revision` header, which
    supersedes the partition's earlier output.
    """

    state: str

    @abstractmethod
    def advance(self, step: BatchStep) -> None:
        """Publish the step's output and update the state. This must be idempotent."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).withColumn("source_no", F.lit(0))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        previous_progress = {
            progress.rec_partition: progress for progress in self.progress(spark, batch)
        }
        with held(batch_df):
            agg_exprs = (
                F.min("rec_offset"),
                F.max("rec_offset"),
                F.max(F.unix_micros("rec_time")),
            )
            partition_stats = (
                batch_df.groupBy("rec_partition").agg(*agg_exprs).collect()
            )
            new_records, replay_partitions = self._sort_out(
                batch_df, partition_stats, previous_progress, batch
            )
            replayed_dfs = (
                [
                    self._read_again(
                        spark,
                        [
                            previous_progress[partition]
                            for partition in replay_partitions
                        ],
                        batch,
                    )
                ]
                if replay_partitions
                else []
            )
            resumed_progress = [
                previous_progress[partition]
                for partition, *_ in partition_stats
                if partition in previous_progress and partition not in replay_partitions
            ]
            step = BatchStep(
                (
                    new_records.unionByName(*replayed_dfs)
                    if replay_partitions
                    else new_records
                ),
                create_literal_df(spark, resumed_progress, _PROGRESS_SCHEMA),
                _advance_progress(
                    previous_progress, partition_stats, replay_partitions
                ),
                batch,
            )
            run_concurrently(
                spark,
                lambda: self.advance(step),
                lambda: self.ledger.enter(batch_df, batch, step.progress),
            )
        release(*replayed_dfs)

    def progress(
        self, spark: SparkSession, before: Batch | None = None
    ) -> list[PartitionProgress]:
        return [
            PartitionProgress(*entry) for entry in self.ledger.note(spark, before) or []
        ]

    def progress_table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, self.progress(spark), _PROGRESS_SCHEMA)

    def standing(self, published_df: DataFrame) -> DataFrame:
        """Return the published rows that belong to the current revision of their `rec_partition`."""
        join_keys = ["rec_partition", "revision"]
        return splittable_join(
            published_df,
            self.progress_table(published_df.sparkSession).select(join_keys),
            join_keys,
        )

    def affected_by(
        self, out_of_order_partitions: set[int], known_partitions: set[int]
    ) -> set[int]:
        """Return the partitions to replay after an out-of-order delivery."""
        return out_of_order_partitions

    @property
    def ledger(self) -> ProcessedOffsetStore:
        return ProcessedOffsetStore(f"{self.state}/_offsets")

    def _sort_out(
        self,
        batch_df: DataFrame,
        partition_stats: list[Row],
        previous_progress: dict[int, PartitionProgress],
        batch: Batch,
    ) -> tuple[DataFrame, set[int]]:
        """Return the unprocessed records and the partitions that must be replayed."""
        if not any(
            partition in previous_progress
            and min_offset <= previous_progress[partition].last_offset
            for partition, min_offset, *_ in partition_stats
        ):
            return batch_df, set()
        progress_df = create_literal_df(
            batch_df.sparkSession, previous_progress.values(), _PROGRESS_SCHEMA
        )
        joined_df = splittable_join(batch_df, progress_df, "rec_partition", "left")
        in_order_df = joined_df.filter(
            "last_offset IS NULL OR rec_offset > last_offset"
        ).select(batch_df.columns)
        out_of_order_df = self.ledger.unseen(
            joined_df.filter("rec_offset <= last_offset").select(batch_df.columns),
            batch,
        )
        if out_of_order_partitions := {
            partition
            for (partition,) in out_of_order_df.select("rec_partition")
            .distinct()
            .collect()
        }:
            return in_order_df.union(out_of_order_df), self.affected_by(
                out_of_order_partitions, set(previous_progress)
            )
        return in_order_df, set()

    def _read_again(
        self, spark: SparkSession, partitions: list[PartitionProgress], batch: Batch
    ) -> DataFrame:
        """Re-read exactly the records that earlier batches processed from the given partitions."""
        offset_ranges = [
            (
                0,
                self.source.name,
                progress.rec_partition,
                progress.first_offset,
                min(progress.last_offset + 1, _MAX_OFFSET),
            )
            for progress in partitions
        ]
        partition_filter = F.col("rec_partition").isin(
            [progress.rec_partition for progress in partitions]
        )
        source_df = self.source.read_covering(
            spark, create_literal_df(spark, offset_ranges, RANGE_SCHEMA)
        ).filter(partition_filter)
        records, found_count = checkpoint_with_count(
            self.ledger.seen(source_df.withColumn("source_no", F.lit(0)), batch)
        )
        if (
            missing_count := self.ledger.count(spark, partition_filter, batch)
            - found_count
        ):
            raise LostRecordsError(
                f"{self.source.address} came out of order, and {missing_count} earlier records are gone"
            )
        return records


def _advance_progress(
    previous_progress: dict[int, PartitionProgress],
    partition_stats: list[Row],
    replay_partitions: set[int],
) -> list[PartitionProgress]:
    revision = max(
        (progress.revision for progress in previous_progress.values()), default=0
    ) + bool(replay_partitions)
    updated_progress = previous_progress | {
        partition: previous_progress[partition]._replace(revision=revision)
        for partition in replay_partitions
    }
    for partition, min_offset, max_offset, max_event_micros in partition_stats:
        progress = updated_progress.get(
            partition,
            PartitionProgress(
                partition, min_offset, max_offset, max_event_micros, revision
            ),
        )
        event_times = [
            micros
            for micros in (progress.newest_micros, max_event_micros)
            if micros is not None
        ]
        offset_range = min(min_offset, progress.first_offset), max(
            max_offset, progress.last_offset
        )
        updated_progress[partition] = PartitionProgress(
            partition, *offset_range, max(event_times, default=None), progress.revision
        )
    return sorted(updated_progress.values())
