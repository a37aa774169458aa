"""Migrate a topic and one of its consumer groups to a topic with a different partition count."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.operators import messages
from rillworks.operators.logs import PARTITION_COLUMNS, get_committed_offsets
from rillworks.plans.joins import splittable_join
from rillworks.sources.batch_folder import Batch
from rillworks.sources.keyed_table import KeyedTable
from rillworks.sources.parquet import read_table
from rillworks.sources.topics import (
    COMMIT_SCHEMA,
    ORIGIN_TYPES,
    POSITION_SCHEMA,
    Topic,
    partition_for_key,
)
from rillworks.streaming.log_order import LogOrderJob, PartitionProgress, BatchStep


@dataclass(frozen=True, kw_only=True)
class MigrateTopic(LogOrderJob):
    """Copy each record once to a new topic with `partitions` partitions, preserving per-key order.

    After each drain, the offsets of `group` are translated: for each target partition, the `positions`
    table stores the offset of the first record the group has not consumed, based on the `commits` log.
    Resuming from there is at-least-once: records may be redelivered, but none are skipped.

    Published records cannot be reordered, so if source records arrive out of order, the copy restarts
    in a separate topic, `<target>-<revision>`. The topic name is recorded in `positions`.
    """

    partitions: int
    group: str
    commits: str
    positions: str

    def drain(self, spark: SparkSession) -> None:
        super().drain(spark)
        self.hand_over(spark)

    def affected_by(
        self, out_of_order: set[int], known_partitions: set[int]
    ) -> set[int]:
        return known_partitions

    def advance(self, step: BatchStep) -> None:
        messages_df = messages.to_messages_with_source_headers(
            step.records.distinct().withColumnRenamed("topic", "source_topic"),
            "rec_time",
            "source_topic",
        )
        partition_key = F.coalesce("rec_key", F.col("source_offset").cast("string"))
        partitioned_df = messages_df.withColumn(
            "rec_partition", partition_for_key(partition_key, self.partitions)
        )
        self._copy(step.progress).publish(partitioned_df, step.batch)

    def hand_over(self, spark: SparkSession) -> None:
        """Save the consumer group's resume offset for each target partition."""
        commits_df = read_table(spark, self.commits, COMMIT_SCHEMA).filter(
            F.col("group_name") == self.group
        )
        committed_df = get_committed_offsets(commits_df).selectExpr(
            "topic AS source_topic", "rec_partition AS source_partition", "next_offset"
        )
        joined_df = splittable_join(
            self._copied(spark),
            committed_df,
            ["source_topic", "source_partition"],
            "left",
        )
        unread_offset = F.when(
            F.expr("next_offset IS NULL OR source_offset >= next_offset"),
            F.col("rec_offset"),
        )
        resume_offsets_df = joined_df.groupBy("rec_partition").agg(
            F.coalesce(F.min(unread_offset), F.max("rec_offset") + 1).alias(
                "next_offset"
            )
        )
        topic = F.lit(self._copy(self.progress(spark)).name).alias("topic")
        partitions_df = spark.range(self.partitions).select(
            topic, F.col("id").cast("int").alias("rec_partition")
        )
        batch = Batch("hand-over", self._positions.version(spark))
        self._positions.upsert(
            partitions_df.join(resume_offsets_df, "rec_partition", "left").fillna(0),
            batch,
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return records with their source and target positions and the group's target `resume_offset`."""
        return splittable_join(
            self._copied(spark), self._positions.read(spark), PARTITION_COLUMNS, "left"
        ).selectExpr(
            "source_partition AS rec_partition",
            "source_offset AS rec_offset",
            "rec_key",
            "rec_value",
            "rec_time",
            "rec_partition AS out_partition",
            "rec_offset AS out_offset",
            "next_offset AS resume_offset",
        )

    def _copy(self, progress: list[PartitionProgress]) -> Topic:
        revision = max((partition.revision for partition in progress), default=0)
        return self.target.sibling(f"-{revision}") if revision else self.target

    def _copied(self, spark: SparkSession) -> DataFrame:
        return self._copy(self.progress(spark)).read(
            spark, **ORIGIN_TYPES, source_topic="string"
        )

    @property
    def _positions(self) -> KeyedTable:
        return KeyedTable(self.positions, POSITION_SCHEMA, ["rec_partition"])
