"""Offset tracking to detect redelivered records, regardless of arrival order or lateness."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.operators.logs import (
    offset_bit,
    build_offset_bitmasks,
    offset_word_index,
)
from rillworks.plans.pruning import build_range_filter
from rillworks.sources.batch_folder import Batch
from rillworks.sources.keyed_table import KeyedTable, make_aggregate_merge

_PARTITION_COLUMNS = ("source_no", "rec_partition")


@dataclass(frozen=True)
class ProcessedOffsetStore:
    """A persistent bitmap of the offsets a job has processed. `source_no` identifies each record's input.

    Each batch looks up only the offset range that it spans in each partition.
    """

    path: str

    def unseen(self, records: DataFrame, batch: Batch) -> DataFrame:
        """Return the distinct records that were not processed before `batch`."""
        if self.version(records.sparkSession, before=batch) == 0:
            return records.distinct()
        return (
            self._checked(records, batch)
            .filter("NOT is_entered")
            .select(records.columns)
        )

    def seen(self, records: DataFrame, batch: Batch) -> DataFrame:
        """Return the distinct records that were already processed before `batch`."""
        return (
            self._checked(records, batch).filter("is_entered").select(records.columns)
        )

    def count(
        self, spark: SparkSession, partition_filter: Column, before: Batch
    ) -> int:
        """Count the processed records in the partitions that match `partition_filter`."""
        return (
            self._masks.read(spark, before)
            .filter(partition_filter)
            .agg(F.sum(F.bit_count("present")))
            .first()[0]
            or 0
        )

    def enter(self, records: DataFrame, batch: Batch, metadata: Any = None) -> None:
        self._masks.upsert(
            build_offset_bitmasks(records, _PARTITION_COLUMNS), batch, metadata
        )

    def version(self, spark: SparkSession, before: Batch | None = None) -> int:
        """Return the number of committed batches."""
        return self._masks.version(spark, before)

    def note(self, spark: SparkSession, before: Batch | None = None) -> Any:
        """Return the metadata stored with the latest committed batch."""
        return self._masks.note(spark, before)

    def _checked(self, records: DataFrame, batch: Batch) -> DataFrame:
        indexed_df = records.withColumn("word", offset_word_index())
        bitmasks = self._masks.read(records.sparkSession, before=batch).filter(
            build_range_filter(indexed_df, _PARTITION_COLUMNS, "word")
        )
        is_processed = F.coalesce("present", F.lit(0)).bitwiseAND(offset_bit()) != 0
        return (
            indexed_df.distinct()
            .join(bitmasks, [*_PARTITION_COLUMNS, "word"], "left")
            .withColumn("is_entered", is_processed)
        )

    @property
    def _masks(self) -> KeyedTable:
        schema = "source_no int, rec_partition int, word bigint, present bigint"
        keys = (*_PARTITION_COLUMNS, "word")
        return KeyedTable(
            self.path, schema, keys, make_aggregate_merge(F.bit_or), sort_by=keys
        )
