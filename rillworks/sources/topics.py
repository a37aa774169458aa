"""Topics: partitioned message logs backed by Kafka or a folder of Parquet files.

Every topic is read with `RECORD_SCHEMA`. Published messages require `rec_key` and `rec_value`;
`rec_partition` and `rec_time` are optional, and any other columns become headers. Messages
with `source_partition` and `source_offset` headers are published in source log order.
"""

import posixpath
from abc import ABC, abstractmethod
from collections import Counter
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import held
from rillworks.plans.pruning import build_range_filter, build_unread_filter
from rillworks.plans.scans import offset_chunk, with_running_aggregates
from rillworks.plans.sizing import create_literal_df
from rillworks.sources import filesystem
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.parquet import stream_files

RECORD_TYPES = {
    "rec_key": "string",
    "rec_value": "string",
    "topic": "string",
    "rec_partition": "int",
    "rec_offset": "bigint",
    "rec_time": "timestamp",
}
ORIGIN_TYPES = {"source_partition": "int", "source_offset": "bigint"}
POSITION_SCHEMA = "topic string, rec_partition int, next_offset bigint"
COMMIT_SCHEMA = f"commit_id bigint, group_name string, {POSITION_SCHEMA}"
RANGE_SCHEMA = "range_id bigint, topic string, rec_partition int, from_offset bigint, until_offset bigint"
DEFAULT_PARTITIONS = 12


def _schema(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


RECORD_SCHEMA = _schema(RECORD_TYPES)


class Topic(ABC):
    name: str

    @property
    @abstractmethod
    def address(self) -> str:
        """The topic's location, in the format accepted by the CLI."""

    @abstractmethod
    def read(self, spark: SparkSession, **column_types: str) -> DataFrame:
        """Batch-read all records. `column_types` specifies headers to read as columns, or `rec_value="binary"`."""

    @abstractmethod
    def read_covering(self, spark: SparkSession, offset_ranges: DataFrame) -> DataFrame:
        """Batch-read at least the records in `offset_ranges` (`topic, rec_partition, from_offset, until_offset`)."""

    @abstractmethod
    def stream(
        self,
        spark: SparkSession,
        positions: DataFrame | None = None,
        **column_types: str,
    ) -> DataFrame:
        """Stream from `positions` (`topic, rec_partition, next_offset`), defaulting to the earliest offset."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch: Batch, is_held: bool = False) -> None:
        """Append a micro-batch. Set `is_held` to skip caching when `messages` is a projection of cached data."""

    @abstractmethod
    def sibling(self, suffix: str) -> "Topic":
        """Return a topic in the same cluster or parent folder, with `suffix` appended to the name."""

    def stream_from_end(
        self, spark: SparkSession, as_of: datetime | None, **column_types: str
    ) -> DataFrame | None:
        """Stream from the end offsets, either current or at `as_of`. Return None if finding them requires a scan."""
        return None

    def create(self, spark: SparkSession) -> None:
        """Create the topic so consumers can subscribe before the first message. Kafka brokers do this automatically."""


def partition_for_key(key: Column, n_partitions: int) -> Column:
    """Hash a key to a partition. The mapping is deterministic, so it is stable across batches and restarts."""
    return F.pmod(F.hash(key), F.lit(n_partitions))


def get_publish_order_columns(messages: DataFrame) -> list[str]:
    """Return the sort columns for publishing: source log position if present, then `rec_time`, otherwise none."""
    if "source_offset" in messages.columns:
        return ["source_offset", "source_partition"]
    return ["rec_time"] if "rec_time" in messages.columns else []


@dataclass(frozen=True)
class FileTopic(Topic):
    """A Parquet-backed topic: either a dump of a Kafka topic or the output of another job.

    Publishing is exactly-once and assigns contiguous offsets from 0 in each partition, so any job
    can consume the output of any other. `files_per_batch` limits the files read per micro-batch,
    and `folder_per_partition` writes each partition to its own folder.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS
    files_per_batch: int | None = None
    folder_per_partition: bool = False

    @property
    def address(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    def read(self, spark: SparkSession, **column_types: str) -> DataFrame:
        reader = spark.read.schema(_schema(RECORD_TYPES | column_types)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def read_covering(self, spark: SparkSession, offset_ranges: DataFrame) -> DataFrame:
        bounds_df = offset_ranges.withColumn(
            "rec_offset", F.explode(F.array("from_offset", "until_offset"))
        )
        return self.read(spark).filter(
            build_range_filter(bounds_df, ["rec_partition"], "rec_offset")
        )

    def stream(
        self,
        spark: SparkSession,
        positions: DataFrame | None = None,
        **column_types: str,
    ) -> DataFrame:
        records = stream_files(
            spark,
            self.path,
            "parquet",
            _schema(RECORD_TYPES | column_types),
            self.files_per_batch,
        )
        if positions is None:
            return records
        pruned_df = records.filter(build_unread_filter(positions))
        joined_df = splittable_join(
            pruned_df, positions, ["topic", "rec_partition"], "left"
        )
        return joined_df.filter(
            "next_offset IS NULL OR rec_offset >= next_offset"
        ).drop("next_offset")

    def sibling(self, suffix: str) -> "FileTopic":
        return replace(self, path=self.path.rstrip("/") + suffix)

    def create(self, spark: SparkSession) -> None:
        filesystem.make_folder(spark, self.path)

    def publish(self, messages: DataFrame, batch: Batch, is_held: bool = False) -> None:
        partition_key = F.coalesce("rec_key", F.col("rec_value").cast("string"))
        defaults = {
            "rec_partition": partition_for_key(partition_key, self.partitions),
            "rec_time": F.current_timestamp(),
        }
        missing_cols = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        partition_cols = (
            {"partition": F.col("rec_partition")} if self.folder_per_partition else {}
        )
        end_offsets = self._ends(messages.sparkSession, before=batch)
        records = messages.withColumns(missing_cols)
        with nullcontext() if is_held else held(records):
            # Count first to materialize the cache; otherwise both offset assignment scans would compute the records.
            metadata = {
                "ends": list(
                    (end_offsets + _count_records_per_partition(records)).items()
                )
            }
            records_with_offsets = _with_offsets(
                records, get_publish_order_columns(messages), end_offsets
            )
            output_df = records_with_offsets.withColumns(
                {**partition_cols, "topic": F.lit(self.name)}
            )
            BatchFolder(self.path).append(
                output_df, batch, list(partition_cols), note=metadata
            )

    def _ends(self, spark: SparkSession, before: Batch) -> Counter[int]:
        """Return each partition's next offset from the last commit's metadata."""
        commit_log = BatchFolder(self.path)
        if (last_commit := commit_log.last_commit(spark, before)) is None:
            return Counter()
        if isinstance(metadata := commit_log.note(spark, before), dict):
            return Counter(dict(metadata["ends"]))
        # The legacy metadata format stores only each partition's start offset.
        return Counter(dict(metadata)) + _count_records_per_partition(
            commit_log.read(spark, "rec_partition int", [last_commit])
        )


def _count_records_per_partition(records: DataFrame) -> Counter[int]:
    return Counter(dict(records.groupBy("rec_partition").count().collect()))


def _with_offsets(
    records: DataFrame, order_cols: list[str], end_offsets: dict[int, int]
) -> DataFrame:
    """Add `rec_offset`, continuing from each partition's end offset. Runs in parallel even within one partition."""
    spark = records.sparkSession
    salt = F.pmod(
        F.xxhash64("rec_key", "rec_value"),
        F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    chunk = (
        offset_chunk("source_offset")
        if "source_offset" in order_cols
        else F.struct(*order_cols, salt)
    )
    numbered_df = with_running_aggregates(
        records,
        {"number": (F.sum, F.lit(1))},
        keys=["rec_partition"],
        order=order_cols,
        chunk=chunk,
    )
    offset = F.col("number") - 1
    if end_offsets:
        start_offsets_df = create_literal_df(
            spark, end_offsets.items(), "rec_partition int, next_offset bigint"
        )
        numbered_df = splittable_join(
            numbered_df, start_offsets_df, "rec_partition", "left"
        )
        offset += F.coalesce("next_offset", F.lit(0))
    return numbered_df.select(*records.columns, offset.alias("rec_offset"))
