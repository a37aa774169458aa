"""Base classes for streaming jobs: triggers, checkpoints, state store settings and starting offsets."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillworks.operators.logs import get_end_offsets_at
from rillworks.session import overridden
from rillworks.sources import filesystem
from rillworks.sources.batch_folder import Batch, clear_commit_cache
from rillworks.sources.parquet import read_table, write_table
from rillworks.sources.topics import POSITION_SCHEMA, Topic

# Defaults that the session config can override. RocksDB keeps state off-heap, and changelog
# checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
PREVIEW_ROWS = 10
_STATEFUL_OPERATOR_PATTERN = re.compile(
    r"^[\s:+~-]*(Aggregate|Deduplicate|\w*WithState)", re.MULTILINE
)


@dataclass(frozen=True)
class RunningJob:
    """A handle to the streaming queries of a started job."""

    queries: Sequence[StreamingQuery]

    @property
    def is_active(self) -> bool:
        return any(query.isActive for query in self.queries)

    def catch_up(self) -> None:
        """Block until all available data is processed; the job keeps running."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until the job terminates. If one of its queries fails, stop the others and raise the error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """Base class for a streaming query and its micro-batch handler.

    `checkpoint` is the job's dedicated directory for progress and state. `state_partitions` sets the
    number of state store partitions, which is fixed on the first start. It defaults to one per core,
    or to the session's shuffle partition count under dynamic allocation. Stateless jobs always use
    the session's setting. `echo` is the callback for the job's console output.
    """

    checkpoint: str
    trigger_seconds: float = 2
    state_partitions: int | None = None
    echo: Callable[[str], None] = print

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Build the streaming DataFrame. Aggregations emit only the groups updated in each batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. Must be idempotent, because the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Read the job's output so far. The job does not need to be running."""

    def start(self, spark: SparkSession, drain: bool = False) -> RunningJob:
        """Start or resume the job. With `drain`, it stops after processing the currently available data."""
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": f"{self.trigger_seconds} seconds"}
        )
        clear_commit_cache()
        stream_df = self.stream(spark)
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(self._apply_numbered)
            .option("checkpointLocation", f"{self.checkpoint}/progress")
            .trigger(**trigger)
        )
        is_stateful = _STATEFUL_OPERATOR_PATTERN.search(
            stream_df._jdf.queryExecution().analyzed().treeString()
        )
        with overridden(spark, self._state_settings(spark) if is_stateful else {}):
            return RunningJob([writer.start()])

    def drain(self, spark: SparkSession) -> None:
        """Process the currently available data, then return."""
        self.start(spark, drain=True).wait()

    def status(self, spark: SparkSession) -> DataFrame | None:
        """Return one `records_read, result_rows` row, or None if the stored output cannot provide these metrics."""
        return None

    def preview(self, df: DataFrame, batch: Batch) -> None:
        """Show up to ten rows of a batch."""
        lines = [repr(tuple(row)) for row in df.take(PREVIEW_ROWS + 1)]
        truncation_marker = ["..."] if len(lines) > PREVIEW_ROWS else []
        self.echo(
            "\n".join(
                [f"Batch {batch.number}", *lines[:PREVIEW_ROWS], *truncation_marker]
            )
        )

    def _apply_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.apply(batch_df, Batch(query_id, batch_id))

    def _state_settings(self, spark: SparkSession) -> dict[str, str | int]:
        settings = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        # Every state partition commits in every micro-batch, so a partition count tuned for batch jobs is far too high.
        if (
            self.state_partitions
            or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false"
        ):
            settings["spark.sql.shuffle.partitions"] = (
                self.state_partitions or spark.sparkContext.defaultParallelism
            )
        return settings


@dataclass(frozen=True, kw_only=True)
class TopicJob(StreamJob):
    """A job that consumes the topic `source`.

    `start_at` is `earliest`, `latest`, or an ISO timestamp with a time zone, meaning the topic's end
    offsets at that time. The starting offsets are saved on the first start and reused on restarts.
    """

    source: Topic
    start_at: str = "earliest"

    def records(self, spark: SparkSession, **headers: str) -> DataFrame:
        """Stream the topic from the job's starting offsets, with the named headers as columns."""
        if self.start_at != "earliest":
            if (
                stream_df := self.source.stream_from_end(spark, self._moment, **headers)
            ) is not None:
                return stream_df
        offsets_path = f"{self.checkpoint}/start"
        if filesystem.exists(spark, offsets_path):
            return self.source.stream(
                spark, read_table(spark, offsets_path, POSITION_SCHEMA), **headers
            )
        offsets = self.starting_positions(spark)
        return self.source.stream(
            spark,
            None if offsets is None else write_table(offsets, offsets_path),
            **headers,
        )

    def starting_positions(self, spark: SparkSession) -> DataFrame | None:
        """Return the starting offsets for the first run, or None to start from the earliest records."""
        return (
            None
            if self.start_at == "earliest"
            else get_end_offsets_at(self.source.read(spark), self._moment)
        )

    @property
    def _moment(self) -> datetime | None:
        start_time = (
            None if self.start_at == "latest" else datetime.fromisoformat(self.start_at)
        )
        if start_time and start_time.tzinfo is None:
            raise ValueError(f"start_at {self.start_at} needs a time zone")
        return start_time


@dataclass(frozen=True, kw_only=True)
class EventTimeJob(TopicJob):
    """A job whose state is keyed by event time.

    By default, late records are always accepted, so state is never evicted. Setting
    `lateness_seconds` adds a watermark, which evicts older state and drops the records that depend
    on it. Use `operators.logs.late_records` to see which records a threshold would drop.
    """

    lateness_seconds: int | None = None

    def records(self, spark: SparkSession, **headers: str) -> DataFrame:
        records = super().records(spark, **headers)
        if self.lateness_seconds is None:
            return records
        return records.withWatermark("rec_time", f"{self.lateness_seconds} seconds")
