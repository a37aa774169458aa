"""A stream-stream join job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.operators import runs
from rillworks.plans.pruning import TimeSpans
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.keyed_table import KeyedTable, keep_all
from rillworks.sources.topics import Topic
from rillworks.streaming.job import StreamJob

_EVENT_SCHEMA = (
    "is_start boolean, rec_partition int, rec_offset bigint, rec_time timestamp, "
    "run_id string, job_kind string, reading bigint"
)
_PAIR_SCHEMA = (
    "reading_partition int, reading_offset bigint, start_partition int, start_offset bigint, "
    "run_id string, job_kind string, reading bigint"
)


@dataclass(frozen=True, kw_only=True)
class ReadingsToRunStarts(StreamJob):
    """Join each reading to its run's start events in the preceding `within_seconds`, and append to `table`.

    Each batch's new records are stored in `state` and joined to the other stream's records within the
    time range. Unlike Spark's stream-stream join, this can split a skewed run across tasks, and it
    needs no watermark, because earlier records are stored in files rather than on the executors.
    """

    readings: Topic
    jobs: Topic
    state: str
    table: str
    within_seconds: int = 10

    def stream(self, spark: SparkSession) -> DataFrame:
        readings = runs.get_run_readings(self.readings.stream(spark)).withColumn(
            "is_start", F.lit(False)
        )
        starts = runs.get_run_starts(self.jobs.stream(spark)).withColumn(
            "is_start", F.lit(True)
        )
        return readings.unionByName(starts, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        previous_events = self._earlier_events(batch_df, batch)
        deduplicated_df = batch_df.distinct().join(
            previous_events, list(self._events.keys), "left_anti"
        )
        new_events = self._events.upsert(deduplicated_df, batch)
        pairs = self._pairs(new_events, new_events.union(previous_events)).union(
            self._pairs(previous_events, new_events)
        )
        BatchFolder(self.table).append(pairs, batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return BatchFolder(self.table).read(spark, _PAIR_SCHEMA)

    def _pairs(
        self, readings_source_df: DataFrame, starts_source_df: DataFrame
    ) -> DataFrame:
        readings = readings_source_df.filter("NOT is_start")
        starts = starts_source_df.filter("is_start")
        return runs.join_readings_to_starts(readings, starts, self.within_seconds)

    def _earlier_events(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Return events from earlier batches close enough in time to match or duplicate a row of `batch_df`."""
        spark = batch_df.sparkSession
        events = self._events.read(spark, before=batch)
        if self._events.version(spark, before=batch) == 0:
            return events
        return events.filter(
            TimeSpans.of(batch_df, "rec_time").widened(
                self.within_seconds, self.within_seconds
            )
        )

    @property
    def _events(self) -> KeyedTable:
        keys = ("is_start", "rec_partition", "rec_offset")
        return KeyedTable(
            self.state, _EVENT_SCHEMA, keys, keep_all, sort_by=["rec_time"]
        )
