"""Archive topics to long-term storage."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.times import utc_date
from rillworks.plans.concurrency import run_concurrently
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.topics import RECORD_SCHEMA, Topic
from rillworks.streaming.job import StreamJob
from rillworks.streaming.ledger import ProcessedOffsetStore

_ARCHIVE_SCHEMA = f"{RECORD_SCHEMA}, source_no int, rec_day string"


@dataclass(frozen=True, kw_only=True)
class TopicArchive(StreamJob):
    """Write each record from `sources` to `table` exactly once, partitioned by topic and the record's UTC date.

    Deduplication of redelivered records uses each source's index in `sources`, so their order must not change.
    """

    sources: tuple[Topic, ...]
    table: str
    trigger_seconds: float = 60

    def stream(self, spark: SparkSession) -> DataFrame:
        streams = [
            topic.stream(spark).withColumn("source_no", F.lit(i))
            for i, topic in enumerate(self.sources)
        ]
        return reduce(DataFrame.union, streams)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        offset_store = ProcessedOffsetStore(f"{self.table}/_offsets")
        day = F.coalesce(utc_date(F.col("rec_time")).cast("string"), F.lit("unknown"))
        new_records = offset_store.unseen(batch_df, batch).withColumn("rec_day", day)
        run_concurrently(
            batch_df.sparkSession,
            lambda: BatchFolder(self.table).append(
                new_records, batch, partition_by=["topic", "rec_day"]
            ),
            lambda: offset_store.enter(batch_df, batch),
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the archived records, restoring empty topic names, which partition discovery reads as null."""
        return (
            BatchFolder(self.table).read(spark, _ARCHIVE_SCHEMA).fillna({"topic": ""})
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the record count, null value count and total value bytes per topic and day."""
        return (
            self.records(spark)
            .groupBy("topic", "rec_day")
            .agg(
                F.count("*").alias("n_records"),
                F.count_if(F.col("rec_value").isNull()).alias("null_values"),
                F.coalesce(F.sum(F.octet_length("rec_value")), F.lit(0)).alias(
                    "value_bytes"
                ),
            )
        )
