"""Kafka-backed topics. Requires Spark's `spark-sql-kafka-0-10` package."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillworks.sources.batch_folder import Batch
from rillworks.sources.topics import RECORD_TYPES, Topic, get_publish_order_columns

# Require acks from all in-sync replicas and preserve ordering on retries. `KafkaTopic.options` overrides these.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
    "kafka.max.block.ms": "60000",
}
_EARLIEST_OFFSET = -2


def decode_records(raw_df: DataFrame, **column_types: str) -> DataFrame:
    """Convert Kafka source columns to the record schema. A `rec_time` header overrides the broker's timestamp."""

    def get_header(name: str):
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)

    def parse_header_value(name: str, dtype: str):
        text = get_header(name)["value"].cast("string")
        return (
            F.timestamp_micros(text.try_cast("long"))
            if dtype == "timestamp"
            else text.try_cast(dtype)
        )

    header_time = F.when(
        get_header("rec_time").isNotNull(), parse_header_value("rec_time", "timestamp")
    )
    return raw_df.select(
        F.col("key").cast("string").alias("rec_key"),
        F.col("value").cast(column_types.get("rec_value", "string")).alias("rec_value"),
        "topic",
        F.col("partition").alias("rec_partition"),
        F.col("offset").alias("rec_offset"),
        header_time.otherwise(F.col("timestamp")).alias("rec_time"),
        *[
            parse_header_value(name, dtype).alias(name)
            for name, dtype in column_types.items()
            if name not in RECORD_TYPES
        ],
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink columns. The sink does not set timestamps, so `rec_time` is sent as a header."""
    column_mapping = {
        "rec_key": "key",
        "rec_value": "value",
        "rec_partition": "partition",
    }
    columns = [
        F.col(name).alias(alias)
        for name, alias in column_mapping.items()
        if name in messages.columns
    ]
    headers = []
    for name, dtype in messages.dtypes:
        if name not in column_mapping:
            text = (F.unix_micros(name) if dtype == "timestamp" else F.col(name)).cast(
                "string"
            )
            headers.append(
                F.struct(F.lit(name).alias("key"), text.cast("binary").alias("value"))
            )
    if headers:
        columns.append(F.array(*headers).alias("headers"))
    return messages.select(*columns)


def order_for_producer(messages: DataFrame) -> DataFrame:
    """Route each key's messages to one producer, in order, since Kafka does not guarantee order across producers."""
    if not (order_cols := get_publish_order_columns(messages)):
        return messages
    routing_key = F.coalesce("rec_key", F.xxhash64(*order_cols).cast("string"))
    partition_key = (
        F.col("rec_partition") if "rec_partition" in messages.columns else routing_key
    )
    return messages.repartition(partition_key).sortWithinPartitions(*order_cols)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Publishing is at-least-once: a batch replayed after a crash is sent again.

    Consumers can deduplicate on the `source_partition` and `source_offset` headers. `partitions`, the
    topic's partition count, is only needed to start from saved offsets, where Spark requires an offset
    for every partition. `options` are passed unchanged to Spark's Kafka source and sink.
    """

    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def address(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    def read(self, spark: SparkSession, **column_types: str) -> DataFrame:
        return decode_records(
            self._load(spark.read, self.subscription()), **column_types
        )

    def read_covering(self, spark: SparkSession, offset_ranges: DataFrame) -> DataFrame:
        assignment = self.assignment(offset_ranges)
        return (
            decode_records(self._load(spark.read, assignment))
            if assignment
            else self.read(spark).limit(0)
        )

    def stream(
        self,
        spark: SparkSession,
        positions: DataFrame | None = None,
        **column_types: str,
    ) -> DataFrame:
        return decode_records(
            self._load(spark.readStream, self.subscription(positions)), **column_types
        )

    def stream_from_end(
        self, spark: SparkSession, as_of: datetime | None, **column_types: str
    ) -> DataFrame:
        return decode_records(
            self._load(spark.readStream, self.subscription_at_end(as_of)),
            **column_types,
        )

    def sibling(self, suffix: str) -> "KafkaTopic":
        return replace(self, name=self.name + suffix)

    def publish(self, messages: DataFrame, batch: Batch, is_held: bool = False) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }
        encode_messages(order_for_producer(messages)).write.format("kafka").options(
            **options | dict(self.options)
        ).save()

    def subscription(self, positions: DataFrame | None = None) -> dict[str, str]:
        """Build source options that start at `positions`, using the earliest offset for unlisted partitions."""
        if positions is None:
            return {"subscribe": self.name, "startingOffsets": "earliest"}
        if self.partitions is None:
            raise ValueError(
                f"to start at saved offsets, give the partition count: {self.address}?partitions=N"
            )
        saved_offsets = {
            row.rec_partition: row.next_offset
            for row in self._own_partitions(positions)
        }
        offsets = {
            partition: saved_offsets.get(partition, _EARLIEST_OFFSET)
            for partition in range(self.partitions)
        }
        return {
            "subscribe": self.name,
            "startingOffsets": json.dumps({self.name: offsets}),
        }

    def subscription_at_end(self, as_of: datetime | None) -> dict[str, str]:
        """Build source options that start at the end offsets, either current or at `as_of`.

        The brokers resolve the offsets, and Spark checkpoints them on the first run.
        """
        if as_of is None:
            return {"subscribe": self.name, "startingOffsets": "latest"}
        millis = str(int(as_of.timestamp() * 1000))
        return {
            "subscribe": self.name,
            "startingTimestamp": millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def assignment(self, offset_ranges: DataFrame) -> dict[str, str]:
        """Build source options spanning all offset ranges per partition. Return `{}` if there is nothing to read."""
        bounds = self._own_partitions(
            offset_ranges.filter("from_offset < until_offset")
            .groupBy("topic", "rec_partition")
            .agg(
                F.min("from_offset").alias("start"), F.max("until_offset").alias("end")
            )
        )
        if not bounds:
            return {}
        return {
            "assign": json.dumps({self.name: [row.rec_partition for row in bounds]}),
            "startingOffsets": json.dumps(
                {self.name: {row.rec_partition: row.start for row in bounds}}
            ),
            "endingOffsets": json.dumps(
                {self.name: {row.rec_partition: row.end for row in bounds}}
            ),
            "failOnDataLoss": "false",
        }

    def _own_partitions(self, offsets_df: DataFrame) -> list[Row]:
        rows = offsets_df.filter(
            (F.col("topic") == self.name) & (F.col("rec_partition") >= 0)
        ).collect()
        rows.sort(key=lambda row: row.rec_partition)
        if (
            rows
            and self.partitions is not None
            and rows[-1].rec_partition >= self.partitions
        ):
            raise ValueError(
                f"partition {rows[-1].rec_partition} is not among the {self.partitions} of {self.name}"
            )
        return rows

    def _load(self, reader, source_options: Mapping[str, str]) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **source_options,
        }
        return reader.format("kafka").options(**options | dict(self.options)).load()
