"""Tests for text files, topics and keyed tables. Broker addresses are placeholders; no connections are made."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rillworks.session import overridden
from rillworks.sources import kafka, keyed_table
from rillworks.sources.batch_folder import Batch, BatchFolder
from rillworks.sources.keyed_table import KeyedTable
from rillworks.sources.lines import read_lines, write_lines
from rillworks.sources.parquet import write_table
from rillworks.sources.topics import POSITION_SCHEMA, RANGE_SCHEMA, FileTopic
from tests.compare import to_multiset, get_executed_plan
from tests.traffic import count_rows_read


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.txt": [f"line {i} é" * (i % 4) for i in range(3000)],
        "short.txt": ["x", "", "y"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_lines(spark, str(tmp_path)).withColumn(
            "file_name", F.substring_index("file_name", "/", -1)
        )
        assert to_multiset(lines_df) == to_multiset(
            [
                (name, *line)
                for name, lines in lines_by_file.items()
                for line in enumerate(lines, 1)
            ]
        )


def test_text_is_scanned_once_when_line_numbers_are_unused(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\n")
    assert (
        get_executed_plan(
            read_lines(spark, str(tmp_path)).select("file_name", "line_text")
        ).count("FileScan")
        == 1
    )


def test_write_lines_rejects_existing_output_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_lines(spark.range(1), F.lit("x"), str(tmp_path))


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="midway"):
        write_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('midway'), id) AS id"),
            path,
        )
    assert write_table(spark.range(9), path).count() == 9


def test_file_topic_publish_is_idempotent_with_contiguous_offsets(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "events"))
    for writer, batch_id, n_rows in [
        ("a", 0, 50),
        ("a", 0, 50),
        ("a", 1, 0),
        ("a", 2, 50),
        ("b", 0, 50),
    ]:
        batch_df = spark.range(n_rows).selectExpr(
            "string(id % 7) AS rec_key", f"'{writer}{batch_id}' AS rec_value"
        )
        topic.publish(batch_df, Batch(writer, batch_id))
    records_pdf = topic.read(spark).orderBy("rec_offset").toPandas()
    assert sorted(records_pdf.rec_value) == ["a0"] * 50 + ["a2"] * 50 + ["b0"] * 50
    for _, partition_pdf in records_pdf.groupby("rec_partition"):
        assert list(partition_pdf.rec_offset) == list(range(len(partition_pdf)))
        assert partition_pdf.rec_value.is_monotonic_increasing
    assert set(records_pdf.topic) == {"events"}
    assert records_pdf.groupby("rec_key").rec_partition.nunique().max() == 1


def test_publish_does_not_reread_previous_batch(spark, tmp_path):
    topic = FileTopic(str(tmp_path))
    columns = ["'k' AS rec_key", "string(id) AS rec_value"]
    topic.publish(spark.range(5000).selectExpr(*columns), Batch("job", 0))
    next_batch_df = spark.range(5000, 5001).selectExpr(*columns)
    assert (
        count_rows_read(spark, lambda: topic.publish(next_batch_df, Batch("job", 1)))
        < 100
    )
    assert to_multiset(
        topic.read(spark).where("rec_offset >= 5000").select("rec_value", "rec_offset")
    ) == to_multiset([("5000", 5000)])


def test_null_and_duplicate_messages_get_distinct_offsets(spark, tmp_path):
    topic = FileTopic(str(tmp_path), partitions=1)
    rows = [(None, None), (None, None), ("", None), (None, "")]
    for batch_id, batch in enumerate([rows, [], rows]):
        topic.publish(
            spark.createDataFrame(batch, "rec_key string, rec_value string"),
            Batch("job", batch_id),
        )
    assert to_multiset(topic.read(spark).select("rec_key", "rec_value")) == to_multiset(
        rows * 2
    )
    assert sorted(topic.read(spark).toPandas().rec_offset) == list(range(8))


def test_offsets_continue_after_commit_with_only_start_offsets(spark, tmp_path):
    messages_df = spark.range(3).selectExpr(
        "'k' AS rec_key", "string(id) AS rec_value", "0 AS rec_partition"
    )
    stored_df = messages_df.withColumn(
        "rec_offset", F.col("rec_value").cast("long") + 7
    )
    BatchFolder(str(tmp_path)).append(stored_df, Batch("job", 0), note=[(0, 7)])
    topic = FileTopic(str(tmp_path))
    for batch_id in (1, 2):
        topic.publish(messages_df, Batch("job", batch_id))
    assert sorted(topic.read(spark).toPandas().rec_offset) == list(range(7, 16))


def test_single_key_offsets_are_assigned_in_source_order_across_tasks(spark, tmp_path):
    source_columns = [
        "int(id % 2) AS source_partition",
        "id div 2 * 100 AS source_offset",
    ]
    messages_df = spark.range(20_000).selectExpr(
        "'my_key' AS rec_key", "string(id) AS rec_value", *source_columns
    )
    topic = FileTopic(str(tmp_path))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        topic.publish(messages_df.repartition(3, "rec_value"), Batch("job", 0))
    records_pdf = topic.read(spark).withColumn("file", F.input_file_name()).toPandas()
    assert (
        len(records_pdf) == 20_000
        and (records_pdf.rec_offset == records_pdf.rec_value.astype(int)).all()
    )
    assert records_pdf.file.value_counts(normalize=True).max() < 0.4


def test_keyed_table_bounds_folder_count_and_prunes_buckets_on_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    table = KeyedTable(
        str(tmp_path),
        "id bigint, amount bigint",
        ["id"],
        keyed_table.merge_by_sum,
        lookup_by="id",
    )
    for batch_id in range(20):
        table.upsert(
            spark.range(0, 50, numPartitions=1).selectExpr("id", "1L AS amount"),
            Batch("job", batch_id),
        )
        assert len(list(tmp_path.iterdir())) <= 6
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 100_000}):
        matches_df = table.lookup(spark.range(48, 52))
        assert "In(bucket" in get_executed_plan(matches_df).split("PushedFilters")[1]
    assert to_multiset(matches_df) == to_multiset([(48, 20), (49, 20)])


@pytest.mark.parametrize(
    "merge, combine",
    [
        (keyed_table.keep_newest, lambda values: values[-1]),
        (keyed_table.merge_by_sum, sum),
        (keyed_table.make_aggregate_merge(F.min), min),
    ],
)
def test_keyed_table_merges_and_compacts_commits(
    spark, tmp_path, monkeypatch, merge, combine
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    table = KeyedTable(str(tmp_path), "key string, amount bigint", ["key"], merge)
    batches = [
        {"all": 7 * batch_id % 5, None: -batch_id, f"own {batch_id % 4}": batch_id}
        for batch_id in range(6)
    ]

    def compute_expected(applied_batches):
        keys = {key for batch in applied_batches for key in batch}
        return to_multiset(
            [
                (
                    key,
                    combine([batch[key] for batch in applied_batches if key in batch]),
                )
                for key in keys
            ]
        )

    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        rows = list(batches[batch_id].items())
        assert to_multiset(
            table.upsert(
                spark.createDataFrame(rows, table.schema), Batch("job", batch_id)
            )
        ) == to_multiset(rows)
    assert to_multiset(table.read(spark)) == compute_expected(batches)
    assert to_multiset(table.read(spark, before=Batch("job", 4))) == compute_expected(
        batches[:4]
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_kafka_starting_offsets_include_every_partition(spark):
    topic = kafka.KafkaTopic("broker.invalid:9092", "notes", partitions=3)
    positions_df = spark.createDataFrame(
        [("notes", 1, 40), ("other", 2, 7), ("notes", 9, 1)], POSITION_SCHEMA
    )
    assert topic.subscription() == {"subscribe": "notes", "startingOffsets": "earliest"}
    starting_offsets = json.loads(
        topic.subscription(positions_df.where("rec_partition < 9"))["startingOffsets"]
    )
    assert starting_offsets == {"notes": {"0": -2, "1": 40, "2": -2}}
    with pytest.raises(ValueError, match="partition 9 is not among the 3"):
        topic.subscription(positions_df)
    with pytest.raises(ValueError, match="partition count"):
        kafka.KafkaTopic("broker.invalid:9092", "notes").subscription(positions_df)


def test_kafka_subscription_at_end_delegates_offset_lookup_to_brokers():
    topic = kafka.KafkaTopic("broker.invalid:9092", "notes")
    assert topic.subscription_at_end(None)["startingOffsets"] == "latest"
    assert (
        topic.subscription_at_end(datetime(2025, 3, 15, tzinfo=UTC))[
            "startingTimestamp"
        ]
        == "1741996800000"
    )


def test_kafka_assignment_spans_offset_ranges_per_partition(spark):
    topic = kafka.KafkaTopic("broker.invalid:9092", "notes")
    rows = [
        (1, "notes", 0, 10, 20),
        (2, "notes", 0, 15, 40),
        (3, "notes", 1, 9, 3),
        (4, "other", 2, 0, 5),
    ]
    rows.append((0, "notes", 20, 1, 2))
    ranges_df = spark.createDataFrame(rows, RANGE_SCHEMA)
    options = {
        name: json.loads(value) for name, value in topic.assignment(ranges_df).items()
    }
    assert options["assign"] == {"notes": [0, 20]}
    assert options["startingOffsets"] == {"notes": {"0": 10, "20": 1}}
    assert options["endingOffsets"] == {"notes": {"0": 40, "20": 2}}
    assert topic.assignment(ranges_df.where("range_id > 2")) == {}


def test_messages_round_trip_through_kafka_schema(spark):
    rows = [
        ("k", "v", 3, datetime(2025, 3, 15, 1, 2, 3, 4, UTC), 2**60),
        (None, None, 0, None, None),
    ]
    schema = "rec_key string, rec_value string, rec_partition int, rec_time timestamp, source_offset bigint"
    messages_df = spark.createDataFrame(rows, schema)
    kafka_df = kafka.encode_messages(messages_df).selectExpr(
        "binary(key) AS key", "binary(value) AS value", "partition", "headers"
    )
    kafka_df = kafka_df.selectExpr(
        "*", "'notes' AS topic", "0L AS offset", "current_timestamp() AS timestamp"
    )
    assert to_multiset(
        kafka.decode_records(kafka_df, source_offset="bigint").select(
            messages_df.columns
        )
    ) == to_multiset(rows)


def test_each_key_is_sent_by_one_producer_in_source_order(spark):
    columns = [
        "string(id % 5) AS rec_key",
        "'' AS rec_value",
        "0 AS source_partition",
        "xxhash64(id) AS source_offset",
    ]
    ordered_df = kafka.order_for_producer(spark.range(200).selectExpr(*columns))
    for _, key_pdf in (
        ordered_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("rec_key")
    ):
        assert (
            key_pdf.task.nunique() == 1
            and key_pdf.source_offset.is_monotonic_increasing
        )
