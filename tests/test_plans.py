"""Tests for the shared plan helpers: correctness, skew handling, predicate pushdown and lineage."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillworks.operators import messages, terms
from rillworks.plans import joins, scans, workspace
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import checkpoint, materialize, release
from rillworks.plans.pruning import TimeSpans, build_unread_filter
from rillworks.queries import tables, text
from rillworks.queries.forwarding import ROUTE_BY_TERMS_SQL
from rillworks.session import overridden
from rillworks.sources import filesystem
from rillworks.sources.parquet import read_table
from rillworks.sources.topics import RANGE_SCHEMA, FileTopic
from rillworks.streaming.forwarding import DropDuplicates
from tests import untidy
from tests.compare import assert_matches_sql, to_multiset, get_executed_plan
from tests.traffic import count_rows_read

# Lower the thresholds so that Spark treats the small test tables as large.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )


def largest_task_share(df) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(skewed, include_current):
    sparse_value = F.when(F.col("id") % 977 == 0, F.col("value"))
    aggregates = {"total": (F.sum, F.col("id")), "least": (F.min, sparse_value)}
    running_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    expected_df = skewed.withColumns(
        {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    actual_df = scans.with_running_aggregates(
        skewed,
        aggregates,
        keys=["key"],
        order=["id"],
        chunk=F.expr("id div 500"),
        include_current=include_current,
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_running_aggregates_distribute_hot_key_across_tasks(spark, skewed):
    with overridden(spark, LARGE_DATA_SETTINGS):
        aggregates = {"total": (F.sum, F.col("id"))}
        result_df = scans.with_running_aggregates(
            skewed, aggregates, keys=["key"], order=["id"], chunk=F.expr("id div 500")
        )
        assert largest_task_share(result_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_splittable_join_splits_hot_key_unlike_regular_join(spark, skewed, how):
    key_counts_df = skewed.groupBy("key").count()
    with overridden(spark, LARGE_DATA_SETTINGS):
        assert largest_task_share(skewed.join(key_counts_df, "key", how)) > 0.33
        assert (
            largest_task_share(splittable_join(skewed, key_counts_df, "key", how)) < 0.1
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_splittable_join_matches_regular_join(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (0, "d"), (2, "e")], "key int, one string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z"), (3, "w")], "key int, other string"
    )
    assert to_multiset(splittable_join(left_df, right_df, "key", how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_expand_copies_distributes_large_count_across_tasks(spark):
    n_copies = 10 * scans.COPIES_PER_BLOCK + 1
    with overridden(spark, {"spark.sql.shuffle.partitions": 32}):
        expanded_df = scans.expand_copies(
            spark.range(1).withColumn("copies", F.lit(n_copies)), "copies", "copy_no"
        )
        assert sorted(expanded_df.toPandas().copy_no) == list(range(1, n_copies + 1))
        assert largest_task_share(expanded_df) < 0.6


def test_term_and_offset_filters_are_pushed_down(spark, sample_dir):
    ranges_df = read_table(
        spark, tables.path(sample_dir, "offset_ranges"), RANGE_SCHEMA
    )
    records_df = tables.topic(sample_dir, "job_messages").read_covering(
        spark, ranges_df
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 100_000}):
        pushed_filters = get_executed_plan(
            messages.filter_contains(records_df, "job-sm")
        ).split("PushedFilters")[1]
    assert "StringContains(rec_value,job-sm)" in pushed_filters
    assert "GreaterThanOrEqual(rec_offset" in pushed_filters


def get_pushed_filters(df) -> str:
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1_000_000}):
        return " ".join(
            re.findall("PartitionFilters: .*ReadSchema", get_executed_plan(df))
        )


def test_offset_filters_are_pushed_down_for_many_partitions(spark, tmp_path):
    partitions_df = spark.range(500).selectExpr(
        "'t' AS topic", "int(id) AS rec_partition", "id + 100 AS next_offset"
    )
    partitions_df.selectExpr(
        "*", "explode(sequence(0L, 999L)) AS rec_offset"
    ).write.parquet(f"{tmp_path}/log")
    topic = FileTopic(f"{tmp_path}/log")
    ranges_df = partitions_df.selectExpr(
        "*", "next_offset AS from_offset", "next_offset + 10 AS until_offset"
    )
    reads_by_condition = {
        "BETWEEN 100 AND 109": topic.read_covering(spark, ranges_df),
        ">= 100": topic.read(spark).where(build_unread_filter(partitions_df)),
    }
    for condition, pruned_df in reads_by_condition.items():
        n_expected = (
            topic.read(spark).where(f"rec_offset - rec_partition {condition}").count()
        )
        assert (
            pruned_df.where(f"rec_offset - rec_partition {condition}").count()
            == n_expected
        )
        assert pruned_df.count() <= n_expected + 5 * 500
        assert "GreaterThanOrEqual(rec_offset" in get_pushed_filters(pruned_df)


def test_resumed_stream_pushes_down_starting_offset(spark, untidy_dir):
    positions_df = spark.sql(
        "SELECT 'notes' AS topic, 0 AS rec_partition, 77L AS next_offset"
    )
    records_df = tables.topic(untidy_dir, "text_messages").stream(spark, positions_df)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 100_000}):
        query = records_df.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert "GreaterThanOrEqual(rec_offset,77)" in query._jsq.explainInternal(False)


def test_deduplication_prunes_state_to_batch_time_spans(spark, untidy_dir, tmp_path):
    source = tables.topic(untidy_dir, "job_messages")
    job = DropDuplicates(
        source=source,
        target=FileTopic(f"{tmp_path}/out"),
        checkpoint=f"{tmp_path}/checkpoint",
    )
    job.drain(spark)
    time_spans = TimeSpans.of(source.read(spark).where("rec_partition = 9"), "rec_time")
    assert "GreaterThanOrEqual(rec_time" in get_pushed_filters(
        job.remembered(spark, time_spans)
    )
    assert 0 < job.remembered(spark, time_spans).count() < job.result(spark).count() / 5


@pytest.fixture
def clean(spark, tmp_path):
    """Return a function that deduplicates `(key, value, offset, second)` test records and returns all output so far."""
    source = tables.topic(tmp_path, "job_messages")
    job = DropDuplicates(
        source=source,
        target=FileTopic(f"{tmp_path}/out"),
        checkpoint=f"{tmp_path}/checkpoint",
    )

    def deduplicate(records):
        rows = [
            (
                key,
                value,
                "jobs",
                0,
                offset,
                None if second is None else untidy.MIDNIGHT + timedelta(seconds=second),
            )
            for key, value, offset, second in records
        ]
        untidy.write_tables(tmp_path, {"job_messages": rows})
        job.drain(spark)
        return job.published_by_origin(spark)

    return deduplicate


def test_deduplication_reads_digests_once_per_batch(spark, clean):
    clean([("k", str(i), i, i) for i in range(2000)])
    next_batch = [("k", "0", 2000, 0), ("k", "new", 2001, 1999)]
    assert 2000 < count_rows_read(spark, lambda: clean(next_batch)) < 2100


def test_deduplication_caches_first_batch_once(spark, clean, monkeypatch):
    dataframe_cls = type(spark.range(0))
    cached_dfs = []
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: cached_dfs.append(df) or original_persist(df),
    )
    assert clean([("k", "a", 0, 0), ("k", "a", 1, 0)]).count() == len(cached_dfs) == 1


def test_deduplication_distinguishes_nulls_empty_strings_and_missing_timestamps(clean):
    edge_cases = [
        (None, None, 0, 0),
        (None, None, 1, 0),
        ("", None, 2, 0),
        ("k", "a", 3, None),
        ("k", "a", 3, None),
    ]
    for records in (
        edge_cases,
        [],
        edge_cases,
        [*edge_cases, (None, "", 4, 0), ("k", "a", 5, None), ("", None, 6, 0)],
    ):
        published_df = clean(records)
    expected = [
        (None, None, 0),
        ("", None, 2),
        ("k", "a", 3),
        (None, "", 4),
        ("k", "a", 5),
    ]
    assert to_multiset(
        published_df.select("rec_key", "rec_value", "rec_offset")
    ) == to_multiset(expected)


def collect_seconds_near(spark, seconds) -> set[int]:
    seconds_df = spark.createDataFrame([(second,) for second in seconds], "id bigint")
    time_filter = TimeSpans.of(
        seconds_df.withColumn("t", F.timestamp_seconds("id")), "t"
    ).widened(1, 0)
    return set(
        spark.range(100_000)
        .withColumn("t", F.timestamp_seconds("id"))
        .where(time_filter)
        .toPandas()
        .id
    )


def test_time_spans_match_nearby_times_and_coarsen_with_many_spans(spark):
    assert collect_seconds_near(spark, [5, 7, 90_000]) == {4, 5, 6, 7, 89_999, 90_000}
    assert collect_seconds_near(spark, []) == set()
    hourly_matches = collect_seconds_near(spark, range(0, 10**6, 3600))
    assert (
        hourly_matches >= {*range(0, 100_000, 3600), *range(3599, 100_000, 3600)}
        and len(hourly_matches) < 70_000
    )


def test_word_search_prunes_buckets_and_pushes_down_word_filter(spark, untidy_dir):
    assert re.search(
        r"PartitionFilters: \[bucket#\d+ IN.*In\(word",
        get_pushed_filters(text.indexed_word_search(spark, untidy_dir)),
    )


def test_multiple_terms_are_counted_in_one_scan(spark, sample_dir):
    counts_df = terms.count_matching_lines(
        tables.text_lines(spark, sample_dir), ["dog", "good", "ve"]
    )
    assert get_executed_plan(counts_df).count("FileScan") == 1


def test_term_list_is_matched_in_shards(spark, untidy_dir):
    records_df = tables.records(spark, untidy_dir, "text_messages")
    matches_df = terms.match_terms(
        records_df,
        "rec_value",
        tables.search_terms(spark, untidy_dir),
        bytes_per_shard=40,
    )
    assert get_executed_plan(matches_df).count("ArrowEvalPython") > 1
    columns = ["term", "rec_partition", "rec_offset", "rec_key", "rec_value"]
    assert_matches_sql(matches_df.select(columns), untidy_dir, ROUTE_BY_TERMS_SQL)


def test_large_term_list_is_not_collected_or_broadcast(spark, untidy_dir, monkeypatch):
    monkeypatch.setattr(terms, "MOST_BROADCAST_BYTES", 10)
    monkeypatch.setattr(terms, "BYTES_PER_BLOCK", 8000)
    records_df = tables.records(spark, untidy_dir, "text_messages")
    monkeypatch.setattr(type(records_df), "toLocalIterator", None)
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    matches_df = terms.match_terms(
        records_df,
        "rec_value",
        tables.search_terms(spark, untidy_dir),
        bytes_per_shard=40,
    )
    columns = ["term", "rec_partition", "rec_offset", "rec_key", "rec_value"]
    assert_matches_sql(matches_df.select(columns), untidy_dir, ROUTE_BY_TERMS_SQL)


def test_long_and_short_terms_are_matched_in_one_pass(spark):
    long_term = "ab" * 2500
    lines_df = spark.createDataFrame(
        [(1, f"dog {long_term}"), (2, long_term[:-1])], "line_no int, line_text string"
    )
    matches_df = terms.match_terms(
        lines_df,
        "line_text",
        spark.createDataFrame([("dog",), (long_term,)], "term string"),
    )
    assert get_executed_plan(matches_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(matches_df)
    assert to_multiset(matches_df.drop("line_text")) == to_multiset(
        [(1, "dog"), (1, long_term)]
    )


def test_fan_out_join_balances_output_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_CELL_SIDE", 20)
    left_df, right_df = (
        spark.range(300).selectExpr("IF(id < 250, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    with overridden(spark, LARGE_DATA_SETTINGS):
        assert largest_task_share(joins.fan_out_join(left_df, right_df, ["key"])) < 0.1
    assert to_multiset(joins.fan_out_join(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_release_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    entries_before = set(
        filesystem.list_child_names(spark, workspace.get_shared_folder(spark))
    )
    input_df = spark.read.parquet(f"{tmp_path}/given")
    release(input_df, materialize(input_df), checkpoint(input_df))
    assert (
        set(filesystem.list_child_names(spark, workspace.get_shared_folder(spark)))
        <= entries_before
    )
    assert input_df.count() == 3


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file_path


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_shared_folder_must_be_configured_on_cluster(master):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_overridden_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.shuffle.partitions": 77, "spark.rillworks.x": 1}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
    assert spark.conf.get("spark.rillworks.x", None) is None
