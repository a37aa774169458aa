"""Check that streaming results are unchanged when input arrives in chunks and the job crashes between them."""

import random
import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rillworks.queries import forwarding as forwarding_queries
from rillworks.queries import monitors, state, tables
from rillworks.queries.catalog import all_queries, get_equivalent_sql
from rillworks.sources import keyed_table
from rillworks.sources.topics import FileTopic
from rillworks.streaming.counting import BackfilledWordCount
from rillworks.streaming.forwarding import ResumePrefix, Subscribe
from rillworks.streaming.keyed_state import PeriodicSnapshot
from rillworks.streaming.log_order import LostRecordsError
from rillworks.streaming.minimum import MinimumAlerts
from tests import untidy
from tests.compare import assert_matches_sql, to_multiset, fetch_sql_rows

STREAMED_TABLES = (
    "job_messages",
    "text_messages",
    "reading_messages",
    "follower_lines",
)
SOURCE_RECORDS_SQL = "SELECT DISTINCT rec_partition, rec_offset, rec_key, rec_value, rec_time FROM text_messages"
ORDER_INDEPENDENT_QUERIES = [
    "stream_filter_rewrite",
    "stream_append_suffix",
    "stream_prepend_prefix",
    "resume_from_commits",
    "route_by_terms",
    "messages_with_sender_names",
    "topic_archive",
    "running_word_count",
    "rewrite_then_count",
    "word_count_backfill_merge",
    "running_min",
    "new_minimum_alerts",
    "periodic_snapshot",
    "invalid_readings",
    "latest_per_key",
    "launch_topic_jobs",
    "interval_token_counts",
    "stream_filter_preview",
    "sliding_match_rate",
    "trending_words",
    "windowed_reading_stats",
    "sender_sessions",
    "silent_keys",
    "run_outcomes",
    "failure_streaks",
    "readings_to_run_starts",
    "streaming_triangle_counts",
]


def simulate_crash_before_commit(base_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commit_log in base_dir.rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commit_log.iterdir() if entry.name.isdigit()
        )
        for entry in commit_log.iterdir():
            if entry.name.lstrip(".").split(".")[0] == str(last_batch_id):
                entry.unlink()


def deliver_chunks_with_restarts(
    data_dir: Path, run_job, in_log_order: bool, pieces: int = 2
):
    """Write the streamed tables in chunks, calling `run_job` after each and simulating a crash between calls."""
    rows_by_table = untidy.generate_tables()
    untidy.write_tables(
        data_dir,
        {
            table: rows_by_table[table]
            for table in rows_by_table
            if table not in STREAMED_TABLES
        },
    )
    for table in () if in_log_order else STREAMED_TABLES:
        random.Random(0).shuffle(rows_by_table[table])
    for chunk_index in range(pieces):
        simulate_crash_before_commit(data_dir)
        for table in STREAMED_TABLES:
            chunk_size = -(-len(rows_by_table[table]) // pieces)
            untidy.write_tables(
                data_dir,
                {
                    table: rows_by_table[table][
                        chunk_index * chunk_size : (chunk_index + 1) * chunk_size
                    ]
                },
            )
        result = run_job()
    return result


@pytest.fixture
def resumed(monkeypatch):
    """Return a function that runs a query on chunked input, reusing the job's directories so that it resumes."""
    job_dirs_by_session = {}
    monkeypatch.setattr(
        tables, "new_folder", lambda spark, _: next(job_dirs_by_session[spark])
    )

    def run_with_restarts(spark, data_dir: Path, query, in_log_order: bool = False):
        def run_once():
            job_dirs_by_session[spark] = (f"{data_dir}/job-{i}" for i in count())
            return query(spark, str(data_dir))

        return deliver_chunks_with_restarts(data_dir, run_once, in_log_order)

    return run_with_restarts


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_QUERIES)
def test_query_matches_sql_across_restarts(
    request, side_by_side, resumed, tmp_path, name
):
    def check(spark, name):
        query = all_queries()[name]
        assert_matches_sql(
            resumed(spark, tmp_path / name, query),
            tmp_path / name,
            get_equivalent_sql(query),
        )

    side_by_side(request, check)


@pytest.mark.parametrize("query", [state.new_minimum_alerts, state.periodic_snapshot])
def test_in_order_batches_produce_no_revisions(
    request, side_by_side, resumed, tmp_path, query
):
    def check(spark, query):
        data_dir = tmp_path / query.__name__
        assert_matches_sql(
            resumed(spark, data_dir, query, in_log_order=True),
            data_dir,
            get_equivalent_sql(query),
        )
        published_df = FileTopic(f"{data_dir}/job-0/{{alerts,snapshots}}").read(
            spark, revision="int"
        )
        assert to_multiset(published_df.select("revision").distinct()) == to_multiset(
            [(0,)]
        )

    side_by_side(request, check)


@pytest.mark.parametrize(
    "kind, table, statement",
    [
        pytest.param(
            PeriodicSnapshot,
            "text_messages",
            state.PERIODIC_SNAPSHOT_SQL,
            id="snapshots",
        ),
        pytest.param(
            MinimumAlerts, "reading_messages", state.NEW_MINIMUM_ALERTS_SQL, id="alerts"
        ),
    ],
)
def test_out_of_order_backlog_matches_sql_with_one_file_per_batch(
    request, side_by_side, sample_dir, tmp_path, kind, table, statement
):
    def check(spark, kind, table, statement):
        rows = [
            tuple(row.values())
            for row in pq.read_table(tables.path(sample_dir, table)).to_pylist()
        ]
        random.Random(1).shuffle(rows)
        for chunk in (rows[::2], rows[1::2]):
            untidy.write_tables(tmp_path, {table: chunk})
        job = kind(
            source=FileTopic(tables.path(tmp_path, table), files_per_batch=1),
            target=FileTopic(f"{tmp_path}/{table}/out"),
            state=f"{tmp_path}/{table}/state",
            checkpoint=f"{tmp_path}/{table}/checkpoint",
            **({"publish_open_periods": True} if kind is PeriodicSnapshot else {}),
        )
        job.drain(spark)
        assert_matches_sql(job.result(spark), sample_dir, statement)

    side_by_side(request, check)


def test_out_of_order_record_fails_job_when_later_records_are_missing(spark, tmp_path):
    job_paths = {name: f"{tmp_path}/{name}" for name in ("state", "checkpoint")}
    job = MinimumAlerts(
        source=tables.topic(tmp_path, "reading_messages"),
        target=FileTopic(f"{tmp_path}/out"),
        **job_paths,
    )
    untidy.write_tables(
        tmp_path, {"reading_messages": [("k", "1_a", "gauges", 0, 9, None)]}
    )
    job.drain(spark)
    untidy.write_tables(
        tmp_path, {"reading_messages": [("k", "5_a", "gauges", 0, 3, None)]}
    )
    (tmp_path / "reading_messages.parquet/part-1.parquet").unlink()
    with pytest.raises(Exception, match=LostRecordsError.__name__):
        job.drain(spark)


def test_duplicates_are_dropped_across_restarts(spark, resumed, tmp_path):
    deduplicated_df = resumed(
        spark, tmp_path, forwarding_queries.drop_duplicate_messages
    )
    expected_sql = """
        SELECT rec_key, rec_value, rec_time FROM job_messages
        GROUP BY rec_key, rec_value, rec_time, CASE WHEN rec_time IS NULL THEN [rec_partition, rec_offset] END
    """
    assert_matches_sql(
        deduplicated_df.select("rec_key", "rec_value", "rec_time"),
        tmp_path,
        expected_sql,
    )
    assert to_multiset(deduplicated_df) <= to_multiset(
        fetch_sql_rows(
            tmp_path,
            f"SELECT DISTINCT {', '.join(deduplicated_df.columns)} FROM job_messages",
        )
    )
    digests_df = spark.read.parquet(f"{tmp_path}/job-0/checkpoint/digests")
    assert "rec_value" not in digests_df.columns
    assert to_multiset(digests_df.selectExpr("length(digest)")) == {
        (32,): deduplicated_df.count()
    }


def test_run_partition_is_stable_across_restarts(spark, resumed, tmp_path):
    rekeyed_pdf = resumed(spark, tmp_path, forwarding_queries.rekey_by_run).toPandas()
    assert rekeyed_pdf.groupby("out_key").out_partition.nunique().max() == 1
    assert [(len(rekeyed_pdf),)] == fetch_sql_rows(
        tmp_path,
        "SELECT count_if(split_part(rec_value, ',', 3) <> '') FROM job_messages",
    )


def assert_migrated(migrated_df, data_dir) -> None:
    """Assert that records are copied exactly once, in order, and the consumer group resumes at its first unread one."""
    assert_matches_sql(
        migrated_df.select(migrated_df.columns[:5]), data_dir, SOURCE_RECORDS_SQL
    )
    migrated_pdf = migrated_df.drop("rec_time").toPandas().sort_values("out_offset")
    assert (
        migrated_pdf.groupby("rec_key").out_partition.nunique().max() == 1
        and migrated_pdf.out_partition.between(0, 39).all()
    )
    unread_positions = {
        row[:2]
        for row in fetch_sql_rows(data_dir, forwarding_queries.RESUME_FROM_COMMITS_SQL)
    }
    for _, partition_pdf in migrated_pdf.groupby("out_partition"):
        assert list(partition_pdf.out_offset) == list(range(len(partition_pdf)))
        assert partition_pdf.groupby(
            "rec_partition"
        ).rec_offset.is_monotonic_increasing.all()
        is_unread = [
            position in unread_positions
            for position in zip(partition_pdf.rec_partition, partition_pdf.rec_offset)
        ]
        assert set(partition_pdf.resume_offset) == {[*is_unread, True].index(True)}


def test_topic_migration_completes_in_one_run(spark, sample_dir):
    assert_migrated(forwarding_queries.topic_migration(spark, sample_dir), sample_dir)


@pytest.mark.parametrize("in_log_order", [True, False])
def test_topic_migration_survives_restarts(
    request, side_by_side, resumed, tmp_path, in_log_order
):
    def check(spark, in_log_order):
        data_dir = tmp_path / str(in_log_order)
        assert_migrated(
            resumed(spark, data_dir, forwarding_queries.topic_migration, in_log_order),
            data_dir,
        )

    side_by_side(request, check)


def test_key_sketches_survive_restarts(spark, resumed, tmp_path):
    exact_counts_sql = """
        SELECT date_trunc('minute', rec_time) AS minute_start, count(*) AS n_records,
               count(DISTINCT rec_key) AS active_keys
        FROM job_messages WHERE rec_time IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        resumed(spark, tmp_path, monitors.approx_active_keys),
        tmp_path,
        exact_counts_sql,
    )


def test_snapshots_are_published_once_across_restarts(spark, tmp_path):
    job = PeriodicSnapshot(
        source=tables.topic(tmp_path, "text_messages"),
        target=FileTopic(f"{tmp_path}/out"),
        state=f"{tmp_path}/state",
        checkpoint=f"{tmp_path}/checkpoint",
    )
    deliver_chunks_with_restarts(
        tmp_path, lambda: job.drain(spark), in_log_order=True, pieces=3
    )
    for _ in range(2):
        replace(job, publish_open_periods=True).drain(spark)
    assert_matches_sql(job.result(spark), tmp_path, state.PERIODIC_SNAPSHOT_SQL)


def test_deleting_superseded_folders_does_not_lose_counts_or_repeat_backfill(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    job = BackfilledWordCount(
        files=tables.path(tmp_path, "text_lines"),
        source=tables.topic(tmp_path, "text_messages"),
        table=f"{tmp_path}/table",
        checkpoint=f"{tmp_path}/checkpoint",
    )

    def drain_and_vacuum():
        job.drain(spark)
        for folder in keyed_table.list_superseded_folders(spark, job.table):
            shutil.rmtree(folder)

    deliver_chunks_with_restarts(
        tmp_path, drain_and_vacuum, in_log_order=False, pieces=4
    )
    assert not list(Path(job.table).glob("*backfill*"))
    assert_matches_sql(job.result(spark), tmp_path, state.WORD_COUNT_BACKFILL_MERGE_SQL)


def test_subscriber_keeps_starting_offsets_across_restarts(spark, tmp_path):
    def write_records(*positions):
        untidy.write_tables(
            tmp_path,
            {
                "job_messages": [
                    ("k", "v", "jobs", *position, None) for position in positions
                ]
            },
        )

    source = tables.topic(tmp_path, "job_messages")
    job = Subscribe(
        source=source,
        target=FileTopic(f"{tmp_path}/out"),
        checkpoint=f"{tmp_path}/checkpoint",
    )
    write_records((0, 5), (0, 6))
    job.drain(spark)
    write_records((0, 6), (0, 7), (1, 0))
    job.drain(spark)
    simulate_crash_before_commit(tmp_path)
    write_records((0, 5), (0, 7), (0, 9))
    job.drain(spark)
    received_df = job.published_by_origin(spark).select("rec_partition", "rec_offset")
    assert to_multiset(received_df) == to_multiset([(0, 7), (0, 7), (0, 9), (1, 0)])


def test_job_resumes_from_saved_offsets_with_new_checkpoint(
    spark, untidy_dir, tmp_path
):
    for checkpoint in ("first", "second"):
        job = ResumePrefix(
            source=tables.topic(untidy_dir, "text_messages"),
            group="prefixer",
            commits=tables.path(untidy_dir, "offset_commits"),
            target=FileTopic(f"{tmp_path}/out"),
            positions=f"{tmp_path}/positions",
            checkpoint=f"{tmp_path}/{checkpoint}",
        )
        job.drain(spark)
        assert (
            job.target.read(spark).count()
            == len(
                fetch_sql_rows(untidy_dir, forwarding_queries.RESUME_FROM_COMMITS_SQL)
            )
            > 0
        )
