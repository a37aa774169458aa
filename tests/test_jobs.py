"""End-to-end job tests using real file I/O and the public entry points. All input is synthetic."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from rillworks import cli
from rillworks.jobs.launcher import Application, JobSettingsError, build_job, open_topic
from rillworks.queries import logs, people, state, tables
from rillworks.session import overridden
from rillworks.sources.graph_files import MalformedLineError, read_people_graph
from rillworks.sources.kafka import KafkaTopic
from rillworks.sources.topics import FileTopic
from rillworks.streaming.counting import RunningWordCount
from rillworks.streaming.forwarding import AppendSuffix
from tests import untidy
from tests.compare import (
    assert_matches_sql,
    to_multiset,
    fetch_sql_rows,
    get_executed_plan,
)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args, **settings) -> str:
        options = [
            arg
            for name, value in settings.items()
            for arg in (f"--{name.replace('_', '-')}", value)
        ]
        cli.main([str(arg) for arg in (*args, *options)])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def prose(tmp_path) -> Path:
    (tmp_path / "prose.txt").write_text("my dog\ndog is good\ndogma dog\nDog  \n")
    return tmp_path / "prose.txt"


@pytest.fixture
def graph_files(tmp_path) -> dict[str, Path]:
    (tmp_path / "edges.txt").write_text(
        "# c\n1 2\n2\t1\n2 3\n3   1\n\n3 3\n3 4\n4 1 extra\n6 5\n1,2\n"
    )
    (tmp_path / "names.txt").write_text("1,ann,Ann A\n5,bo\n9,cy\nid,name\n")
    return {"edges": tmp_path / "edges.txt", "names": tmp_path / "names.txt"}


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )


def graph_table_paths(data_dir: str) -> dict[str, str]:
    return {
        table: tables.path(data_dir, table) for table in ("people", "relationships")
    }


def test_line_counts_are_printed_on_one_line(command, prose):
    assert (
        command("run", "count_lines", files=prose)
        == "Lines with dog: 3, lines with good: 1\n"
    )
    assert (
        command("run", "count_lines", "--terms", "Dog", "x", files=prose)
        == "Lines with Dog: 1, lines with x: 0\n"
    )


def test_word_count_writes_output_and_refuses_to_overwrite(command, prose, tmp_path):
    command("run", "word_count_files", files=prose, output=tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == [
        "(Dog,1)",
        "(dog,3)",
        "(dogma,1)",
        "(good,1)",
        "(is,1)",
        "(my,1)",
    ]
    with pytest.raises(FileExistsError):
        command("run", "word_count_files", files=prose, output=tmp_path / "out")


def test_estimate_share_is_exact_with_full_sample(command, prose):
    assert "with dog: 0.75 " in command(
        "run", "estimate_share", files=prose, term="dog", fraction=1
    )


def test_triangles_by_name_writes_counts_and_quarantines_malformed_lines(
    spark, command, graph_files, tmp_path
):
    stdout = command(
        "run",
        "triangles_by_name",
        **graph_files,
        output=tmp_path / "out",
        rejects=tmp_path / "bad",
    )
    assert read_output_lines(tmp_path / "out") == ["(ann,2)", "(bo,0)"]
    assert "2 malformed lines" in stdout
    rejects_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "line_no", "line_text", "reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        [(11, "1,2", "too_few_fields"), (4, "id,name", "bad_id")]
    )


def test_strict_mode_fails_on_malformed_line(command, graph_files, tmp_path):
    settings_by_job = {
        "load_edges": {"files": graph_files["edges"]},
        "load_names": {"files": graph_files["names"]},
        "triangles_by_name": {**graph_files, "rejects": tmp_path / "bad"},
    }
    for job_name, settings in settings_by_job.items():
        with pytest.raises(MalformedLineError, match=r"\.txt, line (4|11)"):
            command("run", job_name, **settings, output=tmp_path / "out", strict="true")
        assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "smaller_first, expected", [("true", (5, 6)), ("false", (6, 5))]
)
def test_load_edges_optionally_preserves_direction(
    spark, command, graph_files, tmp_path, smaller_first, expected
):
    command(
        "run",
        "load_edges",
        files=graph_files["edges"],
        output=tmp_path / "out",
        smaller_first=smaller_first,
    )
    assert spark.read.parquet(str(tmp_path / "out")).where("line_no = 10").first()[
        2:
    ] == (*expected, 1)


def test_export_writes_one_line_per_record(command, untidy_dir, tmp_path):
    source = tables.path(untidy_dir, "job_messages")
    ranges = tables.path(untidy_dir, "offset_ranges")
    stdout = command(
        "run", "export_ranges", source=source, ranges=ranges, output=tmp_path / "out"
    )
    expected = sorted(
        row[-1].replace("\n", "\\n")
        for row in fetch_sql_rows(untidy_dir, logs.OFFSET_RANGE_EXPORT_SQL)
    )
    assert read_output_lines(tmp_path / "out") == expected
    assert stdout == f"Exported {len(expected)} records with job-sm\n"


def test_purge_reports_removed_counts_and_is_idempotent(command, graph_files, tmp_path):
    # User 3 ends with a tombstone, user 5 is re-added after one, and the key "01" does not match user 1.
    records = [
        ("3", "hi"),
        ("3", None),
        ("5", None),
        ("5", "back"),
        ("01", None),
        (None, None),
    ]
    untidy.write_tables(
        tmp_path,
        {
            "text_messages": [
                (*record, "t", 0, offset, None) for offset, record in enumerate(records)
            ]
            * 2
        },
    )
    first_stdout = command(
        "run",
        "purge_users",
        messages=tables.path(tmp_path, "text_messages"),
        **graph_files,
        output=tmp_path / "a",
    )
    assert first_stdout == "Removed 2 messages, 4 edge lines and 0 name lines\n"
    purged_paths = {
        name: tmp_path / f"a/{name}.parquet" for name in ("messages", "edges", "names")
    }
    second_stdout = command("run", "purge_users", **purged_paths, output=tmp_path / "b")
    assert second_stdout == "Removed 0 messages, 0 edge lines and 0 name lines\n"


def test_describe_graph_writes_facts_and_both_neighbor_lists(
    spark, command, untidy_dir, tmp_path
):
    command(
        "run",
        "describe_graph",
        **graph_table_paths(untidy_dir),
        output=tmp_path / "out",
    )
    facts = fetch_sql_rows(untidy_dir, people.TRIPLET_FACTS_SQL)
    assert read_output_lines(tmp_path / "out/facts") == sorted(
        fact[-1] for fact in facts
    )
    neighbors_pdf = (
        spark.read.parquet(f"{tmp_path}/out/neighbors")
        .selectExpr("inline(neighbors)")
        .toPandas()
    )
    assert neighbors_pdf.n_edges.sum() == 2 * len(facts)
    incoming_df = spark.read.parquet(f"{tmp_path}/out/incoming_ids")
    expected = fetch_sql_rows(
        untidy_dir, "SELECT dst_id, src_id, count(*) FROM relationships GROUP BY ALL"
    )
    assert to_multiset(
        incoming_df.selectExpr("id", "inline(neighbors)")
    ) == to_multiset(expected)


def test_neighbor_queries_apply_and_validate_direction(spark, untidy_dir):
    outgoing_df = people.neighbor_ids(spark, untidy_dir, "out").selectExpr(
        "vertex_id", "explode(neighbor_ids)"
    )
    assert to_multiset(outgoing_df) == to_multiset(
        fetch_sql_rows(untidy_dir, "SELECT src_id, dst_id FROM relationships")
    )
    with pytest.raises(ValueError, match="direction"):
        people.neighbors(spark, untidy_dir, "sideways")


def test_saved_subgraph_retains_isolated_vertices(spark, command, sample_dir, tmp_path):
    inputs = {**graph_table_paths(sample_dir), "position": "visitor"}
    command("run", "position_subgraph", **inputs, output=tmp_path / "out")
    subgraph = read_people_graph(
        spark, f"{tmp_path}/out/people", f"{tmp_path}/out/relationships"
    )
    assert (
        command("run", "count_vertices", **inputs)
        == f"Vertices visitor count: {subgraph.ids().count()}\n"
    )
    assert subgraph.degrees().where("n_neighbors = 0").count() > 0


@pytest.mark.parametrize("job", ["filter_preview", "interval_tokens"])
def test_batch_preview_is_truncated_to_ten_rows(command, untidy_dir, tmp_path, job):
    source = tables.path(untidy_dir, "job_messages")
    stdout = command(
        "run",
        job,
        "--drain",
        source=source,
        table=tmp_path / "t",
        checkpoint=tmp_path / "c",
    )
    header, *rows, footer = stdout.splitlines()
    assert (header, len(rows), footer) == ("Batch 0", 10, "...")


def test_running_minimum_is_published_after_every_batch(spark, tmp_path):
    paths = {
        name: str(tmp_path / name)
        for name in ("target", "table", "rejects", "checkpoint")
    }
    job = build_job(
        "minimum", {"source": tables.path(tmp_path, "reading_messages"), **paths}
    )
    for start_offset, values in [
        (0, ["10_a"]),
        (1, ["007_b_extra", "7_c", "oops"]),
        (4, ["-2_d"]),
    ]:
        rows = [
            ("k", value, "gauges", 0, offset, untidy.MIDNIGHT)
            for offset, value in enumerate(values, start_offset)
        ]
        untidy.write_tables(tmp_path, {"reading_messages": rows})
        job.drain(spark)
    updates_df = (
        job.target.read(spark, poisoned="boolean")
        .orderBy("rec_offset")
        .select("rec_value", "poisoned")
    )
    assert [tuple(update) for update in updates_df.collect()] == [
        ("10_a_end:15-03-2025 12:00:00", False),
        ("7_b_end:15-03-2025 12:00:00", True),
        ("-2_d_end:15-03-2025 12:00:00", True),
    ]
    assert to_multiset(
        spark.read.parquet(paths["rejects"]).select("rec_value", "reason")
    ) == to_multiset([("oops", "bad_number")])


@pytest.mark.parametrize(
    "name, output, counted",
    [
        ("match_rate", "table", "sum(n_records) / 6"),
        ("reading_stats", "table", "sum(n_valid)"),
        ("sender_sessions", "table", "sum(n_messages)"),
        ("active_keys", "table", "sum(n_records)"),
        ("drop_duplicates", "target", "count(*)"),
    ],
)
def test_watermark_drops_only_records_beyond_allowed_lateness(
    spark, tmp_path, name, output, counted
):
    paths = {setting: str(tmp_path / setting) for setting in (output, "checkpoint")}
    source = tables.path(tmp_path, "reading_messages")
    job = build_job(
        name,
        {"source": source, "lateness_seconds": 300, "state_partitions": 1, **paths},
    )
    for minutes in ([0, 20], [1, 18]):
        rows = [
            (
                "k",
                "1_a",
                "gauges",
                0,
                minute,
                untidy.MIDNIGHT + timedelta(minutes=minute),
            )
            for minute in minutes
        ]
        untidy.write_tables(tmp_path, {"reading_messages": rows})
        job.drain(spark)
    assert job.result(spark).selectExpr(counted).first()[0] == 3


def test_chained_jobs_preserve_source_order_per_key(spark, tmp_path):
    rows = untidy.generate_tables()["text_messages"]
    untidy.write_tables(tmp_path, {"text_messages": rows[1::2][::-1]})
    untidy.write_tables(tmp_path, {"text_messages": rows[::2]})
    source = tables.path(tmp_path, "text_messages")
    intermediate = f"{tmp_path}/between"
    build_job(
        "suffix",
        {"source": source, "target": intermediate, "checkpoint": f"{tmp_path}/first"},
    ).drain(spark)
    latest_job = build_job(
        "latest",
        {
            "source": intermediate,
            "table": f"{tmp_path}/table",
            "checkpoint": f"{tmp_path}/second",
        },
    )
    latest_job.drain(spark)
    expected_sql = """
        SELECT rec_key, last(coalesce(rec_value, 'null') || ' TEST' ORDER BY rec_offset, rec_partition) AS rec_value
        FROM text_messages WHERE rec_key IS NOT NULL GROUP BY rec_key
    """
    assert_matches_sql(
        latest_job.result(spark).select("rec_key", "rec_value"), tmp_path, expected_sql
    )


@pytest.mark.parametrize(
    "name, table, outputs",
    [
        ("snapshot", "text_messages", ["state"]),
        ("minimum", "reading_messages", ["table", "rejects"]),
    ],
)
def test_batch_is_read_once_for_all_sinks(
    spark, untidy_dir, tmp_path, name, table, outputs
):
    paths = {
        setting: str(tmp_path / setting)
        for setting in ("target", "checkpoint", *outputs)
    }
    running_job = build_job(
        name, {"source": tables.path(untidy_dir, table), **paths}
    ).start(spark, drain=True)
    running_job.wait()
    n_input_rows = sum(
        progress.numInputRows
        for query in running_job.queries
        for progress in query.recentProgress
    )
    assert n_input_rows == len(untidy.generate_tables()[table])


@pytest.mark.parametrize(
    "kind, is_narrowed", [(AppendSuffix, False), (RunningWordCount, True)]
)
def test_only_stateful_jobs_reduce_shuffle_partitions(
    spark, untidy_dir, tmp_path, monkeypatch, kind, is_narrowed
):
    def record_shuffle_partitions(job, batch_df, batch):
        batch_df.count()
        partition_counts.append(
            int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

    partition_counts = []
    source = tables.topic(untidy_dir, "text_messages")
    monkeypatch.setattr(kind, "apply", record_shuffle_partitions)
    with overridden(spark, {"spark.sql.shuffle.partitions": 5000}):
        kind(
            source=source,
            target=FileTopic(f"{tmp_path}/out"),
            checkpoint=f"{tmp_path}/checkpoint",
        ).drain(spark)
    assert partition_counts == [
        spark.sparkContext.defaultParallelism if is_narrowed else 5000
    ]


def test_validate_readings_forwards_or_rejects_every_record(
    spark, untidy_dir, tmp_path
):
    paths = {name: str(tmp_path / name) for name in ("valid", "rejects", "checkpoint")}
    job = build_job(
        "validate_readings",
        {"source": tables.path(untidy_dir, "reading_messages"), **paths},
    )
    job.drain(spark)
    combined_df = (
        job.valid.read(spark)
        .select("rec_key", "rec_value")
        .union(job.result(spark).select("rec_key", "rec_value"))
    )
    assert_matches_sql(
        combined_df, untidy_dir, "SELECT rec_key, rec_value FROM reading_messages"
    )


def test_reading_single_route_uses_partition_pruning(spark, untidy_dir, tmp_path):
    inputs = {
        "source": tables.path(untidy_dir, "text_messages"),
        "terms": tables.path(untidy_dir, "search_terms"),
    }
    job = build_job(
        "route_by_terms",
        {**inputs, "output": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint"},
    )
    job.drain(spark)
    routed_df = job.result(spark, ".*").select("rec_value")
    assert re.search(r"PartitionFilters: \[[^]]*route", get_executed_plan(routed_df))
    assert_matches_sql(
        routed_df,
        untidy_dir,
        "SELECT rec_value FROM text_messages WHERE contains(rec_value, '.*')",
    )


def test_launches_jobs_from_config_file(spark, command, untidy_dir, tmp_path):
    source = tables.path(untidy_dir, "text_messages")
    (tmp_path / "jobs.toml").write_text(
        f'[orders]\njob = "prefix"\nprefix = "> "\nsource = "{source}"\n'
        f'target = "{tmp_path}/words"\ncheckpoint = "{tmp_path}/checkpoint"\n'
    )
    for _ in range(2):
        command("launch", tmp_path / "jobs.toml", "--drain")
    expected_sql = (
        "SELECT '> ' || coalesce(rec_value, 'null') AS rec_value FROM text_messages"
    )
    assert_matches_sql(
        FileTopic(f"{tmp_path}/words").read(spark).select("rec_value"),
        untidy_dir,
        expected_sql,
    )


def test_jobs_stop_and_resume_independently(spark, tmp_path):
    def build_settings(job_name: str, output_key: str) -> dict:
        paths = {
            name: f"{tmp_path}/{job_name}/{name}" for name in (output_key, "checkpoint")
        }
        return {
            "source": tables.path(tmp_path, "text_messages"),
            "trigger_seconds": 0.1,
            **paths,
        }

    def await_record_counts() -> dict[str, int]:
        for running_job in application.running.values():
            running_job.catch_up()
        return {
            row.job_name: row.records_read for row in application.status().collect()
        }

    rows = untidy.generate_tables()["text_messages"]
    untidy.write_tables(tmp_path, {"text_messages": rows[:100]})
    application = Application(
        spark,
        {
            "suffix": build_settings("suffix", "target"),
            "latest": build_settings("latest", "table"),
        },
    )
    try:
        application.start("suffix")
        application.start("latest")
        assert await_record_counts() == {"suffix": 100, "latest": 100}
        application.stop("latest")
        untidy.write_tables(tmp_path, {"text_messages": rows[100:]})
        assert await_record_counts() == {"suffix": len(rows), "latest": 100}
        application.start("latest")
        assert await_record_counts() == {"suffix": len(rows), "latest": len(rows)}
    finally:
        for label in list(application.running):
            application.stop(label)
    assert_matches_sql(
        application.jobs["latest"].result(spark), tmp_path, state.LATEST_PER_KEY_SQL
    )


COPY_JOB_SETTINGS = {"source": "in", "target": "out", "checkpoint": "saved"}


@pytest.mark.parametrize(
    "configuration, complaint",
    [
        ({"sufix": COPY_JOB_SETTINGS}, "unknown job 'sufix'"),
        ({"suffix": {"source": "in"}}, "needs the setting checkpoint, target"),
        ({"suffix": COPY_JOB_SETTINGS | {"colour": "red"}}, "no setting colour"),
        (
            {"suffix": COPY_JOB_SETTINGS | {"trigger_seconds": "soon"}},
            "bad trigger_seconds",
        ),
        (
            {"suffix": COPY_JOB_SETTINGS | {"source": "kafka:///notes"}},
            "needs both brokers",
        ),
        (
            {
                "suffix": COPY_JOB_SETTINGS,
                "prefix": COPY_JOB_SETTINGS | {"checkpoint": "other"},
            },
            "shared: out",
        ),
        ({"count_lines": {"files": "in"}}, "not a streaming job"),
    ],
)
def test_invalid_settings_are_rejected_before_startup(spark, configuration, complaint):
    with pytest.raises(JobSettingsError, match=complaint):
        Application(spark, configuration)


def test_open_topic_parses_file_and_kafka_uris():
    assert open_topic("/data/notes?files_per_batch=4") == FileTopic(
        "/data/notes", files_per_batch=4
    )
    assert open_topic(
        "kafka://a.invalid:1,b.invalid:1/notes?partitions=3&maxOffsetsPerTrigger=9"
    ) == KafkaTopic(
        "a.invalid:1,b.invalid:1", "notes", 3, {"maxOffsetsPerTrigger": "9"}
    )


def test_query_command_writes_named_query_result(spark, command, untidy_dir, tmp_path):
    command("query", "hot_keys", data=untidy_dir, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), untidy_dir, logs.HOT_KEYS_SQL
    )
