"""Small examples with hand-computed expected results. All names and messages are synthetic."""

from datetime import timedelta

from rillworks.queries import forwarding, logs, people, state
from tests import untidy
from tests.compare import to_multiset


def timestamp_at(seconds: float):
    return untidy.MIDNIGHT + timedelta(seconds=seconds)


def make_log_records(*records: tuple) -> list[tuple]:
    """Build log records for a single partition from `(seconds, key, value)` tuples."""
    return [
        (key, value, "t", 0, offset, timestamp_at(seconds))
        for offset, (seconds, key, value) in enumerate(records)
    ]


def test_graph_queries_with_four_people_and_unknown_vertex(spark, tmp_path):
    vertices = [
        (1, "Ada", "faculty"),
        (2, "Ben", "faculty"),
        (3, "Cleo", "doctoral"),
        (4, "Dev", "postdoc"),
    ]
    edges = [
        (1, 2, "peer"),
        (2, 3, "mentor"),
        (2, 4, "sponsor"),
        (3, 4, "coauthor"),
        (2, 9, "guest"),
    ]
    untidy.write_tables(tmp_path, {"people": vertices, "relationships": edges})
    data_dir = str(tmp_path)
    assert sorted(
        row.fact for row in people.triplet_facts(spark, data_dir).collect()
    ) == [
        "Ada is the peer of Ben",
        "Ben is the guest of John Doe",
        "Ben is the mentor of Cleo",
        "Ben is the sponsor of Dev",
        "Cleo is the coauthor of Dev",
    ]
    assert to_multiset(people.count_vertices(spark, data_dir)) == to_multiset([(1, 5)])
    assert dict(people.neighbor_ids(spark, data_dir).collect()) == {
        1: [],
        2: [1],
        3: [2],
        4: [2, 3],
        9: [2],
    }
    neighbor_names = {
        vertex: [entry[1] for entry in entries]
        for vertex, entries in people.neighbors(spark, data_dir).collect()
    }
    assert neighbor_names[2] == ["Ada", "Cleo", "Dev", "John Doe"] and neighbor_names[
        4
    ] == ["Ben", "Cleo"]
    triangles_df = people.clustering_coefficients(spark, data_dir).select(
        "vertex_id", "triangles"
    )
    assert dict(triangles_df.collect()) == {1: 0, 2: 1, 3: 1, 4: 1, 9: 0}


def test_snapshots_skip_idle_periods_and_deleted_keys(spark, tmp_path):
    records = make_log_records(
        (0.1, "a", "x"),
        (0.5, "b", "y"),
        (0.9, "a", "z"),
        (2.2, "b", "w"),
        (0.3, "c", "late"),
        (3.5, "a", None),
    )
    untidy.write_tables(tmp_path, {"text_messages": records})
    snapshots = {
        0: {"a": "z", "b": "y"},
        2: {"a": "z", "b": "w", "c": "late"},
        3: {"b": "w", "c": "late"},
    }
    expected = [
        (0, timestamp_at(second), *entry)
        for second, entries in snapshots.items()
        for entry in entries.items()
    ]
    assert to_multiset(state.periodic_snapshot(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_running_min_survives_invalid_reading_and_keeps_earliest_on_tie(
    spark, tmp_path
):
    values = ["10_a", "007_b_extra", "7_c", "oops", "-2_d", "-2_e"]
    untidy.write_tables(
        tmp_path,
        {
            "reading_messages": make_log_records(
                *[(i, "k", value) for i, value in enumerate(values)]
            )
        },
    )
    assert to_multiset(state.running_min(spark, str(tmp_path))) == to_multiset(
        [("k", -2, "d", 6, timestamp_at(5), True)]
    )
    assert to_multiset(state.new_minimum_alerts(spark, str(tmp_path))) == to_multiset(
        [(0, 1, "k", 7, "b", 10), (0, 4, "k", -2, "d", 7)]
    )


def test_messages_are_rewritten_and_counted(spark, tmp_path):
    job_records = make_log_records(
        (0, "n", "job-sm job"), (0, "n", "job-lg"), (0, "n", "JOB-SM"), (0, "n", None)
    )
    untidy.write_tables(
        tmp_path,
        {
            "job_messages": job_records,
            "text_messages": make_log_records((0, "k", "A b a"), (1, "k", "a")),
        },
    )
    data_dir = str(tmp_path)
    assert to_multiset(
        forwarding.stream_filter_rewrite(spark, data_dir)
    ) == to_multiset([("test_topic", "my_key", "WORKER-sm WORKER")])
    assert to_multiset(state.running_word_count(spark, data_dir)) == to_multiset(
        [("a", 3, "0" * 15 + "3"), ("b", 1, "0" * 15 + "1")]
    )
    expected_updates = [("a", 1, 0, 0), ("b", 1, 0, 0), ("a", 2, 0, 0), ("a", 3, 0, 1)]
    assert to_multiset(logs.word_count_changelog(spark, data_dir)) == to_multiset(
        expected_updates
    )
