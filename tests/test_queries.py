"""Check every query that has an SQL equivalent against DuckDB."""

import pytest

from rillworks.operators import keyed, readings
from rillworks.plans import scans
from rillworks.queries import forwarding, people, tables
from rillworks.queries.catalog import all_queries, get_equivalent_sql
from rillworks.sources.graph_files import read_people_graph
from tests import untidy
from tests.compare import assert_matches_sql, to_multiset, fetch_sql_rows

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_equivalent_sql(query)
}


@pytest.mark.parametrize("data", ["sample", "untidy"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(request, side_by_side, sample_dir, untidy_dir, name, data):
    def check(spark, name, data):
        data_dir = sample_dir if data == "sample" else untidy_dir
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir),
            data_dir,
            get_equivalent_sql(QUERIES_WITH_SQL[name]),
        )

    side_by_side(request, check)


@pytest.mark.parametrize(
    "name",
    [
        "word_count_changelog",
        "running_min_changelog",
        "key_value_history",
        "late_records",
        "periodic_snapshot",
    ],
)
def test_running_aggregate_query_matches_sql_with_many_duplicates(
    request, side_by_side, tmp_path, monkeypatch, name
):
    def check(spark, name):
        rows_by_table = untidy.generate_tables()
        tables_with_duplicates = {
            table: rows_by_table[table] + rows_by_table[table][20:26] * 100
            for table in tables.MESSAGE_TABLES
        }
        untidy.write_tables(tmp_path / name, tables_with_duplicates)
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, str(tmp_path / name)),
            tmp_path / name,
            get_equivalent_sql(QUERIES_WITH_SQL[name]),
        )

    monkeypatch.setattr(scans, "COPIES_PER_BLOCK", 30)
    side_by_side(request, check)


@pytest.mark.parametrize(
    "operator, table, name",
    [
        (keyed.latest_per_key, "text_messages", "latest_per_key"),
        (
            lambda df: keyed.snapshots(df).drop("is_open"),
            "text_messages",
            "periodic_snapshot",
        ),
        (
            lambda df: readings.running_min(df).dropna(subset="rec_key"),
            "reading_messages",
            "running_min",
        ),
        (
            lambda df: readings.find_new_minimums(readings.filter_valid_readings(df)),
            "reading_messages",
            "new_minimum_alerts",
        ),
    ],
)
def test_batch_operator_matches_streaming_job(
    spark, untidy_dir, monkeypatch, operator, table, name
):
    monkeypatch.setattr(keyed, "TICKS_PER_PAGE", 4)
    assert_matches_sql(
        operator(tables.records(spark, untidy_dir, table)),
        untidy_dir,
        get_equivalent_sql(QUERIES_WITH_SQL[name]),
    )


def test_rekeying_keeps_all_messages_with_run_id(spark, untidy_dir):
    expected_sql = """
        SELECT split_part(rec_value, ',', 3) AS out_key, rec_value AS out_value, rec_key AS previous_key
        FROM job_messages WHERE out_key <> ''
    """
    assert_matches_sql(
        forwarding.rekey_by_run(spark, untidy_dir).drop("out_partition"),
        untidy_dir,
        expected_sql,
    )


def test_rekeying_assigns_each_run_to_one_of_twelve_balanced_partitions(
    spark, sample_dir
):
    assignments_pdf = (
        forwarding.rekey_by_run(spark, sample_dir)
        .select("out_key", "out_partition")
        .distinct()
        .toPandas()
    )
    partition_shares = assignments_pdf.out_partition.value_counts(normalize=True)
    assert assignments_pdf.out_key.is_unique
    assert set(partition_shares.index) == set(range(12))
    assert partition_shares.max() < 0.12


def test_neighbor_pages_are_bounded_and_cover_full_adjacency_lists(spark, untidy_dir):
    graph = read_people_graph(
        spark, f"{untidy_dir}/people.parquet", f"{untidy_dir}/relationships.parquet"
    )
    small_pages = graph.neighbor_pages(page_size=3).collect()
    assert max(len(page.neighbors) for page in small_pages) < 10

    for pages in (small_pages, people.neighbor_pages(spark, untidy_dir).collect()):
        adjacency_lists = {vertex: [] for vertex, _, _ in pages}
        for vertex, _, entries in pages:
            adjacency_lists[vertex] += [
                entry[:3] for entry in entries for _ in range(entry.n_edges)
            ]
        actual = [
            (vertex, sorted(entries, key=lambda entry: entry[0]))
            for vertex, entries in adjacency_lists.items()
        ]
        assert to_multiset(actual) == to_multiset(
            fetch_sql_rows(untidy_dir, people.NEIGHBORS_SQL)
        )
