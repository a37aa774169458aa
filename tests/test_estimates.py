"""Check that approximate results are within their stated error bounds of the exact results."""

import math
import random
from collections import Counter

import pytest

from rillworks.graph.edges import to_undirected_edges
from rillworks.graph.triangles import estimate_triangles
from rillworks.operators.estimates import active_keys, estimate_reading_quantiles
from rillworks.queries import followers, logs, people, tables, text
from rillworks.queries import sql_parts as sql
from rillworks.sources.topics import FileTopic
from rillworks.streaming.counting import FrequentWords
from tests import brute_force, untidy
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimate_share_is_within_sampling_error(spark, data_dir):
    [(total, exact_share)] = fetch_sql_rows(
        data_dir,
        "SELECT count(*), avg(contains(line_text, 'good')::INT) FROM text_lines",
    )
    result = text.estimate_share(spark, data_dir).first()
    assert result == text.estimate_share(spark, data_dir).first()
    assert result.total_lines == total
    assert result.samples == pytest.approx(total / 10, abs=1.2 * math.sqrt(total))
    assert result.estimate == result.hits / result.samples
    assert result.estimate == pytest.approx(
        exact_share, abs=4 * math.sqrt(exact_share * (1 - exact_share) / result.samples)
    )
    assert result.std_error == pytest.approx(
        math.sqrt(result.estimate * (1 - result.estimate) / result.samples)
    )


def test_approx_vocabulary_sizes(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""SELECT file_name, count(word), count(DISTINCT word)
            FROM (SELECT DISTINCT file_name FROM text_lines) LEFT JOIN {sql.FILE_WORDS} USING (file_name)
            GROUP BY ROLLUP (file_name) ORDER BY file_name NULLS LAST""",
    )
    total_distinct = exact_counts.pop()[2]
    for row, (file_name, n_words, n_distinct) in zip(
        sorted(text.approx_vocabulary_sizes(spark, data_dir).collect()),
        exact_counts,
        strict=True,
    ):
        assert row == (
            file_name,
            n_words,
            pytest.approx(n_distinct, rel=0.03),
            pytest.approx(total_distinct, rel=0.03),
        )


def test_estimate_active_keys_with_high_cardinality(spark):
    records = spark.range(300_000).selectExpr(
        "string(id % 100000) AS rec_key", "timestamp_seconds(7) AS rec_time"
    )
    assert active_keys(records).first()[1:] == (
        300_000,
        pytest.approx(100_000, rel=0.03),
    )


def assert_quantiles(row, readings):
    readings = sorted(readings)
    assert row.n_valid == len(readings)
    for estimate, quantile in zip((row.p05, row.p50, row.p95), (0.05, 0.5, 0.95)):
        ranks = [
            rank for rank, reading in enumerate(readings, 1) if reading == estimate
        ]
        assert (
            min(abs(rank - quantile * len(readings)) for rank in ranks)
            <= 0.005 * len(readings) + 1
        )


def test_approx_reading_quantiles(spark, data_dir):
    valid_readings_sql = (
        f"FROM {sql.READINGS} WHERE rec_key IS NOT NULL AND reading IS NOT NULL"
    )
    readings_by_key = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT rec_key, list(reading) {valid_readings_sql} GROUP BY rec_key",
        )
    )
    for row in logs.approx_reading_quantiles(spark, data_dir).collect():
        assert_quantiles(row, readings_by_key.pop(row.rec_key))
    assert not readings_by_key


def test_hot_key_quantiles_preserve_64_bit_precision(spark):
    records = spark.range(100_000).selectExpr(
        "'k' AS rec_key", f"concat({untidy.HIGHEST} - 3 * id, '_t') AS rec_value"
    )
    assert_quantiles(
        estimate_reading_quantiles(records).first(),
        [untidy.HIGHEST - 3 * i for i in range(100_000)],
    )


def test_frequent_words_with_summary_much_smaller_than_vocabulary(spark, tmp_path):
    rng, counts = random.Random(2), Counter()
    for batch in range(4):
        words = [f"w{int(rng.paretovariate(0.3)) + 2 * batch}" for _ in range(3000)]
        counts.update(words)
        untidy.write_tables(
            tmp_path,
            {"text_messages": [(None, " ".join(words), "notes", 0, batch, None)]},
        )
    source = FileTopic(tables.path(tmp_path, "text_messages"), files_per_batch=1)
    job = FrequentWords(
        source=source,
        one_in=50,
        table=f"{tmp_path}/table",
        checkpoint=f"{tmp_path}/checkpoint",
    )
    job.drain(spark)

    total = counts.total()
    rows_by_word = {row.word: row for row in job.result(spark).collect()}
    assert {word for word in counts if counts[word] >= total / 50} <= set(rows_by_word)
    for word, row in rows_by_word.items():
        assert row.total_words == total
        assert (
            max(total / 100, counts[word] - total / 200) <= row.estimate <= counts[word]
        )
    summary_sizes = (
        spark.read.parquet(job.table).groupBy("commit").count().toPandas()["count"]
    )
    assert len(summary_sizes) == 4 and summary_sizes.max() <= 201 < len(counts) / 5


def test_approx_triangle_total(spark, data_dir):
    [(n_edges, n_triangles)] = fetch_sql_rows(
        data_dir,
        f"SELECT n_links, triangles FROM ({followers.FOLLOWER_GRAPH_SUMMARY_SQL})",
    )
    result = followers.approx_triangle_total(spark, data_dir).first()
    assert result == (
        n_edges,
        pytest.approx(n_triangles, abs=6 * math.sqrt(n_triangles)),
    )
    assert result == followers.approx_triangle_total(spark, data_dir).first()


def test_triangle_sampling_handles_edge_shared_by_all_triangles(spark):
    edges_df = spark.range(1, 100_002).selectExpr(
        "id AS src", "explode(array(0L, 1L)) AS dst"
    )
    assert estimate_triangles(to_undirected_edges(edges_df)).first() == (
        200_001,
        pytest.approx(100_000, rel=0.05),
    )


def test_approx_two_hop_reach(spark, data_dir):
    adjacency = brute_force.neighbours(
        fetch_sql_rows(data_dir, "SELECT src_id, dst_id FROM relationships")
    )
    rows = people.approx_two_hop_reach(spark, data_dir).collect()
    assert len(rows) == len(fetch_sql_rows(data_dir, people.GRAPH_VERTICES_SQL))
    for vertex, n_neighbors, estimate in rows:
        reachable = adjacency[vertex].union(
            *(adjacency[neighbor] for neighbor in adjacency[vertex])
        ) - {vertex}
        assert (
            len(adjacency[vertex])
            == n_neighbors
            <= estimate
            == pytest.approx(len(reachable), rel=0.1)
        )
