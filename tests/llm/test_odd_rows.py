"""Edge cases for every query and pipeline stage: nulls, duplicate rows and IDs, column name conflicts, empty tables."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rillworks.llm import queries
from tests.llm.corpus import random_prose

CONFLICTING_COLUMNS = [
    *"score node first fingerprint doc_order text_hash removed_lines covered matches words label".split(),
    *["_column_0", "a.b"],
]
FIRST, SECOND, THIRD, LEAKED, LONG = (
    random_prose(random.Random(seed), n) for seed, n in enumerate([8, 8, 8, 3, 1500])
)
ROWS = [
    (1, FIRST),
    (1, FIRST),
    (1, SECOND),
    (2, FIRST),
    (3, None),
    (4, ""),
    (None, THIRD),
    (None, None),
    (5, LEAKED),
    (6, LONG),
]


def write_tables(data_dir, n_rows: int | None) -> str:
    doc_ids, texts = zip(*ROWS)
    extra_columns = {name: [name] * len(ROWS) for name in CONFLICTING_COLUMNS}
    null_columns = {
        "lang": pa.nulls(len(ROWS), pa.string()),
        "n_chars": pa.nulls(len(ROWS), pa.int64()),
    }
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            **null_columns,
            **extra_columns,
        },
        "labels": {
            "doc_id": [1, 1, 2, 3, 5, 6, None],
            "quality": [1, 0, 1, 0, None, 0, 1],
            "toxic": [0, 0, 0, 0, None, 0, 1],
        },
        "benchmark": {
            "item_id": [1, 1, None, 2],
            "text": [LEAKED, LEAKED, None, ""],
            "words": ["x"] * 4,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns).slice(0, n_rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), None)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), 0)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_returns_one_row_per_input_row(
    request, side_by_side, odd_dir, empty_dir, query
):
    def check_query(spark, query):
        result_df = query(spark, odd_dir)
        empty_df = query(spark, empty_dir)
        rows = result_df.drop("start").collect()
        assert Counter(row.doc_id for row in rows) == Counter(
            doc_id for doc_id, _ in ROWS
        )
        assert len({str(row) for row in rows if row.doc_id == 1}) <= 2
        null_text_row, empty_text_row = (
            next(row.asDict() for row in rows if row.doc_id == doc_id)
            for doc_id in (3, 4)
        )
        assert all(
            null_text_row[name] == empty_text_row[name]
            for name in null_text_row.keys() - {"doc_id", "held_out"}
        )
        assert not any(value is None for row in rows if row.doc_id for value in row)
        assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes

    side_by_side(request, check_query)


EXPECTED_ROWS = {
    "toxicity": ROWS,
    "line_dedup": [(doc_id, "" if doc_id == 2 else text) for doc_id, text in ROWS],
    "near_dedup": [
        (1, FIRST),
        (1, SECOND),
        (3, None),
        (None, THIRD),
        (5, LEAKED),
        (6, LONG),
    ],
    "decontamination": [row for row in ROWS if row[0] != 5],
}
