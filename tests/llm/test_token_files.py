import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rillworks.llm import queries
from rillworks.llm.token_files import TokenShard, read_documents, write_token_files
from tests.llm.corpus import documents, random_prose


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return (doc_id, text) rows in the expected write order."""
    rng = random.Random(6)
    regular_rows = [
        (doc_id, random_prose(rng, rng.randint(1, 3))) for doc_id in range(2500)
    ]
    return [
        (-5, None),
        (-4, ""),
        (-3, '"a"b'),
        (-2, "twice"),
        (-2, "twice"),
        *regular_rows,
        (9000, random_prose(rng, 900)),
        (None, "x"),
    ]


def expected_ids(tokenizer_json: str, rows: list[tuple]) -> list[list[int]]:
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def test_token_ids_round_trip_in_order_with_zero_copy_reads(
    spark, word_bpe, rows, tmp_path
):
    output_dir = f"{tmp_path}/token files"
    manifest = write_token_files(
        documents(spark, rows[::-1]),
        word_bpe,
        output_dir,
        end_id=1,
        sequence_length=32,
        n_shards=2,
    )
    token_stream = []
    for entry in manifest.orderBy("shard").collect():
        shard = TokenShard(f"{output_dir}/{entry.file_name}")
        assert (entry.start, entry.n_sequences) == (len(token_stream), len(shard))
        baseline_bytes = pa.total_allocated_bytes()
        sequences = list(shard)
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert {len(array) for sequence in sequences for array in sequence} == {32}
        token_stream += [
            token for ids, mask in sequences for token in ids[mask.to_numpy(False)]
        ]
    expected = expected_ids(word_bpe, rows)
    assert token_stream == [token for ids in expected for token in ids]

    loaded_rows = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in loaded_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row.packed_ids, "<u4").tolist() for row in loaded_rows
    ] == expected


def test_query_reads_offsets_and_checksums_from_token_files(
    spark, word_bpe, rows, tmp_path
):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected, offset = [], 0
    for (doc_id, _), ids in zip(rows, expected_ids(word_bpe, rows)):
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert (
        sorted(
            map(tuple, queries.token_files(spark, str(tmp_path)).collect()),
            key=lambda row: row[1],
        )
        == expected
    )


def test_write_raises_if_output_dir_exists(spark, word_bpe, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["text"]), word_bpe, str(tmp_path), end_id=1)
