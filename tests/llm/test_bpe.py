import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rillworks.llm import bpe, queries
from rillworks.llm.tokenizer import ColumnTokenizer
from tests.llm.corpus import collect_by_doc_id, documents, random_prose

# Synthetic fragments that exercise pre-tokenization word boundaries.
TEXT_FRAGMENTS = [
    *[
        "a",
        "the",
        "Ünï",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "　",
        "\x85",
        "\x1f",
        "\x00",
    ],
    *[
        "'s",
        "'ll",
        "'",
        ".",
        ",",
        "!",
        "12",
        "你好",
        "😀",
        "́",
        "Σ",
        "İ",
        "<|endoftext|>",
        "<|",
        "-",
        "=",
    ],
]


def make_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(
            fragment * rng.choice([1, 1, 1, 2, 70])
            for fragment in rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments))
        )
        for _ in range(count)
    ]


def encode_texts(tokenizer: ColumnTokenizer, texts: list[str]) -> list[np.ndarray]:
    ids, offsets = tokenizer.encode(pa.array(texts))
    return np.split(ids, offsets[1:-1])


def reference_token_ids(tokenizer_json: str, texts: list[str]) -> list[list[int]]:
    return [
        item.ids
        for item in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_per_word_encoding_matches_reference_tokenizer(request, name):
    tokenizer_json = request.getfixturevalue(name)
    texts = make_edge_case_texts(1500, 25)
    tokenizer = ColumnTokenizer(tokenizer_json)
    assert [
        ids.tolist() for ids in encode_texts(tokenizer, texts)
    ] == reference_token_ids(tokenizer_json, texts)
    assert [ids.tolist() for ids in encode_texts(tokenizer, ["", ""])] == [[], []]


def test_word_cache_eviction_preserves_token_ids(word_bpe, monkeypatch):
    monkeypatch.setattr("rillworks.llm.tokenizer.REMEMBERED_WORDS", 20)
    tokenizer = ColumnTokenizer(word_bpe)
    texts = make_edge_case_texts(200, 25)
    assert [
        encode_texts(tokenizer, [text])[0].tolist() for text in texts
    ] == reference_token_ids(word_bpe, texts)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(byte_bpe):
    config = json.loads(byte_bpe)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = make_edge_case_texts(100, 25)
    assert [
        ids.tolist() for ids in encode_texts(ColumnTokenizer(tokenizer_json), texts)
    ] == reference_token_ids(tokenizer_json, texts)


@pytest.mark.parametrize("leaf_chars", [7, 150])
def test_merged_chunks_match_full_text_encoding(byte_bpe, leaf_chars):
    tokenizer = ColumnTokenizer(byte_bpe)
    texts = [
        *make_edge_case_texts(25, 80),
        "a" * 2001,
        "b" + "=" * 9000,
        "1" * 1500,
        " " * 700 + "x",
        "你😀" * 300,
    ]
    merged_ids = [
        bpe.merge_encoded_chunks(
            encode_texts(tokenizer, bpe.split_recursively(text, leaf_chars)), tokenizer
        ).tolist()
        for text in texts
    ]
    assert merged_ids == reference_token_ids(byte_bpe, texts)


def test_round_trips_long_and_short_documents(spark, byte_bpe):
    long_text = random_prose(random.Random(4), 200)
    rows = [
        (1, long_text),
        (1, long_text),
        (1, long_text[::-1]),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "short <|endoftext|>"),
    ]
    result_df = bpe.encode(
        documents(spark, rows), byte_bpe, round_trip=True, leaf_chars=500
    )
    texts = [text or "" for _, text in rows]
    expected = [
        (row[0], ids, text)
        for row, ids, text in zip(rows, reference_token_ids(byte_bpe, texts), texts)
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_invalid_utf8_decodes_to_replacement_characters(spark, byte_bpe):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert bpe.encode(docs_df, byte_bpe, round_trip=True).first().decoded == "a\ufffdb"


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, byte_bpe):
    rng = random.Random(5)
    sequences = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(30)
        ]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [*enumerate(sequences), (-1, None), (-2, [None, 64])],
        "doc_id long, token_ids array<int>",
    )
    expected = Tokenizer.from_str(byte_bpe).decode_batch(
        sequences, skip_special_tokens=False
    )
    assert dict(bpe.decode(df, byte_bpe).collect()) == {
        **dict(enumerate(expected)),
        -1: "",
        -2: "a",
    }


def test_round_trip_query_hashes_token_ids_and_text(spark, byte_bpe, tmp_path):
    texts = ["", "Hello wörld", "xy" * 50_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_doc_id(queries.bpe_round_trip(spark, str(tmp_path)))
    for doc_id, (text, ids) in enumerate(
        zip(texts, reference_token_ids(byte_bpe, texts))
    ):
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert tuple(results[doc_id]) == (doc_id, len(ids), *digests)


def test_rejects_lossy_tokenizer(spark, word_bpe):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, ["text"]), word_bpe)
