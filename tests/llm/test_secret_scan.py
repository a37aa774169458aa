"""Tests for secret scanning. All passwords, keys and tokens in this module are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from rillworks.llm import queries
from rillworks.llm.secret_scan import RULES, find_secrets
from rillworks.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.corpus import collect_by_doc_id, documents

TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "toKen",
        "toKen",
        "api_key",
        "APIKEY",
        "=",
        ":",
        " ",
        '"',
        "'",
    ],
    *[
        "abc",
        "hunter2x",
        "AKIA",
        "akia",
        "A1B2C3D4",
        "0123456789ab",
        "é",
        "😀",
        "\n",
        "\t",
    ],
]


def reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda item: item[1].start())
    ]


def test_indexed_scan_matches_full_regex_scan(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(
            fragment * rng.choice([1, 1, 2])
            for fragment in rng.choices(TEXT_FRAGMENTS, k=40)
        )
        for _ in range(600)
    ]
    texts += [None, "", "token=token = abcdefgh", "x " * 1_500_000 + "AKIA" + "Z" * 16]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_by_doc_id(queries.secret_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected, row = ",".join(reference_spans(text or "")), result[doc_id]
        assert row.spans == expected
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected.count(kind) for kind in ("assign", "access", "hex")
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in result.values()) > 5
        for kind in ("assign", "access", "hex")
    )


def test_detects_known_credential_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "0" * 12,
        "jwt": "eyJXXXXXXXX.eyJYYYYYYYY.ZZZZZZZZ",
        "bearer": "Bearer " + "x" * 20,
        "url_password": "://nobody:nothing@",
    }
    result = collect_by_doc_id(
        find_secrets(
            documents(spark, [f"é😀 {sample} end" for sample in samples.values()])
        )
    )
    for doc_id, (kind, sample) in enumerate(samples.items()):
        assert [tuple(span) for span in result[doc_id].spans] == [
            (kind, 3, 3 + len(sample))
        ]


@pytest.mark.parametrize(
    "pattern",
    [
        "abc",
        "ab(c|d)a",
        "(abc)?d",
        "(abc|b)+ca",
        "a[bc]{2,}ab",
        "ab.cab",
        "[^a]bcd",
        "(?i:ABC)d",
        r"\bab(?=c)c",
        "a*bcd",
    ],
)
def test_trigram_index_has_no_false_negatives(pattern):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdA ", k=rng.randint(0, 30))) for _ in range(3000)]
    regex = re.compile(pattern, re.ASCII)
    query = build_trigram_query(regex)
    candidates = TrigramIndex(pa.array(texts), frozenset(query.trigrams())).candidates(
        query
    )
    assert (
        set()
        < {i for i, text in enumerate(texts) if regex.search(text)}
        <= set(candidates)
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    query_by_kind = {rule.kind: build_trigram_query(rule.compiled()) for rule in RULES}
    assert [kind for kind, query in query_by_kind.items() if query == MATCH_ALL] == [
        "hex"
    ]
    index = TrigramIndex(
        pa.array(["my TOKEN", "tok", "en", "broken"]),
        frozenset(query_by_kind["assign"].trigrams()),
    )
    assert index.candidates(query_by_kind["assign"]).tolist() == [0]
