"""Secret scanning for passwords, keys and tokens, using a trigram index to prefilter regex candidates.

The index is partitioned by document: each task indexes the texts it reads, intersects the posting
lists for each rule, and runs the rule's regex on those candidates only. No text is shuffled, and
frequent trigrams cause no task skew.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from rillworks.llm.documents import select_texts
from rillworks.llm.tasks import map_slices
from rillworks.llm.trigrams import TrigramIndex, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """Detects leftmost, non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of widely used credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan for secrets and return `doc_id, spans` for every row. Each span is a `kind, start, end` struct.

    Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then by rule
    order; spans from different rules may overlap. Null or empty text has no spans. A rule without a
    required trigram is run on every text.
    """
    compiled_rules = [
        (rule, rule.compiled(), build_trigram_query(rule.compiled())) for rule in rules
    ]
    trigrams = frozenset().union(*(query.trigrams() for *_, query in compiled_rules))

    def scan_batch(doc_ids: pa.Array, column: pa.Array) -> Iterator[list]:
        index = TrigramIndex(column, trigrams)
        texts = column.to_pylist()
        spans = [[] for _ in texts]
        for rule, pattern, query in compiled_rules:
            for row_index in index.candidates(query).tolist():
                spans[row_index] += [
                    (rule.kind, *match.span())
                    for match in pattern.finditer(texts[row_index])
                    if len(match[rule.group] or "") >= rule.min_length
                ]
        yield [
            doc_ids,
            [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans],
        ]

    return map_slices(
        select_texts(docs),
        scan_batch,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )
