"""Prefilter a regex search to the texts that contain the trigrams required for a match."""

import functools
import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillworks.llm import arrays

_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A boolean AND (`needs_all`) or OR over `terms`. Each term is a subquery or a lowercased UTF-8 trigram."""

    needs_all: bool
    terms: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    if pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII:
        return MATCH_ALL  # The index lowercases only A-Z, but with Unicode case folding "k" matches the Kelvin sign.
    return _to_query(_analyze_sequence(syntax.parse(pattern.pattern, pattern.flags)))


class TrigramIndex:
    """Inverted index from each of the given trigrams to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: frozenset[bytes]):
        data, offsets = arrays.to_bytes(pc.ascii_lower(texts))
        codes = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=1) & 0xFFFFFF
        positions = np.flatnonzero(_build_trigram_lookup(trigrams)[codes])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_indices + 1]
        self._n_texts = len(texts)
        entries = np.unique(
            codes[positions[in_bounds]].astype(np.int64) * self._n_texts
            + text_indices[in_bounds]
        )
        self._codes, self._owners = np.divmod(entries, self._n_texts)

    def postings(self, trigram: bytes) -> np.ndarray:
        code = int.from_bytes(trigram, "little")
        return self._owners[slice(*np.searchsorted(self._codes, [code, code + 1]))]

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy `query`."""
        if isinstance(query, bytes):
            return self.postings(query)
        if query == MATCH_ALL:
            return np.arange(self._n_texts)
        posting_lists = sorted(map(self.candidates, query.terms), key=len)
        return functools.reduce(
            np.intersect1d if query.needs_all else np.union1d, posting_lists
        )


@functools.lru_cache(maxsize=1)
def _build_trigram_lookup(trigrams: frozenset[bytes]) -> np.ndarray:
    lookup = np.zeros(1 << 24, bool)
    lookup[[int.from_bytes(trigram, "little") for trigram in trigrams]] = True
    return lookup


# Analysis result for a subpattern: the exact set of strings it matches if that set is small, otherwise a query.
_RegexInfo = set[bytes] | Query


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {MATCH_ALL})


def _or_queries(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _to_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _or_queries(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    conjuncts, exact_strings = [], {b""}
    for node_info in (_analyze_node(*node) for node in nodes):
        if isinstance(node_info, Query):
            conjuncts += [exact_strings, node_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = node_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_info
            }
    return (
        _all_of(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _or_queries(map(_to_query, branches))


def _analyze_node(opcode: object, operand: object) -> _RegexInfo:
    match opcode, operand:
        case syntax.LITERAL, code_point:
            return {chr(code_point).encode(errors="replace").lower()}
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, 0, 0, body):
            return _analyze_sequence(body)
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT),
            (0, 1, body),
        ):
            return _analyze_alternation([{b""}, _analyze_sequence(body)])
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT),
            (min_repeats, _, body),
        ):
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return {b""}
    return MATCH_ALL
