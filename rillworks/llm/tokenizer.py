"""Encode Arrow columns with a Hugging Face `tokenizers` definition, tokenizing each distinct word only once."""

import functools
import json
import os
import string
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from rillworks.llm import arrays

# Word cache capacity; uses about 250 MB per worker.
REMEMBERED_WORDS = 1_500_000
MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = "It's  a test, isn't it?\n\nYes.\r\n  3.14, x:y; \t Été à Köln!! ΟΔΟΣ. a \u00a0b \u0301c 你好 。"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_ENDS_WORD = _build_byte_mask(b".,;:!?\n")
# Control bytes, the ASCII space, and the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_SPACE = _build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")

_tokenizer_cache: WeakKeyDictionary[Broadcast, "ColumnTokenizer"] = WeakKeyDictionary()


def read_tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def load(tokenizer_broadcast: Broadcast) -> "ColumnTokenizer":
    """Return this worker's tokenizer, reusing it and its word cache across tasks until Spark drops the broadcast."""
    if tokenizer_broadcast not in _tokenizer_cache:
        _tokenizer_cache[tokenizer_broadcast] = ColumnTokenizer(
            tokenizer_broadcast.value
        )
    return _tokenizer_cache[tokenizer_broadcast]


def is_lossless(tokenizer_json: str) -> bool:
    """Return whether tokenization preserves the exact bytes of any text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )


class ColumnTokenizer:
    """Produces the same ids as `tokenizers` with special token insertion, truncation and padding disabled.

    Texts are split at boundaries that a word-splitting tokenizer already uses: before a word's
    leading space, and between a letter and trailing punctuation. If this splitting changes the
    encoding of a probe text, the tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.n_ids = max(self._library.get_vocab().values()) + 1
        self._remembered: dict[str, bytes] = {}
        self._by_word = True
        probe = " and ".join(
            [
                _PROBE_TEXT,
                *map(str, self._library.get_added_tokens_decoder().values()),
                _PROBE_TEXT,
            ]
        )
        expected_ids = self._library.encode(probe, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = arrays.to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
            is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_strings(data, word_offsets).dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        id_bytes, byte_offsets = arrays.to_bytes(packed_ids.take(words.indices))
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of byte-level token ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        data, byte_offsets = arrays.to_bytes(self._token_bytes.take(lookup_ids))
        text_offsets = byte_offsets[offsets].tolist()
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def starts_character(self, token_id: int) -> bool:
        return self._token_bytes[token_id].as_py()[0] & 0xC0 != 0x80

    @functools.cached_property
    def _token_bytes(self) -> pa.Array:
        # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        remapped = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(remapped)
        }
        tokens = [
            self._library.id_to_token(token_id) or ""
            for token_id in range(self.n_ids + 1)
        ]
        token_bytes = [
            (
                bytes(map(char_to_byte.get, t))
                if char_to_byte.keys() >= set(t)
                else t.encode()
            )
            for t in tokens
        ]
        return pa.array(token_bytes, pa.large_binary())

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._remembered) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest half of the cache.
            while len(self._remembered) > REMEMBERED_WORDS // 2:
                self._remembered.popitem()
        packed_ids = list(map(self._remembered.get, words))
        cache_misses = [
            index for index, id_bytes in enumerate(packed_ids) if id_bytes is None
        ]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._library.encode(
                [words[i] for i in indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_bytes = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(indices) + 1))
            ).tolist()
            for index, start, end in zip(indices, byte_offsets, byte_offsets[1:]):
                packed_ids[index] = id_bytes[start:end]
                if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                    self._remembered[words[index]] = packed_ids[index]
        return packed_ids
