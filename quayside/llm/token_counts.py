"""Token counting for byte-level BPE tokenizers that skips encoding for most of the input.

Most pre-tokens are vocabulary entries, but an entry does not necessarily encode to a single token, because
the BPE merges may never produce it. Each entry is therefore encoded once up front. Entries that encode to
themselves are counted by lookup, and only the remaining pre-tokens go through the merges.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.tasks import with_row_results
from quayside.llm.words import sanitize_text

# Split pattern used by the byte-level pre-tokenizer.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MAX_REMEMBERED_PRE_TOKENS = 600_000

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points from U+0100 upward.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_SPELLING = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_READING = {code_point: byte for byte, code_point in _SPELLING.items()}

_COUNTS = pa.schema({"n_tokens": pa.int64()})


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text`` as encoded by the ``tokenizers`` library.

    No BOS or EOS tokens are added, and a special token that appears in the text counts as one token. The
    tokenizer file is read on the driver and broadcast, so executors do not need a copy.

    Null or empty text has 0 tokens, and long texts are never truncated. Rows are counted independently,
    including duplicates, and empty input returns an empty DataFrame. Other columns pass through, including
    nulls; an existing ``n_tokens`` column is overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Path(tokenizer_path).read_text("utf-8"))
    )
    return with_row_results(
        docs, [sanitize_text()], _COUNTS, lambda text: (counter.value.count(text),)
    )


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that are valid UTF-8 and encode to exactly their own token."""
    whole_tokens = set()
    for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        if [token.id for token in tokenizer.model.tokenize(entry)] == [token_id]:
            raw_bytes = entry.translate(_READING).encode("latin-1")
            if (text := raw_bytes.decode(errors="ignore")).encode() == raw_bytes:
                whole_tokens.add(text)
    return frozenset(whole_tokens)


class TokenCounter:
    """Counts tokens using a tokenizer and its precomputed set of single-token vocabulary entries."""

    def __init__(self, tokenizer_json: str):
        _require_plain_byte_level(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._whole_tokens = find_whole_tokens(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_token = regex.compile(
            "|".join(map(regex.escape, sorted(added_tokens, key=len)[::-1])) or "(?!)"
        )
        self._agreed_characters: set[str] = set()

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        parts = self._added_token.split(text)
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self._lengths.__getitem__, self._split(part))) for part in parts
            )
        )

    @cached_property
    def _lengths(self) -> _PreTokenLengthCache:
        return _PreTokenLengthCache(self._tokenizer, self._whole_tokens)

    def _split(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens.

        The regex is faster, but ``regex`` and ``tokenizers`` may support different Unicode versions. Fall back
        to the library's pre-tokenizer unless both are verified to classify every character the same way.
        """
        for character in set(text) - self._agreed_characters:
            probe = f"a{character}1{character}!{character}"
            if PRE_TOKEN.findall(probe) != self._split_by_library(probe):
                return self._split_by_library(text)
            self._agreed_characters.add(character)
        return PRE_TOKEN.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class _PreTokenLengthCache(dict):
    """Cache of token counts per pre-token, seeded with 1 for whole tokens. Cache misses run the BPE merges."""

    def __init__(self, tokenizer: Tokenizer, whole_tokens: frozenset[str]):
        self._whole = dict.fromkeys(whole_tokens, 1)
        self._merge = tokenizer.model.tokenize
        super().__init__(self._whole)

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= len(self._whole) + MAX_REMEMBERED_PRE_TOKENS:
            self.clear()
            self.update(self._whole)
        length = len(
            self._merge(pre_token.encode().decode("latin-1").translate(_SPELLING))
        )
        if length < 16:
            self[pre_token] = length
        return length


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        model.get("dropout"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "Only a byte-level BPE tokenizer that leaves its input unchanged can be counted."
        )
