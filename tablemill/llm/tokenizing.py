"""Tokenization with a pre-token cache, so that each distinct pre-token is encoded only once per worker."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.llm.arrays import (
    HashIndex,
    concat_ranges,
    iter_chunk_slices,
    span_hashes,
)
from tablemill.llm.texts import Spans, Texts, is_space

_CACHED_PRETOKENS = 1 << 21
_FIRST_ROOM = 1 << 16
_VALUES_PER_RUN = 16

# Tokenizer file configs for the two pre-tokenization schemes for which ``Encoder.pretokens`` is known to be exact:
# byte-level splitting that attaches a space to the next word, and splitting that drops whitespace.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_CLEANING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_KNOWN_SPLITTING = [
    (None, _BYTE_LEVEL),
    (
        {"type": "Sequence", "normalizers": _WORD_CLEANING},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
]

# Lead bytes that never start a whitespace character. The four excluded non-ASCII bytes can start Unicode whitespace.
_BEGINS_SOLID = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Return a tokenizer file's extension and content, from which any machine can build an ``Encoder``."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a tokenizers .json file nor a SentencePiece .model file"
        )
    return file.suffix, file.read_bytes()


class Encoder:
    """A tokenizer with special tokens, truncation and padding disabled."""

    def __init__(self, kind: str, content: bytes):
        self._splits, self._added_tokens = False, []
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=content)
            self._encode = lambda strings: processor.encode(strings, num_threads=1)
            return

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        config = json.loads(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda strings: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        added_tokens = config["added_tokens"]
        all_literal = not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        self._splits = (
            all_literal
            and (config["normalizer"], config["pre_tokenizer"]) in _KNOWN_SPLITTING
        )
        self._added_tokens = [
            re.compile(re.escape(token["content"].encode())) for token in added_tokens
        ]

    def pretokens(self, texts: Texts) -> Spans:
        """Split texts only where the tokenizer is guaranteed to, so the parts' token ids concatenate to the text's.

        Adjacent pre-tokens stay together where finding the boundary would require Unicode tables. Texts are left whole
        if the tokenizer's pre-tokenization scheme is unknown.
        """
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.bounds] = True
        if self._splits:
            spaces = np.flatnonzero(is_space(data) & ~is_boundary[1:])
            last_spaces = spaces[_BEGINS_SOLID[data[spaces + 1]]]
            is_boundary[last_spaces] = True
            is_boundary[last_spaces[data[last_spaces] != ord(" ")] + 1] = True
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            for match in chain.from_iterable(
                token.finditer(data.data) for token in self._added_tokens
            ):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
            is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Spans(offsets[:-1], offsets[1:], np.searchsorted(offsets, texts.bounds))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        strings = texts.strings()
        encoded = [
            ids
            for start in range(0, len(strings), 512)
            for ids in self._encode(strings[start : start + 512])
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


class StringIndex:
    """Indexes up to ``capacity`` strings in insertion order. Lookups go by hash, then verify the bytes."""

    def __init__(self, capacity: int):
        self._index = HashIndex(capacity)
        self._spellings = _RaggedBuffer(capacity, np.uint8)

    def __len__(self) -> int:
        return self._index.size

    def is_full(self) -> bool:
        """Return whether the strings have filled the preallocated buffer."""
        return self._spellings.is_full()

    def add(self, strings: pa.Array, hashes: np.ndarray) -> None:
        """Add new strings. One whose hash collides with an existing entry gets an index but is never found."""
        self._index.add(hashes)
        data, bounds = Texts.of(strings)
        self._spellings.extend(data, np.diff(bounds))

    def find(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each string, or -1 if it is not found."""
        entries = self._index.find(hashes)
        stored = Texts(
            self._spellings.values, self._spellings.bounds[: len(self) + 1]
        ).to_arrow()
        is_match = pc.equal(
            stored.take(pa.array(entries, mask=entries < 0)), strings
        ).fill_null(False)
        return np.where(is_match, entries, -1)


class PretokenCache:
    """A per-worker cache of token ids by pre-token. When full, it is cleared and reallocated at full ``capacity``."""

    def __init__(self, kind: str, content: bytes, capacity: int = _CACHED_PRETOKENS):
        self.encoder = Encoder(kind, content)
        self._capacity = capacity
        self._clear(min(capacity, _FIRST_ROOM))

    def lengths(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each of the given distinct pre-tokens."""
        entries = self._entries(strings, hashes)
        return self._ids.bounds[entries + 1] - self._ids.bounds[entries]

    def ids(self, texts: Texts, pretokens: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pre-tokens and the token count of each."""
        chunks = []
        for strings, hashes, codes in iter_distinct_pretokens(texts, pretokens):
            entries = self._entries(strings, hashes)
            starts = self._ids.bounds[entries]
            lengths = (self._ids.bounds[entries + 1] - starts)[codes]
            chunks.append(
                (
                    self._ids.values[concat_ranges(starts[codes], lengths)],
                    lengths.astype(np.int32),
                )
            )
        return tuple(map(np.concatenate, zip(*chunks)))

    def _clear(self, capacity: int) -> None:
        self._room, self._index, self._ids = (
            capacity,
            StringIndex(capacity),
            _RaggedBuffer(capacity, np.uint32),
        )

    def _entries(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        if (
            len(self._index) + len(hashes) > self._room
            or self._index.is_full()
            or self._ids.is_full()
        ):
            self._clear(max(self._capacity, len(hashes)))
        entries = self._index.find(strings, hashes)
        if len(misses := np.flatnonzero(entries < 0)):
            new_strings, entries[misses] = strings.take(misses), len(
                self._index
            ) + np.arange(len(misses))
            self._ids.extend(*self.encoder.encode(Texts.of(new_strings)))
            self._index.add(new_strings, hashes[misses])
        return entries


def iter_distinct_pretokens(
    texts: Texts, pretokens: Spans
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Dictionary-encode the pre-tokens in chunks, yielding distinct values, their hashes and each pre-token's code."""
    for chunk in iter_chunk_slices(len(pretokens.starts)):
        starts = pretokens.starts[chunk]
        ends = pretokens.ends[chunk]
        encoded = pc.dictionary_encode(
            Texts(texts.data, np.append(starts, ends.max(initial=0))).to_arrow()
        )
        yield encoded.dictionary, hash_strings(
            encoded.dictionary
        ), encoded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, bounds = Texts.of(strings)
    return span_hashes(data, bounds[:-1], bounds[1:])


class _RaggedBuffer:
    """Stores up to ``capacity`` variable-length sequences in one flat array."""

    def __init__(self, capacity: int, dtype: type):
        self.values = np.empty(_VALUES_PER_RUN * capacity, dtype)
        self.bounds = np.zeros(capacity + 1, np.int64)
        self._count = 0

    def is_full(self) -> bool:
        return self.bounds[self._count] >= len(self.values)

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        offset = self.bounds[self._count]
        if offset + len(values) > len(self.values):
            self.values = np.resize(self.values, offset + len(values))
        self.values[offset : offset + len(values)] = values
        self.bounds[self._count + 1 :][: len(lengths)] = offset + np.cumsum(lengths)
        self._count += len(lengths)
