"""Span tagging with a conditional random field (CRF) that uses only word-shape features.

A word shape maps uppercase letters to ``A``, other letters to ``a`` and digits to ``9``, and preserves punctuation. It
also encodes whether a number looks like a year, the class of its leading digit, and whether a word is a cue word such
as "at" or "phone". The model therefore contains no personal data. Each line is one sequence, and a number written in
digit groups is treated as one word. Labels follow the BIO scheme, with a begin and an inside label per span kind.
"""

import re
import string
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm import crf
from tablemill.llm.arrays import (
    sliding_uint64,
    read_span_prefixes,
    factorize_rows,
    bounds_to_segment_ids,
)
from tablemill.llm.texts import Spans, Texts, is_continuation_byte, text_bytes

_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
for _first, _last, _symbol in (b"aza", b"AZA", b"099", b"\x80\xffa"):
    _BYTE_SHAPE_TABLE[_first : _last + 1] = _symbol

# Case-insensitive words that obfuscate an address, or that precede a value of a known kind or an ``other`` number.
CUE_WORDS = {
    "at": ["at"],
    "dot": ["dot"],
    "domain": ["com", "edu", "gov", "net", "org"],
    "phone": ["call", "cell", "fax", "mobile", "phone", "tel", "telefon"],
    "card": ["amex", "card", "carte", "karte", "visa"],
    "ip": ["addr", "host", "ip", "server"],
    "other": ["id", "invoice", "isbn", "order", "ref", "serial", "sku", "version"],
}
# The first letter of a cue word is encoded as a byte >= 128, a range that no other shape uses.
_CUE_CODES = {
    cue: code for code, cues in enumerate(CUE_WORDS.values(), 128) for cue in cues
}
_CUE_KEYS = pd.Index(
    np.array([int.from_bytes(cue.encode(), "little") for cue in _CUE_CODES], np.uint64)
)
# The shape of a number's first digit: trunk prefixes begin with 0 or 1, and payment cards with 3 to 6.
_LEADING_DIGITS = np.frombuffer(b"0194444999", np.uint8)
_CENTURY_PREFIXES = [
    int.from_bytes(century, "little") for century in (b"18", b"19", b"20")
]
_YEAR_SHAPE = b"2999"
_MAX_DIGIT_GROUP_LENGTH = 6
# Phone numbers have 9 to 13 digits, and payment cards 14 to 19.
_NUMBER_LENGTH_BINS = (9, 14, 20)

_CONTEXT_OFFSETS = range(-2, 3)
# Regularise context weights more strongly, so a word's own shape outweighs incidental neighbours.
_PENALTY_FACTORS = np.array([[1 + 4 * abs(offset)] for offset in _CONTEXT_OFFSETS])
_LEARNING_RATE = 0.3
_MEAN_DECAY = 0.8
_SQUARE_DECAY = 0.9
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "").encode()
_TRAILING_PUNCTUATION = string.punctuation.encode()
_BRACKET_TRANSLATION = bytes.maketrans(b"[]{}<>", b"()()()")


class ShapeModel(NamedTuple):
    """CRF ``weights[feature, neighbour, label]`` and ``transitions[from, to]``. Kind ``k`` has B label ``2k + 1``."""

    kinds: Sequence[str]
    features: Sequence[bytes]
    weights: np.ndarray
    transitions: np.ndarray


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = 5000,
    max_bytes: int = 4 << 20,
    steps: int = 60,
    penalty: float = 0.3,
) -> ShapeModel:
    """Train a model on rows of ``text`` and ``spans``. Spans have a ``kind``, and ``start`` and ``end`` in code points.

    Samples up to ``max_examples`` rows by hash, and raises ``ValueError`` if their text exceeds ``max_bytes``. Uses
    Adam to maximise the log-likelihood with an L2 ``penalty``. Null texts are treated as empty, and null or incomplete
    spans are ignored. A model trained without any spans predicts none.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isNotNull()
        & (span.start >= 0)
        & (span.start < span.end),
    )
    examples_df = labelled_df.select(
        text_bytes().alias("text"), valid_spans.alias("spans")
    )
    sample_df = examples_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples)
    if (sample_df.agg(F.sum(F.length("text"))).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"The examples hold more than {max_bytes} bytes; label single lines, or lower max_examples"
        )
    examples = sample_df.toArrow()
    spans = [row or [] for row in examples["spans"].to_pylist()]
    return _train(Texts.of(examples["text"].combine_chunks()), spans, steps, penalty)


class Tagger:
    """Tags texts with a trained model, caching the scores of each word shape."""

    def __init__(self, *model):
        self.kinds, features, self._weights, self._transitions = model
        self._numbers = {feature: index for index, feature in enumerate(features)}
        self._scores = lru_cache(1 << 16)(self._shape_scores)

    def spans(self, texts: Texts) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, kind)`` per span, as offsets into ``texts.data``, without surrounding punctuation."""
        for lines in texts.portions(texts.data != ord("\n")):
            if len(lines.starts):
                low, high = int(lines.starts[0]), lines.ends[-1]
                batch_spans = self._spans_of_lines(
                    Texts(texts.data[low:high], np.append(lines.starts, high) - low)
                )
                yield from (
                    (low + start, low + end, kind) for start, end, kind in batch_spans
                )

    def _spans_of_lines(self, texts: Texts) -> list[tuple[int, int, str]]:
        words, line_bounds, shapes, contexts = _read(texts)
        scores = _compute_word_scores(
            np.array(list(map(self._scores, shapes)), np.float32), contexts
        )
        labels = crf.viterbi(scores, line_bounds, self._transitions)
        kinds = (labels + 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (labels > 0) & (kinds == np.roll(kinds, 1)), False
        )
        is_continuation[line_bounds] = False
        first_words, last_words = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (is_continuation[:-1], is_continuation[1:])
        )
        spans = []
        for start, end, kind in zip(
            words.starts[first_words].tolist(),
            words.ends[last_words].tolist(),
            kinds[first_words].tolist(),
        ):
            value = texts.data[start:end].tobytes().rstrip(_TRAILING_PUNCTUATION)
            if stripped := value.lstrip(
                _LEADING_PUNCTUATION if b")" in value else _LEADING_PUNCTUATION + b"("
            ):
                spans.append(
                    (
                        start + len(value) - len(stripped),
                        start + len(value),
                        self.kinds[kind - 1],
                    )
                )
        return spans

    def _shape_scores(self, shape: bytes) -> np.ndarray:
        feature_ids = [
            self._numbers[feature]
            for feature in shape_features(shape)
            if feature in self._numbers
        ]
        return self._weights[feature_ids].sum(axis=0)


def shape_features(shape: bytes) -> list[bytes]:
    """Extract the features of a word shape. The empty shape represents padding at either end of a line."""
    normalized = re.sub(
        rb"([\x80-\xff])a", rb"\1", re.sub(rb"[Aa]+", b"a", shape)
    ).rstrip(b".,;:!?")
    stripped = normalized.lstrip(_LEADING_PUNCTUATION).rstrip(_TRAILING_PUNCTUATION)
    short_shape = re.sub(
        rb"(.)\1+",
        rb"\1",
        re.sub(rb"[0-9]", b"9", stripped.translate(_BRACKET_TRANSLATION)),
    )
    features = [
        b"word" if shape else b"edge",
        b"shape "
        + (
            normalized.translate(_BRACKET_TRANSLATION)
            if len(normalized) <= 24
            else b"long"
        ),
        b"outline " + (short_shape if len(short_shape) <= 12 else b"long"),
        b"first " + shape[:1],
        b"last " + shape[-1:],
        b"cues "
        + bytes(char for char in normalized if char >= 128 or char == ord("@"))[:3],
        b"name at domain %d"
        % (b"@a" in short_shape[1:] and b".a" in short_shape.rpartition(b"@")[2]),
        *(
            b"%d of %c" % (min(stripped.count(char), 4), char)
            for char in sorted(set(stripped) - set(b"a0123456789"))
        ),
        *(
            b"set off " + cue
            for cue in re.findall(
                rb"\(([.\x80-\xff])\)", normalized.translate(_BRACKET_TRANSLATION)
            )
        ),
    ]
    if digit_groups := re.findall(rb"[0-9]+", stripped):
        num_digits = min(sum(map(len, digit_groups)), 20)
        parts = re.findall(rb"[0-9Aa\x80-\xff]+", shape)
        max_part_length = min(max(map(len, parts)), 5)
        has_year = _YEAR_SHAPE in digit_groups
        features += [
            b"colons %d %d, longest %d"
            % (min(stripped.count(b":"), 3), b"::" in stripped, max_part_length)
        ]
        if len(parts) == len(digit_groups) and b"a" not in stripped:
            features += [
                b"digits %d" % num_digits,
                b"about %d digits, grouped %d, year %d"
                % ((num_digits + 1) // 3, min(len(digit_groups), 3), has_year),
                b"groups " + bytes(min(len(group), 20) for group in digit_groups[:6]),
                b"%d digits from %b" % (num_digits, stripped.lstrip(b"(")[:1]),
                b"number from " + stripped.lstrip(b"(")[:1],
                b"size %d from %b"
                % (bisect(_NUMBER_LENGTH_BINS, num_digits), stripped.lstrip(b"(")[:1]),
                b"size %d, grouped %d"
                % (bisect(_NUMBER_LENGTH_BINS, num_digits), len(digit_groups) > 1),
                b"joined as usual %d"
                % (not stripped.translate(None, b"0123456789 ()[]+-./")),
                b"four parts with dots %d"
                % (
                    stripped.translate(None, b"0123456789()[]") == b"..."
                    and max_part_length <= 3
                ),
            ]
    return sorted(set(features))


def _to_shapes(texts: Texts) -> Texts:
    shape_bytes = _BYTE_SHAPE_TABLE[texts.data]
    is_digit = shape_bytes == ord("9")
    starts, ends, _ = texts.runs(
        ((shape_bytes | 0x20) == ord("a")) + 2 * is_digit.view(np.uint8)
    )
    prefixes = read_span_prefixes(
        sliding_uint64(texts.data | 0x20), starts, ends - starts
    )
    cue_ids = _CUE_KEYS.get_indexer(prefixes)
    number_starts = starts[is_digit[starts]]
    shape_bytes[starts[cue_ids >= 0]] = np.array(list(_CUE_CODES.values()))[
        cue_ids[cue_ids >= 0]
    ]
    shape_bytes[number_starts] = _LEADING_DIGITS[texts.data[number_starts] - ord("0")]
    shape_bytes[
        starts[
            (ends - starts == len(_YEAR_SHAPE))
            & np.isin(prefixes & 0xFFFF, _CENTURY_PREFIXES)
        ]
    ] = _YEAR_SHAPE[0]
    return Texts(shape_bytes, texts.bounds)


def _read(texts: Texts) -> tuple[Spans, np.ndarray, list[bytes], np.ndarray]:
    """Tokenise texts. Return the words, line bounds, distinct shapes, and shape ids in each word's context window."""
    words = _merge_digit_groups(texts, texts.words())
    shape_texts = _to_shapes(texts)
    shape_ids, first_indices = factorize_rows(shape_texts.hashes(words))
    shapes = [
        b"",
        *shape_texts.excerpts(words.starts[first_indices], words.ends[first_indices])
        .to_arrow()
        .to_pylist(),
    ]
    line_bounds = np.union1d(
        words.bounds,
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n"))),
    )
    # Pad between lines with the empty shape, so context windows never cross a line boundary.
    padding = max(_CONTEXT_OFFSETS)
    positions = np.arange(len(shape_ids)) + padding * (
        bounds_to_segment_ids(line_bounds) + 1
    )
    padded_ids = np.zeros(len(shape_ids) + padding * len(line_bounds), np.int32)
    padded_ids[positions] = shape_ids + 1
    return (
        words,
        line_bounds,
        shapes,
        np.array([padded_ids[positions + offset] for offset in _CONTEXT_OFFSETS]),
    )


def _merge_digit_groups(texts: Texts, words: Spans) -> Spans:
    """Merge digit groups separated by single spaces into one word. A group may be enclosed in parentheses."""
    data, (starts, ends, bounds) = texts.data, words

    def is_digit_at(positions: np.ndarray, bracket: str, direction: int) -> np.ndarray:
        return (
            data.take(
                positions + direction * (data[positions] == ord(bracket)), mode="clip"
            )
            - np.uint8(ord("0"))
            < 10
        )

    starts_with_letter = (_BYTE_SHAPE_TABLE[data[starts]] | 0x20) == ord("a")
    is_digit_group = (
        is_digit_at(ends - 1, ")", -1)
        & ~starts_with_letter
        & (ends - starts <= _MAX_DIGIT_GROUP_LENGTH)
    )
    is_single_spaced = (starts[1:] == ends[:-1] + 1) & (data[ends[:-1]] == ord(" "))
    merge_with_previous = np.zeros(len(starts) + 1, bool)
    merge_with_previous[1:-1] = (
        is_digit_group[:-1] & is_single_spaced & is_digit_at(starts[1:], "(", 1)
    )
    merge_with_previous[bounds] = False
    starts = starts[~merge_with_previous[:-1]]
    return Spans(
        starts, ends[~merge_with_previous[1:]], np.searchsorted(starts, texts.bounds)
    )


def _compute_word_scores(shape_scores: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return sum(
        shape_scores[:, neighbour].take(shape_ids, axis=0)
        for neighbour, shape_ids in enumerate(contexts)
    )


def _spans_to_bio_labels(
    texts: Texts, words: Spans, spans: Sequence[Sequence[dict]], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(words.starts), np.int64)
    for low, high, row_spans in zip(texts.bounds, texts.bounds[1:], spans):
        byte_offsets = np.append(
            low + np.flatnonzero(~is_continuation_byte(texts.data[low:high])), high
        )
        for span in row_spans:
            start, end = byte_offsets.take([span["start"], span["end"]], mode="clip")
            span_labels = labels[
                np.searchsorted(words.ends, start, "right") : np.searchsorted(
                    words.starts, end
                )
            ]
            span_labels[:] = 2 * kinds.index(span["kind"]) + 2
            span_labels[:1] -= 1
    return labels


def _train(
    texts: Texts, spans: Sequence[Sequence[dict]], steps: int, penalty: float
) -> ShapeModel:
    kinds = sorted({span["kind"] for row in spans for span in row})
    words, line_bounds, shapes, contexts = _read(texts)
    features_by_shape = list(map(shape_features, shapes))
    feature_counts = Counter()
    for names, count in zip(
        features_by_shape, np.bincount(contexts.ravel(), minlength=len(shapes)).tolist()
    ):
        feature_counts.update(dict.fromkeys(names, count))
    # Drop features seen on only one word, as they do not generalise. Shapes that differ only in these share a row.
    features = sorted(
        feature
        for feature, count in feature_counts.items()
        if count > len(_CONTEXT_OFFSETS)
    )
    feature_ids = {feature: index for index, feature in enumerate(features)}
    row_ids = {}
    shape_to_row = [
        row_ids.setdefault(
            tuple(feature_ids[name] for name in names if name in feature_ids),
            len(row_ids),
        )
        for names in features_by_shape
    ]
    feature_matrix = np.zeros((len(row_ids), len(features)), np.float32)
    for row, active_ids in zip(feature_matrix, row_ids):
        row[list(active_ids)] = 1
    labels = _spans_to_bio_labels(texts, words, spans, kinds)
    contexts = np.array(shape_to_row)[contexts]
    return ShapeModel(
        kinds,
        features,
        *_fit(
            feature_matrix,
            contexts,
            line_bounds,
            labels,
            2 * len(kinds) + 1,
            steps,
            penalty,
        ),
    )


def _fit(
    feature_matrix: np.ndarray,
    contexts: np.ndarray,
    line_bounds: np.ndarray,
    labels: np.ndarray,
    num_labels: int,
    steps: int,
    penalty: float,
) -> list[np.ndarray]:
    """Fit the CRF weights and transitions with Adam. ``feature_matrix[shape, feature]`` is a binary indicator."""
    parameters = [
        np.zeros((feature_matrix.shape[1], len(contexts), num_labels), np.float32),
        np.zeros((num_labels, num_labels)),
    ]
    moments = [np.zeros((2, *values.shape)) for values in parameters]
    one_hot_labels = np.eye(num_labels)[labels]
    observed_transitions = crf.count_transitions(labels, line_bounds, num_labels)
    for step in range(1, steps + 1):
        scores = _compute_word_scores(
            np.tensordot(feature_matrix, parameters[0], 1), contexts
        )
        probabilities, expected_transitions = crf.forward_backward(
            scores, line_bounds, parameters[1]
        )
        errors = (probabilities - one_hot_labels).T.copy()
        errors_by_shape = np.array(
            [
                [np.bincount(shape_ids, error, len(feature_matrix)) for error in errors]
                for shape_ids in contexts
            ]
        )
        gradients = (
            np.tensordot(feature_matrix, errors_by_shape.astype(np.float32), (0, 2)),
            expected_transitions - observed_transitions,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for values, gradient, (first_moment, second_moment), factor in zip(
            parameters, gradients, moments, (_PENALTY_FACTORS, 1)
        ):
            gradient = gradient + penalty * factor * values
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            values -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters
