"""Detect and mask personally identifiable information (PII).

Regexes with validators detect well-formed email addresses, IP addresses, card numbers and phone numbers. A trained
``shape_tagger`` adds what they miss, such as national phone formats, mistyped card numbers and obfuscated addresses.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.arrays import merge_spans
from tablemill.llm.shape_tagger import ShapeModel, Tagger
from tablemill.llm.texts import Texts, annotate, is_continuation_byte, spread
from tablemill.llm.workers import WorkerSingleton


class PiiRule(NamedTuple):
    """A regex, its trigger bytes (a valid match contains at least one), and a validator that matches must pass."""

    pattern: bytes
    telltales: bytes
    passes: Callable[[re.Match], bool]


def _extract_digits(match: re.Match) -> bytes:
    return match[0].translate(None, b" +-().")


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = [octet.lstrip(b"0") for octet in match[0].split(b".")]
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = [digit - ord("0") for digit in reversed(_extract_digits(match))]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


# The email pattern also matches local parts without a domain, and the IP pattern only matches at the start of a number.
# Otherwise a long run of letters or digits would be rescanned from each of its characters.
PII_RULES = {
    "email": PiiRule(
        rb"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        b"@",
        lambda match: bool(match[1]),
    ),
    "ip": PiiRule(
        rb"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", b"0123456789", _is_valid_ipv4
    ),
    "card": PiiRule(rb"[0-9](?:[\x20-]?[0-9])++", b"0123456789", _is_valid_card_number),
    "phone": PiiRule(
        rb"\+[0-9][\x20().0-9-]+[0-9]",
        b"+",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

_IS_TRIGGER_BYTE = np.isin(
    np.arange(256), [byte for rule in PII_RULES.values() for byte in rule.telltales]
)
_SPAN_STRUCT = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)


def detect_pii(docs: DataFrame, model: ShapeModel) -> DataFrame:
    """Add a ``spans`` column with each span's ``kind``, ``start`` and ``end`` in code points, and ``by_rule`` flag.

    Each rule in ``PII_RULES`` contributes its leftmost non-overlapping matches, excluding those that fail validation.
    Model spans are added unless they overlap a rule span. Spans are sorted by start, then by rule order.

    Rows are processed independently, regardless of ids or duplicates. Null or empty text has no spans. Other columns
    are preserved, but an existing ``spans`` column is replaced. Empty input produces empty output. Very long texts are
    tagged one megabyte of lines at a time; a very long line is never split.
    """
    tagger = WorkerSingleton(docs.sparkSession, Tagger, *model)

    def detect_batch(texts: Texts) -> list[pa.Array]:
        rule_spans = sorted(_find_rule_spans(texts), key=lambda span: span[0])
        starts, ends = merge_spans(
            *np.array([span[:2] for span in rule_spans], np.int64).reshape(-1, 2).T
        )
        model_spans = [
            (start, end, kind, False)
            for start, end, kind in tagger.get().spans(texts)
            if ends.searchsorted(start, "right") == starts.searchsorted(end)
        ]
        return [
            _to_span_lists(
                texts, sorted(rule_spans + model_spans, key=lambda span: span[0])
            )
        ]

    return annotate(
        spread(docs),
        detect_batch,
        "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>",
    )


def mask_pii(annotated_docs: DataFrame) -> DataFrame:
    """Replace the detected ``spans`` in ``text`` with placeholders for their kinds, such as ``<email>``.

    Overlapping spans are merged and use the kind of the first span. Null text becomes an empty string.
    """

    def mask_batch(texts: Texts, span_lists: np.ndarray) -> list[list[str]]:
        masked = []
        for text, spans in zip(texts.strings(), span_lists):
            parts, cursor = [], 0
            for span in spans:
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
                cursor = max(cursor, span["end"])
            masked.append("".join([*parts, text[cursor:]]))
        return [masked]

    return annotate(annotated_docs, mask_batch, "text string", F.col("spans"))


def summarize_spans(annotated_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, per-rule span counts, a digest of rule spans, and all ``spans`` as ``kind:start:end,...``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return annotated_docs.select(
        "doc_id",
        *map(count_rule_spans, PII_RULES),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def _find_rule_spans(texts: Texts) -> Iterator[tuple[int, int, str, bool]]:
    """Yield validated rule matches. Matches never span lines, so only lines with a trigger byte are searched."""
    content = texts.data.tobytes()
    lines = texts.runs(texts.data != ord("\n"))
    trigger_offsets = np.flatnonzero(_IS_TRIGGER_BYTE[texts.data])
    for kind, rule in PII_RULES.items():
        rule_offsets = trigger_offsets[
            np.isin(texts.data[trigger_offsets], list(rule.telltales))
        ]
        line_indices = np.unique(
            np.searchsorted(lines.starts, rule_offsets, "right") - 1
        )
        pattern = re.compile(rule.pattern)
        for start, end in zip(
            lines.starts[line_indices].tolist(), lines.ends[line_indices].tolist()
        ):
            for match in filter(rule.passes, pattern.finditer(content[start:end])):
                yield start + match.start(), start + match.end(), kind, True


def _to_span_lists(texts: Texts, spans: list[tuple[int, int, str, bool]]) -> pa.Array:
    """Convert sorted spans with batch-level byte offsets into one list per text, with code point offsets."""
    endpoints = np.array([span[:2] for span in spans], np.int64).reshape(-1, 2).T
    bounds = np.searchsorted(endpoints[0], texts.bounds)
    byte_offsets = np.vstack([endpoints, np.repeat(texts.bounds[:-1], np.diff(bounds))])
    starts, ends, text_starts = byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation_byte(texts.data)), byte_offsets
    )
    columns = (
        [span[2] for span in spans],
        starts - text_starts,
        ends - text_starts,
        [span[3] for span in spans],
    )
    fields = [
        pa.array(values, field.type) for values, field in zip(columns, _SPAN_STRUCT)
    ]
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, fields=list(_SPAN_STRUCT))
    )
