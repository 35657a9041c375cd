"""Test PII rules against reference regexes, the CRF against brute force, and the tagger on held-out lines.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import product
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest

from tablemill.llm import crf
from tablemill.llm.arrays import lengths_to_bounds
from tablemill.llm.labelled_lines import TEMPLATES, generate_labelled_line
from tablemill.llm.labelled_lines import generate_labelled_lines as built_in_lines
from tablemill.llm.personal_data import detect_pii, mask_pii, summarize_spans
from tablemill.llm.queries import pii_spans
from tablemill.llm.shape_tagger import Tagger, train_tagger
from tablemill.llm.texts import Texts
from tablemill.sources.tables import table_from_rows
from tests.awkward_tables import read_rows
from tests.llm.corpora import (
    long_corpus,
    generate_words,
    table,
    generate_dirty_corpus,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Handwritten independently of the built-in templates. PII spans are delimited by «kind: and ».
HANDWRITTEN_TEXT = """\
He said [the] man [who] came was born (around) 1950 [sic] and died at home.
Results for 2019 2020 2021 2022 are in table 4.2.1, pp. 113-127.
Our London office is on «phone:020 7946 0958», Monday to Friday 09:00-17:30.
Just ring «phone:555 123 4567» if the parcel is late.
Fax: «phone:(0221) 555 0199» or «phone:0221/5550198»
Joignable au «phone:06 39 98 12 34» après 18 h.
Toll free «phone:1-800-555-0175», local «phone:(312) 555-0148».
Móvil «phone:612 555 019» por las tardes
The router answers on «ip:2001:db8::1» and «ip:fe80::1c2b:3aff:fe4d:5e6f».
Blocked «ip:203[.]0[.]113[.]77» after 1,204,551 requests in 00:04:31.
Write to «email:maria.lopez (at) uni-example (dot) edu» for the data.
Contact: «email:support[at]shop-example[dot]de»
Mail «email:tom42 [at] example.net» today!
Paid with «card:4000 1234 5678 9011», expiry 04/27.
Card no. «card:5105-1051-0510-5101» was declined, as was «card:3400 123456 12345».
x = np.zeros((1024, 768))[::2, 1:-1] + cache[key][idx]
std::map<int, float>::iterator it = m.begin();
@pytest.fixture def app(): return create_app(debug=False)
The population rose from 1 234 567 to 12,345,678,901 between 1901-1950.
Upgrade to 10.4.12 or v2.0.0-rc.1 (build 20240131).
pi is 3.14159265358979 and e is 2.718281828459045
Meet me at noon at Luigi's, or look at example.org first.
ISBN 978-3-16-148410-0, doi:10.1000/182, RFC 2616
Scores were 12 15 9 22 31 18 7 in the final."""


def passes(kind, value):
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_pii_summary(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if passes(kind, match[0])
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def labelled_lines(seed, count):
    rng = random.Random(seed)
    templates = [("phone", "(NNN) NNN-NNNN"), ("tax_id", "NNN-NN-NNNN")]
    templates += [(None, "NNNN-NN-NN"), (None, "(NNN)"), (None, "NN")]
    for _ in range(count):
        kind, template = rng.choice(templates)
        prefix, suffix = (
            " ".join([*generate_words(rng, rng.randrange(6)), ""]) for _ in range(2)
        )
        value = re.sub("N", lambda _: str(rng.randrange(10)), template)
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        yield f"{prefix}{value}{rng.choice(['', ',', '.'])} {suffix}", spans


@pytest.fixture(scope="module")
def model(spark):
    dirty_rows = [
        (None, None),
        ("", []),
        ("x", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    return train_tagger(
        table_from_rows(spark, [*labelled_lines(0, 300), *dirty_rows], LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def built_in_tagger(spark):
    return Tagger(*train_tagger(built_in_lines(spark)))


def extract_tagged_spans(tagger, text):
    return {
        (kind, text.encode()[start:end].decode())
        for start, end, kind in tagger.spans(Texts.of(pa.array([text])))
    }


def precision_and_recall(results):
    counts = Counter()
    for predicted, expected in results:
        counts.update(
            right=len(predicted & expected), found=len(predicted), wanted=len(expected)
        )
    return counts["right"] / counts["found"], counts["right"] / counts["wanted"]


@pytest.mark.parametrize("piece", [1, 2, 128])
@pytest.mark.parametrize("background_lead", [0, 6])
def test_viterbi_and_forward_backward_match_brute_force(
    monkeypatch, background_lead, piece
):
    monkeypatch.setattr(crf, "_PIECE", piece)
    rng = np.random.default_rng(0)
    bounds = lengths_to_bounds([3, 0, 1, 6, 2, 5, 5, 4])
    scores = 3 * rng.normal(size=(bounds[-1], 3)) + [background_lead, 0, 0]
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = []
    expected_counts = 0
    for sequence in filter(len, np.split(scores, bounds[1:-1])):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        transition_counts = np.array(
            [
                crf.count_transitions(path, lengths_to_bounds([len(path)]), 3)
                for path in paths
            ]
        )
        weights = np.exp(
            sequence[np.arange(len(sequence)), paths].sum(axis=1)
            + (transition_counts * transitions).sum(axis=(1, 2))
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals.append(np.average(np.eye(3)[paths], 0, weights))
        expected_counts += np.average(transition_counts, 0, weights)
    assert crf.viterbi(scores, bounds, transitions).tolist() == best_labels
    for actual, expected in zip(
        crf.forward_backward(scores, bounds, transitions),
        [np.vstack(marginals), expected_counts],
    ):
        np.testing.assert_allclose(actual, expected)


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"0129.. --+@()aé\n", "255.", "256.", "007.", "1.2.3.4", "a@b.c"]
    fragments += ["4111 1111 1111 1111", "+49 30 123", "0000"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(1500)
    ]
    rows += [
        *generate_dirty_corpus(),
        (1, "a@b.c@d.e x@y"),
        (2, "1.2.3.4.5.6.7.8 999.1.1.1.1"),
        (3, "1.2.3.4@5.6.7.8"),
    ]
    empty_model = train_tagger(table_from_rows(spark, [], LABELLED_SCHEMA))
    summary_df = summarize_spans(
        detect_pii(add_conflicting_columns(table(spark, rows)), empty_model)
    )
    assert to_multiset(summary_df) == to_multiset(
        (doc_id, *reference_pii_summary(text)) for doc_id, text in rows
    )


def test_tagger_detects_held_out_spans_and_ignores_hard_negatives(spark, model):
    texts, labels = zip(*labelled_lines(1, 400))
    actual = (
        detect_pii(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [[(*span.values(), False) for span in spans] for spans in labels]
    assert np.mean([row.spans == spans for row, spans in zip(actual, expected)]) >= 0.99


def test_built_in_tagger_generalizes_to_held_out_templates(spark):
    def evaluate_fold(fold):
        train_templates = {
            kind: [
                template for template in templates if template not in templates[fold::4]
            ]
            for kind, templates in TEMPLATES.items()
        }
        tagger = Tagger(*train_tagger(built_in_lines(spark, forms=train_templates)))
        rng = random.Random(fold)
        for _ in range(500):
            text, spans = generate_labelled_line(
                rng, {kind: templates[fold::4] for kind, templates in TEMPLATES.items()}
            )
            yield extract_tagged_spans(tagger, text), {
                (span["kind"], text[span["start"] : span["end"]]) for span in spans
            }

    assert (
        min(
            precision_and_recall(
                result for fold in range(4) for result in evaluate_fold(fold)
            )
        )
        >= 0.9
    )


def test_built_in_tagger_is_accurate_on_handwritten_lines_and_technical_prose(
    built_in_tagger,
):
    results = (
        (
            extract_tagged_spans(built_in_tagger, re.sub(r"«\w+:|»", "", line)),
            set(re.findall(r"«(\w+):(.*?)»", line)),
        )
        for line in HANDWRITTEN_TEXT.splitlines()
    )
    assert min(precision_and_recall(results)) >= 0.9
    assert len(extract_tagged_spans(built_in_tagger, "\n".join(topics.values()))) <= 2


def test_viterbi_step_count_is_bounded_on_long_ambiguous_sequence(monkeypatch):
    steps = []
    original_advance = crf._advance
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 5))
    transitions = rng.normal(size=(5, 5))
    monkeypatch.setattr(
        crf, "_advance", lambda *args: steps.append(1) or original_advance(*args)
    )
    chunked_path = crf.viterbi(
        scores - [50, 0, 0, 0, 0], lengths_to_bounds([20_000]), transitions
    )
    assert len(steps) < 2 * crf._PIECE
    monkeypatch.setattr(crf, "_PIECE", 20_000)
    assert np.array_equal(
        chunked_path,
        crf.viterbi(
            scores - [50, 0, 0, 0, 0], lengths_to_bounds([20_000]), transitions
        ),
    )


def test_detects_all_spans_in_multi_megabyte_text(spark, model):
    lines = long_corpus()[0][1].split("\n")
    lines[::100] = [
        f"{line} (555) 010-1234, 10.0.0.{i % 300}"
        for i, line in enumerate(lines[::100])
    ]
    text = "\n".join(lines)
    (row,) = summarize_spans(detect_pii(table(spark, [(1, text)]), model)).collect()
    *summary, rule_spans = reference_pii_summary(text)
    phone_spans = [
        f"phone:{match.start()}:{match.end()}"
        for match in re.finditer(r"\(555\) 010-1234", text)
    ]
    assert list(row[1:-1]) == summary and sorted(row.spans.split(",")) == sorted(
        rule_spans.split(",") + phone_spans
    )


def test_report_matches_reference_regexes_plus_mistyped_cards(spark):
    folder = get_data_folder("sf0.01")
    rows_by_id = {row.doc_id: row for row in pii_spans(spark, folder).collect()}
    for document in read_rows(folder, "documents"):
        row, text = rows_by_id[document["doc_id"]], document["text"]
        *summary, rule_spans = reference_pii_summary(text)
        card_spans = {
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        }
        assert list(row[1:-1]) == summary
        assert (
            set(row.spans.split(",")) - {""}
            == set(rule_spans.split(",")) - {""} | card_spans
        )


def test_masking_replaces_rule_and_model_spans(spark, model):
    rows = [
        (1, "Écris à jo@mail.example, (555) 010-1234 ou 1.2.3.4@host.example."),
        (2, None),
    ]
    rows.append((3, "+1 (555) 010-1234"))
    masked_df = mask_pii(detect_pii(table(spark, rows), model)).select("doc_id", "text")
    assert to_multiset(masked_df) == to_multiset(
        [(1, "Écris à <email>, <phone> ou <email>."), (2, ""), (3, "<phone>")]
    )


def test_detects_pii_after_very_long_words_and_lines(spark, model):
    prefixes = [
        "a" * 400_000 + " @",
        "7" * 400_000,
        "0" * 9000 + "256.1.1.1",
        "word " * 100_000,
    ]
    rows = [
        (doc_id, f"{prefix} to jo@mail.example")
        for doc_id, prefix in enumerate(prefixes)
    ]
    for row in detect_pii(table(spark, rows), model).collect():
        assert [span for span in row.spans if span.by_rule] == [
            ("email", len(row.text) - 15, len(row.text), True)
        ]


def test_handles_blank_texts_and_empty_table(spark, model):
    assert to_multiset(
        detect_pii(table(spark, [(1, None), (1, " ")]), model).select("spans")
    ) == {((),): 2}
    assert detect_pii(table(spark, []), model).count() == 0


def test_rejects_training_data_over_max_bytes(spark):
    with pytest.raises(ValueError, match="bytes"):
        train_tagger(
            table_from_rows(spark, list(labelled_lines(0, 50)), LABELLED_SCHEMA),
            max_bytes=100,
        )
