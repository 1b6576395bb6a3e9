"""Test strict PII spans against reference regexes, and the detector on held-out text.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scorebox.llm import queries
from scorebox.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from scorebox.llm.pii import detect_pii, redact, train_detector
from scorebox.llm.pii_candidates import Span, find_candidate_spans
from scorebox.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.support.tables import rows_of, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = (
    *("a@b.c", "@", "_", "a", "é", "𝔘", "\n", " ", "-", ".", "+", "(", ")", "0", "٣"),
    *("1.2.3.4", "256", "000", "4111 1111 1111 1111", "00000000", "+1 (202) 555-0100"),
)


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def by_plain_patterns(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_strict_spans_match_reference_regexes(detector, texts):
    detections = detector.find(pa.array(texts))

    assert [
        [span for span, is_strict in doc_spans if is_strict] for doc_spans in detections
    ] == [by_plain_patterns(text) for text in texts]


def test_high_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1000, seed=1).withColumnRenamed(
        "spans", "planted"
    )

    counts = Counter()
    for labels, detections in rows_of(detect_pii(examples, detector, keep=["planted"])):
        expected = {(span["start"], span["end"]) for span in labels}
        predicted = {(span["start"], span["end"]) for span in detections}
        counts.update(
            true=len(expected), told=len(predicted), both=len(expected & predicted)
        )

    assert counts["both"] > 0.93 * max(counts["true"], counts["told"])


def test_redacts_based_on_format_and_context(spark, detector):
    expected = {
        "é 𝔘\nWrite to jo@example.com or 10.0.0.1.": "é 𝔘\nWrite to <EMAIL> or <IP>.",
        "or try jo [at] example [dot] org today": "or try <EMAIL> today",
        "Please call 2025550100 after six": "Please call <PHONE> after six",
        "Her desk is (202) 555-0100.": "Her desk is <PHONE>.",
        "paid +1 (202) 555-0100 4111111111111111 then": "paid <PHONE> <CARD> then",
        "She was born 14.03.1985 in Ely": "She was born <BIRTHDATE> in Ely",
        "use password=0a1b2c3d4e5f60718f here": "use password=<SECRET> here",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to <IBAN> now",
    }
    non_pii_texts = [
        "Your order 2025550100 has left",
        "It was published 14.03.1985 in Ely",
        "see commit 0a1b2c3d4e5f60718f0a1b2c3d4e5f60718f9a8b",
        "Licensed under CC BY-NC 4.0, version 2.10.3, at 12:30:45.",
        "In 1998 2004 2011 2019 they won: incomprehensibilities followed",
    ]
    expected |= {text: text for text in non_pii_texts}

    redacted = redact(documents(spark, enumerate(expected)), detector)

    assert [text for _, text in sorted(rows_of(redacted, "doc_id", "text"))] == [
        *expected.values()
    ]


@pytest.mark.parametrize("length", [128, 129, 256, 257, 100_000])
def test_candidate_span_covers_entire_secret_of_any_length(length):
    for prefix, fragment in (("use ", "aB3"), ("password=", "a!B#3")):
        line = prefix + (fragment * length)[:length]

        assert Span("secret", len(prefix), len(line)) in find_candidate_spans(
            f"{line}, then"
        )


def test_query_parameter_in_long_url_is_separate_candidate():
    prefix = f"https://example.org/{'page/' * 40}?password="

    assert Span("secret", len(prefix), len(prefix) + 7) in find_candidate_spans(
        f"{prefix}bodu42!"
    )


def test_redacts_long_keys_but_not_checksums(spark, detector):
    keys = [
        hashlib.shake_128(b"made up").hexdigest(size) for size in (150, 512, 50_000)
    ]
    expected = {f'token = "{key}"': 'token = "<SECRET>"' for key in keys}
    expected |= {
        f"use secret={key[:99]}.{key} here": "use secret=<SECRET> here" for key in keys
    }
    checksums = [f"checksum {key}" for key in keys]

    redacted = redact(documents(spark, enumerate(expected)), detector)
    detections = detector.find(pa.array(checksums))

    assert [text for _, text in sorted(rows_of(redacted, "doc_id", "text"))] == [
        *expected.values()
    ]
    # Checksums this long contain a few valid card numbers by chance.
    assert [[span for span, _ in doc_spans] for doc_spans in detections] == [
        *map(by_plain_patterns, checksums)
    ]


def test_redaction_preserves_edge_cases_and_long_repetitive_texts(spark, detector):
    repetitive_texts = [
        "a" * 200_000 + "@",
        "1" * 200_000,
        "+1" + " " * 200_000,
        "a=" * 20_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts)]
    docs = documents(spark, [*rows, (9, "x" * 99_999 + " a@b.co")]).withColumn(
        "n_chars", lit(-1)
    )

    redacted = redact(docs, detector)

    assert redacted.dtypes == docs.dtypes
    assert Counter(rows_of(redacted)) == Counter(
        [(*row, None, None, *CONFLICTING_COLUMNS, -1) for row in rows]
        + [(9, "x" * 99_999 + " <EMAIL>", None, None, *CONFLICTING_COLUMNS, 100_007)]
    )


def test_empty_input_returns_no_rows(spark, detector):
    assert detect_pii(documents(spark, []), detector).isEmpty()
    assert redact(documents(spark, []), detector).isEmpty()


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_log_odds():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    log_odds = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 2.0, -2.0)
    labels = rng.random(6000) < sigmoid(log_odds)

    model = BoostedTrees.fit(features[:4000], labels[:4000], trees=20, depth=3)

    assert np.mean(model.margins(features[4000:]) * log_odds[4000:] > 0) > 0.95
    assert fit_platt_scaling(3 * log_odds + 6, labels) == pytest.approx(
        (1 / 3, -2), rel=0.1
    )


def test_sample_counts_and_digests_match_reference_regexes(spark, sample):
    results = {
        doc_id: rest for doc_id, *rest in rows_of(queries.personal_data(spark, sample))
    }

    for row in read_table_rows(sample, "documents"):
        *counts, digest, detected_spans = results.pop(row["doc_id"])
        expected_spans = by_plain_patterns(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(detected_spans.split(","))
        assert not detected_spans or re.search("[0-9@]|AKIA", row["text"])
    assert not results
