"""Test that base PII spans match reference regexes and the trained model adds the expected spans.

All names, numbers, addresses and keys in these tests are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from creaseline.llm import personal_data, queries
from creaseline.llm.corpus import read_table
from creaseline.llm.span_labelers import candidates
from tests.builders import values
from tests.llm.corpora import documents, prose


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_on_random_input():
    rng = random.Random(1)
    fragments = [
        *"..@@+- _(é",
        "a",
        "b.c",
        "1",
        "00",
        "255",
        "256",
        "1.2",
        ".3.4",
        "4242",
        "42424242",
    ]
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randrange(18)))
        assert [span[:3] for span in candidates(text) if span.base] == reference_spans(
            text
        ), text


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "1 ", "a@", "+1(", "A", "Aa ", "a:", "a.", "-"]
)
def test_long_repetitive_input_takes_linear_time(run):
    spans = candidates(f"{run * 20_000} @ .1 [at] :a -1 to a@b.c")
    assert spans[-1].kind == "email"


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates, _ = personal_data.estimate_labeler_accuracies(patterns, counts)
    assert estimates == pytest.approx(accuracies, abs=0.025)


def test_classifier_redacts_spans_with_context_cues_and_ignores_lookalikes(spark):
    expected = {
        "Dear Maria Quillon, hello": "Dear [NAME], hello",
        "Dear José García": "Dear [NAME]",
        "Herr Jürgen von Müller-Lüdenscheid kam": "Herr [NAME] kam",
        "Dear John McDonald and Mr Sean O'Neil": "Dear [NAME] and Mr [NAME]",
        "ayer vino María Ñúñez López": "ayer vino [NAME]",
        "signed Ольга Петрова": "signed [NAME]",
        "under the General Public License": None,
        'token = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'token = "[SECRET]"',
        "see commit a1b2c3d4e5f6a7b8c9d0e1f2": None,
        "call (202) 555-0143 now": "call [LOCAL_PHONE] now",
        "my card 4000 0000 0000 0001": "my card [POSSIBLE_CARD]",
        "order 9000 0000 0000 0002": None,
        "version 1.2.3.999": None,
        "🏏 ann [at] example [dot] org": "🏏 [SPELLED_EMAIL]",
        "ssn 123-45-6789, iban GB82 WEST 1234 5698 7654 32": "ssn [NATIONAL_ID], iban [IBAN]",
        "lives at 12 Elm Street": "lives at [ADDRESS]",
        "a@example.com or 192.0.2.1 or +424242424242": "[EMAIL] or [IP] or [PHONE]",
    }
    docs = documents(spark, enumerate([*expected] * 5))
    redacted = personal_data.redact(docs, personal_data.fit_span_model(docs))
    actual = [text for _, text in values(redacted)]
    assert (
        actual
        == [replacement or original for original, replacement in expected.items()] * 5
    )


def test_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (None, f"{long_text} 10.0.0.1"),
    ]
    actual = values(personal_data.find_personal_data(documents(spark, rows)))
    assert [(doc_id, [span[:3] for span in spans]) for doc_id, spans in actual] == [
        *((1, []), (2, []), (3, [("email", 0, 5)]), (3, [("email", 0, 5)])),
        (None, [("ip", len(long_text) + 1, len(long_text) + 9)]),
    ]
    redacted = values(personal_data.redact(documents(spark, rows), model={}))
    assert redacted == [
        (1, None),
        (2, ""),
        *[(3, "[EMAIL]")] * 2,
        (None, f"{long_text} [IP]"),
    ]
    empty_docs = documents(spark, [])
    assert personal_data.redact(
        empty_docs, personal_data.fit_span_model(empty_docs)
    ).isEmpty()
    assert personal_data.find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_reference_rules_and_ignores_plain_prose(spark, sample_dir):
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = values(queries.personal_data_spans(spark, sample_dir))
    for (doc_id, text), (*row, spans) in zip(texts, actual, strict=True):
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        ]
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert not spans or re.search("[0-9@]", text)
