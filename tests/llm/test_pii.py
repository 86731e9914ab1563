"""Test PII detection against reference regexes and held-out spans. All names and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from loadprint.llm import queries
from loadprint.llm.pii import find_pii, redact_pii, train_pii_model
from loadprint.llm.weak_labels import estimate_reliabilities
from loadprint.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    create_documents_df,
    collect_sorted_rows,
)
from tests.support import collect_by_key, column, get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *" .-+@_()\n0é🙂",
    "a@b.c",
    "10.0.0.1",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "x.y",
]


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_sentence(rng):
    """Return a random sentence and a list of the PII values it contains, if any."""

    def fill_digits(pattern):
        return re.sub("#", lambda _: rng.choice("23457"), pattern)

    first_name = rng.choice(["John", "Mary", "Pierre", "Carmen", "Hans", "Laura"])
    last_name = rng.choice(["Smith", "Weber", "Dubois", "García", "Taylor"])
    synthetic_name = "".join(rng.choices(["ka", "lo", "mi", "ru"], k=3)).capitalize()
    template, value, is_pii = rng.choice(
        [
            ("we met {} today", f"{first_name} {last_name}", True),
            ("Dear {}, welcome", f"{first_name} {synthetic_name}", True),
            ("ask Dr. {} first", last_name, True),
            ("please call {} now", fill_digits("(###) 555-01##"), True),
            ("my ssn is {}.", fill_digits("###-##-####"), True),
            ("she was born on {} there", fill_digits("19##-0#-1#"), True),
            ("he lives at {} now", fill_digits(f"## {synthetic_name} Street"), True),
            (
                "write to {} soon",
                f"{synthetic_name.lower()} [at] example [dot] com",
                True,
            ),
            ("pay to account {} please", "GB82 WEST 1234 5698 7654 32", True),
            ("see the {} report", f"{synthetic_name} University", False),
            ("over {} it rained", f"{synthetic_name} {synthetic_name}", False),
            ("order {} has shipped", fill_digits("1#########"), False),
            ("published {} online", fill_digits("20##-0#-1#"), False),
            ("part x{} fits", fill_digits("9##-##-####"), False),
        ]
    )
    return template.format(value), [value] if is_pii else []


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return train_pii_model(
        create_documents_df(
            spark, [(i, generate_sentence(rng)[0]) for i in range(1500)]
        )
    )


def test_sample_documents_match_reference_spans(spark, data_dir, sample_texts):
    report_df = queries.personal_data_spans(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report_df))
    rows_by_id = collect_by_key(report_df, "doc_id")
    assert rows_by_id.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans, row = [
            ":".join(map(str, span)) for span in plain_spans(text)
        ], rows_by_id[doc_id]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert not row["spans"] or spans or re.search("[0-9]{9}", text)


def test_spans_flagged_certain_match_reference_regexes(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        "1.2.3.4.5.6.7.8",
    ]
    detected_spans = column(
        find_pii(create_documents_df(spark, enumerate(texts)), model), "spans", "doc_id"
    )
    certain_spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        for spans in detected_spans
    ]
    assert certain_spans == list(map(plain_spans, texts))


def test_classifier_detects_held_out_spans_missed_by_base_regexes(spark, model):
    rng = random.Random(2)
    texts, ground_truth = zip(*(generate_sentence(rng) for _ in range(600)))
    detected_spans = column(
        find_pii(create_documents_df(spark, enumerate(texts)), model), "spans", "doc_id"
    )
    predictions = [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(texts, detected_spans)
    ]
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(predictions, ground_truth)]
        )
        >= 0.97
    )
    assert model.reliabilities["context_cue"] > model.reliabilities["context_no_cue"]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.6)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_redaction_handles_edge_case_and_adversarial_texts(spark, model):
    expected_redactions = {
        "é🙂 a@b.c é 10.0.0.1": "é🙂 [EMAIL] é [IP]",
        "4111111111111111@example.com!": "[EMAIL]!",
        "+1 (555) 555-0199 Dear John Smith,": "[PHONE] Dear [NAME],",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        "x@y" + ".z" * 100_000: "[EMAIL]",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "Ab" * 100_000,
    ]
    rows = list(enumerate([*expected_redactions, *non_pii_texts]))
    docs_df = create_documents_df(spark, [*rows, rows[0], (None, "a@b.c")])
    redacted_df = materialize(redact_pii(docs_df, model), "test")
    expected = list(enumerate([*expected_redactions.values(), *non_pii_texts]))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, "[EMAIL]"),
        expected[0],
        *expected,
    ]
    assert_columns_untouched(redacted_df, docs_df)
