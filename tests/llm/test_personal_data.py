"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df
from wiresift.llm.personal_data import (
    MIN_SCORE,
    RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from wiresift.llm.queries import BASE_PII_TYPES

CARD = "4111 1111 1111 1111"
SECRET = "0f3a9c71be52d4860f3a9c71be52d486"


def find_spans_by_text(text):
    spans = (
        span
        for recognizer in RECOGNIZERS
        for span in recognizer.spans(text)
        if span.score >= MIN_SCORE
    )
    return {text[span.start : span.end]: span for span in spans}


def test_base_pii_spans_equal_leftmost_matches_of_reference_patterns(spark, texts):
    rng = random.Random(0)
    fragments = [*"a_@.- +(10😀٣", "x@y.z", "255", "256", "1.2", "+49 30 1234", CARD]
    fragments += [" version ", " example ", " order ", " total "]
    texts = texts | {
        -100 - i: "".join(rng.choices(fragments, k=14)) for i in range(4000)
    }
    result = collect_by_doc_id(find_personal_data(make_documents_df(spark, texts)))
    actual = {
        doc_id: [s[:3] for s in row.spans if s.kind in BASE_PII_TYPES]
        for doc_id, row in result.items()
    }
    assert actual == {
        doc_id: brute_force.personal_data(text) for doc_id, text in texts.items()
    }
    assert {kind for spans in actual.values() for kind, _, _ in spans} == set(
        BASE_PII_TYPES
    )


@pytest.mark.parametrize(
    ("kind", "value", "found", "missed"),
    [
        ("card", CARD, "{}", "{}2"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "to {} now", "to {}3 now"),
        ("iban", "DE89370400440532013000", "{}", "{}1"),
        ("ipv6", "2001:db8::8a2e:370", "from {}", "{}::1"),
        ("ssn", "123-45-6789", "mine is {}", "order {}"),
        ("routing_number", "011000015", "Routing number {}", "{} apples"),
        ("secret", SECRET, 'api_key = "{}"', "commit {}"),
    ],
)
def test_detection_depends_on_checksums_and_context(kind, value, found, missed):
    assert find_spans_by_text(found.format(value))[value].kind == kind
    assert kind not in {
        span.kind for span in find_spans_by_text(missed.format(value)).values()
    }


def test_nearby_context_words_adjust_the_score():
    low, baseline, high = (
        find_spans_by_text(f"{word}: {CARD}")[CARD].score
        for word in ("tracking", "see", "Visa")
    )
    assert (
        low < baseline < high
        and find_spans_by_text(f"Visa{' ' * 60}{CARD}")[CARD].score == baseline
    )


def test_long_character_runs_are_scanned_in_linear_time():
    assert list(
        find_spans_by_text(
            f"{'a' * 500_000} {'1' * 200_000}.1.1.1 +{'1 ' * 50_000}x a@b.c"
        )
    ) == ["a@b.c"]


def test_redaction_masks_overlapping_spans_once(spark):
    texts = {
        1: f"é a@b.c, +{CARD[2:]} and 10.0.0.1@x.yz token {SECRET}.",
        2: "clean",
        3: None,
        4: "",
    }
    redacted = dict(
        make_documents_df(spark, texts)
        .select("doc_id", redact_personal_data(F.col("text")))
        .collect()
    )
    assert redacted == texts | {1: "é [EMAIL], [PHONE] and [EMAIL] token [SECRET]."}


def test_returns_one_row_per_input_row(irregular_docs, no_docs):
    assert [row.spans for row in find_personal_data(irregular_docs).collect()] == [
        []
    ] * irregular_docs.count()
    assert find_personal_data(no_docs).collect() == []
