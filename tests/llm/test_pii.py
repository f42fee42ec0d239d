"""Test anchor-based PII detection against full-text regex scans. All identifiers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barolake.llm.pii import PiiScanner, find_pii_spans, redact
from tests.compare import assert_same_rows
from tests.llm.texts import DOCS_SCHEMA, with_conflicting_columns


def extract_digits(text):
    return [int(c) for c in text if c in "0123456789"]


def is_valid_card_number(digits):
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda s: all(int(octet) <= 255 for octet in s.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda s: is_valid_card_number(extract_digits(s))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}
TEXT_FRAGMENTS = (
    "@ . . - + ( ) a b.c é 😀 ٣ 0 1 1.2 255 256 0007 4242 42424242 +44".split() + [" "]
)
REDACTION_CASES = {
    "mail jo.doe+x@mail.example.org.": "mail [EMAIL].",
    "jo [at] example (dot) org!": "[MASKED_EMAIL]!",
    "from 192.0.2.1, not 192.0.2.256": "from [IP], not 192.0.2.256",
    "4242 4242 4242 4242, 4242424242424243": "[CARD], 4242424242424243",
    "call +1 (202) 555-0100 or Tel: 555 0199": "call [PHONE] or Tel: [LOCAL_PHONE]",
    "ftp://jo:hunter2@files.example/x": "ftp://[CREDENTIALS]/x",
    "to GB82 WEST 1234 5698 7654 32, BE68 5390 0754 7034 EUR": "to [IBAN], [IBAN] EUR",
    "Account no. 12345678; SSN 000-12-3456": "Account no. [ACCOUNT]; SSN [ACCOUNT]",
    'auth_token = "0a1b2c3d4e5f"': 'auth_token = "[SECRET]"',
    "at 12 Little Example Street, upstairs": "at [ADDRESS], upstairs",
}


def find_pii_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_anchor_scan_matches_full_text_regex_scan(text):
    assert [
        span for span in PiiScanner().spans(text) if span[0] in PATTERNS
    ] == find_pii_spans_with_regex(text)


@pytest.mark.parametrize("text", REDACTION_CASES)
def test_redaction(text):
    assert PiiScanner().redacted(text) == REDACTION_CASES[text]


def test_no_false_positives_on_text_without_pii():
    text = (
        "Version 1.2.3 costs 40 @ 5% + tax in the hotel 1234567, on account of 2024. "
        "The secret: patience. See https://example.org/a:b and GB00 WEST 1234 5698 7654 33."
    )
    assert PiiScanner().spans(text) == []


def test_edge_case_rows(spark):
    padding = "a" * 300_000 + " " + "1" * 50_000 + " 😀 "
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "x"),
        (3, "x"),
        (4, padding + "a@b.c"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert redact(docs).columns == docs.columns
    expected = [
        (doc_id, text and text.replace("a@b.c", "[EMAIL]")) for doc_id, text in rows
    ]
    assert_same_rows(redact(docs).select("doc_id", "text"), expected)
    spans = docs.select("doc_id", F.inline(find_pii_spans(F.col("text"))))
    assert_same_rows(
        spans, [(None, "email", 0, 5), (4, "email", len(padding), len(padding) + 5)]
    )
    assert redact(docs.limit(0)).collect() == []
