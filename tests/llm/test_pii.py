"""Test PII span detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearsay.llm import pii, queries
from tests.helpers import assert_rows_equal, sort_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    read_table_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn = sum(
        sum(map(int, str(digit * (1 + index % 2))))
        for index, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


pieces = st.sampled_from(
    [
        *"a_.@-+ (0159é😀٣",
        "@b.c",
        "4111111111111111",
        "1.2.",
        "256",
        "0000",
        "+1 555 ",
        "tel ",
    ]
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=40).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in pii.spans_in(text) if span.kind in REFERENCE_PATTERNS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "pay GB82WEST12345698765432, not GB82WEST12345698765433",
            [("iban", "GB82WEST12345698765432")],
        ),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("SSN: 666-45-6789", []),
        ("call (030) 555 0199 today", [("local_phone", "(030) 555 0199")]),
        ("call about order 030 555 0199", []),
        ("phone +1 (974) 555-0136", [("phone", "+1 (974) 555-0136")]),
        (
            "10.0.0.1 4111111111111111",
            [("ip", "10.0.0.1"), ("adjoining_card", "4111111111111111")],
        ),
        (
            "+1 (974) 555-0136 192.168.0.1",
            [("adjoining_phone", "+1 (974) 555-0136"), ("ip", "192.168.0.1")],
        ),
        ("visa 4222222222222", [("short_card", "4222222222222")]),
        ("seen 4222222222222 times", []),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45 in std::map",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
    ],
)
def test_extended_pii_types_use_checksums_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in pii.spans_in(text)
    ] == expected


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        pii.spans_in(f"{word} 10.1.2.3", min_score=0.99)[0].score
        for word in ("version", "at", "server")
    ]
    assert scores == sorted(set(scores))


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a@", "+1 ", "1-", "a.", ":1", "AB12 "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert pii.spans_in(unit * 100_000 + "\n x@example.org")[-1].kind == "email"
    assert time.process_time() - start_time < 15


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    pii_text = (
        "😀 mail 1.2.3.4@example.org or +1 555 010 9999, card 4111-1111-1111-1111."
    )
    rows = [*edge_case_rows(), (50, pii_text)]
    detected = pii.find_personal_data(documents(spark, rows)).collect()
    assert len(detected) == len(rows) and all(
        [span[:3] for span in row.spans] == find_reference_spans(row.text)
        for row in detected
    )
    assert_columns_preserved(detected, "spans")
    redacted = pii.redact_personal_data(documents(spark, rows)).collect()
    expected = [*edge_case_rows(), (50, "😀 mail [EMAIL] or [PHONE], card [CARD].")]
    assert sort_rows((row.doc_id, row.text) for row in redacted) == sort_rows(expected)
    assert_columns_preserved(redacted)


def test_empty_input_returns_no_rows(spark):
    for operator in (pii.find_personal_data, pii.redact_personal_data):
        assert operator(documents(spark, [])).collect() == []


def test_personal_data_query(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        base_spans, all_spans = find_reference_spans(text), pii.spans_in(text or "")
        base_str, all_str = (
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        )
        counts = [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(base_str.encode()).hexdigest(), all_str)
        )
    assert_rows_equal(queries.personal_data(spark, data_dir), expected)
