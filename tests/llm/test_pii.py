"""Tests for PII detection and redaction against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import pii, queries
from hazeline.llm.pii import detect_pii, find_spans, redact, redact_pii
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    read_texts_by_id,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def is_luhn_valid(digits: list[str]) -> bool:
    return (
        sum(
            sum(map(int, str(int(d) * (1 + pos % 2))))
            for pos, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (1٣", "b@c.d", "0.25.3", "256", "007", CARD_NUMBER, "+49 30 1234"]
        ),
        max_size=14,
    )
)
def test_base_spans_match_reference_detectors(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_DETECTORS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to GB82 WEST 1234 5698 7654 32 now", "to [IBAN] now"),
        ("BE68 5390 0754 7034 EUR", "[IBAN] EUR"),
        ("to GB83 WEST 1234 5698 7654 32 now", None),
        ("my amex is 3782 822463 10005", "my amex is [SHORT_CARD]"),
        ("my amex is 3782 822463 10006", None),
        ("it is 3782 822463 10005", None),
        ("SSN 123-45-6789", "SSN [SSN]"),
        ("SSN 666-45-6789", None),
        ("part 123-45-6789", None),
        ("call (202) 555-0142", "call [LOCAL_PHONE]"),
        ("from 2001:db8::7 at 10:30:15", "from [IPV6] at 10:30:15"),
        ("serial 2001:db8::7", None),
        ('token = "0123456789abcdef"', 'token = "[SECRET]"'),
        ('colour = "0123456789abcdef"', None),
        ("+1 202.55.5.142x@example.org!", "[PHONE]!"),
    ],
)
def test_extended_pii_types_are_validated_by_checksum_and_context(text, expected):
    assert redact(text, find_spans(text)) == (expected or text)


def test_context_adjusts_score_without_dropping_base_spans():
    assert [
        find_spans(f"{word} 10.2.3.4")[0].score for word in ("server", "at", "version")
    ] == [0.95, 0.6, 0.25]
    assert [span.kind for span in find_spans("call +1 (202) 555-0142")] == ["phone"]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "4-", "a.", "+1(", "=a", "a@", "ab12:"]
)
def test_long_runs_take_linear_time(unit):
    assert [span[:3] for span in find_spans("a@b.c " + unit * 100_000 + "x @")] == [
        ("email", 0, 5)
    ]


def test_digit_sequence_followed_by_letter_is_not_rescanned():
    start_time = time.process_time()
    assert (
        find_spans("4 " * 40_000 + "4x") == find_spans("amex 3782 822463 10005x") == []
    )
    assert time.process_time() - start_time < 2


PII_EXAMPLES = [
    "b@c.d",
    "1.2.3.4",
    CARD_NUMBER,
    "+49 30 1234",
    "BE68 5390 0754 7034",
    "3782 822463 10005",
    "123-45-6789",
]
PII_EXAMPLES += ["(202) 555-0142", "2001:db8::7", "='0123456789abcdef"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"é \n-1", *PII_EXAMPLES]), max_size=6).map("".join),
        max_size=4,
    )
)
def test_batch_prefilter_preserves_all_spans(texts):
    assert pii.find_spans_in_batch(pa.array(texts, pa.string()), 0) == [
        find_spans(text, 0) for text in texts
    ]


def test_runs_only_recognizers_selected_by_prefilter(monkeypatch):
    monkeypatch.setattr(
        pii,
        "find_spans",
        lambda text, score, recognizers: [
            recognizer.kind for recognizer in recognizers
        ],
    )
    assert pii.find_spans_in_batch(
        pa.array(["in 1999: 3 + 4 = 7", "since 2001 at a@b.example"])
    ) == [[], ["email"]]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, f"😀 {CARD_NUMBER}"),
        (2, f"😀 {CARD_NUMBER}"),
        (3, "9" * 5000 + ".1.1.1"),
    ]
    actual = collect_and_check_passthrough(
        redact_pii(with_conflicting_columns(documents(spark, rows), "pii_spans"))
    )
    assert sorted(row.redacted_text[:8] for row in actual) == [
        "",
        "",
        "99999999",
        "😀 [CARD]",
        "😀 [CARD]",
    ]
    assert {tuple(span) for row in actual for span in row.pii_spans} == {
        ("card", 2, 21, 0.8)
    }
    assert detect_pii(documents(spark, [])).collect() == []


def test_query_matches_reference_detectors(spark, data_dir):
    texts = read_texts_by_id(data_dir)
    actual = queries.personal_data(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.n_card for row in actual)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
