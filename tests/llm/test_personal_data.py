"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pii_spans,
)
from loglantern.llm.queries import BASE_PII_KINDS, personal_data_spans
from tests.llm.support import documents, make_numbered_documents
from tests.support import collect_rows, values


def digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def is_luhn_valid(number):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_SCANNERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}
TEXT_FRAGMENTS = [
    *"@.-+ ()_aé0159\n٣",
    "255",
    "256",
    "0007",
    "1.2",
    "a.b",
    "b@c.d",
    "4111 1111",
    "11111111",
    "+1 555",
]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_SCANNERS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1000, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=60).map("".join))
def test_anchor_expansion_matches_full_text_scan(text):
    assert [
        span for span in find_pii_spans(text) if span[0] in BASE_PII_KINDS
    ] == find_expected_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("🙂 a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 or 10.0.0.1.", [("ip", "10.0.0.1")]),
        ("4111-1111-1111-1111, 4111 1111 1111 1112", [("card", "4111-1111-1111-1111")]),
        ("call +1 (555) 010-9999.", [("phone", "+1 (555) 010-9999")]),
        ("ftp://ann:pw@localhost/x", [("login", "ann:pw")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "Account no. 12345678, SSN 123-45-6789",
            [("account", "12345678"), ("ssn", "123-45-6789")],
        ),
        (
            'token = "abcdefghij" PASSWORD: madeup123',
            [("secret", "abcdefghij"), ("secret", "madeup123")],
        ),
        ("at 221B Made Up Street, Nowhere", [("address", "221B Made Up Street")]),
        (
            "IBAN GB83WEST12345698765432, ssn 000-12-3456, account 12, the secret: patience.",
            [],
        ),
        ("12 Angry Drivers on the road, https://example.com:80/@me, version 1.2.3", []),
        ("1" * 5000 + ".1.1.1", []),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else None,
)
def test_span_boundaries_and_validation(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pii_spans(text)
    ] == found


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 3_000_000 + " a@b.c"),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    spans_per_doc = values(
        find_personal_data(documents(spark, rows)).orderBy("doc_id"), "spans"
    )
    assert [[span["start"] for span in spans] for spans in spans_per_doc] == [
        [0],
        [0],
        [],
        [],
        [3_000_001],
    ]
    assert find_personal_data(documents(spark, [])).count() == 0


def test_masks_overlapping_spans_once(spark):
    masked_df = mask_personal_data(
        make_numbered_documents(spark, ["é ann@10.0.0.1 or 10.0.0.2!", None])
    )
    assert sorted(values(masked_df, "doc_id", "text")) == [
        (0, "é [EMAIL] or [IP]!"),
        (1, ""),
    ]


def test_sample_document_spans_match_reference_scanners(spark, sample_dir):
    texts = dict(
        values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    report = collect_rows(personal_data_spans(spark, sample_dir))
    assert len(report) == len(texts) and any(row["n_email"] for row in report)
    for row in report:
        spans = find_expected_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_PII_KINDS
        )
