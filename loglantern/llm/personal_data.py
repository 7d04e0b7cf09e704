"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, URL schemes, digit groups and keywords.
A kind-specific parser then expands each anchor to the boundaries of the value and validates it.
"""

import re
from collections.abc import Callable
from functools import cache
from itertools import product
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from loglantern.llm.batches import map_slices
from loglantern.llm.text import select_id_and_text

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Keywords that precede a sensitive value, and suffixes that end an English street address.
ACCOUNT_KEYWORDS = ("account", "acct")
SSN_KEYWORDS = ("ssn", "social security")
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "api key",
    "apikey",
    "access_key",
)
STREET_KEYWORDS = (
    " street",
    " st.",
    " avenue",
    " ave.",
    " road",
    " rd.",
    " boulevard",
    " blvd",
    " lane",
    " drive",
)

EMAIL_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IPV4_SUFFIX_PATTERN = re.compile(r"(?:\.[0-9]++){3}")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_CREDENTIALS_PATTERN = re.compile(r"([^\s/:@]++:[^\s/@]++)@[A-Za-z0-9\[]")
LABEL_SUFFIX_PATTERN = r"(?i: number| no\.?| id)?[ :#=]{1,4}"
IBAN = re.compile(LABEL_SUFFIX_PATTERN + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
ACCOUNT_PATTERN = re.compile(
    LABEL_SUFFIX_PATTERN + r"([0-9](?:[ -]?[0-9]){5,16}+)(?![0-9A-Za-z])"
)
SSN_PATTERN = re.compile(
    LABEL_SUFFIX_PATTERN
    + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9A-Za-z])"
)
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""["']?[ \t]*+[:=][ \t]*+(["']?)([^\s"',;]{8,}+)"""
)
ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][A-Za-z'.-]{0,19}|[0-9]{1,3}[a-z]{2})){1,3}\Z"
)
MAX_ADDRESS_PREFIX_LENGTH = 70


class ParsedSpan(NamedTuple):
    """The span consumed by a parser. Scanning for the same PII kind resumes at ``end``, even if it is invalid."""

    start: int
    end: int
    is_valid: bool = True


class AnchorMatch(NamedTuple):
    """An anchor found in a text. ``floor`` is the end offset of the last parsed span of the same PII kind."""

    text: str
    start: int
    end: int
    floor: int

    def reach_left(self, allowed_chars: frozenset[str] | str) -> int:
        """Return the start offset of the run of allowed characters immediately before the anchor."""
        position = self.start
        while position > self.floor and self.text[position - 1] in allowed_chars:
            position -= 1
        return position

    def value_after(self, pattern: re.Pattern) -> ParsedSpan | None:
        """Match ``pattern`` immediately after the anchor and return the span of its first capture group."""
        match = pattern.match(self.text, self.end)
        return match and ParsedSpan(*match.span(1))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Spans are sorted by
    start, then by ``PII_DETECTORS`` order. Spans of the same kind never overlap; spans of different kinds may.
    Texts are scanned without truncation, and null or empty text has no spans. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def detect_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "spans": [find_pii_spans(text) for text in batch["text"].to_pylist()],
        }

    return map_slices(
        select_id_and_text(docs), detect_batch, f"doc_id long, spans {SPANS_TYPE}"
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each ``find_personal_data`` span with a placeholder like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes an empty string.
    """

    def mask_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": [_mask_text(text) for text in batch["text"].to_pylist()],
        }

    return map_slices(select_id_and_text(docs), mask_batch, "doc_id long, text string")


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each PII span in a text."""
    resume_offsets = dict.fromkeys(PII_DETECTORS, 0)
    spans = []
    for last_index, (kind, length) in _build_automaton().iter(text):
        start = last_index + 1 - length
        if start >= resume_offsets[kind] and (
            parsed := PII_DETECTORS[kind].parse(
                AnchorMatch(text, start, last_index + 1, resume_offsets[kind])
            )
        ):
            resume_offsets[kind] = parsed.end
            if parsed.is_valid:
                spans.append((kind, parsed.start, parsed.end))
    return sorted(spans, key=lambda span: (span[1], list(PII_DETECTORS).index(span[0])))


def _mask_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in find_pii_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _parse_email(at_sign: AnchorMatch) -> ParsedSpan | None:
    start = at_sign.reach_left(EMAIL_LOCAL_PART_CHARS)
    domain = DOMAIN_PATTERN.match(at_sign.text, at_sign.end)
    return ParsedSpan(start, domain.end()) if domain and start < at_sign.start else None


def _parse_ip(first_dot: AnchorMatch) -> ParsedSpan | None:
    if not (suffix := IPV4_SUFFIX_PATTERN.match(first_dot.text, first_dot.start + 1)):
        return None
    start = first_dot.reach_left(digits)
    octets = (
        octet.lstrip("0").zfill(3)
        for octet in first_dot.text[start : suffix.end()].split(".")
    )
    return ParsedSpan(
        start, suffix.end(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _parse_card(first_digits: AnchorMatch) -> ParsedSpan:
    match = DIGIT_GROUPS_PATTERN.match(first_digits.text, first_digits.start)
    card_digits = _extract_digits(match[0])
    return ParsedSpan(
        *match.span(), 14 <= len(card_digits) <= 19 and _passes_luhn(card_digits)
    )


def _parse_phone(plus: AnchorMatch) -> ParsedSpan | None:
    match = PHONE_PATTERN.match(plus.text, plus.start)
    return match and ParsedSpan(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(cue: AnchorMatch) -> ParsedSpan | None:
    """Parse an IBAN. Uppercase text may follow it, so drop trailing groups until the mod-97 checksum passes."""
    if not (span := cue.value_after(IBAN)):
        return None
    groups = cue.text[span.start : span.end].split(" ")
    while len(candidate := "".join(groups)) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4]))
            % 97
            == 1
        ):
            return ParsedSpan(span.start, span.start + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_secret(cue: AnchorMatch) -> ParsedSpan | None:
    """Parse a secret assignment. Unquoted, purely alphabetic values are treated as prose and marked invalid."""
    match = SECRET_ASSIGNMENT_PATTERN.match(cue.text, cue.end)
    return match and ParsedSpan(
        *match.span(2), bool(match[1]) or not match[2].rstrip(".!?)").isalpha()
    )


def _parse_address(street: AnchorMatch) -> ParsedSpan | None:
    prefix = ADDRESS_PREFIX_PATTERN.search(
        street.text,
        max(street.floor, street.start - MAX_ADDRESS_PREFIX_LENGTH),
        street.start,
    )
    return prefix and ParsedSpan(
        prefix.start(),
        street.end,
        not street.text[street.end : street.end + 1].isalpha(),
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]


def _passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _build_digit_anchors(*separators: str) -> list[str]:
    return ["".join(parts) for parts in product(digits, separators, digits)]


def _build_case_variants(keywords: tuple[str, ...]) -> list[str]:
    return [
        case_fn(keyword)
        for keyword in keywords
        for case_fn in (str.lower, str.upper, str.title, str.capitalize)
    ]


class PiiDetector(NamedTuple):
    """The anchor strings for one PII kind and the parser that expands them into spans."""

    cues: list[str]
    parse: Callable[[AnchorMatch], ParsedSpan | None]


PII_DETECTORS = {
    "email": PiiDetector(["@"], _parse_email),
    "ip": PiiDetector(_build_digit_anchors("."), _parse_ip),
    "card": PiiDetector(_build_digit_anchors("", " ", "-"), _parse_card),
    "phone": PiiDetector([f"+{digit}" for digit in digits], _parse_phone),
    "login": PiiDetector(
        ["://"], lambda scheme: scheme.value_after(URL_CREDENTIALS_PATTERN)
    ),
    "iban": PiiDetector(_build_case_variants(("iban",)), _parse_iban),
    "account": PiiDetector(
        _build_case_variants(ACCOUNT_KEYWORDS),
        lambda cue: cue.value_after(ACCOUNT_PATTERN),
    ),
    "ssn": PiiDetector(
        _build_case_variants(SSN_KEYWORDS), lambda cue: cue.value_after(SSN_PATTERN)
    ),
    "secret": PiiDetector(_build_case_variants(SECRET_KEYWORDS), _parse_secret),
    "address": PiiDetector(_build_case_variants(STREET_KEYWORDS), _parse_address),
}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, detector in PII_DETECTORS.items():
        for anchor in detector.cues:
            automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton
