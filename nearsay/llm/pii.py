"""PII detection and redaction: regexes find candidate spans, validators check them, and context adjusts their score.

Emails, IPv4 addresses, cards and international phone numbers are distinctive enough to be reported in any context.
Other kinds resemble ordinary numbers and need a checksum or a nearby context keyword. All patterns are written
to run in linear time, even on long runs of letters or digits.
"""

import ipaddress
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import unique_column_name, with_computed_columns

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

_CONTEXT_CHARS = 48
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.25

# Context keywords suggesting that a number is a non-personal identifier.
_NEGATIVE_CUES = frozenset(
    "build dummy invoice isbn order sample serial sku ticket tracking version".split()
)

_PHONE_CUES = "call cell fax mobile phone tel telefon telephone téléphone teléfono"
_CARD_CUES = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_IP_CUES = "address client host ip ipv4 ipv6 login server"


class Span(NamedTuple):
    """A PII match covering code points [``start``, ``end``) of a text."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A detector for one kind of PII. ``score`` is the base score of a valid match, before context adjustments."""

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    cues: str


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = account.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _has_digit_count(least: int, most: int, found: str) -> bool:
    return least <= len(_extract_digits(found)) <= most


def _is_card(least: int, most: int, found: str) -> bool:
    return _has_digit_count(least, most, found) and passes_luhn(_extract_digits(found))


def _is_ipv4(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3 and bool(_extract_digits(found))


def _is_social_security_number(found: str) -> bool:
    area, group, serial = found.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


# The lookbehinds do not change the matches; they only avoid retrying inside a run that already failed at its start.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    Recognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.75, _IP_CUES),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", partial(_is_card, 14, 19), 0.85, _CARD_CUES
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        partial(_has_digit_count, 10, 15),
        0.75,
        _PHONE_CUES,
    ),
)

EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.85,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CUES,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        "security social ssn",
    ),
    # A base match that extends into an adjacent number fails validation. These two recover the embedded number.
    Recognizer(
        "adjoining_card",
        r"(?<!\w)(?:[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3})(?!\w)",
        partial(_is_card, 14, 19),
        0.7,
        _CARD_CUES,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?!\w)",
        partial(_has_digit_count, 10, 15),
        0.6,
        _PHONE_CUES,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        partial(_is_card, 12, 13),
        0.3,
        _CARD_CUES,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w)",
        partial(_has_digit_count, 7, 11),
        0.3,
        _PHONE_CUES,
    ),
)


def find_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in the full ``text``.

    Spans are sorted by start offset, then by recognizer order. :data:`BASE_RECOGNIZERS` report all valid leftmost
    matches, which may overlap across kinds; a match that fails validation is not retried with a shorter span.
    :data:`EXTENDED_RECOGNIZERS` add spans that score at least ``min_score`` and are not contained in another span.
    Null or empty texts have no spans. All rows and columns are preserved, including duplicate rows, except that
    an existing ``spans`` column is replaced.
    """
    return with_computed_columns(
        documents,
        ["text"],
        f"spans {SPANS_TYPE}",
        lambda texts: [_detect_spans(texts, min_score)],
    )


def redact_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Spans are detected as in :func:`find_personal_data`. Overlapping spans share the placeholder of the first.
    Texts without PII are unchanged, and null texts stay null.
    """

    def redact(texts: pa.Array) -> list[list[str | None]]:
        texts_with_spans = zip(texts, _detect_spans(texts, min_score))
        return [
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    redacted_col = unique_column_name(documents, "redacted")
    redacted_df = with_computed_columns(
        documents, ["text"], f"{redacted_col} string", redact
    )
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def spans_in(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the PII spans in a single text."""
    base_spans = [
        span
        for recognizer in BASE_RECOGNIZERS
        for span in _find_matches(recognizer, text)
    ]
    extended_spans = [
        span
        for recognizer in EXTENDED_RECOGNIZERS
        for span in _find_matches(recognizer, text)
        if span.score >= min_score
    ]
    spans = []
    max_end = 0
    extended_set = set(extended_spans)
    for span in sorted(base_spans + extended_spans, key=lambda span: span.start):
        if span.end > max_end or span not in extended_set:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _detect_spans(texts: pa.Array, min_score: float) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    # Prefilter: every kind of PII contains a digit or an at sign, and most texts contain neither.
    for index in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
        spans[index] = spans_in(texts[index].as_py(), min_score)
    return spans


def _find_matches(recognizer: Recognizer, text: str) -> Iterator[Span]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.is_valid(match[0]):
            start, end = match.span()
            context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
            context_words = set(regex.findall(r"\w+", context.lower()))
            bonus = (
                0 if context_words.isdisjoint(recognizer.cues.split()) else _CUE_BONUS
            )
            penalty = 0 if context_words.isdisjoint(_NEGATIVE_CUES) else _DOUBT_PENALTY
            yield Span(
                recognizer.kind,
                start,
                end,
                round(min(recognizer.score + bonus - penalty, 1.0), 2),
            )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join(parts) + text[max_end:]
