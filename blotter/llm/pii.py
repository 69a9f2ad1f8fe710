"""PII detection: regexes find candidate spans, validators check them and context keywords adjust the score."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from blotter.llm.batches import apply_text_udf

BASE_KINDS = ("email", "ip", "card", "phone")

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_SHIFT = 0.3

# Keywords that suggest a false positive when they precede a match.
NON_PII_KEYWORDS = frozenset(
    "version release build order invoice serial isbn sku tracking".split()
)

# Keywords that raise the score of a nearby match, by PII kind.
CONTEXT_KEYWORDS = {
    "email": frozenset("email mail contact correo courriel".split()),
    "ip": frozenset("ip address host client server".split()),
    "card": frozenset(
        "card credit debit visa mastercard amex karte carte tarjeta".split()
    ),
    "phone": frozenset(
        "phone telephone tel call mobile cell fax telefon téléphone teléfono".split()
    ),
    "iban": frozenset("iban account bank transfer konto compte cuenta".split()),
    "ssn": frozenset("ssn social security taxpayer".split()),
    "routing": frozenset("routing aba rtn".split()),
}

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match with code point offsets (end exclusive). ``base`` spans are reported regardless of score."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN (ISO 13616): with the first four characters moved to the end, the number mod 97 must be 1."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_card(found: str, fewest: int = 14) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    return fewest <= len(digits) <= 19 and passes_luhn(digits)


def _is_issued_card(found: str) -> bool:
    return _is_card(found, fewest=13)


def _is_phone(found: str) -> bool:
    return 10 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15


def _is_ipv4(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_ipv6(found: str) -> bool:
    try:
        return not ipaddress.IPv6Address(found).is_reserved
    except ValueError:
        return False


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(found: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(found, (3, 7, 1) * 3)) % 10
        == 0
    )


@dataclass(frozen=True)
class Recognizer:
    """A regex and validator that detect one kind of PII.

    ``needs`` is a prefilter pattern that every match contains; texts without it are skipped. ``score`` is the
    score of a validated match before context adjustment. With ``may_overrun``, a match that fails validation
    is retried with its trailing space-separated groups removed one at a time.
    """

    kind: str
    pattern: str
    needs: str
    confirms: Callable[[str], bool]
    score: float
    base: bool = False
    may_overrun: bool = False

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            candidate = match[0]
            while candidate and not self.confirms(candidate):
                candidate = candidate.rpartition(" ")[0] if self.may_overrun else ""
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                yield Span(
                    self.kind,
                    start,
                    end,
                    self._score_in_context(text, start, end),
                    self.base,
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        words_before = _WORD_PATTERN.findall(
            text[max(0, start - CONTEXT_CHARS) : start].lower()
        )
        words_after = _WORD_PATTERN.findall(text[end : end + CONTEXT_CHARS].lower())
        has_pii_keyword = not CONTEXT_KEYWORDS.get(self.kind, frozenset()).isdisjoint(
            words_before + words_after
        )
        has_non_pii_keyword = not NON_PII_KEYWORDS.isdisjoint(words_before)
        return round(
            min(
                1.0,
                max(
                    0.0,
                    self.score
                    + CONTEXT_SHIFT * (has_pii_keyword - has_non_pii_keyword),
                ),
            ),
            3,
        )


# (*SKIP) does not affect what matches. It stops a failed search from restarting inside the same run of
# characters, which would take quadratic time on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "@",
        bool,
        0.9,
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
        r"\.[0-9]+\.[0-9]",
        _is_ipv4,
        0.6,
        base=True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])+", "[0-9][ -]?[0-9]", _is_card, 0.7, base=True
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, 0.7, base=True
    ),
    # A card or international phone number adjacent to other digits is too long for the patterns above.
    Recognizer(
        "card",
        r"\b[2-6](?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})\b",
        "[0-9]{4}",
        _is_card,
        0.6,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]{1,3} ?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}\b",
        r"\+[0-9]",
        _is_phone,
        0.6,
    ),
    Recognizer("card", r"\b4[0-9]{12}\b", "[0-9]{13}", _is_issued_card, 0.3),
    Recognizer(
        "phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "[0-9]{4}",
        _is_phone,
        0.4,
    ),
    Recognizer(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
        ":[0-9A-Fa-f]*:",
        _is_ipv6,
        0.6,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b",
        "[A-Z][0-9]{2}",
        passes_mod_97,
        0.8,
        may_overrun=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-[0-9]{2}-",
        _is_ssn,
        0.4,
    ),
    Recognizer("routing", r"\b[0-9]{9}\b", "[0-9]{9}", _is_routing_number, 0.25),
)


def find_personal_data(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then by kind in ``recognizers`` order.

    Non-base spans must score at least ``threshold`` and not be nested in another span. Null or empty text has
    no spans. Each row is scanned in full, in linear time and independently, so ids may be duplicated or null.
    """

    def detect_batch(texts: pa.Array) -> dict:
        return {"spans": _find_spans(texts, threshold, recognizers)}

    return documents.select(
        "doc_id",
        apply_text_udf(documents.sparkSession, detect_batch, _SPANS_SCHEMA)[
            "spans"
        ].alias("spans"),
    )


def redact_personal_data(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace every span that ``find_personal_data`` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans merge into one tag with the first span's kind. Null text stays null. All rows and
    columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> dict:
        return {
            "text": list(
                map(
                    _redact,
                    texts.to_pylist(),
                    _find_spans(texts, threshold, recognizers),
                )
            )
        }

    return documents.withColumn(
        "text",
        apply_text_udf(documents.sparkSession, redact_batch, "text string")["text"],
    )


def _find_spans(
    texts: pa.Array, threshold: float, recognizers: Sequence[Recognizer]
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    prefilters = {recognizer.needs for recognizer in recognizers}
    candidate_rows = {
        pattern: pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist()
        for pattern in prefilters
    }
    for recognizer in recognizers:
        for row in candidate_rows[recognizer.needs]:
            spans_by_row[row] += (
                span
                for span in recognizer.find(texts[row].as_py())
                if span.base or span.score >= threshold
            )
    kinds = [recognizer.kind for recognizer in recognizers]
    return [
        sorted(
            _drop_nested_spans(spans),
            key=lambda span: (span.start, kinds.index(span.kind)),
        )
        for spans in spans_by_row
    ]


def _drop_nested_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, not span.base)):
        if span.base or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += text[max_end : span.start], f"[{span.kind.upper()}]"
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])
