"""Rule-based detection of definite PII spans, and high-recall generation of candidate spans."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*RULE_BASED_KINDS, "secret", "national_id", "iban", "birth_date")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
# Any line that contains a span has one of these characters, unless the span spells out "dot".
_PREFILTER_PATTERN = re.compile(r"[0-9@=:\[({]")

_AT_PATTERN = r"(?: ?[\[({] ?(?:at|@) ?[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot |\.)"
# The span is the last matched capture group, or the whole match if there is none.
# Quantifiers are bounded or possessive, so scanning takes linear time.
CANDIDATE_GENERATORS = tuple(
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}[a-z0-9-]{{1,63}}+(?:{_DOT_PATTERN}[a-z][a-z0-9-]{{1,62}}){{1,4}}",
        ),
        ("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}(?![\w:])"),
        ("card", r"\b\d{4}(?:[ .-]?\d{4}){3}\b"),
        (
            "phone",
            r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}\b",
        ),
        ("national_id", r"\b\d{3}[ -]?\d{2}[ -]?\d{4}\b"),
        ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"),
        ("birth_date", r"\b(?:\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2})\b"),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{16,}+={0,2}",
        ),
        (
            "secret",
            r"""[=:] ?(?:"([^\s"]{6,}+)"|'([^\s']{6,}+)'|([^\s"'/][^\s"']{4}(?:[.,;]*+[^\s"'.,;]++)++))""",
        ),
    )
)


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line that may contain a span, with its start offset. Spans never cross a line break."""
    start = 0
    for line in text.split("\n"):
        if _PREFILTER_PATTERN.search(line) or " dot " in line or " DOT " in line:
            yield start, line
        start += len(line) + 1


def find_rule_based_spans(line: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers.

    Matches of each kind are leftmost and do not overlap each other. A match that fails validation is dropped entirely.
    """
    spans, search_start = [], 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(line):
        # Scanning backward from the "@" avoids trying every start position in a long word without one.
        start = search_start + len(
            line[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            spans.append(Span("email", start, search_start := domain.end()))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        ]
    return spans


def generate_candidate_spans(line: str) -> Iterator[tuple[int, Span]]:
    """Yield candidate spans, which may overlap, each with the index of its generator in ``CANDIDATE_GENERATORS``."""
    for generator_index, (kind, pattern) in enumerate(CANDIDATE_GENERATORS):
        for match in pattern.finditer(line):
            yield generator_index, Span(kind, *match.span(match.lastindex or 0))


def extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return (
        len(value) >= 12
        and 12 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15
