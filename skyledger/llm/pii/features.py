"""Feature extraction for candidate PII spans, based on the value's format and its surrounding context."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

from skyledger.llm.pii.candidates import (
    CANDIDATE_GENERATORS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Cue words that typically precede each kind of PII, in English, German, French and Spanish.
PII_CUES = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip ipv address host client adresse".split(),
    "card": "card visa mastercard credit karte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono".split(),
    "secret": "password passwd pwd secret token key apikey bearer auth passwort contraseña".split(),
    "national_id": "ssn social security taxpayer passport".split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "birth_date": "born birth birthday dob geboren naissance nacimiento".split(),
}
# Cue words that typically precede non-identifying numbers and codes.
NON_PII_CUES = """
    order invoice ticket isbn sku part item serial version build commit sha md checksum uuid request total price
    published updated due page chapter mode name color format encoding
""".split()
# Access key prefixes used by well-known services.
API_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

_CONTEXT_WINDOW_CHARS = 40
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_GROUP_PATTERN = re.compile(r"[0-9]+")
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.hexdigits,
)
_SEPARATOR_CHARS = " .-/:([_"


def extract_features(line: str, generator_index: int, span: Span) -> list[float]:
    before = line[max(0, span.start - _CONTEXT_WINDOW_CHARS) : span.start]
    after = line[span.end : span.end + _CONTEXT_WINDOW_CHARS]
    generator_one_hot = [i == generator_index for i in range(len(CANDIDATE_GENERATORS))]
    return [
        *generator_one_hot,
        *_extract_value_features(line[span.start : span.end], span.kind),
        *_extract_context_features(before, after, span.kind),
    ]


def _extract_value_features(value: str, kind: str) -> list[float]:
    char_counts = Counter(value)
    digits = extract_digits(value)
    group_lengths = [len(group) for group in _DIGIT_GROUP_PATTERN.findall(value)] or [0]
    return [
        len(value),
        len(digits),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        *[
            sum(count for char, count in char_counts.items() if char in char_class)
            / len(value)
            for char_class in _CHARACTER_CLASSES
        ],
        *[char_counts[separator] for separator in _SEPARATOR_CHARS],
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        value.lstrip("(").startswith("0"),
        value.startswith(API_KEY_PREFIXES),
        kind == "email" and (" at " not in value.lower() or " dot " in value.lower()),
        (
            passes_luhn(digits)
            if kind == "card"
            else kind == "iban" and iban_remainder(value) == 1
        ),
    ]


def _extract_context_features(before: str, after: str, kind: str) -> list[float]:
    words_nearest_first = _LETTERS_PATTERN.findall(before.lower())[::-1]

    def distance_to_nearest_cue(cues: list[str]) -> int:
        return next(
            (
                distance
                for distance, word in enumerate(words_nearest_first)
                if word in cues
            ),
            _CONTEXT_WINDOW_CHARS,
        )

    return [
        distance_to_nearest_cue(PII_CUES[kind]),
        distance_to_nearest_cue(NON_PII_CUES),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(("-", "/", ".", "#", "$")),
        len(extract_digits(before[-2:] + after[:2])),
    ]
