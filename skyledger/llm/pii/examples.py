"""Generate labelled training data by inserting synthetic PII and hard negatives into snippets of an unlabelled corpus."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.pii.candidates import (
    PII_KINDS,
    Span,
    iban_remainder,
    passes_luhn,
    generate_candidate_spans,
)
from skyledger.llm.pii.features import PII_CUES, NON_PII_CUES, API_KEY_PREFIXES

NUM_SNIPPETS = 1000
NUM_EXAMPLES = 10_000

# In a template, <d4> expands to four random digits, <l3-8> to three to eight lower-case letters, and so on.
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "c": string.digits + string.ascii_uppercase,
    "a": string.digits + string.ascii_letters,
    "p": string.digits + string.ascii_letters + "!#$%*",
}
_DATE_TEMPLATES = ("19<d2>-0<n1>-1<d1>", "1<d1>/0<n1>/19<d2>", "<n1>.<n1>.200<d1>")
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "<l3-9> [at] <l4-9> [dot] <l2-3>",
            "<l3-9>(at)<l4-9>.<l2-3>",
            "<l3-6>.<l3-6> at <l4-9> dot <l2-3>",
        ),
        *(
            "<l3-9><d2>[at]<l4-9>[.]<l3>",
            "<l3-9> @ <l4-9>.<l3>",
            "<l3-9> AT <l4-9> DOT <l3>",
        ),
    ),
    "ip": (
        "2<x3>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>",
        "2<x3>:<x3-4>::<x1-4>:<x4>",
        "fe80::<x4>:<x3>:<x4>:<x4>",
    ),
    "phone": (
        "(<n3>) <d3>-<d4>",
        "<n3>-<d3>-<d4>",
        "<n3>.<d3>.<d4>",
        "0<n1> <d2> <d2> <d2> <d2>",
        "0<n2> <d4> <d4>",
    ),
    "secret": ("AKIA<c16>", *(f"{prefix}<a16-40>" for prefix in API_KEY_PREFIXES)),
    "national_id": ("<d3>-<d2>-<d4>",),
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>", "<d16>"),
    "phone": ("<d10>", "<d3> <d3> <d4>", "<d3>-<d4>", "<d4> <d6-7>"),
    "secret": (
        "<x16-24>",
        "<x32>",
        "<x40>",
        "<x64>",
        "<a16-44>",
        "<p8-16>",
        "<l5-9><d1-4>",
    ),
    "national_id": ("<d9>", "<d3> <d2> <d4>"),
    "birth_date": _DATE_TEMPLATES,
}
# Formats that are never PII.
_NON_PII_TEMPLATES = (
    *(
        "<x8>-<x4>-<x4>-<x4>-<x12>",
        "978-<d1>-<d3>-<d5>-<d1>",
        "<d1>.<d2>.<d4>",
        "<d2>:<d2>:<d2>",
        "<d2>.<d6>",
    ),
    *(
        "19<d2>-20<d2>",
        "<d2> <d3> <d3>",
        "<d2> <d2> <d2> <d2> <d2> <d2> <d2>",
        "<d6-8>",
        "<d11-15>",
        "<d4>.<d2>",
    ),
    *(
        "<l4-8>-<l3-8>-<l3-8>-20<d2>",
        "<l4-9>_<l4-9>_<l4-9><d1>",
        "<l3-9> at <l3-9>.<l2-8>",
        "<l6-14>",
        "<u2><d14-20>",
    ),
    *(
        "https://<l5-9>.<l3>/<l4-9>/<d4>/<l5-12>",
        "<l5-12>.<l3>",
        "<u1><l5>-<d1>.<d1>",
        "<u3>-<d1>-<u1><l5>",
    ),
)
_ADJACENT_TOKEN_TEMPLATES = ("<n1><l2>", "<l3><n1>", "<n1>,", "<n1>.<n1>.<n1>.<n1>")
_CUE_TEMPLATES = (
    "{} {}",
    "{}: {}",
    "{}={}",
    '{} = "{}"',
    '"{}": "{}"',
    "{} is {}",
    "{} no. {}",
    "{}='{}'",
)


def sample_corpus_snippets(
    docs: DataFrame, count: int = NUM_SNIPPETS, seed: int = 0
) -> list[str]:
    """Sample up to ``count`` documents by seeded hash and return a short snippet from the middle of each."""
    snippet_col = F.substring("text", (F.length("text") / 2).cast("int"), 120).alias(
        "piece"
    )
    sample_key = (F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5).alias("lot")
    # Filter out rows that are very unlikely to be sampled. Otherwise every partition would send its own top rows.
    sampled_df = docs.filter(
        (sample_key * docs.count() <= 2 * count) & (F.col("text") != "")
    ).select(sample_key, snippet_col)
    snippets = (
        " ".join(row.piece.split())
        for row in sampled_df.orderBy("lot", "piece").take(count)
    )
    return [
        snippet for snippet in snippets if not any(generate_candidate_spans(snippet))
    ]


def generate_synthetic_examples(
    snippets: Sequence[str], count: int = NUM_EXAMPLES, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` snippets with one synthetic value inserted, each paired with the value's span if it is PII."""
    rng = random.Random(seed)
    for _ in range(count):
        words = rng.choice(snippets or [""]).split()
        insert_index = rng.randint(0, len(words))
        if rng.random() < 0.1:
            # PII tends to occur in clusters, so an adjacent token that starts or ends with a digit is a weak signal.
            words.insert(insert_index, _fill_template(rng, _ADJACENT_TOKEN_TEMPLATES))
            insert_index += rng.randint(0, 1)
        kind, cue, value = _generate_value(rng)
        phrase = (
            rng.choice(_CUE_TEMPLATES).format(
                rng.choice([cue, cue.title(), cue.upper()]), value
            )
            if cue
            else value
        )
        line_prefix = " ".join([*words[:insert_index], phrase])
        start = line_prefix.rindex(value)
        line = " ".join(
            [line_prefix + rng.choice(["", "", ".", ","]), *words[insert_index:]]
        )
        yield line, [Span(kind, start, start + len(value))] if kind else []


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, cue, value)``. ``kind`` is None for a negative example, and ``cue`` may be empty."""
    kind = rng.choice([*PII_KINDS, "secret", "secret", "phone"])
    draw = rng.random()
    pii_cue = rng.choice(PII_CUES[kind])
    non_pii_cue = rng.choice(["", rng.choice(NON_PII_CUES)])
    if draw < 0.25:
        return None, non_pii_cue, _fill_template(rng, _NON_PII_TEMPLATES)
    if kind in _AMBIGUOUS_TEMPLATES and (draw < 0.7 or kind == "birth_date"):
        value = _fill_template(rng, _AMBIGUOUS_TEMPLATES[kind])
        return (
            (kind, pii_cue, value) if rng.random() < 0.5 else (None, non_pii_cue, value)
        )
    value = (
        _generate_card_number(rng)
        if kind == "card"
        else (
            _generate_iban(rng)
            if kind == "iban"
            else _fill_template(rng, _UNAMBIGUOUS_TEMPLATES[kind])
        )
    )
    return kind, rng.choice(["", pii_cue]), value


def _fill_template(rng: random.Random, templates: Sequence[str]) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, rng.choice(templates))


def _generate_card_number(rng: random.Random) -> str:
    prefix = _fill_template(rng, ["4<d14>", "5<d14>"])
    return _format_in_groups_of_four(
        next(
            prefix + check_digit
            for check_digit in string.digits
            if passes_luhn(prefix + check_digit)
        ),
        rng.choice(" -."),
    )


def _generate_iban(rng: random.Random) -> str:
    country = _fill_template(rng, ["<u2>"])
    account = _fill_template(rng, ["<d18>", "<d20>", "<d23>", "<u4><d14>"])
    return _format_in_groups_of_four(
        f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}",
        rng.choice(["", " "]),
    )


def _format_in_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[i : i + 4] for i in range(0, len(value), 4))
