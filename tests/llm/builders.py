"""Helpers for building small synthetic text corpora."""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "_salt copy fingerprint html key lot name node offset perplexity row seat size start version".split()

_SYLLABLES = "ka lo mi ne ru sa ti vo é ñu".split()
_WORDS = [
    "".join(parts)
    for count in (1, 2, 3, 4)
    for parts in itertools.product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(_WORDS) + 1))
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate one line of Zipf-distributed words. Texts with different seeds share only short n-grams."""
    return " ".join(
        random.Random(str(seed)).choices(
            _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def replace_words(text: str, *positions: int) -> str:
    words = text.split(" ")
    return " ".join(
        f"edit{index}" if index in positions else word
        for index, word in enumerate(words)
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with an extra string column for each conflicting name not already in the schema."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, very long, non-BMP, tied and duplicate rows, with ids from 900 and one null id."""
    duplicate_row = (906, generate_text("twice", 60), "en", "web")
    return [
        (900, None, "en", "web"),
        (901, "", None, None),
        (902, " \t\n ", "en", "web"),
        (
            903,
            "\n".join(generate_text(("long", line), 400) for line in range(100)),
            "en",
            "web",
        ),
        (904, "𝒪ne WORD", None, "web"),
        (905, generate_text("twice", 60), "en", None),
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless", 40), "en", "web"),
    ]


def reference_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Label each node with its connected component using brute-force pairwise comparison."""
    labels = {node: node for node in nodes}
    for left, right in itertools.combinations(labels, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            old_label, new_label = labels[right], labels[left]
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return labels
