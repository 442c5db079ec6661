"""Detect and redact PII in a DataFrame of documents. Rows are processed independently, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_rows, map_values, text_or_empty
from skyledger.llm.pii import examples
from skyledger.llm.pii.candidates import Span, find_rule_based_spans
from skyledger.llm.pii.model import SpanModel

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, is_certain: boolean>>"
)


def train_span_model(
    docs: DataFrame, num_snippets: int = examples.NUM_SNIPPETS, seed: int = 0
) -> SpanModel:
    """Train a model on synthetic values inserted into up to ``num_snippets`` document snippets. ``docs`` may be empty."""
    return SpanModel.fit(
        examples.generate_synthetic_examples(
            examples.sample_corpus_snippets(docs, num_snippets, seed), seed=seed
        )
    )


def detect_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row. ``is_certain`` flags the rule-based spans.

    Texts are never truncated, and a null or empty text has no spans. Spans with the same start offset are
    ordered by kind. IDs may be null or duplicated, other columns are ignored, and empty input gives empty output.
    """

    def detect_in_row(doc_id: int | None, text: str) -> list[tuple]:
        spans = model.spans(text)
        rule_spans = set(find_rule_based_spans(text)) if spans else ()
        return [(doc_id, [(*span, span in rule_spans) for span in spans])]

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()),
        f"doc_id long, spans {_SPANS_SCHEMA}",
        detect_in_row,
    )


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Mask the spans that ``detect_pii_spans`` finds in ``text``, and update ``n_chars`` if that column exists.

    All rows and other columns are preserved. A text that is null or contains no PII is left unchanged.
    """

    def redact_or_none(text: str) -> str | None:
        return mask_spans(text, spans) if (spans := model.spans(text)) else None

    masked_df = docs.select(
        F.struct("*").alias("row"),
        map_values(text_or_empty(), "string", redact_or_none).alias("masked"),
    )
    redacted_row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.coalesce(F.length("masked"), "row.n_chars")
        )
    return masked_df.select(redacted_row.alias("row")).select("row.*")


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
