"""Score candidate PII spans with boosted trees and select them using thresholds calibrated on a holdout set."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from skyledger.llm.pii.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from skyledger.llm.pii.candidates import (
    PII_KINDS,
    Span,
    find_rule_based_spans,
    iter_candidate_lines,
    generate_candidate_spans,
)
from skyledger.llm.pii.features import extract_features

MAX_EXAMPLES = 100_000
TARGET_PRECISION = 0.98

_HOLDOUT_INTERVAL = 4
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Collection[Span]]],
        target_precision: float = TARGET_PRECISION,
        max_examples: int = MAX_EXAMPLES,
    ) -> SpanModel:
        """Train on the first ``max_examples`` lines, each labelled with all of its ground-truth spans.

        A quarter of the lines is held out to calibrate probabilities with Platt scaling and to select, for each
        kind, the lowest threshold of at least 0.5 at which its holdout candidates reach ``target_precision``.
        """
        rows = [
            (
                extract_features(line, generator_index, span),
                span in true_spans,
                span.kind,
                line_index % _HOLDOUT_INTERVAL == 1,
            )
            for line_index, (line, true_spans) in enumerate(
                islice(examples, max_examples)
            )
            for generator_index, span in generate_candidate_spans(line)
        ]
        if all(is_holdout for *_, is_holdout in rows):
            raise ValueError("The examples hold nothing that looks like personal data.")
        features, labels, kinds, holdout_mask = map(np.array, zip(*rows))
        trees = BoostedTrees.fit(
            features[~holdout_mask], labels[~holdout_mask], trees=60, depth=5, rate=0.3
        )
        margins, labels, kinds = (
            trees.margins(features[holdout_mask]),
            labels[holdout_mask],
            kinds[holdout_mask],
        )
        slope, offset = fit_platt_scaling(margins, labels)
        probabilities = sigmoid(slope * margins + offset)
        thresholds = {
            kind: _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in PII_KINDS
        }
        return cls(trees, slope, offset, thresholds)

    def scored(self, line: str) -> Iterator[tuple[float, Span]]:
        """Yield ``(PII probability, span)`` for each candidate span in a line."""
        candidates = generate_candidate_spans(line)
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_features(line, *candidate) for candidate in batch])
            )
            yield from zip(
                sigmoid(self.slope * margins + self.offset), [span for _, span in batch]
            )

    def spans(self, text: str) -> list[Span]:
        """Return all PII spans in a text, sorted by start offset and then by ``PII_KINDS`` order."""
        detected_spans = [
            Span(span.kind, line_offset + span.start, line_offset + span.end)
            for line_offset, line in iter_candidate_lines(text)
            for span in self._selected(line)
        ]
        return sorted(
            detected_spans,
            key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
        )

    def _selected(self, line: str) -> list[Span]:
        """Return the rule-based spans plus accepted candidates they do not fully cover, merging overlapping candidates."""
        rule_spans = find_rule_based_spans(line)
        accepted = [
            (probability, span)
            for probability, span in self.scored(line)
            if probability >= self.thresholds[span.kind]
        ]
        is_covered = bytearray(len(line) if accepted else 0)
        for span in rule_spans if accepted else ():
            is_covered[span.start : span.end] = [True] * (span.end - span.start)
        return rule_spans + _merge_overlapping_spans(
            [
                (probability, candidate)
                for probability, candidate in accepted
                if not all(is_covered[candidate.start : candidate.end])
            ]
        )


def _merge_overlapping_spans(scored_spans: list[tuple[float, Span]]) -> list[Span]:
    """Merge each chain of overlapping spans, keeping the kind of the longest and breaking ties by probability."""
    merged, best_rank = [], None
    for probability, span in sorted(
        scored_spans, key=lambda item: (item[1].start, item[1])
    ):
        rank = span.end - span.start, probability
        if merged and span.start < merged[-1].end:
            kind, start, end = merged.pop()
            span = Span(
                span.kind if rank > best_rank else kind, start, max(end, span.end)
            )
            rank = max(rank, best_rank)
        merged.append(span)
        best_rank = rank
    return merged


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        if labels[
            probabilities >= threshold
        ].sum() >= target_precision * np.count_nonzero(probabilities >= threshold):
            return float(threshold)
    return 1.0
