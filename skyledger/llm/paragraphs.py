"""Deduplicate paragraphs with MinHash LSH, and remove duplicate passages within paragraphs.

A paragraph is a long line of text or a run of short lines. Distinct paragraphs are hashed into LSH bands,
collisions are verified by exact Jaccard similarity, and the first occurrence in each connected component
is kept. A paragraph with too few words for a shingle matches only exact duplicates.

Whole documents are also compared: short ones in the same way, and longer ones by exact hash.

A passage pasted into otherwise different paragraphs does not make them similar. Every window of
``passage_words`` is therefore also fingerprinted with a single-row band: its minimum long-shingle hash, which
adjacent windows usually share (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). These anchors
may not reach a passage's boundaries, so matches are extended word by word against the first occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import linking, shingles
from skyledger.llm.batches import (
    map_rows,
    map_slices,
    lengths_to_offsets,
    text_or_empty,
)
from skyledger.operators.components import connected_components
from skyledger.session import checkpoint

_WORD_PATTERN = re.compile(r"\S+")
# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SKETCH_SCHEMA = """
    doc_id long, version int, starts array<int>, sizes array<int>, nodes array<long>, bands array<array<long>>,
    anchors array<int>, anchor_keys array<long>
"""
_RESULT_SCHEMA = """
    doc_id long, text string, has_repeats boolean, removed_chars long,
    removed array<struct<start: long, end: long, kept_in: long>>
"""


@dataclass(frozen=True)
class DedupSettings:
    """Duplicate detection thresholds and limits on how much data a task compares at once."""

    shingle_words: int = 5
    threshold: float = 0.8
    # LSH bands are tuned to reach this recall for pairs at the threshold, using at most ``hashes`` hash functions.
    recall: float = 0.999
    hashes: int = 64
    # Consecutive shorter lines form one paragraph. An isolated one, such as a heading, can legitimately repeat and is skipped.
    least_words: int = 20
    # Two documents that share a run of passage_words always share an anchor of anchor_words.
    passage_words: int = 50
    anchor_words: int = 32
    slice_members: int = 1024
    slice_words: int = 250_000
    # A document with fewer words is too short for passage matching, so it is removed entirely even as a near-duplicate.
    short_document_words: int = 50

    def __post_init__(self) -> None:
        if (
            not 0 < self.shingle_words <= self.least_words
            or not 0 < self.anchor_words <= self.passage_words
        ):
            raise ValueError(
                "A shingle must fit into a paragraph, and an anchor into a passage."
            )

    @property
    def margin_words(self) -> int:
        """Maximum number of words at either end of a shared passage that its anchors can leave uncovered."""
        return self.passage_words - self.anchor_words


class _Paragraph(NamedTuple):
    start: int
    words: list[str]
    is_document: bool = False

    @property
    def node(self) -> int:
        return xxhash.xxh3_64_intdigest(
            " ".join(self.words).encode(), self.is_document
        ) - (1 << 63)


def deduplicate_passages(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing paragraphs and passages that occur earlier in the corpus.

    Earlier means in a document with a lower id or, for paragraphs, at an earlier position in the same document.
    Case and whitespace are ignored. ``removed`` lists the removed code-point spans of the original text, each
    with the id of a document that contains the first occurrence, and ``removed_chars`` is their total length.
    ``has_repeats`` is also true for documents that retain content removed from others.

    Null text becomes an empty string, and text without duplicates is unchanged regardless of length. Rows with the
    same id are not duplicates of each other, rows with a null id are not deduplicated, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).withColumn(
        "version", F.hash("text")
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL").select(
        "doc_id", "version", "text"
    )
    banding = shingles.LshBanding.tuned(
        settings.threshold, settings.recall, settings.hashes
    )
    sketches = checkpoint(
        map_slices(
            texts_with_id,
            _SKETCH_SCHEMA,
            lambda *columns: _sketch_documents(*columns, settings, banding),
        )
    )

    duplicates = _find_duplicate_paragraphs(
        sketches, texts_with_id, settings
    ).unionByName(
        _find_duplicate_passages(sketches, texts_with_id, settings),
        allowMissingColumns=True,
    )
    repeats_agg = F.collect_set(
        F.struct("start", "size", "kept_in", "component", "before", "after")
    ).alias("repeats")
    duplicates_by_doc = checkpoint(duplicates.groupBy(*_DOCUMENT_KEYS).agg(repeats_agg))
    annotated = texts.join(duplicates_by_doc, _DOCUMENT_KEYS, "left").select(
        "doc_id", "text", "repeats"
    )
    return map_rows(annotated, _RESULT_SCHEMA, _remove_duplicate_spans)


def _tokenize_lines(text: str) -> list[list[str]]:
    return [line.split() for line in text.lower().split("\n")]


def _split_paragraphs(
    lines: list[list[str]], settings: DedupSettings, start: int = 0
) -> Iterator[_Paragraph]:
    """Yield the whole document, at word offset ``start``, then its paragraphs. Blank lines do not end a run of short lines."""
    if any(lines):
        yield _Paragraph(start, list(chain.from_iterable(lines)), is_document=True)
    for is_long, group in groupby(
        filter(None, lines), lambda line: len(line) >= settings.least_words
    ):
        run = list(group)
        for words in run if is_long else [list(chain.from_iterable(run))]:
            if is_long or len(run) > 1:
                yield _Paragraph(start, words)
            start += len(words)


def _sketch_documents(
    ids: pa.Array,
    versions: pa.Array,
    texts: pa.Array,
    settings: DedupSettings,
    banding: shingles.LshBanding,
) -> list:
    """Compute each document's paragraph sketches and anchors. Positions are word offsets within the document."""
    documents = [_tokenize_lines(text) for text in texts.to_pylist()]
    lines = [line for document in documents for line in document]
    word_hashes = shingles.hash_words(lines)
    line_offsets = lengths_to_offsets(np.fromiter(map(len, lines), np.int64))
    doc_offsets = line_offsets[
        lengths_to_offsets(np.fromiter(map(len, documents), np.int64))
    ]

    def group_by_document(
        positions: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> list[pa.Array]:
        list_offsets = np.searchsorted(positions, doc_offsets)
        relative_positions = positions - np.repeat(
            doc_offsets[:-1], np.diff(list_offsets)
        )
        return [
            pa.ListArray.from_arrays(list_offsets, column)
            for column in (relative_positions, *columns)
        ]

    paragraphs = [
        para
        for doc, offset in zip(documents, doc_offsets.tolist())
        for para in _split_paragraphs(doc, settings, offset)
    ]
    starts = np.fromiter((para.start for para in paragraphs), np.int64)
    sizes = np.fromiter((len(para.words) for para in paragraphs), np.int64)
    nodes = np.fromiter((para.node for para in paragraphs), np.int64)
    is_document = np.fromiter((para.is_document for para in paragraphs), bool)

    is_banded = (sizes >= settings.shingle_words) & (
        ~is_document | (sizes < settings.short_document_words)
    )
    shingle_counts = sizes[is_banded] - settings.shingle_words + 1
    shingle_hashes = shingles.hash_shingles(word_hashes, settings.shingle_words)[
        shingles.expand_ranges(starts[is_banded], shingle_counts)
    ]
    # Whole documents use separate band keys; otherwise a document could match its own longest line as a duplicate.
    band_keys = banding.keys(shingle_hashes, shingle_counts)
    band_keys[is_document[is_banded]] ^= -1
    bands = pa.ListArray.from_arrays(
        lengths_to_offsets(is_banded * banding.bands), band_keys.ravel()
    )

    window_starts = shingles.expand_ranges(
        doc_offsets[:-1],
        np.maximum(np.diff(doc_offsets) - settings.passage_words + 1, 0),
    )
    keys = shingles.hash_shingles(word_hashes, settings.anchor_words)
    anchors = shingles.find_window_minima(
        keys, window_starts, settings.margin_words + 1
    )
    anchor_keys = keys[anchors].view(np.int64)
    return [
        ids,
        versions,
        *group_by_document(starts, sizes, nodes, bands),
        *group_by_document(anchors, anchor_keys),
    ]


def _find_duplicate_paragraphs(
    sketches: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return all occurrences of components that occur more than once, with each component's first document."""
    paragraph_columns = F.inline(
        F.arrays_zip("starts", "sizes", "nodes", "bands")
    ).alias("start", "size", "node", "bands")
    occurrences = sketches.select(*_DOCUMENT_KEYS, paragraph_columns)
    aggregations = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    nodes = checkpoint(occurrences.groupBy("node", "size", "bands").agg(*aggregations))

    components = connected_components(_build_similarity_edges(nodes, texts, settings))
    clustered = (
        nodes.drop("size", "bands")
        .join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
    )
    clustered = checkpoint(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    first_docs = clustered.groupBy("component").agg(F.min("doc_id").alias("kept_in"))
    duplicate_nodes = linking.adaptive_skew_join(
        clustered.select("node", "component"), first_docs, "component"
    )
    return occurrences.drop("bands").join(duplicate_nodes, "node").drop("node")


def _build_similarity_edges(
    nodes: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    # A paragraph with many exact duplicates is likely the source of its near-duplicates.
    band_keys = nodes.select(
        F.explode("bands").alias("key"),
        "node",
        (F.col("copies") > 2).alias("is_common"),
    )
    members = checkpoint(linking.collision_groups(band_keys, F.col("is_common")))

    def extract_paragraphs(text: str, node_ids: list[int]) -> Iterator[tuple[int, str]]:
        words_by_node = {
            para.node: para.words
            for para in _split_paragraphs(_tokenize_lines(text), settings)
        }
        return (
            (node, " ".join(words_by_node[node]))
            for node in node_ids
            if node in words_by_node
        )

    def find_similar(paragraphs: list[str]) -> np.ndarray:
        return shingles.find_similar_pairs(
            [para.split() for para in paragraphs],
            settings.shingle_words,
            settings.threshold,
        )

    candidates = nodes.select("node", "doc_id").join(members, "node", "left_semi")
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list("node").alias("wanted")
    )
    source_docs = texts.join(candidates_by_doc, "doc_id").dropDuplicates(_DOCUMENT_KEYS)
    paragraphs = checkpoint(
        map_rows(
            source_docs.select("text", "wanted"),
            "node long, payload string",
            extract_paragraphs,
        )
    )
    slice_share = F.least(
        F.greatest(
            F.col("size") / settings.slice_words, F.lit(1 / settings.slice_members)
        ),
        F.lit(1),
    )
    return linking.build_group_edges(
        members.join(nodes.select("node", slice_share.alias("share")), "node"),
        paragraphs,
        find_similar,
    )


def _find_duplicate_passages(
    sketches: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return runs of anchors that occur in earlier documents, plus their boundary anchors with the context found there.

    A document that has the first occurrence of any shared anchors gets a row for one of them, which is not removed.
    """
    shared_anchors = checkpoint(
        _merge_anchors_into_runs(_find_shared_anchors(sketches), settings)
    )
    sides = shared_anchors.select(
        *_DOCUMENT_KEYS,
        F.posexplode(F.array("opening", "closing")).alias("side", "anchors"),
    )
    boundaries = sides.select(*_DOCUMENT_KEYS, "side", F.inline("anchors"))
    originals = shared_anchors.select(*_DOCUMENT_KEYS, F.inline("own")).join(
        boundaries.select("key").distinct(), "key"
    )
    outward_context = {
        name: F.when(F.col("side") == side, F.col(name))
        for side, name in enumerate(("before", "after"))
    }
    boundaries = (
        boundaries.join(
            checkpoint(_get_anchor_context(originals, texts, settings)), "key"
        )
        .withColumns(outward_context)
        .drop("side")
    )

    retained = shared_anchors.select(*_DOCUMENT_KEYS, F.inline(F.slice("own", 1, 1)))
    anchors = boundaries.unionByName(retained, allowMissingColumns=True).withColumn(
        "size", F.lit(settings.anchor_words)
    )
    return anchors.drop("key").unionByName(
        shared_anchors.select(*_DOCUMENT_KEYS, F.inline("runs")),
        allowMissingColumns=True,
    )


def _find_shared_anchors(sketches: DataFrame) -> DataFrame:
    """Collect each document's shared anchors by position: in ``own`` if it has the first occurrence, otherwise in ``later``."""

    def collect_anchors(condition: str) -> Column:
        return F.sort_array(
            F.collect_set(
                F.when(F.expr(condition), F.struct("start", "key", "kept_in"))
            )
        )

    anchors = sketches.select(
        *_DOCUMENT_KEYS,
        F.inline(F.arrays_zip("anchors", "anchor_keys")).alias("start", "key"),
    )
    doc_id_ranges = anchors.groupBy("key").agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
    )
    shared_anchors = linking.adaptive_skew_join(
        anchors, doc_id_ranges.filter("kept_in < last").drop("last"), "key"
    )
    own = collect_anchors("kept_in = doc_id").alias("own")
    later = collect_anchors("kept_in < doc_id").alias("later")
    return shared_anchors.groupBy(*_DOCUMENT_KEYS).agg(own, later)


def _merge_anchors_into_runs(
    shared_anchors: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Replace the ``later`` anchors with the ``runs`` they cover and each run's ``opening`` and ``closing`` anchors."""

    def get_start(idx: Column) -> Column:
        return F.get("later", idx).start

    def get_boundary_indices(step: int) -> Column:
        def is_boundary(idx: Column) -> Column:
            return F.coalesce(
                F.abs(get_start(idx + step) - get_start(idx)) > settings.anchor_words,
                F.lit(True),
            )

        return F.filter(F.transform("later", lambda _, idx: idx), is_boundary)

    # The outermost anchor may match a document that contains less of the passage, so include its neighbours too.
    def get_boundary_anchors(step: int) -> Column:
        def get_indices_within_margin(idx: Column) -> Column:
            inward_indices = F.sequence(idx, idx - step * settings.margin_words)
            return F.filter(
                inward_indices,
                lambda other: F.abs(get_start(other) - get_start(idx))
                < settings.margin_words,
            )

        return F.transform(
            F.flatten(
                F.transform(get_boundary_indices(step), get_indices_within_margin)
            ),
            lambda idx: F.get("later", idx),
        )

    def build_run(first: Column, last: Column) -> Column:
        size = get_start(last) + settings.anchor_words - get_start(first)
        return F.struct(
            get_start(first).alias("start"),
            size.alias("size"),
            F.get("later", first).kept_in.alias("kept_in"),
        )

    runs = F.zip_with(
        get_boundary_indices(-1), get_boundary_indices(1), build_run
    ).alias("runs")
    return shared_anchors.select(
        *_DOCUMENT_KEYS,
        "own",
        runs,
        get_boundary_anchors(-1).alias("opening"),
        get_boundary_anchors(1).alias("closing"),
    )


def _get_anchor_context(
    anchors: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return the words ``before`` and ``after`` the first occurrence of each ``key`` in ``anchors``."""
    margin = settings.margin_words

    def extract_context(
        text: str, doc_anchors: list[dict]
    ) -> Iterator[tuple[int, str, str]]:
        words = text.lower().split()
        for key, start in {
            anchor["key"]: anchor["start"] for anchor in doc_anchors
        }.items():
            end = start + settings.anchor_words
            yield key, " ".join(words[max(start - margin, 0) : start]), " ".join(
                words[end : end + margin]
            )

    anchors_desc = F.sort_array(
        F.collect_list(F.struct("start", "key")), asc=False
    ).alias("wanted")
    source_docs = texts.join(
        anchors.groupBy(*_DOCUMENT_KEYS).agg(anchors_desc), _DOCUMENT_KEYS
    ).dropDuplicates(_DOCUMENT_KEYS)
    return map_rows(
        source_docs.select("text", "wanted"),
        "key long, before string, after string",
        extract_context,
    )


def _select_duplicates_to_remove(
    doc_id: int | None, repeats: list[dict]
) -> Iterator[dict]:
    seen_components = set()
    for duplicate in sorted(
        repeats, key=lambda duplicate: (duplicate["start"], duplicate["kept_in"])
    ):
        if duplicate["kept_in"] == doc_id and (
            duplicate["component"] is None
            or duplicate["component"] not in seen_components
        ):
            seen_components.add(duplicate["component"])
        else:
            yield duplicate


def _extend_match(
    duplicate: dict, text: str, word_spans: list[tuple[int, int]]
) -> list[int]:
    """Extend a duplicate over matching context words. Return its start and exclusive end word offsets and ``kept_in``."""

    def count_matching_words(context: list[str], positions: range) -> int:
        matches = (
            word == text[slice(*word_spans[idx])].lower()
            for word, idx in zip(context, positions)
        )
        return sum(takewhile(bool, matches))

    start = duplicate["start"]
    end = duplicate["start"] + duplicate["size"]
    num_before = count_matching_words(
        (duplicate["before"] or "").split()[::-1], range(start - 1, -1, -1)
    )
    num_after = count_matching_words(
        (duplicate["after"] or "").split(), range(end, len(word_spans))
    )
    return [start - num_before, end + num_after, duplicate["kept_in"]]


def _remove_duplicate_spans(
    doc_id: int | None, text: str, repeats: list[dict] | None
) -> list[tuple]:
    to_remove = list(_select_duplicates_to_remove(doc_id, repeats or []))
    if not to_remove:
        return [(doc_id, text, bool(repeats), 0, [])]

    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    runs = []
    for run in sorted(
        _extend_match(duplicate, text, word_spans) for duplicate in to_remove
    ):
        if runs and run[0] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], run[1])
        else:
            runs.append(run)
    spans = [
        (word_spans[start_word][0], word_spans[end_word - 1][1], kept_in)
        for start_word, end_word, kept_in in runs
    ]
    boundaries = [
        0,
        *(boundary for start, end, _ in spans for boundary in (start, end)),
        len(text),
    ]
    parts, prev_end = [], 0
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if segment := text[start:end].strip():
            segment_start = text.index(segment[0], start)
            parts += ["\n" if "\n" in text[prev_end:segment_start] else " ", segment]
            prev_end = segment_start + len(segment)
    return [
        (
            doc_id,
            "".join(parts[1:]),
            True,
            sum(end - start for start, end, _ in spans),
            spans,
        )
    ]
