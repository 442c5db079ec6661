"""Test paragraph deduplication against an all-pairs reference, and passage removal at any offset."""

from __future__ import annotations

import functools
import random
from collections.abc import Callable

import pytest

from skyledger.llm import queries
from skyledger.llm.paragraphs import DedupSettings, deduplicate_passages
from skyledger.llm.shingles import LshBanding
from tests.builders import sorted_rows
from tests.llm.builders import (
    reference_components,
    make_documents_df,
    replace_words,
    edge_case_documents,
    generate_text,
)

UNREACHABLE_PASSAGE_LENGTH = 10**6


@functools.cache
def shingle_set(line: str, length: int = 5) -> frozenset[tuple]:
    words = line.lower().split()
    return frozenset(
        tuple(words[i : i + length]) for i in range(len(words) - length + 1)
    )


def are_similar(one: str, other: str) -> bool:
    return 5 * len(shingle_set(one) & shingle_set(other)) >= 4 * len(
        shingle_set(one) | shingle_set(other)
    )


def reference_split_blocks(text: str) -> list[str]:
    blocks, prev_is_short = [], False
    for line in text.split("\n"):
        is_short = len(line.split()) < 20
        blocks.append(f"{blocks.pop()}\n{line}" if is_short and prev_is_short else line)
        prev_is_short = is_short
    return blocks


def reference_deduplicate(texts: list[str]) -> list[str]:
    def make_first_occurrence_filter(items: set[str]) -> Callable[[str], bool]:
        labels = reference_components(items, are_similar)
        seen = set()
        return (
            lambda item: item not in labels
            or labels[item] not in seen
            and not seen.add(labels[item])
        )

    blocks = {block for text in texts for block in reference_split_blocks(text)}
    is_first_block = make_first_occurrence_filter(
        {block for block in blocks if "\n" in block or len(block.split()) >= 20}
    )
    is_first_text = make_first_occurrence_filter(
        {text for text in texts if len(text.split()) < 50}
    )
    deduplicated = [
        "\n".join(filter(is_first_block, reference_split_blocks(text)))
        for text in texts
    ]
    return [
        deduplicated[i] if is_first_text(text) and text not in texts[:i] else ""
        for i, text in enumerate(texts)
    ]


def make_multiline_text(prefix: str, *word_counts: int) -> str:
    return "\n".join(
        " ".join(f"{prefix}{line}x{i}" for i in range(count))
        for line, count in enumerate(word_counts)
    )


def test_lsh_banding_is_tuned_to_target_recall():
    banding = LshBanding.tuned(0.8, 0.999, 64)
    assert (
        banding == LshBanding(bands=14, rows=4) and banding.collision_chance(0.2) < 0.03
    )
    with pytest.raises(ValueError):
        LshBanding.tuned(0.1, 0.999, 8)


@pytest.mark.parametrize("slice_members", [1024, 16])
def test_paragraph_dedup_matches_all_pairs_reference_for_any_slice_size(
    cluster_like, slice_members
):
    rng = random.Random(1)
    common_paragraphs = [generate_text(seed, 120) for seed in range(3)]

    def make_paragraph() -> str:
        if rng.random() < 0.4:
            return replace_words(
                rng.choice(common_paragraphs),
                *rng.sample(range(120), rng.randint(0, 4)),
            )
        return rng.choice(["A short heading", generate_text(rng.random(), 40)])

    texts = ["\n".join(make_paragraph() for _ in range(4)) for _ in range(150)]
    settings = DedupSettings(
        passage_words=UNREACHABLE_PASSAGE_LENGTH, slice_members=slice_members
    )
    result_df = deduplicate_passages(
        make_documents_df(cluster_like, enumerate(texts)), settings
    )
    assert sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(reference_deduplicate(texts))
    )


def test_similarity_threshold_is_inclusive_and_matches_are_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:count]) for count in (104, 84, 68, 55)]
    assert (
        are_similar(*texts[:2])
        and are_similar(*texts[1:3])
        and not are_similar(texts[0], texts[2])
    )
    result_df = deduplicate_passages(
        make_documents_df(spark, enumerate(texts)),
        DedupSettings(passage_words=UNREACHABLE_PASSAGE_LENGTH),
    )
    assert sorted_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, ""),
        (2, ""),
        (3, texts[3]),
    ]


def test_removes_duplicate_short_line_blocks_and_keeps_isolated_short_lines(spark):
    verse = make_multiline_text("verse", *[10] * 6)
    note = make_multiline_text("note", 4, 30, 6)
    footer = make_multiline_text("footer", 3, 0, 4)
    exact_texts = [
        make_multiline_text(f"e{i}x", *word_counts)
        for i, word_counts in enumerate([(11, 10, 11), (3, 40), (5,), (2, 2), (1,)])
    ]
    exact_texts.append("again " * 200 + "\nThe end")
    shared, body_a, body_b = (
        make_multiline_text(prefix, 22) for prefix in ("shared", "one", "other")
    )
    # Each case is (earlier text, later text, later text after deduplication).
    cases = [
        *[(text, text.upper(), "") for text in exact_texts],
        (verse, verse.replace("verse3x0", "changed"), ""),
        (note, note.replace("note2x5", "changed").replace("\n", " "), ""),
        (f"{body_a}\n{footer}", f"{body_b}\n{footer}", body_b),
        (
            f"{shared}\n{make_multiline_text('a', 15)}",
            f"{shared}\n{make_multiline_text('b', 15)}",
            make_multiline_text("b", 15),
        ),
    ]
    unique_texts = [
        *[f"A short heading\n{make_multiline_text(prefix, 40)}" for prefix in "uv"],
        "good morning",
        "good evening",
    ]
    earlier, later, deduplicated = zip(*cases)
    result_df = deduplicate_passages(
        make_documents_df(spark, enumerate([*earlier, *later, *unique_texts]))
    )
    expected = [(text, True) for text in earlier + deduplicated] + [
        (text, False) for text in unique_texts
    ]
    assert [
        row[1:] for row in sorted_rows(result_df, "doc_id", "text", "has_repeats")
    ] == expected


def test_removes_entire_fifty_word_duplicate_passage_at_any_offset(spark):
    def make_unique_text(seed: str) -> str:
        return " ".join(
            f"{seed}x{i}" for i in range(random.Random(seed).randrange(80, 140))
        )

    passages = [generate_text(("passage", seed), 50) for seed in range(40)]
    occurrences = [
        *passages,
        *[passage.upper().replace(" ", "\n", 3) for passage in passages],
    ]
    texts = [
        f"{make_unique_text(f'a{i}')} {passage} {make_unique_text(f'b{i}')}"
        for i, passage in enumerate(occurrences)
    ]
    for row in deduplicate_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        original = texts[row.doc_id]
        if row.doc_id < 40:
            assert (row.text, row.has_repeats, row.removed) == (original, True, [])
        else:
            [(start, end, canonical_doc_id)] = row.removed
            assert (
                canonical_doc_id == row.doc_id - 40
                and original[start:end] == occurrences[row.doc_id]
            )
            assert row.removed_chars == end - start
            assert row.text.split() == original[:start].split() + original[end:].split()


def test_removes_exact_spans_for_leading_trailing_partial_and_multiple_matches(
    cluster_like,
):
    def make_words(prefix: str, *range_args: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(*range_args))

    def make_segments(i: int) -> list[str]:
        return [
            make_words("p", i, 60 + 2 * i),
            make_words(f"own{i}x", 90),
            make_words("p", 3 * i, 200),
            f"end{i}",
        ]

    texts = [
        f"{make_words('p', 200)} {make_words('first', 150)}",
        *[" ".join(make_segments(i)[: 3 + i % 2]) for i in range(30)],
    ]
    deduplicated = [" ".join(make_segments(i)[1 : 3 + i % 2 : 2]) for i in range(30)]
    result_df = deduplicate_passages(
        make_documents_df(cluster_like, [(0, texts[0]), *enumerate(texts)])
    )
    assert sorted_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        *enumerate([texts[0], *deduplicated]),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    line = generate_text("within", 25)
    rows = [
        (1, f"  top\n{line}\nmiddle\n{line}\nend"),
        *edge_case_documents(),
        (None, line),
    ]
    changed_texts = {1: f"top\n{line}\nmiddle\nend", 906: ""}
    expected = [(row[0], changed_texts.get(row[0], row[1] or "")) for row in rows]
    actual = sorted_rows(
        deduplicate_passages(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert deduplicate_passages(make_documents_df(spark, [])).count() == 0
    assert deduplicate_passages(make_documents_df(spark, [(1, None)])).count() == 1


def test_sample_documents_keep_unique_text_and_drop_long_duplicates(
    spark, sample_tables
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.texts_without_repeats(spark, sample_tables).collect()
    }
    seen_short_shingles = set()
    seen_long_shingles = set()
    seen_texts = {}
    for doc_id, text in sorted_rows(
        queries.read_table(spark, sample_tables, "documents"), "doc_id", "text"
    ):
        short_shingles, long_shingles = (
            set(map(hash, shingle_set.__wrapped__(text, length))) for length in (10, 50)
        )
        if long_shingles & seen_long_shingles:
            assert rows_by_id[doc_id].removed_chars
        if text.strip() and text in seen_texts.values():
            assert rows_by_id[doc_id].text == ""
        elif not short_shingles & seen_short_shingles and len(short_shingles) == max(
            len(text.split()) - 9, 0
        ):
            multiline_blocks = [
                block for block in reference_split_blocks(text) if "\n" in block
            ]
            duplicate_blocks = [
                block
                for block in multiline_blocks
                if any(
                    block in seen and block in reference_split_blocks(seen)
                    for seen in seen_texts.values()
                )
            ]
            assert rows_by_id[doc_id].removed_chars == sum(map(len, duplicate_blocks))
        seen_short_shingles |= short_shingles
        seen_long_shingles |= long_shingles
        seen_texts[doc_id] = text
