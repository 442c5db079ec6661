"""Tests for token ids against the reference tokenizer, packing patterns against known optima, and sequence round trips."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import cutting_stock, packing, queries, tokens
from tests.builders import sorted_rows
from tests.llm.builders import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!?'_-aZ7é× \u0085 　語𝒪\x1f\0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(tokens.read_tokenizer_json())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(file):
    tokenizer_json = tokens.read_tokenizer_json(
        os.path.join(os.environ["TOKENIZER_DIR"], file)
    )
    encoder = tokens.Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=600)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_ids_match()


def make_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(width, 0) for width in range(capacity + 1)])


def test_knapsack_matches_brute_force():
    candidates = [
        pattern
        for pattern in itertools.product(
            [0], *[range(8 // width + 1) for width in range(1, 9)]
        )
    ]
    feasible_patterns = np.array(
        [pattern for pattern in candidates if np.arange(9) @ pattern <= 8]
    )
    for prices in np.random.default_rng(1).uniform(-1, 1, (50, 9)) * np.arange(9):
        best_pattern = cutting_stock.solve_unbounded_knapsack(prices)
        assert best_pattern @ np.arange(
            9
        ) <= 8 and best_pattern @ prices == pytest.approx(
            (feasible_patterns @ prices).max()
        )


def test_lp_relaxation_matches_textbook_optimum():
    _, pattern_counts = cutting_stock.solve_lp_relaxation(
        make_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    )
    assert pattern_counts.sum() == pytest.approx(
        452.25, rel=cutting_stock.OPTIMALITY_GAP
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_patterns_are_optimal_on_first_fit_decreasing_worst_case(scale):
    plan = cutting_stock.plan_patterns(
        scale * make_histogram(100, {51: 6, 27: 6, 26: 6, 23: 12})
    )
    assert 9 * scale <= sum(num_bins for _, num_bins in plan) <= 9 * scale + (scale > 1)


def test_quantization_rounds_up_widths_with_least_waste():
    quantized = cutting_stock.quantize_widths(
        make_histogram(9, {1: 50, 2: 1, 4: 9, 5: 9, 8: 1}), 3
    )
    assert quantized[[1, 2, 4, 5, 8]].tolist() == [1, 5, 5, 5, 8]


def test_patterns_meet_demand_exactly():
    for demand in np.random.default_rng(2).integers(0, 40, (20, 33)) * (
        np.arange(33) > 0
    ):
        plan = cutting_stock.plan_patterns(demand)
        assert (sum(num_bins * pattern for pattern, num_bins in plan) == demand).all()
        assert all(pattern @ np.arange(33) <= 32 for pattern, _ in plan)


def expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], sequence_length: int
) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces.update(
            (doc_id, start, len(ids), ids[start : start + sequence_length].tobytes())
            for start in range(0, len(ids), sequence_length)
        )
    return pieces


def padding_fraction(packed, sequence_length: int) -> float:
    tokens_per_sequence = defaultdict(int)
    for sequence_id, offset, piece_length in sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == tokens_per_sequence[sequence_id]
        tokens_per_sequence[sequence_id] += piece_length
    assert (
        list(tokens_per_sequence) == list(range(len(tokens_per_sequence)))
        and max(tokens_per_sequence.values()) <= sequence_length
    )
    return 1 - sum(tokens_per_sequence.values()) / (
        sequence_length * len(tokens_per_sequence)
    )


def test_edge_case_documents_round_trip_through_sequences(cluster_like, tokenizer):
    rows = [
        *[(seed, generate_text(seed % 40, seed % 40)) for seed in range(200)],
        *edge_case_documents(),
    ]
    pieces = packing.tokenize_pieces(
        make_documents_df(cluster_like, rows), sequence_length=100
    )
    packed_df = packing.pack_pieces(
        pieces.withColumn("offset", pieces.start).withColumn("serial", pieces.start),
        100,
    )
    packed_table = packed_df.toArrow()
    assert Counter(
        sorted_rows(packed_table, "doc_id", "start", "doc_tokens", "ids")
    ) == expected_pieces(tokenizer, rows, 100)
    lengths = packed_table["length"].to_numpy()
    min_sequences = np.ceil(
        cutting_stock.solve_lp_relaxation(np.bincount(lengths))[1].sum()
    )
    assert padding_fraction(packed_table, 100) == pytest.approx(
        1 - lengths.sum() / (100 * min_sequences)
    )

    sequences = dict(
        sorted_rows(
            packing.assemble_sequences(packed_df, 100, pad_id=7), "sequence_id", "ids"
        )
    )
    for sequence_id, group in itertools.groupby(
        sorted_rows(packed_table, "sequence_id", "offset", "ids"), lambda row: row[0]
    ):
        content = b"".join(ids for *_, ids in group)
        assert sequences[sequence_id] == content + b"\7\0\0\0" * (
            100 - len(content) // 4
        )


@pytest.mark.parametrize(("words", "copies"), [(1100, 300), (0, 9000)])
def test_uniform_length_documents_pack_with_low_padding(
    spark, tokenizer, words, copies
):
    packed = packing.pack_documents(
        make_documents_df(spark, [(doc_id, " a" * words) for doc_id in range(copies)])
    ).toArrow()
    assert padding_fraction(packed, 2048) < 0.01 + 2048 / (copies * (words + 1))
    reassembled = defaultdict(bytes)
    for doc_id, start, length, ids in sorted_rows(
        packed, "doc_id", "start", "length", "ids"
    ):
        assert (4 * start, 4 * length) == (len(reassembled[doc_id]), len(ids))
        reassembled[doc_id] += ids
    expected_ids = np.array([*tokenizer.encode(" a" * words).ids, 1], "<u4").tobytes()
    assert reassembled == dict.fromkeys(range(copies), expected_ids)


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_pieces(make_documents_df(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="one sequence"):
        packing.pack_pieces(
            table(spark, [(1, 0, 3000)], "doc_id long, start long, length long")
        )


def test_packs_sample_documents_with_low_padding(spark, sample_tables, tokenizer):
    packed = queries.packed_pieces(spark, sample_tables).toArrow()
    texts = sorted_rows(
        queries.read_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(tokenizer, texts, 2048)
    ]
    assert sorted_rows(packed, "doc_id", "start", "doc_tokens", "ids_crc32") == expected
    assert padding_fraction(packed, 2048) < 0.01
