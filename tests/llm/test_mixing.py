"""Tests for Sainte-Lague apportionment against a sequential reference, and for source mixes against their targets."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import mixing, queries
from tests.builders import sorted_rows
from tests.llm.builders import make_documents_df, edge_case_documents, generate_text

SOURCE_WEIGHTS = {"web": 1, "books": 2, "rare": 5, None: 1}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus() -> list[tuple]:
    sources = ["web"] * 300 + ["books"] * 300 + ["rare"] * 4 + ["unwanted"] * 20
    return [
        *[
            (seed, generate_text(seed, seed % 190), "en", source)
            for seed, source in enumerate(sources)
        ],
        *edge_case_documents(),
    ]


@given(st.lists(st.integers(0, 50), max_size=6).filter(any), st.integers(0, 200))
def test_sainte_lague_matches_sequential_allocation(weights, total):
    expected = [0] * len(weights)
    for _ in range(total):
        expected[
            max(
                range(len(weights)),
                key=lambda i: Fraction(weights[i], 2 * expected[i] + 1),
            )
        ] += 1
    assert mixing.allocate_sainte_lague(weights, total) == expected


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert mixing.allocate_capped_targets(
        Fraction(120), [1, 2, 3, 0], [999, 42, 30, 999]
    ) == [48, 42, 30, 0]
    assert mixing.allocate_capped_targets(Fraction(120), [1, 1], [10, 0]) == [10, 0]


def test_sources_reach_targets_across_many_shards(cluster_like):
    docs = make_documents_df(cluster_like, make_corpus())
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, shard_words=3000).toArrow()
    assert Counter(sorted_rows(plan, "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in make_corpus()
    )
    sampled_words, source_sizes = Counter(), Counter()
    for source, size, num_sampled in sorted_rows(plan, "source", "size", "taken"):
        assert 0 <= num_sampled <= 3 * size
        sampled_words[source] += num_sampled
        source_sizes[source] += size

    remaining_budget = (
        source_sizes.total() - 3 * source_sizes["rare"] - 3 * source_sizes[None]
    )
    targets = {
        "rare": 3 * source_sizes["rare"],
        None: 3 * source_sizes[None],
        "web": remaining_budget / 3,
        "books": 2 * remaining_budget / 3,
        "unwanted": 0,
    }
    assert dict(sorted_rows(plan, "source", "target")) == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, rel=0.001)

    repartitioned_plan = mixing.plan_mix(
        docs.repartition(5), SOURCE_WEIGHTS, shard_words=3000
    )
    reseeded_plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, shard_words=3000, seed=1)
    assert (
        sorted_rows(repartitioned_plan, "doc_id", "taken")
        == sorted_rows(plan, "doc_id", "taken")
        != sorted_rows(reseeded_plan, "doc_id", "taken")
    )


def test_mixed_documents_contain_exactly_the_planned_words(spark):
    docs = make_documents_df(spark, make_corpus())
    words_by_doc = {row[0]: split_words(row[1]) for row in make_corpus()}
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS).collect()
    expected = Counter(
        (row.doc_id, *words_by_doc[row.doc_id][start:end])
        for row in plan
        for start, end in row.ranges
    )
    mixed = mixing.mix_documents(docs, SOURCE_WEIGHTS).collect()
    assert list(mixed[0].asDict()) == docs.columns
    assert Counter((row.doc_id, *split_words(row.text)) for row in mixed) == expected
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert (
        0
        < sum(split_words(row.text) != words_by_doc[row.doc_id] for row in mixed)
        <= 2 * len(SOURCE_WEIGHTS)
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        mixing.mix_documents(make_documents_df(spark, []), SOURCE_WEIGHTS).count() == 0
    )
    assert sorted_rows(
        mixing.plan_mix(make_documents_df(spark, [(1, None)]), SOURCE_WEIGHTS),
        "size",
        "target",
        "taken",
    ) == [(0, 0, 0)]


def test_source_mix_reaches_targets_on_sample_documents(spark, sample_tables):
    plan = queries.source_mix(spark, sample_tables)
    totals = sorted_rows(plan.groupBy("source", "source_size", "target").sum("taken"))
    assert sum(row[2] for row in totals) == pytest.approx(sum(row[1] for row in totals))
    assert all(
        num_sampled == pytest.approx(target, rel=0.005)
        for _, _, target, num_sampled in totals
    )
    assert totals[1][2] == pytest.approx(2 * totals[0][2])
