"""Test pruned top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries, topk
from tests.builders import assert_same_rows, sorted_rows
from tests.llm.builders import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(
    vectors: list[tuple], query_vectors: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(query_vectors):
        candidates = [
            row for row in vectors if not (exclude_self and row[0] == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, values)), vec_id)
            for vec_id, values in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def make_clustered_vectors(count: int, norm_sigma: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(12, 8))[rng.integers(12, size=count)] + rng.normal(
        scale=0.05, size=(count, 8)
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return np.round(100 * directions * rng.lognormal(sigma=norm_sigma, size=(count, 1)))


@pytest.mark.parametrize(
    ("spread_of_lengths", "exclude_self"), [(0.0, True), (1.0, False)]
)
def test_matches_brute_force_across_bands_buckets_and_blocks(
    cluster_like, spread_of_lengths, exclude_self
):
    values = make_clustered_vectors(600, spread_of_lengths)
    values[400:] = values[7]
    values[::50] = 0
    vectors = list(enumerate(values.tolist()))
    vectors_df = table(cluster_like, vectors, VECTORS_SCHEMA)
    queries_df = table(cluster_like, vectors[::7], VECTORS_SCHEMA)
    result_df = topk.top_k_inner_products(
        vectors_df,
        queries_df,
        5,
        exclude_self,
        band_vectors=128,
        bucket_vectors=16,
        block_queries=32,
    )
    assert sorted_rows(result_df) == reference_top_k(
        vectors, vectors[::7], 5, exclude_self
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 1.0])
def test_prunes_most_candidates_by_coordinates_or_norm(spread_of_lengths):
    values = make_clustered_vectors(4000, spread_of_lengths)
    band = pa.table(
        {
            "vec_id": range(4000),
            "embedding": list(values),
            "norm": np.linalg.norm(values, axis=1),
        }
    )
    query_table = band[:50].append_column("to_beat", [[-math.inf] * 50])
    with mock.patch.object(
        topk._TopKAccumulator,
        "verify",
        autospec=True,
        side_effect=topk._TopKAccumulator.verify,
    ) as verify_spy:
        topk._search_band(query_table, band, 3, True, 128)
    assert (
        sum(
            len(call.args[1]) * len(call.args[2].ids)
            for call in verify_spy.call_args_list
        )
        < 0.25 * 50 * 4000
    )


def test_handles_invalid_vectors_duplicate_ids_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (4, [1.0, 2.0, 9.0]),
        (5, [1.0, 2.0]),
    ]
    invalid_rows = [
        (1, [1.0, 2.0]),
        (5, [8.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [math.inf]),
        (None, [1.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    assert sorted_rows(
        topk.top_k_inner_products(vectors_df, vectors_df, 9, True, band_vectors=2)
    ) == reference_top_k(valid_rows, valid_rows, 9, True)


def test_handles_empty_vectors_or_queries(spark):
    non_empty_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        topk.top_k_inner_products(non_empty_df, empty_df, 3).count()
        == topk.top_k_inner_products(empty_df, non_empty_df, 3).count()
        == 0
    )


def test_sample_embeddings_with_invalid_rows_match_reference_sql(
    spark, sample_tables, tmp_path
):
    sample = pq.read_table(
        f"{sample_tables}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_embeddings = [
        None,
        *(
            [invalid_value] + [9.0] * 63
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]
    embeddings = pa.concat_tables(
        [
            sample,
            pa.table([[-20, -40, -60, -80], invalid_embeddings], schema=sample.schema),
        ]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    statement = (
        Path(queries.__file__).with_name("highest_inner_products.sql").read_text()
    )
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(statement)
        .to_arrow_table()
    )
    assert_same_rows(queries.highest_inner_products(spark, tmp_path), expected)
