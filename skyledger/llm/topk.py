"""Exact top-k inner products by norm-bucketed retrieval (LEMP: Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).

Vectors are sorted by norm and partitioned into bands, and bands into buckets. Searching the
highest-norm band gives each query a score threshold, so it only searches bands that could reach it.
In each bucket that score becomes a local cosine threshold, which decides whether the bucket is
skipped, pruned by norm or pruned by coordinates. The remaining candidates are scored exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ordering import with_row_number
from skyledger.session import checkpoint

VECTORS_PER_BAND = 16_384
VECTORS_PER_BUCKET = 1024
QUERIES_PER_BLOCK = 4096
# At or above this local cosine threshold, coordinate pruning removes enough candidates to justify a pass per query.
COORDINATE_PRUNING_COSINE = 0.9
FOCUS_COORDINATES = 4

# Relative tolerance on the bounds, so that floating-point rounding never prunes a tie.
_BOUND_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 256
_HITS_SCHEMA = "query_id long, vec_id long, score double"


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = False,
    band_vectors: int = VECTORS_PER_BAND,
    bucket_vectors: int = VECTORS_PER_BUCKET,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` and a numeric array ``embedding``; other columns are ignored. Ties go to
    the lower id. Scores are doubles, and so exact for integers up to 2^53. Rows with a null id or
    vector are dropped, as are vectors with a null component or a non-finite norm. Vectors with fewer
    dimensions are zero-padded. Duplicate ids keep the lexicographically smallest vector. With
    ``exclude_self`` a query skips the vector with the same id. If either input is empty, so is the result.
    """
    ranked = with_row_number(
        checkpoint(_prepare_vectors(vectors)), [], [F.desc("norm"), "vec_id"], "place"
    )
    banded = checkpoint(
        ranked.withColumn("band", F.expr(f"(place - 1) DIV {band_vectors}"))
    )
    query_df = checkpoint(_prepare_vectors(queries))
    num_blocks = math.ceil(query_df.count() / block_queries) or 1
    num_bands = math.ceil(banded.count() / band_vectors)
    query_df = query_df.withColumn("block", F.pmod(F.xxhash64("vec_id"), num_blocks))

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _search_band(tile_queries, tile_vectors, k, exclude_self, bucket_vectors)

    def search_bands(band_queries: DataFrame, candidates: DataFrame) -> DataFrame:
        all_blocks = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1))
        ).alias("block")
        replicated = candidates.select(
            "band", all_blocks, "vec_id", "embedding", "norm"
        )
        return (
            band_queries.groupBy("band", "block")
            .cogroup(replicated.groupBy("band", "block"))
            .applyInArrow(search_tile, _HITS_SCHEMA)
        )

    unbounded = query_df.withColumns(
        {"band": F.lit(0).cast("long"), "to_beat": F.lit(-math.inf)}
    )
    hits = checkpoint(search_bands(unbounded, banded.filter("band = 0")))
    if num_bands > 1:
        threshold = F.when(F.count("*") >= k, F.min("score")).alias("to_beat")
        bounded = query_df.join(
            hits.groupBy(F.col("query_id").alias("vec_id")).agg(threshold),
            "vec_id",
            "left",
        )
        # One row per band, i.e. 1/16,384 of the vectors by default.
        max_norms = banded.filter(
            f"place % {band_vectors} = {1 % band_vectors}"
        ).selectExpr("band", "norm AS longest")
        remaining_bands = F.explode(
            F.sequence(F.lit(1).cast("long"), F.lit(num_bands - 1))
        )
        band_queries = (
            bounded.fillna(-math.inf, "to_beat")
            .withColumn("band", remaining_bands)
            .join(max_norms, "band")
        )
        eligible = band_queries.filter(
            F.col("norm") * F.col("longest") * (1 + _BOUND_TOLERANCE)
            >= F.col("to_beat")
        )
        hits = hits.unionByName(
            search_bands(eligible.drop("longest"), banded.filter("band > 0"))
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    # Spark orders NaN above infinity, so this also filters out NaN norms.
    valid = typed.filter(F.col("vec_id").isNotNull() & (norm < math.inf))
    return (
        valid.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("norm", norm)
    )


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def __getitem__(self, indices: slice | np.ndarray) -> _VectorBatch:
        return _VectorBatch(
            self.ids[indices], self.values[indices], self.norms[indices]
        )


def _to_padded_vectors(table: pa.Table, dimensions: int) -> _VectorBatch:
    embeddings = table["embedding"].combine_chunks()
    values = np.zeros((len(table), dimensions))
    values[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return _VectorBatch(table["vec_id"].to_numpy(), values, table["norm"].to_numpy())


class _TopKAccumulator:
    """Tracks the running top ``k`` vectors and the score threshold (``to_beat``) for each query in a block."""

    def __init__(
        self, queries: _VectorBatch, to_beat: np.ndarray, k: int, exclude_self: bool
    ):
        self.queries = queries
        self.to_beat = to_beat.copy()
        self.k = k
        self.exclude_self = exclude_self
        self.scores = np.full((len(to_beat), k), -np.inf)
        self.ids = np.zeros((len(to_beat), k), np.int64)

    def verify(self, query_indices: np.ndarray, candidates: _VectorBatch) -> None:
        """Score the candidates and update the top ``k`` of the queries at ``query_indices``, which must be ascending."""
        products = self.queries.values[query_indices] @ candidates.values.T
        if self.exclude_self:
            products[self.queries.ids[query_indices, None] == candidates.ids] = -np.inf
        thresholds = self.to_beat[query_indices]
        if len(candidates.ids) > self.k and np.isneginf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(products, -self.k, axis=1)[:, -self.k]
            )
        rows, columns = np.nonzero(products >= thresholds[:, None])
        group_keys = np.r_[np.repeat(query_indices, self.k), query_indices[rows]]
        scores = np.r_[self.scores[query_indices].ravel(), products[rows, columns]]
        ids = np.r_[self.ids[query_indices].ravel(), candidates.ids[columns]]
        order = np.lexsort((ids, -scores, group_keys))
        best = order[
            np.searchsorted(group_keys[order], query_indices)[:, None]
            + np.arange(self.k)
        ]
        self.scores[query_indices], self.ids[query_indices] = scores[best], ids[best]
        self.to_beat[query_indices] = np.maximum(
            self.to_beat[query_indices], self.scores[query_indices, -1]
        )


def _search_band(
    query_table: pa.Table,
    band: pa.Table,
    k: int,
    exclude_self: bool,
    bucket_vectors: int,
) -> pa.Table:
    dimensions = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (query_table, band)
    )
    queries = _to_padded_vectors(query_table, dimensions)
    vectors = _to_padded_vectors(band, dimensions)
    vectors = vectors[np.lexsort((vectors.ids, -vectors.norms))]
    top_k = _TopKAccumulator(
        queries, query_table["to_beat"].to_numpy(), k, exclude_self
    )

    for start in range(0, len(band), bucket_vectors):
        bucket = vectors[start : start + bucket_vectors]
        max_scores = queries.norms * bucket.norms[0]
        is_eligible = max_scores * (1 + _BOUND_TOLERANCE) >= top_k.to_beat
        cosines = np.divide(
            top_k.to_beat,
            max_scores,
            out=np.full(len(max_scores), -np.inf),
            where=max_scores > 0,
        )
        use_coordinate_pruning = cosines >= COORDINATE_PRUNING_COSINE
        _prune_by_norm(
            top_k,
            np.flatnonzero(is_eligible & ~use_coordinate_pruning),
            cosines,
            bucket,
        )
        for query_index in np.flatnonzero(is_eligible & use_coordinate_pruning):
            is_candidate = can_reach_score(
                queries.values[query_index],
                top_k.to_beat[query_index],
                bucket.values,
                bucket.norms,
            )
            if is_candidate.any():
                top_k.verify(np.array([query_index]), bucket[is_candidate])

    rows, ranks = np.nonzero(top_k.scores > -np.inf)
    hit_columns = [
        queries.ids[rows],
        top_k.ids[rows, ranks],
        top_k.scores[rows, ranks] + 0.0,
    ]
    return pa.table(hit_columns, ["query_id", "vec_id", "score"])


def _prune_by_norm(
    top_k: _TopKAccumulator,
    query_indices: np.ndarray,
    cosines: np.ndarray,
    bucket: _VectorBatch,
) -> None:
    """Score only the vectors with a large enough norm, batching queries with similar cosine thresholds."""
    query_indices = query_indices[np.argsort(cosines[query_indices])]
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        batch = query_indices[start : start + _QUERY_BATCH_SIZE]
        min_norm = max(cosines[batch[0]], 0) * bucket.norms[0]
        top_k.verify(
            np.sort(batch),
            bucket[
                : np.count_nonzero(bucket.norms * (1 + _BOUND_TOLERANCE) >= min_norm)
            ],
        )


def can_reach_score(
    query: np.ndarray, score: float, values: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return a mask of the vectors whose inner product with ``query`` could reach ``score``.

    The partial product over the query's largest-magnitude coordinates is computed exactly, and the
    Cauchy-Schwarz inequality bounds the contribution of the remaining coordinates.
    """
    focus_dims = np.argsort(-np.abs(query))[:FOCUS_COORDINATES]
    focus_values = values[:, focus_dims]
    residual_norms = np.sqrt(
        np.maximum(norms**2 - np.einsum("ij,ij->i", focus_values, focus_values), 0)
    )
    upper_bound = focus_values @ query[focus_dims] + residual_norms * np.linalg.norm(
        np.delete(query, focus_dims)
    )
    return upper_bound + _BOUND_TOLERANCE * norms * np.linalg.norm(query) >= score
