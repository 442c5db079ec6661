"""Approximate nearest neighbor search for earlier days, in any city, with a similar temperature curve.

Curves are indexed into cells around sampled pivots (an IVF index), and each target is compared only with
the curves in its nearest cells. The number of cells to probe depends on the data, so it is calibrated
by running an exact search on a sample of targets and choosing the count that reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import is_whole_hour, local_day
from skyledger.operators.joins import join_lookup
from skyledger.schemas import TEMPERATURE
from skyledger.session import checkpoint

NUM_ANALOGS = 5
TARGET_RECALL = 0.96

# Broadcast size limits: 12 MB of pivots and 50 KB of sampled targets.
MAX_PIVOTS = 65_536
NUM_CALIBRATION_TARGETS = 256
# Each cell is split into tiles of about this many targets and this many candidates, processed one at a time.
TILE_ROWS = 50_000

_HOURS_PER_DAY = 24
_DISTANCE_BATCH_SIZE = 4_000_000
_MATCH_SCHEMA = (
    "target string, analog_city string, analog_day int, cell int, distance double"
)


def build_daily_profiles(best_hourly_df: DataFrame) -> DataFrame:
    """Return ``city``, ``day`` and the temperature ``curve`` for each day with values at all 24 whole hours."""
    curve = F.array(
        *[
            F.expr(f"max(if(hour = {hour}, {TEMPERATURE}, NULL))")
            for hour in range(_HOURS_PER_DAY)
        ]
    )
    return (
        best_hourly_df.filter(is_whole_hour())
        .withColumn("hour", F.hour("record_time"))
        .groupBy("city", local_day().alias("day"))
        .agg(curve.alias("curve"), F.count(TEMPERATURE).alias("hours"))
        .filter(F.col("hours") == _HOURS_PER_DAY)
        .drop("hours")
    )


def find_analog_days(
    profiles_df: DataFrame,
    num_analogs: int = NUM_ANALOGS,
    recall: float = TARGET_RECALL,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return the approximate nearest earlier profiles for each city's latest profile, with exact distances.

    Each target gets ``num_analogs`` rows, or all its candidates if it has fewer. The number of cells is the
    square root of the number of curves, capped at ``max_pivots`` to limit the broadcast size. Above four
    billion curves, raise the cap or the cell size will grow linearly with the data.
    """
    profiles_df = checkpoint(profiles_df.withColumn("day", F.unix_date("day")))
    # Deduplicate curves shared by several cities: search once per target and index only the earliest occurrences.
    target_key = F.md5(F.to_json(F.struct("day", "curve"))).alias("target")
    latest_df = checkpoint(
        _top_n_per_key(profiles_df, "city", [F.desc("day")], 1).select(
            "city", "day", "curve", target_key
        )
    )
    candidates_df = checkpoint(
        _top_n_per_key(profiles_df, "curve", [F.asc("day"), F.asc("city")], num_analogs)
    )

    matches_df = _search_neighbors(
        checkpoint(latest_df.drop("city").distinct()),
        candidates_df,
        num_analogs,
        recall,
        max_pivots,
    )
    ranked_df = _top_n_per_key(
        matches_df,
        "target",
        [F.asc("distance"), F.asc("analog_day"), F.asc("analog_city")],
        num_analogs,
    )
    return join_lookup(latest_df, ranked_df, ["target"]).select(
        "city",
        F.date_from_unix_date("day").alias("day"),
        F.col("rank").alias("analog_rank"),
        "analog_city",
        F.date_from_unix_date("analog_day").alias("analog_day"),
        "distance",
    )


def _top_n_per_key(
    rows: DataFrame, key: str, order_by: list[Column], n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def _sample(rows: DataFrame, size: int) -> pa.Table:
    """Sample the ``size`` rows with the lowest hashes, filtering out high hashes before the sort."""
    normalized_hash = F.xxhash64(*rows.columns) / 2.0**64 + 0.5
    return (
        rows.filter(normalized_hash <= 20 * size / rows.count())
        .orderBy(normalized_hash)
        .limit(size)
        .toArrow()
    )


def _search_neighbors(
    targets_df: DataFrame,
    candidates_df: DataFrame,
    num_analogs: int,
    recall: float,
    max_pivots: int,
) -> DataFrame:
    spark = targets_df.sparkSession
    num_candidates = candidates_df.count()
    if num_candidates == 0:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    distinct_curves_df = candidates_df.filter(F.col("rank") == 1).select("curve")
    pivots = spark.sparkContext.broadcast(
        _curves_to_numpy(
            _sample(distinct_curves_df, min(max_pivots, math.isqrt(num_candidates)))
        )
    )
    num_cells = len(pivots.value)
    indexed_df = checkpoint(
        _assign_cells(
            candidates_df.drop("rank"), pivots, np.full(num_cells, -np.inf), 1
        )
    )

    min_day_by_cell = np.full(num_cells, np.inf)
    for cell, day in indexed_df.groupBy("cell").agg(F.min("day")).collect():
        min_day_by_cell[cell] = day
    # Only cells containing an earlier day are probed, so num_analogs probes always yield enough candidates.
    num_probes = max(
        num_analogs,
        _estimate_probe_count(
            targets_df, indexed_df, pivots.value, min_day_by_cell, num_analogs, recall
        ),
    )
    num_target_tiles = math.ceil(
        targets_df.count() * num_probes / num_cells / TILE_ROWS
    )
    return _match_within_cells(
        _assign_cells(targets_df, pivots, min_day_by_cell, num_probes),
        indexed_df,
        num_target_tiles,
        num_analogs,
    )


def _assign_cells(
    rows: DataFrame, pivots: Broadcast, min_day_by_cell: np.ndarray, cells_per_row: int
) -> DataFrame:
    """Emit each row once per ``cell``, for its ``cells_per_row`` nearest cells that contain an earlier day."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, cell_ids in _iter_nearest_neighbors(
                _curves_to_numpy(batch),
                _days_to_numpy(batch),
                pivots.value,
                min_day_by_cell,
                cells_per_row,
            ):
                yield batch.take(row_indices).append_column(
                    "cell", pa.array(cell_ids, pa.int32())
                )

    return rows.mapInArrow(
        assign_partition,
        "".join(f"{name} {dtype}, " for name, dtype in rows.dtypes) + "cell int",
    )


def _match_within_cells(
    probes_df: DataFrame, indexed_df: DataFrame, num_target_tiles: int, num_analogs: int
) -> DataFrame:
    """Return each target's nearest matches within each tile of the cells it probes."""
    # Safe to broadcast: at most one row per pivot.
    tile_counts_df = F.broadcast(
        indexed_df.groupBy("cell").agg(
            F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("width")
        )
    )
    grid_width = F.col("width")
    grid_height = F.lit(num_target_tiles)

    def group_by_tile(rows: DataFrame, tile_x: Column, tile_y: Column) -> GroupedData:
        tiled_df = rows.join(tile_counts_df, "cell").select(
            *rows.columns, tile_x.alias("across"), tile_y.alias("down")
        )
        return tiled_df.groupBy("cell", "across", "down")

    def explode_tile_indices(num_tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_tiles - 1))

    grouped_targets = group_by_tile(
        probes_df,
        explode_tile_indices(grid_width),
        F.pmod(F.hash("target"), grid_height),
    )
    grouped_candidates = group_by_tile(
        indexed_df,
        F.pmod(F.hash("city", "day"), grid_width),
        explode_tile_indices(grid_height),
    )
    return grouped_targets.cogroup(grouped_candidates).applyInArrow(
        lambda left, right: _find_matches(left, right, num_analogs), _MATCH_SCHEMA
    )


def _estimate_probe_count(
    targets_df: DataFrame,
    indexed_df: DataFrame,
    pivots: np.ndarray,
    min_day_by_cell: np.ndarray,
    num_analogs: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using an exact search on a sample of targets."""
    sample = _sample(targets_df, NUM_CALIBRATION_TARGETS)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_matches(sample, pa.table(batch), num_analogs).to_batches()

    ground_truth_df = _top_n_per_key(
        indexed_df.mapInArrow(search_partition, _MATCH_SCHEMA),
        "target",
        [F.asc("distance")],
        num_analogs,
    )
    profile_by_target = dict(
        zip(
            sample["target"].to_pylist(),
            zip(_curves_to_numpy(sample), _days_to_numpy(sample)),
        )
    )
    probe_counts = []
    for target, cell in ground_truth_df.select("target", "cell").collect():
        curve, day = profile_by_target[target]
        pivot_distances = np.linalg.norm(pivots - curve, axis=1)
        probe_counts.append(
            np.count_nonzero(
                (pivot_distances <= pivot_distances[cell]) & (min_day_by_cell < day)
            )
        )
    return (
        int(np.quantile(probe_counts, recall, method="higher")) if probe_counts else 0
    )


def _curves_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pa.table(rows)["curve"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _HOURS_PER_DAY)
    )


def _days_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["day"].to_numpy()


def _iter_nearest_neighbors(
    curves: np.ndarray,
    days: np.ndarray,
    others: np.ndarray,
    other_days: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs matching each curve to its ``k`` nearest ``others`` from earlier days."""
    k = min(k, len(others))
    if k == 0:
        return
    half_squared_norms = np.square(others).sum(axis=1) / 2
    batch_size = max(1, _DISTANCE_BATCH_SIZE // max(len(others), k * _HOURS_PER_DAY))
    for start in range(0, len(curves), batch_size):
        # These scores give the same ranking as Euclidean distance and need only one matrix multiplication.
        distance_scores = (
            half_squared_norms - curves[start : start + batch_size] @ others.T
        )
        is_earlier = other_days < days[start : start + batch_size, None]
        top_k_indices = np.argpartition(
            np.where(is_earlier, distance_scores, np.inf), k - 1, axis=1
        )[:, :k]
        row_indices, col_indices = np.nonzero(
            np.take_along_axis(is_earlier, top_k_indices, axis=1)
        )
        yield start + row_indices, top_k_indices[row_indices, col_indices]


def _find_matches(targets: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    target_curves = _curves_to_numpy(targets)
    candidate_curves = _curves_to_numpy(candidates)
    index_pairs = [
        np.empty((2, 0), int),
        *_iter_nearest_neighbors(
            target_curves,
            _days_to_numpy(targets),
            candidate_curves,
            _days_to_numpy(candidates),
            k,
        ),
    ]
    target_indices, candidate_indices = np.concatenate(index_pairs, axis=1)
    neighbors = candidates.select(["city", "day", "cell"]).take(candidate_indices)
    return pa.table(
        {
            "target": targets["target"].take(target_indices),
            "analog_city": neighbors["city"],
            "analog_day": neighbors["day"],
            "cell": neighbors["cell"],
            "distance": np.linalg.norm(
                target_curves[target_indices] - candidate_curves[candidate_indices],
                axis=1,
            ),
        }
    )
