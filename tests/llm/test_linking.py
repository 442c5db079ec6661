"""Tests for skew handling: a hot key with a third of all rows is spread across tasks and never expanded to all pairs."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import linking
from tests.builders import assert_same_rows, sorted_rows
from tests.llm.builders import reference_components


@pytest.fixture
def keys(cluster_like):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "20")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return cluster_like.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS node"
    )


def test_salted_join_matches_plain_join_and_balances_partitions(keys):
    lookup = keys.filter("node % 2 = 0").groupBy("key").count()
    joined = linking.salted_join(keys, lookup, "key", "node", "left")
    assert_same_rows(joined, keys.join(lookup, "key", "left"))
    partition_ids = (
        joined.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    assert np.bincount(partition_ids).max() < 2 * 30_000 / 20


def test_hot_bucket_leader_is_assigned_with_skew_join(keys, capsys):
    groups = linking.collision_groups(keys)
    assert groups.toArrow()["leader"].to_pylist() == [0] * 10_000
    groups.explain()
    assert "skew=true" in capsys.readouterr().out


def test_tiles_are_bounded_and_cover_all_pairs(spark):
    members = linking.with_slice_count(
        spark.range(200).selectExpr("0L AS leader", "id AS node"), F.lit(1 / 20)
    )
    tiles = (
        members.select("node", F.explode(linking.slice_pair_tiles()))
        .groupBy("col")
        .agg(F.collect_list("node"))
    )
    nodes_per_tile = [sorted(nodes) for _, nodes in tiles.collect()]
    assert max(map(len, nodes_per_tile)) < 70
    assert (
        len(
            {
                pair
                for nodes in nodes_per_tile
                for pair in itertools.combinations(nodes, 2)
            }
        )
        == 200 * 199 // 2
    )


def test_clique_yields_one_edge_per_member(spark):
    members = linking.with_slice_count(
        spark.range(500).selectExpr("0L AS leader", "id AS node"), F.lit(1 / 256)
    )
    edges = linking.build_verified_edges(
        members,
        linking.slice_pair_tiles(),
        "node",
        lambda nodes: np.ones((len(nodes),) * 2),
    )
    assert sorted(edges.collect()) == [(0, node) for node in range(1, 500)]


@pytest.mark.parametrize("strays", [0, 1, 45])
def test_only_unmatched_nodes_add_tiles_and_are_paired_with_every_member(spark, strays):
    members = spark.range(400).selectExpr(
        "399L AS leader", "id AS node", "1 / 20 AS share"
    )
    tiled_df = linking.find_remaining_tiles(
        members, spark.range(strays, 399).selectExpr("399L AS a", "id AS b")
    )
    tiles = (
        tiled_df.select("node", F.explode("tiles"))
        .groupBy("col")
        .agg(F.collect_list("node"))
    )
    nodes_per_tile = [sorted(nodes) for _, nodes in tiles.collect()]
    covered_pairs = {
        pair for nodes in nodes_per_tile for pair in itertools.combinations(nodes, 2)
    }
    assert covered_pairs >= {
        (unmatched, other)
        for unmatched in range(strays)
        for other in range(unmatched + 1, 400)
    }
    assert len(nodes_per_tile) <= 20 * math.ceil(strays / 20) and all(
        len(nodes) < 70 for nodes in nodes_per_tile
    )


def test_group_edges_preserve_components_with_connected_or_isolated_leader(
    cluster_like,
):
    positions = dict(enumerate(random.Random(1).sample(range(600), 200))) | {
        200: 10_000
    }
    groups = {77: range(120), 200: range(100, 201), 5: (5, 150)}
    rows = [
        (leader, node, 1 / 16) for leader, nodes in groups.items() for node in nodes
    ]
    members = cluster_like.createDataFrame(rows, "leader long, node long, share double")
    payloads = cluster_like.createDataFrame(
        list(positions.items()), "node long, payload long"
    )
    edges = set(
        sorted_rows(
            linking.build_group_edges(
                members,
                payloads,
                lambda values: abs(np.subtract.outer(values, values)) <= 6,
            )
        )
    )

    def is_near(a: int, b: int) -> bool:
        return abs(positions[a] - positions[b]) <= 6 and any(
            a in nodes and b in nodes for nodes in groups.values()
        )

    def to_components(labels: dict) -> set[frozenset]:
        return {
            frozenset(node for node in labels if labels[node] == label)
            for label in labels.values()
        }

    assert to_components(
        reference_components(positions, lambda a, b: bool({(a, b), (b, a)} & edges))
    ) == to_components(reference_components(positions, is_near))
