"""Turn key collisions into verified edges without materializing the candidate pairs of a bucket.

Nodes that share a key form a group under one leader. Each group is split into tiles of bounded size that
together cover every pair of its members. A task compares the members of one tile in memory and
returns a spanning forest, so a tile never emits more edges than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_rows
from skyledger.operators.components import label_local_components
from skyledger.session import checkpoint

LinkFunction = Callable[[list], np.ndarray]

_NUM_SALTS = 4096


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``, salting the join key with a hash of ``salt_col``.

    A lookup row is replicated only to the salts that occur for its key, so rare keys cost one copy.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), _NUM_SALTS))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def collision_groups(
    node_keys: DataFrame, is_preferred: Column | None = None
) -> DataFrame:
    """Return ``leader`` and ``node`` rows such that any two nodes sharing a ``key`` share a leader.

    A bucket's leader is its lowest node matching ``is_preferred``, or else its lowest node. Buckets with the same
    leader are merged, so near-duplicates that collide on many keys are compared once rather than once per key.
    """
    leader = (
        F.min("node")
        if is_preferred is None
        else F.coalesce(F.min(F.when(is_preferred, F.col("node"))), F.min("node"))
    )
    buckets = (
        node_keys.groupBy("key")
        .agg(leader.alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        adaptive_skew_join(node_keys.select("key", "node"), buckets, "key")
        .select("leader", "node")
        .distinct()
    )


def adaptive_skew_join(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Join a large, narrow DataFrame to its own aggregate on a long-typed ``key``, letting AQE split skewed keys.

    AQE only splits a join that directly follows two shuffles. Joining on an expression
    of the key forces a separate shuffle on the aggregate side.
    """
    rekeyed = agg_df.withColumn("_inverse", F.bitwise_not(key)).drop(key)
    return df.join(rekeyed.hint("merge"), F.col(key) == -1 - F.col("_inverse")).drop(
        "_inverse"
    )


def with_slice_count(members: DataFrame, slice_fraction: Column) -> DataFrame:
    """Add ``slices``, the number of slices each group needs when a member occupies ``slice_fraction`` of a slice."""
    return adaptive_skew_join(
        members,
        members.groupBy("leader").agg(_parts(slice_fraction).alias("slices")),
        "leader",
    )


def slice_pair_tiles() -> Column:
    """Return a member's tile IDs: one for each pairing of its slice with another slice in its group."""
    num_slices = F.col("slices")
    return F.when(num_slices == 1, F.array(F.lit(0))).otherwise(
        _build_pair_tiles(_node_slice_id(num_slices), num_slices, num_slices)
    )


def build_group_edges(
    members: DataFrame, payloads: DataFrame, link_fn: LinkFunction
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as an all-pairs comparison within each group.

    ``members`` has ``leader``, ``node`` and ``share``, the fraction of a slice the node occupies. ``payloads`` is a
    materialized table of ``node`` and ``payload``. Each slice is first compared internally, with the leader added.
    Members connected to the leader need no further comparison with each other, so near-duplicates of a single
    document take linear work.
    """

    def verify_tiles(tiled_members: DataFrame) -> DataFrame:
        return build_verified_edges(
            tiled_members.join(payloads, "node"), F.col("tiles"), "payload", link_fn
        )

    sliced = checkpoint(with_slice_count(members, F.col("share")))
    num_slices = F.col("slices")
    tiles = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), num_slices - 1)
    )
    intra_slice_edges = checkpoint(
        verify_tiles(
            sliced.withColumn(
                "tiles", tiles.otherwise(F.array(_node_slice_id(num_slices)))
            )
        )
    )
    return intra_slice_edges.union(
        verify_tiles(
            find_remaining_tiles(sliced.filter("slices > 1"), intra_slice_edges)
        )
    )


def find_remaining_tiles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign ``tiles`` that pair each unmatched member (one with no edge to its leader) with the rest of its group."""
    matched = edges.selectExpr("a AS leader", "b AS node", "true AS is_tied").distinct()
    is_unmatched = F.isnull("is_tied") & (F.col("node") != F.col("leader"))
    flagged = members.select("leader", "node", "share").join(
        matched, ["leader", "node"], "left"
    )
    unmatched_slices, matched_slices = (
        _parts(F.when(condition, F.col("share")))
        for condition in (is_unmatched, ~is_unmatched)
    )
    slice_counts = flagged.groupBy("leader").agg(
        unmatched_slices.alias("stray_slices"),
        (unmatched_slices + matched_slices).alias("slices"),
    )

    # Slices of unmatched members are numbered first.
    num_unmatched_slices = F.col("stray_slices")
    num_slices = F.col("slices")
    matched_tiles = _build_pair_tiles(
        num_unmatched_slices + _node_slice_id(num_slices - num_unmatched_slices),
        num_unmatched_slices,
        num_slices,
    )
    tiles = F.when(
        is_unmatched,
        _build_pair_tiles(_node_slice_id(num_unmatched_slices), num_slices, num_slices),
    ).otherwise(matched_tiles)
    return adaptive_skew_join(
        flagged, slice_counts.filter(num_unmatched_slices > 0), "leader"
    ).select("leader", "node", tiles.alias("tiles"))


def build_verified_edges(
    members: DataFrame, tiles: Column, payload_col: str, link_fn: LinkFunction
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the links within each group's ``tiles``.

    ``link_fn`` takes the ``payload_col`` values of a tile's members and returns their adjacency matrix.
    A member connected to the group's leader within a tile gets an edge with the leader as ``a``.
    """

    def build_spanning_forest(
        leader: int, tile: list[dict]
    ) -> Iterable[tuple[int, int]]:
        tile.sort(key=lambda member: (member["node"] != leader, member["node"]))
        roots = label_local_components(
            len(tile),
            *np.nonzero(np.triu(link_fn([member["payload"] for member in tile]), 1)),
        )
        return [
            (tile[root]["node"], tile[i]["node"])
            for i, root in enumerate(roots)
            if root != i
        ]

    member = F.struct("node", F.col(payload_col).alias("payload")).alias("member")
    exploded = members.select("leader", F.explode(tiles).alias("tile"), member)
    members_by_tile = exploded.groupBy("leader", "tile").agg(
        F.collect_list("member").alias("members")
    )
    return map_rows(
        members_by_tile.filter(F.size("members") > 1).select("leader", "members"),
        "a long, b long",
        build_spanning_forest,
    )


def _parts(slice_fraction: Column) -> Column:
    return F.ceil(F.sum(slice_fraction.cast("decimal(18, 9)"))).cast("long")


def _node_slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_slices)


def _build_pair_tiles(
    slice_id: Column, num_partners: Column, num_slices: Column
) -> Column:
    """Return the IDs of the tiles that pair ``slice_id`` with each other slice among the first ``num_partners``."""
    partner_ids = F.filter(
        F.sequence(F.lit(0), num_partners - 1),
        lambda partner_id: partner_id != slice_id,
    )
    return F.transform(
        partner_ids,
        lambda partner_id: F.least(slice_id, partner_id) * num_slices
        + F.greatest(slice_id, partner_id),
    )
