"""Test the operators that spread hot keys and dense regions across tasks against brute-force results."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import regional
from skyledger.operators.components import connected_components
from skyledger.operators.joins import IdSet, join_lookup, filter_by_ids
from skyledger.operators.neighbourhoods import find_neighbourhoods
from skyledger.operators.ordering import with_row_number, with_running_max
from tests.builders import assert_same_rows, march_date, sorted_rows


@pytest.fixture
def skewed(cluster_like):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "11")
    return cluster_like.range(600).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 40).alias("key"),
        F.xxhash64("id").alias("turn"),
        F.when(F.col("id") % 50 < 3, F.col("id")).alias("value"),
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_number_across_partitions_matches_window_function(skewed, groups):
    window = Window.partitionBy(*groups).orderBy(F.desc("turn"))
    expected = skewed.withColumns(
        {
            "n": F.row_number().over(window).cast("long"),
            "next": F.lead("value").over(window),
        }
    )
    assert_same_rows(
        with_row_number(
            skewed, groups, [F.desc("turn")], "n", following={"next": "value"}
        ),
        expected,
    )


def test_running_max_propagates_across_partitions(skewed):
    expected = skewed.withColumn(
        "best", F.max("value").over(Window.partitionBy("key").orderBy("turn"))
    )
    assert_same_rows(
        with_running_max(skewed, ["key"], ["turn"], "value", "best"), expected
    )


def test_row_number_spreads_hot_key_across_tasks(skewed):
    numbered_df = with_row_number(skewed, ["key"], ["turn"], "n").withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.key == 7}) >= 3


@pytest.mark.parametrize("broadcast_ids", [1000, 2])
def test_id_filter_is_exact_above_and_below_broadcast_limit(spark, broadcast_ids):
    matched_df = filter_by_ids(
        spark.range(-500, 500), "id", spark.range(-90, 900, 9), broadcast_ids
    )
    assert sorted_rows(matched_df) == [(id_,) for id_ in range(-90, 500, 9)]
    unmatched_df = IdSet(spark.range(-90, 900, 9), broadcast_ids).drop(
        spark.range(-500, 500), "id"
    )
    assert_same_rows(matched_df.union(unmatched_df), spark.range(-500, 500))


@pytest.mark.parametrize(
    ("threshold", "strategy"), [("1m", "BroadcastHashJoin"), ("2KB", "SortMergeJoin")]
)
def test_lookup_broadcast_uses_measured_size_not_estimate(
    cluster_like, threshold, strategy, capsys
):
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    underestimated_df = cluster_like.range(1).select(
        F.explode(F.sequence("id", F.lit(999))).alias("id")
    )
    join_lookup(cluster_like.range(10**9), underestimated_df, ["id"]).explain()
    assert strategy in capsys.readouterr().out


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def group_by_component(pairs) -> set[frozenset]:
    members: dict = {}
    for member, label in pairs:
        members.setdefault(label, set()).add(member)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_connected_components_on_chain_star_and_random_edges(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(80)] + [
        (-1, leaf) for leaf in range(1000, 1200)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    components_df = connected_components(
        spark.createDataFrame([*edges, (5, 5), (1, 0)], "a long, b long")
    )
    assert group_by_component(components_df.collect()) == reference_components(
        set(itertools.chain(*edges)), edges
    )


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def region(spark):
    """Brute-force and computed neighbourhoods for dense, co-located, sparse, antimeridian and polar cities."""
    rng = random.Random(8)
    coords = [
        (-20 + rng.gauss(0, 0.02), -47 + rng.gauss(0, 0.02)) for _ in range(80)
    ] + [(-20.3, -47.1)] * 30
    coords += [(rng.uniform(-21, -19), rng.uniform(-48, -46)) for _ in range(60)]
    coords += [
        (rng.uniform(0, 0.5), rng.choice([-1, 1]) * rng.uniform(179.6, 180))
        for _ in range(15)
    ]
    coords += [(rng.choice([90.0, 89.7]), rng.uniform(-180, 180)) for _ in range(15)]
    locations = {f"city {i}": point for i, point in enumerate(coords)}
    positions_df = spark.createDataFrame(
        [(city, *point) for city, point in locations.items()], ["city", "lat", "lon"]
    )
    adjacency = {
        a: [
            b
            for b in locations
            if a != b and haversine_km(locations[a], locations[b]) <= 50
        ]
        for a in locations
    }
    return adjacency, find_neighbourhoods(positions_df, crowd=4)


def test_dense_region_needs_far_fewer_rows_than_neighbour_pairs(region):
    adjacency, neighbourhoods = region
    assert neighbourhoods.reach.count() < sum(map(len, adjacency.values())) / 4


def test_neighbourhood_rows_grow_subquadratically_for_uniform_cities(spark):
    def count_neighbourhood_rows(num_cities: int) -> int:
        rng = random.Random(3)
        rows = [
            (str(city), rng.uniform(-21, -19), rng.uniform(-48, -46))
            for city in range(num_cities)
        ]
        return find_neighbourhoods(
            spark.createDataFrame(rows, ["city", "lat", "lon"])
        ).reach.count()

    assert count_neighbourhood_rows(8000) < 3.2 * count_neighbourhood_rows(4000)


def test_neighbour_medians_match_brute_force(spark, region):
    adjacency, neighbourhoods = region
    rng = random.Random(1)
    max_temps = {
        city: float(rng.randint(20, 32)) for city in adjacency if rng.random() < 0.8
    }
    daily_df = spark.createDataFrame(
        [(city, march_date(1), temp) for city, temp in max_temps.items()],
        ["city", "day", "max_temp"],
    )
    neighbour_temps = {
        city: [
            max_temps[neighbour]
            for neighbour in adjacency[city]
            if neighbour in max_temps
        ]
        for city in max_temps
    }
    assert sorted_rows(
        regional.compute_neighbour_deviation(daily_df, neighbourhoods),
        "city",
        "neighbours",
        "neighbour_median",
    ) == sorted(
        (city, len(values), statistics.median(values))
        for city, values in neighbour_temps.items()
        if values
    )


def test_rain_systems_match_brute_force(spark, region):
    adjacency, neighbourhoods = region
    rng = random.Random(2)
    wet_days = {
        (city, day)
        for city in adjacency
        for day in range(1, 30)
        if rng.random() < (0.3 if day < 5 else 0.01)
    }
    edges = [
        ((city, day), (neighbour, day))
        for city, day in wet_days
        for neighbour in adjacency[city]
        if (neighbour, day) in wet_days
    ]
    edges += [
        ((city, day), (city, day + 1))
        for city, day in wet_days
        if (city, day + 1) in wet_days
    ]
    daily_df = spark.createDataFrame(
        [(city, march_date(day), 1.0) for city, day in wet_days],
        ["city", "day", "total_precipitation"],
    )
    systems = regional.rain_systems(daily_df, neighbourhoods).collect()
    actual = group_by_component(
        ((row.city, row.day.day), (row.system_day, row.system_city)) for row in systems
    )
    assert actual == reference_components(wet_days, edges)
