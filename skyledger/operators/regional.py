"""Regional weather analysis across neighbouring cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import week_start
from skyledger.functions.exact import exact_difference, exact_midpoint
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup
from skyledger.operators.neighbourhoods import Neighbourhoods
from skyledger.operators.verification import is_wet
from skyledger.operators.water import with_spell_id
from skyledger.schemas import MAX_TEMP
from skyledger.session import checkpoint, repartition_across_cores


def compute_neighbour_deviation(
    best_daily_df: DataFrame, neighbourhoods: Neighbourhoods, metric: str = MAX_TEMP
) -> DataFrame:
    """Compute the deviation of each city-day's ``metric`` from the exact median of its neighbours.

    All cities at a site share one neighbourhood histogram, which includes their own values. Only the
    values around the median are kept, and each city's leave-one-out median is derived from those.
    """
    non_null_df = best_daily_df.select("city", "day", metric).dropna()
    values_df = checkpoint(non_null_df.join(neighbourhoods.sites, "city"))
    total_weight = F.sum("weight").alias("weight")
    site_hist_df = values_df.groupBy("site", "day", metric).agg(
        F.count("*").alias("weight")
    )
    patch_hist_df = (
        site_hist_df.join(neighbourhoods.members, "site")
        .groupBy("patch", "day", metric)
        .agg(total_weight)
    )
    # Shuffle each patch's histograms as one row per week, and explode them only after repartitioning by site.
    histograms = F.collect_list(F.struct("day", metric, "weight")).alias("histograms")
    weekly_df = patch_hist_df.groupBy("patch", week_start("day").alias("week")).agg(
        histograms
    )
    site_patches_df = repartition_across_cores(
        neighbourhoods.reach.join(weekly_df, "patch"), "site"
    )
    neighbour_hist_df = (
        site_patches_df.select("site", F.inline("histograms"))
        .groupBy("site", "day", metric)
        .agg(total_weight)
    )

    ordered_window = Window.partitionBy("site", "day").orderBy(metric)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = neighbour_hist_df.withColumns(
        {
            "reached": F.sum("weight").over(ordered_window),
            "neighbours": F.sum("weight").over(full_window) - 1,
        }
    )

    median_ranks = {
        "lower": F.ceil(F.col("neighbours") / 2),
        "upper": F.floor(F.col("neighbours") / 2) + 1,
    }
    median_ranks |= {f"after_{name}": rank + 1 for name, rank in median_ranks.items()}
    median_candidates_df = (
        cumulative_df.filter(F.col("neighbours") > 0)
        .groupBy("site", "day", "neighbours")
        .agg(
            *[
                F.min(F.when(F.col("reached") >= rank, F.col(metric))).alias(name)
                for name, rank in median_ranks.items()
            ]
        )
    )

    def leave_one_out(bound_col: str) -> Column:
        # Removing a value at or below a given rank shifts the next value into that rank.
        return F.when(F.col(bound_col) < F.col(metric), F.col(bound_col)).otherwise(
            F.col(f"after_{bound_col}")
        )

    return (
        join_lookup(values_df, median_candidates_df, ["site", "day"])
        .withColumn(
            "neighbour_median",
            exact_midpoint(leave_one_out("lower"), leave_one_out("upper")),
        )
        .withColumn("deviation", exact_difference(metric, "neighbour_median"))
        .select("city", "day", metric, "neighbours", "neighbour_median", "deviation")
    )


def rain_systems(best_daily_df: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Assign each wet city-day to a rain system, a connected component over consecutive days and neighbours.

    A system is identified by its earliest (day, city) member. Each city's consecutive wet days are
    first merged into a spell, so the graph has spells as nodes and needs only spatial edges.
    """
    spells_df = checkpoint(
        with_spell_id(best_daily_df.filter(is_wet()))
        .groupBy("city", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    spell_day = F.explode(F.sequence("first_day", "last_day")).alias("day")
    wet_days_df = spells_df.join(neighbourhoods.sites, "city").select(
        "site", "node", spell_day
    )
    members_df = checkpoint(
        spells_df.join(
            connected_components(_build_spell_edges(wet_days_df, neighbourhoods)),
            "node",
            "left",
        ).withColumn("component", F.coalesce("component", "node"))
    )
    first_member = F.min(F.struct("first_day", "city"))
    systems_df = members_df.groupBy("component").agg(
        first_member["first_day"].alias("system_day"),
        first_member["city"].alias("system_city"),
        F.sum("days").alias("system_city_days"),
        F.count_distinct("city").alias("system_cities"),
        F.max("last_day").alias("system_last_day"),
    )
    return join_lookup(members_df, systems_df, ["component"]).select(
        "city", spell_day, *systems_df.drop("component").columns
    )


def _build_spell_edges(
    wet_days_df: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Build a reduced edge list with the same connected components as all pairs of wet neighbours.

    One spell is chosen as the hub of each patch and day. A site's hub links to the hub of every patch
    within its radius, and the spells in any such patch link to that patch's hub.
    """
    patch_spells_df = wet_days_df.join(neighbourhoods.members, "site")
    hubs_df = checkpoint(
        patch_spells_df.groupBy("patch", "day").agg(F.min("node").alias("hub"))
    )
    hub_edges_df = (
        repartition_across_cores(hubs_df.toDF("site", "day", "node"), "site")
        .join(neighbourhoods.reach, "site")
        .join(hubs_df, ["patch", "day"])
    )
    is_site = F.col("patch") >= 0
    connected_hubs_df = hubs_df.filter(is_site).union(
        hub_edges_df.filter(~is_site).select(*hubs_df.columns).distinct()
    )
    return hub_edges_df.select("node", "hub").union(
        patch_spells_df.join(connected_hubs_df, ["patch", "day"]).select("node", "hub")
    )
