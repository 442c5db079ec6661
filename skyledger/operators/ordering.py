"""Skew-resistant row numbers and running aggregates over groups of any size.

A standard window processes each group in a single task, which does not scale to a ranking of all
cities or to a city that holds a third of all versions. Instead, rows are range-partitioned evenly,
so a large group spans many partitions. Each partition is windowed independently, and only
per-partition summaries are carried across partition boundaries.

``group_cols`` must not contain nulls, and ``order_by`` must define a total order wherever the
result depends on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.session import checkpoint

_PARTITION_COL = "_slice"
_ROW_INDEX_COL = "_seat"
_SUMMARY_COL = "_summary"
_CARRY_COL = "_carry"


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    following: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group.

    ``following`` maps additional output columns to source columns read from the group's next row, as with ``lead``.
    """
    following = following or {}
    lead_struct = F.struct(_ROW_INDEX_COL, *following.values())

    def build_carry(summary_window: WindowSpec) -> Column:
        row_offset = F.sum(f"{_SUMMARY_COL}.size").over(
            _preceding_frame(summary_window)
        )
        next_head = F.lead(f"{_SUMMARY_COL}.head").over(summary_window)
        return F.when(
            row_offset.isNotNull() | next_head.isNotNull(),
            F.struct(row_offset.alias("before"), next_head.alias("after")),
        )

    def build_outputs(row_window: WindowSpec, carry: Column) -> dict[str, Column]:
        next_row = F.coalesce(F.lead(lead_struct).over(row_window), carry["after"])
        return {
            output_col: F.coalesce(carry["before"], F.lit(0))
            + F.row_number().over(row_window),
            **{
                target_col: next_row[source_col]
                for target_col, source_col in following.items()
            },
        }

    summary_expr = F.struct(
        F.count("*").alias("size"), F.min(lead_struct).alias("head")
    )
    return _scan_across_partitions(
        df, group_cols, order_by, summary_expr, build_carry, build_outputs
    )


def with_running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum non-null ``value_col`` in the group up to and including the current row."""
    return _scan_across_partitions(
        df,
        group_cols,
        order_by,
        F.max(value_col),
        lambda summary_window: F.max(_SUMMARY_COL).over(
            _preceding_frame(summary_window)
        ),
        lambda row_window, carry: {
            output_col: F.greatest(
                carry, F.max(value_col).over(_cumulative_frame(row_window))
            )
        },
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _scan_across_partitions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    summary_expr: Column,
    build_carry: Callable[[WindowSpec], Column],
    build_outputs: Callable[[WindowSpec, Column], dict[str, Column]],
) -> DataFrame:
    """Run a prefix scan: aggregate per group and partition, propagate the summaries, then compute each row's outputs.

    The ``build_carry`` expression must be null for a group contained in a single partition.
    """
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitioning.
    partitioned_df = checkpoint(
        df.orderBy(*group_cols, *order_by).withColumns(
            {
                _PARTITION_COL: F.spark_partition_id(),
                _ROW_INDEX_COL: F.monotonically_increasing_id(),
            }
        )
    )
    segment_keys = [*group_cols, _PARTITION_COL]
    carry_df = (
        partitioned_df.groupBy(*segment_keys)
        .agg(summary_expr.alias(_SUMMARY_COL))
        .select(
            *segment_keys,
            build_carry(
                Window.partitionBy(*group_cols or [F.lit(0)]).orderBy(_PARTITION_COL)
            ).alias(_CARRY_COL),
        )
        .filter(F.col(_CARRY_COL).isNotNull())
    )
    # Only a partition's first and last groups can cross a boundary, so this broadcasts at most two rows per partition.
    joined_df = partitioned_df.join(F.broadcast(carry_df), segment_keys, "left")
    output_exprs = build_outputs(
        Window.partitionBy(*segment_keys).orderBy(_ROW_INDEX_COL), F.col(_CARRY_COL)
    )
    return joined_df.select(
        *df.columns, *[column.alias(name) for name, column in output_exprs.items()]
    )
