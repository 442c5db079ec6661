"""Joins that choose their strategy from the measured size of an input.

Spark can underestimate the output of a JSON parse or an explode by a factor of 100, so its size
estimates must not decide what gets broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.session import checkpoint

# Row limit for an IdSet broadcast, whether of the ids (one long per row) or the Bloom filter (two).
MAX_BROADCAST_IDS = 4_000_000
# Row limit for the ``bloom_prefilter`` broadcast (two longs per row), regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 17

_BYTES_PER_VALUE = 12
_SIZE_PREFIXES = ("", "k", "m", "g", "t", "p")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per join key.

    The lookup is checkpointed and measured. If it fits within the session's broadcast threshold, it
    is broadcast and ``df`` is not shuffled. Otherwise both sides are reshuffled for a sort-merge
    join, which lets adaptive query execution split a hot key across tasks.
    """
    return df.join(with_join_hint(checkpoint(lookup_df)), list(keys), how)


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast or merge hint to an already materialized DataFrame, based on its measured size."""
    row_bytes_sql = " + ".join(
        _size_estimate_sql(f"`{field.name}`", field.dataType)
        for field in materialized_df.schema
    )
    size_bytes = materialized_df.selectExpr(
        f"zeroifnull(sum({row_bytes_sql}))"
    ).first()[0]
    return materialized_df.hint(
        "broadcast"
        if size_bytes <= _get_broadcast_threshold(materialized_df.sparkSession)
        else "merge"
    )


def _size_estimate_sql(value_sql: str, data_type: DataType) -> str:
    size_terms = []
    if isinstance(data_type, StringType | BinaryType):
        size_terms = [f"zeroifnull(octet_length({value_sql}))"]
    elif isinstance(data_type, StructType):
        size_terms = [
            _size_estimate_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        element_size_sql = _size_estimate_sql("element", data_type.elementType)
        size_terms = [
            f"zeroifnull(aggregate({value_sql}, 0L, (total, element) -> total + ({element_size_sql})))"
        ]
    return " + ".join([str(_BYTES_PER_VALUE), *size_terms])


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)


class IdSet:
    """A checkpointed set of long ids for filtering wide rows without shuffling the many non-matching ones.

    The ids are counted first and broadcast if there are few enough. Otherwise a fixed-size Bloom
    filter rules out most non-matching rows before the shuffle, and a sort-merge join checks the
    remaining candidates.
    """

    def __init__(self, ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS):
        self._ids = checkpoint(ids.toDF("_id"))
        self._words = max_broadcast_ids
        self.size, *self._span = self._ids.agg(
            F.count("_id"), F.min("_id"), F.max("_id")
        ).first()

    def keep(self, df: DataFrame, id_col: str) -> DataFrame:
        # Ids mostly increase over time, so a range predicate lets the scan skip old files.
        return self._join(
            df.filter(F.col(id_col).between(*self._span)), id_col, "left_semi"
        )

    def drop(self, df: DataFrame, id_col: str) -> DataFrame:
        unmatched_df = self._join(df, id_col, "left_anti")
        return (
            unmatched_df
            if self.size <= self._words
            else unmatched_df.union(self._by_bit_set(df, id_col, "left_anti"))
        )

    def _join(self, df: DataFrame, id_col: str, how: str) -> DataFrame:
        if self.size <= self._words:
            return df.join(F.broadcast(self._ids), F.col(id_col) == F.col("_id"), how)
        candidates_df = self._by_bit_set(df, id_col, "left_semi")
        return candidates_df.join(
            self._ids.hint("merge"), F.col(id_col) == F.col("_id"), how
        )

    def _by_bit_set(self, df: DataFrame, id_col: str, how: str) -> DataFrame:
        word_index, bit_mask = _bit_address("_id", self._words)
        bloom_df = self._ids.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        word_index, bit_mask = _bit_address(id_col, self._words)
        return df.join(
            F.broadcast(bloom_df),
            (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
            how,
        )


def filter_by_ids(
    df: DataFrame,
    id_col: str,
    ids: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the rows whose ``id_col`` value is in ``ids``."""
    return IdSet(ids, max_broadcast_ids).keep(df, id_col)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows that match ``keys_df`` on its columns, plus false positives that a later join must drop.

    The keys are hashed into a fixed-size Bloom filter, so ``df`` is filtered without being shuffled.
    """
    word_index, bit_mask = _bit_address(F.struct(*keys_df.columns), words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bloom_df), is_bit_set, "left_semi")


def _bit_address(column: Column | str, words: int) -> tuple[Column, Column]:
    bit_index = F.pmod(F.xxhash64(column), words * 64)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    return F.shiftright(bit_index, 6), bit_mask
