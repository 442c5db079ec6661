"""Shuffle large numbers of narrow int64 rows as compressed packets, one per input slice and shard.

Each Spark row costs about 50 bytes and a microsecond per shuffle, which makes one row per token too expensive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# Non-negative values below this take at most two bytes. The value itself is a sentinel for a full 64-bit value.
MAX_UINT16 = 0xFFFF

# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MERGE_BATCH_SIZE = 1 << 21


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns, grouped by byte plane so that zero high bytes take almost no space."""
    values = np.stack(columns).astype("<i8", copy=False).view("<u8")
    clipped = np.minimum(values, MAX_UINT16).astype("<u2")
    overflow = values.ravel()[np.flatnonzero(clipped == MAX_UINT16)]
    low = clipped.astype(np.uint8)
    high = (clipped >> 8).astype(np.uint8)
    planes = np.concatenate(
        [low.ravel(), high.ravel(), *overflow.view(np.uint8).reshape(-1, 8).T]
    )
    return np.array([*values.shape, len(overflow)], "<u4").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an array with one row per original column."""
    num_columns, num_rows, num_overflow = np.frombuffer(packed, "<u4", 3).tolist()
    overflow_offset = 2 * num_columns * num_rows
    planes = np.frombuffer(
        pa.decompress(packed[12:], overflow_offset + 8 * num_overflow, "zstd"), np.uint8
    )
    low, high = planes[:overflow_offset].reshape(2, num_columns, num_rows)
    clipped = high.astype(np.uint16) << 8 | low
    values = clipped.astype(np.int64)
    overflow = (
        np.stack(list(planes[overflow_offset:].reshape(8, num_overflow)), axis=1)
        .view("<i8")
        .ravel()
    )
    values.ravel()[np.flatnonzero(clipped == MAX_UINT16)] = overflow
    return values


def partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition the hashed ``keys``, yielding each non-empty shard with its key indices in ascending order."""
    shard_ids = ((keys.view(np.uint64) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    for indices in (
        np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1)
        if len(keys)
        else ()
    ):
        yield int(shard_ids[indices[0]]), indices


def hash_rows(*columns: np.ndarray | int, onto: np.ndarray | int = 0) -> np.ndarray:
    """Return a 64-bit hash of each row. Pass the hash of the leading columns as ``onto`` to extend it."""
    for column in columns:
        mixed = (onto + column).view(np.uint64) * _HASH_MULTIPLIER
        mixed ^= mixed >> 32
        mixed *= _HASH_MULTIPLIER
        onto = mixed.view(np.int64)
    return onto


def sum_by_key(keys: np.ndarray, *value_columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one index per distinct key, in key order, followed by the per-key sums of each value column."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(
        np.r_[True, sorted_keys[1:] != sorted_keys[:-1]][: len(keys)]
    )
    return order[group_starts], *[
        np.add.reduceat(column[order], group_starts) for column in value_columns
    ]


def merge_by_key(parts: Sequence[np.ndarray], num_key_rows: int) -> np.ndarray:
    """Concatenate arrays, group by their first ``num_key_rows`` rows and sum the remaining rows per key."""
    combined = np.hstack(parts)
    indices, *sums = sum_by_key(
        hash_rows(*combined[:num_key_rows]), *combined[num_key_rows:]
    )
    return np.stack([*[row[indices] for row in combined[:num_key_rows]], *sums])


def merge_stream_by_key(
    parts: Iterable[np.ndarray], num_key_rows: int
) -> np.ndarray | None:
    """Apply ``merge_by_key`` to a stream, using memory proportional to the distinct keys. Return None if empty."""
    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        num_pending += part.shape[1]
        if num_pending > max(_MERGE_BATCH_SIZE, buffer[0].shape[1]):
            buffer = [merge_by_key(buffer, num_key_rows)]
            num_pending = 0
    return merge_by_key(buffer, num_key_rows) if buffer else None


class LongHashTable:
    """A hash table that maps unique int64 keys to ``values``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys = pd.Index(keys)
        self._values = np.append(values, 0)

    def get(self, lookup_keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        indices = self._keys.get_indexer(lookup_keys)
        return np.where(indices >= 0, self._values[indices], default)
