"""Vectorized word-shingle hashing, MinHash LSH and winnowing over batches of texts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash

from skyledger.llm.batches import lengths_to_offsets

# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of band keys per consecutive group of shingles. All group ``sizes`` must be positive."""
        hashes32 = (shingles >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(sizes), 1))
        for permutation in range(self.bands * self.rows if len(sizes) else 0):
            multiplier, increment = divmod(
                xxhash.xxh64_intdigest(b"", permutation), 1 << 32
            )
            min_hashes = np.minimum.reduceat(
                hashes32 * np.uint32(multiplier | 1) + np.uint32(increment), starts
            )
            keys[:, permutation // self.rows] = (
                keys[:, permutation // self.rows] * np.uint64(_HASH_BASE) + min_hashes
            )
        return keys.view(np.int64)


def hash_words(texts: Iterable[Sequence[str]]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, chain.from_iterable(texts))),
        np.uint64,
    )


def hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return the polynomial rolling hash of every full window of ``shingle_words`` words."""
    powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(
            max(len(word_hashes) - shingle_words + 1, 0),
            pow(_HASH_BASE, -1, 1 << 64),
            np.uint64,
        )
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return (
        prefix_sums[shingle_words:] - prefix_sums[: len(inverse_powers)]
    ) * inverse_powers


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - lengths_to_offsets(counts)[:-1], counts
    )


def find_window_minima(
    shingles: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the distinct positions of the minimum shingle hash in the windows that begin at ``starts``."""
    if not len(starts):
        return starts
    windows = np.lib.stride_tricks.sliding_window_view(shingles, window_size)
    batches = np.array_split(starts, math.ceil(len(starts) / 16_384))
    min_positions = np.concatenate(
        [batch + windows[batch].argmin(axis=1) for batch in batches]
    )
    return min_positions[np.diff(min_positions, prepend=-1) != 0]


def find_similar_pairs(
    texts: Sequence[Sequence[str]], shingle_words: int, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of text pairs whose shingle sets have an exact Jaccard similarity of at least ``threshold``."""
    word_counts = np.fromiter(map(len, texts), np.int64)
    shingle_counts = word_counts - shingle_words + 1
    shingles = hash_shingles(hash_words(texts), shingle_words)[
        expand_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    ]
    columns = np.unique(shingles, return_inverse=True)[1]
    flat_indices = np.sort(
        columns * len(texts) + np.repeat(np.arange(len(texts)), shingle_counts)
    )
    columns, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) != 0], len(texts)
    )
    set_sizes = np.bincount(rows)

    # Drop shingles that occur in only one text, since they cannot contribute to a pairwise intersection.
    is_shared = np.bincount(columns)[columns] > 1
    rows = rows[is_shared]
    columns = np.cumsum(np.diff(columns[is_shared], prepend=-1) != 0) - 1
    intersection_sizes = np.zeros((len(texts), len(texts)), np.float32)
    for batch_start in range(
        0, columns[-1] + 1 if len(columns) else 0, _COLUMN_BATCH_SIZE
    ):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(texts), columns[batch][-1] + 1 - batch_start), np.float32
        )
        incidence[rows[batch], columns[batch] - batch_start] = 1
        intersection_sizes += incidence @ incidence.T
    return np.stack(
        [
            row / (size + set_sizes - row) >= threshold
            for size, row in zip(set_sizes, intersection_sizes)
        ]
    )
