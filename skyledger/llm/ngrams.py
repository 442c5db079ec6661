"""Count all trigrams of a corpus in one shuffle, along with the lower-order continuation counts for Kneser-Ney.

Trigrams are sharded by their last two words. Each shard can then compute the number of distinct words
preceding each of its bigrams, and the bigram's frequency, which is also its frequency as a context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.batches import map_partitions, map_slices, lengths_to_offsets
from skyledger.llm.packets import (
    partition_by_shard,
    merge_stream_by_key,
    hash_rows,
    merge_by_key,
    pack,
    sum_by_key,
    unpack,
)
from skyledger.llm.vocabulary import NOTHING, START, Codebook, TokenBatch

_COUNTS_SCHEMA = (
    "n int, first long, middle long, last long, uses long, total long, kinds long"
)


def count_ngrams(
    texts: DataFrame, codebook: Codebook, num_shards: int, drop_singletons: bool
) -> DataFrame:
    """Count the ``n``-grams in a text column. Missing leading words are set to ``NOTHING``.

    ``uses`` is the raw count for a trigram and the number of distinct predecessors for a shorter n-gram.
    ``total`` is the sum of ``uses`` over the n-grams that extend it. Unigrams have one row per shard,
    which the caller must sum. With ``drop_singletons``, bigrams and trigrams that occur once are dropped,
    and a row without words reports their number in ``kinds``. A row with ``n`` = 0 holds the token count
    of shard ``last`` in ``total``.
    """

    def build_packets(text_batch: pa.Array) -> Sequence:
        tokens = TokenBatch.of(text_batch, skip_stutter=True)
        first, middle, last = tokens.trigrams(codebook)
        # A trigram of three START tokens counts the start-of-text context.
        end_indices = lengths_to_offsets(tokens.sizes)[1:] - 1
        first[end_indices] = middle[end_indices] = last[end_indices]
        counts = merge_by_key([np.stack([first, middle, last, np.ones_like(last)])], 3)
        return list(
            zip(
                *[
                    (shard, pack(*counts[:, idx]))
                    for shard, idx in partition_by_shard(
                        hash_rows(*counts[1:3]), num_shards
                    )
                ]
            )
        )

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = merge_stream_by_key(
            (
                unpack(packet)
                for batch in batches
                for packet in batch["trigrams"].to_pylist()
            ),
            3,
        )
        if counts is not None:
            *codes, uses = counts
            shard, _ = next(partition_by_shard(hash_rows(*counts[1:3, :1]), num_shards))
            yield _build_count_columns(0, last=np.array([shard]), total=uses.sum())
            yield from _count_all_orders(
                *map(codebook.decode, codes), uses, 2 if drop_singletons else 1
            )

    packets = map_slices(texts, "shard int, trigrams binary", build_packets)
    return map_partitions(
        packets.repartitionById(num_shards, "shard"), _COUNTS_SCHEMA, count_shard
    )


def _count_all_orders(
    first: np.ndarray,
    middle: np.ndarray,
    last: np.ndarray,
    uses: np.ndarray,
    min_count: int,
) -> Iterator:
    is_real_trigram, is_frequent = last != START, uses >= min_count
    yield _build_count_columns(
        3,
        *[
            column[is_real_trigram & is_frequent]
            for column in (first, middle, last, uses)
        ],
    )
    yield _build_count_columns(
        3, uses=1, kinds=np.array([np.count_nonzero(is_real_trigram & ~is_frequent)])
    )

    # A bigram that begins with START has no predecessors, so use its raw count instead of a continuation count.
    idx, total, uses = sum_by_key(
        hash_rows(middle, last),
        uses,
        np.where(middle == START, uses, 1) * is_real_trigram,
    )
    middle, last, is_frequent = middle[idx], last[idx], total >= min_count
    yield _build_count_columns(
        2, NOTHING, *[column[is_frequent] for column in (middle, last, uses, total)]
    )
    yield _build_count_columns(
        2, uses=1, kinds=np.array([np.count_nonzero(uses[~is_frequent])])
    )

    words = np.r_[last, middle]
    zeros = np.zeros_like(uses)
    idx, uses, total = sum_by_key(words, np.r_[uses > 0, zeros], np.r_[zeros, uses])
    yield _build_count_columns(1, last=words[idx], uses=uses, total=total)


def _build_count_columns(
    n, first=NOTHING, middle=NOTHING, last=NOTHING, uses=0, total=0, kinds=1
) -> list[np.ndarray]:
    return list(
        map(
            np.ascontiguousarray,
            np.broadcast_arrays(n, first, middle, last, uses, total, kinds),
        )
    )
