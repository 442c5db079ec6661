"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998), scored by sharded count joins.

The vocabulary is open: no word is mapped to an unknown token, and unigrams back off to a distribution over
word shapes. Each order multiplies the lower-order probability by its context's backoff weight, and by a
gain if the n-gram was seen in training. A text's log probability is therefore a sum with one term per n-gram,
and the terms can be looked up independently: frequent words map-side, everything else in the shard keyed
by the n-gram's first two words.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    map_partitions,
    map_slices,
    lengths_to_offsets,
    text_or_empty,
)
from skyledger.llm.ngrams import count_ngrams
from skyledger.llm.packets import (
    MAX_UINT16,
    LongHashTable,
    partition_by_shard,
    merge_stream_by_key,
    hash_rows,
    merge_by_key,
    pack,
    sum_by_key,
    unpack,
)
from skyledger.llm.vocabulary import (
    HASH_BITS,
    NOTHING,
    NUM_SHAPES,
    START,
    Codebook,
    TokenBatch,
    build_codebook,
)
from skyledger.session import checkpoint, new_scratch_path, storing

SHARD_TOKENS = 2_000_000
LANE_BYTES = 32 << 20
NUM_PASSES = 4
# Assumed number of words per shape, all equally likely.
WORDS_PER_SHAPE = 1_000_000

_MIN_SHARDS = 32
_DOCUMENTS_PER_REDUCER = 16_384
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Costs are summed as fixed-point integers, so scores do not depend on summation order.
_UNITS_PER_NAT = 1_000_000
# Packet kinds: model costs, trigrams to look up, or partial sums already computed map-side.
_COSTS, _TRIGRAMS, _SUMS = range(3)
_PACKET_SCHEMA = "shard int, kind int, entries binary, doc_keys binary"


@dataclass(frozen=True)
class LanguageModel:
    """Materialized ``packets`` of n-gram costs, plus the fixed-size lookup tables that every task needs."""

    packets: DataFrame
    codebook: Codebook
    cost_by_code: np.ndarray
    cost_by_shape: np.ndarray
    share_by_shard: np.ndarray


def modified_discounts(
    count_of_counts: Mapping[int, int], drop_singletons: bool = False
) -> Sequence[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur one to four times."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    discounts = _FALLBACK_DISCOUNTS
    if all(n[1:]):
        estimates = [
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            for count in (1, 2, 3)
        ]
        discounts = (0.0, *estimates) if min(estimates) > 0 else discounts
    return (0.0, 1.0, *discounts[2:]) if drop_singletons else discounts


def train(
    train_df: DataFrame,
    drop_singletons: bool = True,
    shard_tokens: int = SHARD_TOKENS,
    codebook_size: int = MAX_UINT16,
) -> LanguageModel:
    """Train on all unigrams, bigrams and trigrams in the ``text`` column of ``train_df``. Empty input gives a uniform model.

    With ``drop_singletons``, an n-gram with a count of one passes all its mass to the lower order. Otherwise
    the model memorizes its training texts, and their scores are not comparable with those of other texts.
    ``shard_tokens`` and ``codebook_size`` only tune performance and do not affect scores.
    """
    texts = train_df.select(text_or_empty())
    codebook, num_tokens = build_codebook(texts, codebook_size)
    shuffle_partitions = int(
        train_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(
        min(_MIN_SHARDS, shuffle_partitions), math.ceil(num_tokens / shard_tokens)
    )
    counts = _materialize(count_ngrams(texts, codebook, num_shards, drop_singletons))

    shard_load = np.ones(num_shards)
    count_of_counts = {2: Counter(), 3: Counter()}
    summary = counts.filter("n != 1 AND uses < 5").groupBy(
        "n", F.expr("if(n = 0, last, uses)")
    )
    for n, key, amount in summary.agg(F.expr("sum(if(n = 0, total, kinds))")).collect():
        (count_of_counts[n] if n else shard_load)[key] += amount
    bigrams, trigrams = (
        _apply_discounts(
            counts.filter(f"n = {n} AND last != {NOTHING}"),
            modified_discounts(count_of_counts[n], drop_singletons),
        )
        for n in (2, 3)
    )

    unigrams = counts.filter("n = 1").groupBy(F.col("last").alias("middle"))
    unigrams = unigrams.agg(F.sum("uses").alias("uses"), F.sum("total").alias("total"))
    unigrams = _materialize(_with_backoff_weight(unigrams, bigrams, ["middle"], "left"))
    discounts, unigram_total, prob_by_shape = _estimate_unigram_params(
        unigrams, drop_singletons
    )
    unigrams = (
        _apply_discounts(unigrams, discounts)
        .withColumn("own", F.col("kept") / unigram_total)
        .filter("own > 0 OR left_over < 1")
    )
    unigram_factor = F.col("left_over") * (
        1 + F.col("own") / _lookup_unknown_word(prob_by_shape, "middle")
    )
    unigram_costs = _select_nonzero_costs(
        unigrams, [F.lit(NOTHING), "middle", F.lit(NOTHING)], unigram_factor
    )

    costs = unigram_costs.union(
        _compute_higher_order_costs(unigrams, bigrams, trigrams, prob_by_shape)
    )
    cost_by_shape = np.rint(-np.log(prob_by_shape) * _UNITS_PER_NAT).astype(np.int64)
    cost_by_shape[START >> HASH_BITS] = 0
    packets = _materialize(_build_cost_packets(costs, codebook, num_shards))
    return LanguageModel(
        packets,
        codebook,
        _cost_by_code(unigram_costs, codebook),
        cost_by_shape,
        shard_load / shard_load.sum(),
    )


def compute_cross_entropies(
    texts: DataFrame,
    model: LanguageModel,
    waves: int = NUM_PASSES,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Return, per ``doc_key``, the number of ``tokens`` (including end markers) and their mean cost in ``nats``.

    Texts are scored in ``waves`` passes, so only a fraction of their trigrams occupies shuffle storage at a time.
    To handle skew, each shard gets one replica (a lane) per ``lane_bytes`` of expected text, so hot shards get more.
    """
    texts = texts.select("doc_key", text_or_empty())
    total_bytes, num_rows = (
        value or 1
        for value in texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    )
    lanes_per_shard = np.ceil(
        model.share_by_shard * total_bytes / waves / lane_bytes
    ).astype(int)
    num_reducers = math.ceil(num_rows / waves / _DOCUMENTS_PER_REDUCER)
    pass_id = F.pmod(F.xxhash64("doc_key"), waves)
    pass_sums = [
        checkpoint(
            _sum_document_costs(
                texts.filter(pass_id == i), model, lanes_per_shard, num_reducers
            )
        )
        for i in range(waves)
    ]
    nats = F.col("cost") / F.col("tokens") / _UNITS_PER_NAT
    return functools.reduce(DataFrame.union, pass_sums).select(
        "doc_key", "tokens", nats.alias("nats")
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. Numeric Parquet columns take a third of a checkpoint's space."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "ngrams")
    with storing(spark):
        df.select("*").write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _lookup_literal_array(
    values: Sequence[float] | np.ndarray, element_type: str, index: Column
) -> Column:
    return F.get(
        F.from_json(F.lit(str(np.asarray(values).tolist())), f"array<{element_type}>"),
        index.cast("int"),
    )


def _lookup_unknown_word(prob_by_shape: np.ndarray, word_col: str) -> Column:
    return _lookup_literal_array(
        prob_by_shape, "double", F.shiftright(word_col, HASH_BITS)
    )


def _apply_discounts(ngrams: DataFrame, discounts: Sequence[float]) -> DataFrame:
    return ngrams.withColumn(
        "kept",
        F.col("uses")
        - _lookup_literal_array(discounts, "double", F.least("uses", F.lit(3))),
    )


def _with_backoff_weight(
    contexts: DataFrame, ngrams: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Add the backoff weight ``left_over``: the fraction of a context's ``total`` discounted from the ``ngrams`` extending it."""
    # Sum as decimals so the result does not depend on row order.
    discounted_sums = (
        ngrams.filter("kept > 0")
        .groupBy(*join_keys)
        .agg(F.sum(F.col("kept").cast("decimal(24, 8)")).alias("all_kept"))
    )
    backoff_weight = 1 - F.coalesce(
        F.try_divide(F.col("all_kept").cast("double"), "total"), F.lit(0.0)
    )
    return (
        contexts.join(discounted_sums.hint("merge"), join_keys, how)
        .withColumn("left_over", backoff_weight)
        .drop("all_kept")
    )


def _estimate_unigram_params(
    unigrams: DataFrame, drop_singletons: bool
) -> tuple[Sequence[float], int, np.ndarray]:
    """Return the unigram discounts, the total unigram count, and the unknown-word probability for each shape."""
    groups = unigrams.filter("uses > 0").groupBy(
        F.shiftright("middle", HASH_BITS), F.least("uses", F.lit(5))
    )
    count_of_counts = Counter()
    shape_counts = np.ones(NUM_SHAPES)
    total = 0
    for shape, count, num_words, count_sum in groups.agg(
        F.count("*"), F.sum("uses")
    ).collect():
        count_of_counts[count] += num_words
        shape_counts[shape] += num_words
        total += count_sum
    discounts = modified_discounts(count_of_counts, drop_singletons)
    backoff_weight = (
        sum(
            discounts[min(count, 3)] * count_of_counts[count]
            for count in sorted(count_of_counts)
        )
        / total
        if total
        else 1
    )
    return (
        discounts,
        total or 1,
        backoff_weight * shape_counts / shape_counts.sum() / WORDS_PER_SHAPE,
    )


def _compute_higher_order_costs(
    unigrams: DataFrame,
    bigrams: DataFrame,
    trigrams: DataFrame,
    prob_by_shape: np.ndarray,
) -> DataFrame:
    """Compute the bigram costs, the backoff costs of bigram contexts, and the trigram costs."""

    def interpolate(ngrams: DataFrame) -> DataFrame:
        backoff_prob = F.coalesce("left_over", F.lit(1.0)) * F.col("lower")
        probability = (
            F.coalesce(F.col("kept") / F.col("context_total"), F.lit(0.0))
            + backoff_prob
        )
        return ngrams.withColumns(
            {"probability": probability, "gain": probability / backoff_prob}
        )

    unigram_contexts = unigrams.filter("left_over < 1").selectExpr(
        "middle", "total AS context_total", "left_over"
    )
    unigram_probs = unigrams.filter("own > 0").selectExpr("middle AS last", "own")
    bigram_probs = bigrams.join(unigram_contexts.hint("merge"), "middle", "left").join(
        unigram_probs.hint("merge"), "last", "left"
    )
    bigram_probs = interpolate(
        bigram_probs.withColumn(
            "lower",
            F.coalesce("own", F.lit(0.0)) + _lookup_unknown_word(prob_by_shape, "last"),
        )
    )
    bigram_probs = _materialize(
        bigram_probs.select("middle", "last", "total", "probability", "gain")
    )

    contexts = bigram_probs.selectExpr("middle AS first", "last AS middle", "total")
    contexts = _with_backoff_weight(contexts, trigrams, ["first", "middle"], "inner")
    suffix_probs = bigram_probs.selectExpr("middle", "last", "probability AS lower")
    trigram_stats = trigrams.join(suffix_probs.hint("merge"), ["middle", "last"])
    trigram_stats = trigram_stats.join(
        contexts.withColumnRenamed("total", "context_total").hint("merge"),
        ["first", "middle"],
    )
    return (
        _select_nonzero_costs(
            bigram_probs, ["middle", "last", F.lit(NOTHING)], F.col("gain")
        )
        .union(
            _select_nonzero_costs(
                contexts, ["first", "middle", F.lit(NOTHING)], F.col("left_over")
            )
        )
        .union(
            _select_nonzero_costs(
                interpolate(trigram_stats), ["first", "middle", "last"], F.col("gain")
            )
        )
    )


def _select_nonzero_costs(
    ngrams: DataFrame, word_cols: list[Column | str], factor: Column
) -> DataFrame:
    cost = F.rint(-F.log(factor) * _UNITS_PER_NAT).cast("long")
    return (
        ngrams.select(*word_cols, cost)
        .toDF("first", "middle", "last", "cost")
        .filter("cost != 0")
    )


def _build_cost_packets(
    costs: DataFrame, codebook: Codebook, num_shards: int
) -> DataFrame:
    def build_packets(*columns: pa.Array) -> Sequence:
        *words, cost = (column.to_numpy() for column in columns)
        entries = np.stack([*map(codebook.encode, words), cost])
        shard_indices = partition_by_shard(hash_rows(*entries[:2]), num_shards)
        return list(
            zip(
                *[
                    (shard, _COSTS, pack(*entries[:, idx]), None)
                    for shard, idx in shard_indices
                ]
            )
        )

    return map_slices(costs, _PACKET_SCHEMA, build_packets)


def _cost_by_code(unigram_costs: DataFrame, codebook: Codebook) -> np.ndarray:
    def encode_frequent_words(words: pa.Array, costs: pa.Array) -> Sequence:
        codes = codebook.encode(words.to_numpy())
        return codes[codes < MAX_UINT16], costs.to_numpy()[codes < MAX_UINT16]

    encoded = map_slices(
        unigram_costs.select("middle", "cost"),
        "code long, cost long",
        encode_frequent_words,
    ).toArrow()
    costs = np.zeros(MAX_UINT16 + 1, np.int32)
    costs[encoded["code"].to_numpy()] = encoded["cost"].to_numpy()
    return costs


def _sum_document_costs(
    texts: DataFrame,
    model: LanguageModel,
    lanes_per_shard: np.ndarray,
    num_reducers: int,
) -> DataFrame:
    """Shuffle trigrams to their shards for lookup, then merge the per-document partial sums in ``num_reducers`` tasks."""
    codebook = model.codebook
    cost_by_code = model.cost_by_code
    cost_by_shape = model.cost_by_shape
    num_shards = len(lanes_per_shard)
    padding_code, start_code = codebook.encode(np.array([NOTHING, START]))

    def build_packets(key_batch: pa.Array, text_batch: pa.Array) -> Sequence:
        doc_keys = key_batch.to_numpy()
        tokens = TokenBatch.of(text_batch)
        doc_indices = np.repeat(np.arange(len(text_batch)), tokens.sizes)
        first, middle, last = tokens.trigrams(codebook)
        local_costs = (
            cost_by_shape[tokens.ids >> HASH_BITS][tokens.seats]
            + cost_by_code[np.minimum(last, MAX_UINT16)]
        )
        sums = np.stack(
            [
                tokens.sizes - 1,
                np.add.reduceat(local_costs, lengths_to_offsets(tokens.sizes)[:-1]),
            ]
        )
        docs_by_shard = partition_by_shard(hash_rows(doc_keys), num_shards)
        batch_packets = [
            (shard, _SUMS, pack(*sums[:, idx]), doc_keys[idx].tobytes())
            for shard, idx in docs_by_shard
        ]

        # Look up a rare word's unigram cost through a sentinel trigram that cannot occur in real text.
        rare_idx = np.flatnonzero(last >= MAX_UINT16)
        insertions = zip(
            (first, middle, last, doc_indices),
            (padding_code, last[rare_idx], start_code, doc_indices[rare_idx]),
        )
        first, middle, last, doc_indices = (
            np.insert(column, rare_idx, values) for column, values in insertions
        )
        context_hashes = hash_rows(first, middle)
        counts = np.zeros_like(last)
        idx, key_counts = sum_by_key(
            hash_rows(last, doc_indices, onto=context_hashes), np.ones_like(last)
        )
        counts[idx] = key_counts
        distinct_idx = np.flatnonzero(counts)
        for shard, shard_idx in partition_by_shard(
            context_hashes[distinct_idx], num_shards
        ):
            idx = distinct_idx[shard_idx]
            is_doc_start = np.diff(doc_indices[idx], prepend=-1) > 0
            entries = pack(
                first[idx], middle[idx], last[idx], counts[idx], is_doc_start
            )
            batch_packets.append(
                (
                    shard,
                    _TRIGRAMS,
                    entries,
                    doc_keys[doc_indices[idx[is_doc_start]]].tobytes(),
                )
            )
        return list(zip(*batch_packets))

    def iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        cost_chunks = [np.zeros((2, 0), np.int64)]
        cost_table = None
        for packet in (row for batch in batches for row in batch.to_pylist()):
            entries = unpack(packet["entries"])
            doc_keys = np.frombuffer(packet["doc_keys"] or b"", np.int64)
            if packet["kind"] == _COSTS:
                cost_chunks.append(np.stack([hash_rows(*entries[:3]), entries[3]]))
            elif packet["kind"] == _SUMS:
                yield np.vstack([doc_keys, entries])
            else:
                cost_table = cost_table or LongHashTable(*merge_by_key(cost_chunks, 1))
                yield np.stack(
                    [
                        doc_keys,
                        np.zeros_like(doc_keys),
                        _score_packet(cost_table, padding_code, *entries),
                    ]
                )

    def score_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (sums := merge_stream_by_key(iter_partial_sums(batches), 1)) is not None:
            yield list(
                zip(
                    *[
                        (reducer, pack(*sums[:, idx]))
                        for reducer, idx in partition_by_shard(
                            hash_rows(sums[0]), num_reducers
                        )
                    ]
                )
            )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (
            sums := merge_stream_by_key(
                (
                    unpack(packed)
                    for batch in batches
                    for packed in batch["sums"].to_pylist()
                ),
                1,
            )
        ) is not None:
            yield list(sums)

    lane_offset, lane_count = (
        _lookup_literal_array(values, "int", F.col("shard"))
        for values in (lengths_to_offsets(lanes_per_shard), lanes_per_shard)
    )
    # Assign lanes by partition, not by packet, so a retried task with different packet boundaries feeds the same lanes.
    query_packets = map_slices(texts, _PACKET_SCHEMA, build_packets).withColumn(
        "lane", F.spark_partition_id() % lane_count
    )
    packets = model.packets.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), lane_count - 1))
    ).union(query_packets)
    # Each partition is one lane of one shard, sorted so the shard's costs are loaded before the queries stream through.
    sorted_packets = packets.repartitionById(
        int(lanes_per_shard.sum()), lane_offset + F.col("lane")
    ).sortWithinPartitions("kind")
    partial_sums = map_partitions(sorted_packets, "home int, sums binary", score_lane)
    return map_partitions(
        partial_sums.repartitionById(num_reducers, "home"),
        "doc_key long, tokens long, cost long",
        merge_partial_sums,
    )


def _score_packet(
    cost_table: LongHashTable, padding_code: int, *entries: np.ndarray
) -> np.ndarray:
    """Sum the costs of the trigrams and of their two-word prefixes for each document in a packet."""
    first, middle, last, counts, is_doc_start = entries
    context_hashes = hash_rows(first, middle)
    costs = sum(
        cost_table.get(hash_rows(word, onto=context_hashes), 0)
        for word in (padding_code, last)
    )
    return np.add.reduceat(costs * counts, np.flatnonzero(is_doc_start))
