"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

Blocks are allocated to sources by target size, and each source's blocks to its shards by shard size.
A shard arranges its documents in a ring in seeded random order and takes its quota of consecutive
blocks from a seeded starting block, wrapping around for several epochs if needed. Usage counts of the
words in a shard therefore differ by at most one, and at most two of its documents are truncated.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import let
from skyledger.llm.batches import map_rows, text_or_empty
from skyledger.session import checkpoint

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_EPOCHS = 3
BLOCK_WORDS = 1024
SHARD_WORDS = 1 << 18
# Size limits for the plan (one row per source) and for each source's allocation (one row per shard).
MAX_SOURCES = 1_000_000
MAX_SHARDS = 1 << 18

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
# Small corpora use smaller blocks, so that the mean target still spans this many blocks.
_BLOCKS_PER_SOURCE = 1000
_PLAN_SCHEMA = pa.schema(
    {
        "planned": pa.string(),
        "seat": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "blocks": pa.int64(),
        "shards": pa.int64(),
    }
)


def allocate_sainte_lague(
    weights: Sequence[int | Fraction], num_units: int
) -> list[int]:
    """Allocate each unit to the highest quotient ``weight / (2 * allocated + 1)``, breaking ties by lowest index."""
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    # Rounding with any common divisor gives the method's exact result for fewer units, which skips most iterations.
    initial_units = max(0, num_units - len(weights))
    allocations = [
        int((2 * weight * initial_units + total_weight) // (2 * total_weight))
        for weight in weights
    ]
    quotients = [
        (-Fraction(weight, 2 * allocated + 1), i)
        for i, (weight, allocated) in enumerate(zip(weights, allocations))
    ]
    heapq.heapify(quotients)
    for _ in range(num_units - sum(allocations)):
        i = quotients[0][1]
        allocations[i] += 1
        heapq.heapreplace(quotients, (-Fraction(weights[i], 2 * allocations[i] + 1), i))
    return allocations


def allocate_capped_targets(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Split ``budget`` by weight, redistributing any excess over a cap until no target exceeds its cap."""
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        targets[i] = min(
            Fraction(caps[i]), budget * positive_weights[i] / remaining_weight
        )
        budget = budget - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Compute which words of each row are sampled into a mix of ``fraction`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that returns
    weights for the sources, given in code-point order with null last. No word is sampled more than ``max_epochs`` times.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``ranges``
    of word positions (one per use), their total length ``taken``, and ``text_hash``. Null is treated as a distinct
    source, a null or empty text has size 0, and duplicate rows and rows with null IDs count like any other.
    Other columns are ignored, and empty input gives empty output. Results are deterministic for a given input and ``seed``.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = checkpoint(docs.select(*_document_key_columns(), word_count))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    sources = sorted(
        source_totals.take(MAX_SOURCES + 1),
        key=lambda row: (row.source is None, row.source),
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES:,} sources. Merge the small ones first."
        )

    source_names = [row.source for row in sources]
    caps = [max_epochs * row.size for row in sources]
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = allocate_capped_targets(
        Fraction(fraction) * sum(row.size for row in sources), source_weights, caps
    )
    block_size = max(
        1, min(block_words, sum(targets) // (_BLOCKS_PER_SOURCE * max(1, len(sources))))
    )
    # A source at its cap is included in full, so blocks are allocated only among the others.
    uncapped_targets = [
        target if target < cap else 0 for target, cap in zip(targets, caps)
    ]
    block_counts = allocate_sainte_lague(
        uncapped_targets, round(sum(uncapped_targets) / block_size)
    )
    columns = [
        source_names,
        range(len(sources)),
        [row.size for row in sources],
        [float(target) for target in targets],
        [
            num_blocks if target < cap else None
            for num_blocks, target, cap in zip(block_counts, targets, caps)
        ],
        [
            min(MAX_SHARDS, math.ceil(max(row.size, row.rows) / shard_words))
            for row in sources
        ],
    ]
    plan = docs.sparkSession.createDataFrame(
        pa.table(list(map(list, columns)), schema=_PLAN_SCHEMA)
    )

    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    sharded = doc_sizes.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned"))
    ).withColumns(
        {"lot": shuffle_key, "shard": F.pmod(F.xxhash64(shuffle_key), "shards")}
    )
    with_quotas = sharded.join(
        _compute_shard_quotas(sharded, block_size, max_epochs), ["seat", "shard"]
    )
    selected = _select_blocks(with_quotas, block_size, max_epochs, seed)
    return selected.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "taken",
        "ranges",
        "text_hash",
    )


def mix_documents(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Apply ``plan_mix`` to ``docs``, keeping its columns: one row per use of a document, truncated if partially used.

    Documents without words are never sampled. If present, ``n_chars`` is recomputed for truncated text. Rows with the
    same ID, source and text are deduplicated, and the remaining row is emitted for all of their uses.
    """
    plan = plan_mix(docs, weights, **options)
    sampled_ranges = checkpoint(
        plan.select(
            F.struct("doc_id", "source", "text_hash").alias("key"),
            "size",
            F.inline("ranges"),
        )
    )
    keyed_docs = docs.select(
        F.struct(*_document_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    sampled_docs = (
        keyed_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(sampled_ranges, "key")
    )

    is_truncated = F.col("end") - F.col("start") < F.col("size")
    words = F.split(
        F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), _WORD_START_PATTERN
    )
    truncated_text = F.array_join(
        F.slice(words, F.expr("int(start + 1)"), F.expr("int(end - start)")), ""
    )
    truncated_row = let(
        truncated_text, lambda text: _with_text(F.col("row"), text, docs.columns)
    )
    return sampled_docs.select(
        F.inline(F.array(F.when(is_truncated, truncated_row).otherwise(F.col("row"))))
    )


def _with_text(row: Column, text: Column, columns: Sequence[str]) -> Column:
    row = row.withField("text", text)
    return (
        row.withField("n_chars", F.length(text).cast("long"))
        if "n_chars" in columns
        else row
    )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _compute_shard_quotas(
    sharded: DataFrame, block_size: int, max_epochs: int
) -> DataFrame:
    """Compute each shard's size and its ``quota`` of blocks."""

    def allocate_quotas(
        source_index: int, num_blocks: int | None, shards: list[dict]
    ) -> list[tuple]:
        sizes = [shard["size"] for shard in shards]
        quotas = (
            [-(-max_epochs * size // block_size) for size in sizes]
            if num_blocks is None
            else allocate_sainte_lague(sizes, num_blocks)
        )
        return [
            (source_index, shard["shard"], shard["size"], quota)
            for shard, quota in zip(shards, quotas)
        ]

    shard_sizes = sharded.groupBy("seat", "blocks", "shard").agg(
        F.sum("size").alias("size")
    )
    shards_by_source = shard_sizes.groupBy("seat", "blocks").agg(
        F.array_sort(F.collect_list(F.struct("shard", "size"))).alias("all")
    )
    return map_rows(
        shards_by_source,
        "seat long, shard long, shard_size long, quota long",
        allocate_quotas,
    )


def _select_blocks(
    df: DataFrame, block_size: int, max_epochs: int, seed: int
) -> DataFrame:
    shard_size = F.col("shard_size")
    shard_window = Window.partitionBy("seat", "shard").orderBy("lot", "doc_id", "size")
    sample_start = (
        F.pmod(
            F.xxhash64(F.lit(seed), "source", "shard"),
            F.greatest(F.ceil(shard_size / block_size), F.lit(1)),
        )
        * block_size
    )
    doc_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
    sample_length = F.least(F.col("quota") * block_size, shard_size * max_epochs)

    def get_epoch_range(epoch: Column) -> Column:
        start = F.col("opening") - epoch * shard_size
        return F.struct(
            F.greatest(start, F.lit(0)).alias("start"),
            F.least(start + sample_length, "size").alias("end"),
        )

    ranges = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs)), get_epoch_range),
        lambda span: span.start < span.end,
    )
    sampled_words = F.aggregate(
        "ranges", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        df.withColumn("opening", sample_start - doc_offset)
        .withColumn("ranges", ranges)
        .withColumn("taken", sampled_words)
    )
