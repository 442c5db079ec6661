"""Pack tokenized documents into fixed-length sequences with little padding and few splits.

Spark aggregates the document pieces into a length histogram, a linear program over that histogram
chooses the packing patterns, and the pieces of each length are assigned to pattern slots in rank
order. A document is split only if it is longer than a sequence, or if no patterns fit well otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import tokens
from skyledger.llm.batches import (
    from_binary_buffers,
    map_slices,
    lengths_to_offsets,
    text_or_empty,
)
from skyledger.llm.cutting_stock import plan_patterns, quantize_widths
from skyledger.operators.ordering import with_row_number
from skyledger.session import checkpoint

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
# Lengths are rounded up to at most this many widths. At 2,048 tokens, this adds 3.5 padding tokens per document on average.
MAX_DISTINCT_WIDTHS = 256
MAX_PADDING_RATIO = 0.02


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    max_padding_ratio: float = MAX_PADDING_RATIO,
    seed: int = 0,
    carry: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Tokenize and pack documents, as in ``tokenize_pieces`` followed by ``pack_pieces``.

    ``carry`` may add or drop columns of the pieces before they are checkpointed. If the padding would exceed
    ``max_padding_ratio`` of the output plus one sequence, for example when all documents are slightly
    longer than half a sequence, packing is retried with ``split_pieces``.
    """
    pieces = tokenize_pieces(docs, tokenizer_path, sequence_length)
    plan = _PackingPlan(carry(pieces), sequence_length, MAX_DISTINCT_WIDTHS)
    if plan.padding > sequence_length * (1 + max_padding_ratio * plan.sequences):
        plan = _PackingPlan(
            carry(split_pieces(pieces, sequence_length, seed)),
            sequence_length,
            MAX_DISTINCT_WIDTHS,
        )
    return plan.placed(seed)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``sequence_length``. The last may be shorter.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which holds little-endian 32-bit ids.
    A null or empty text produces only ``eos_id``. Document ids are passed through, so they may be null
    or duplicated, and duplicate rows are tokenized separately. Other columns are ignored.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokens.read_tokenizer_json(tokenizer_path)}
    )

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> Sequence:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = tokens.Encoder(
                tokenizer_broadcast.value["definition"]
            )
        ids, offsets = tokenizer_broadcast.value["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // sequence_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        ) * sequence_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
        return (
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            from_binary_buffers(ids, lengths_to_offsets(lengths)),
        )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return map_slices(
        texts,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
        tokenize_batch,
    )


def split_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Split each piece shorter than a sequence in two at a seeded random point, to diversify the piece lengths."""
    length = F.col("length")
    split_point = F.when(
        length < sequence_length,
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), length),
    ).otherwise(0)
    ranges = F.array(
        F.struct(F.lit(0), split_point), F.struct(split_point, length - split_point)
    )
    parts = pieces.select("*", F.inline(ranges).alias("_skipped", "_taken")).filter(
        "_taken > 0"
    )
    part_offset = F.col("_skipped")
    part_length = F.col("_taken")
    token_bytes = tokens.TOKEN_DTYPE.itemsize
    ids = F.substring(
        "ids",
        (part_offset * token_bytes + 1).cast("int"),
        (part_length * token_bytes).cast("int"),
    )
    return parts.withColumns(
        {"start": F.col("start") + part_offset, "length": part_length, "ids": ids}
    ).select(*pieces.columns)


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    max_widths: int = MAX_DISTINCT_WIDTHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``start`` and ``length``.

    Sequences are numbered consecutively from 0, and their pieces are contiguous from offset 0. Pieces of
    the same width are ranked by a seeded hash; duplicate pieces each get their own slot. Other columns
    pass through, unless they share a name with an added column. Empty input produces empty output.
    """
    return _PackingPlan(pieces, sequence_length, max_widths).placed(seed)


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_pieces`` output into one row per sequence: ``doc_ids``, ``offsets``, ``tokens`` and padded ``ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, tokens.TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "tokens",
        F.call_function(
            "rpad",
            concatenated_ids,
            F.lit(sequence_length * tokens.TOKEN_DTYPE.itemsize),
            padding,
        ).alias("ids"),
    )


class _PackingPlan:
    """Checkpointed pieces and the packing patterns planned from their length histogram."""

    def __init__(self, pieces: DataFrame, sequence_length: int, max_widths: int):
        columns = F.struct("*").alias("piece"), F.monotonically_increasing_id().alias(
            "serial"
        )
        self._stored = checkpoint(pieces.drop("sequence_id", "offset").select(*columns))
        histogram = np.zeros(sequence_length + 1, np.int64)
        length = F.col("piece.length")
        for size, count in (
            self._stored.groupBy(F.when(length.between(1, sequence_length), length))
            .count()
            .collect()
        ):
            if size is None:
                raise ValueError(
                    "Every piece must be between one token and one sequence long."
                )
            histogram[size] = count

        self._width_of = quantize_widths(histogram, max_widths)
        demand = np.zeros_like(histogram)
        np.add.at(demand, self._width_of, histogram)
        self._patterns = plan_patterns(demand)
        self.sequences = sum(num_sequences for _, num_sequences in self._patterns)
        self.padding = self.sequences * sequence_length - int(
            histogram @ np.arange(len(histogram))
        )

    def placed(self, seed: int) -> DataFrame:
        width_by_length = F.from_json(
            F.lit(str(self._width_of.tolist())), "array<long>"
        )
        items = self._stored.select(
            "serial",
            "piece.length",
            F.get(width_by_length, F.col("piece.length").cast("int")).alias("width"),
            F.xxhash64(F.lit(seed), "piece.doc_id", "piece.start").alias("lot"),
        )
        ranked = with_row_number(items, ["width"], ["lot", "length", "serial"], "rank")
        # Safe to broadcast: there are a few slot ranges per pattern and a few patterns per width, regardless of piece count.
        with_slots = ranked.join(F.broadcast(self._slot_ranges()), "width").filter(
            "rank BETWEEN first_rank AND last_rank"
        )
        # Round-robin assignment within a range spreads copies of a duplicated document across sequences.
        assigned = with_slots.withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % sequences")
        )
        cumulative_length = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy(F.desc("width"), "rank")
        )
        placements = assigned.select(
            "serial",
            "sequence_id",
            (cumulative_length - F.col("length")).alias("offset"),
        )
        return self._stored.join(placements.hint("shuffle_hash"), "serial").select(
            "piece.*", "sequence_id", "offset"
        )

    def _slot_ranges(self) -> DataFrame:
        """Map the rank ranges of each width to ranges of sequence ids."""
        ranges, assigned, first_sequence = [], np.zeros_like(self._width_of), 0
        for pattern, num_sequences in self._patterns:
            last_ranks = assigned + num_sequences * pattern
            ranges += [
                (
                    width,
                    assigned[width] + 1,
                    last_ranks[width],
                    first_sequence,
                    num_sequences,
                )
                for width in np.flatnonzero(pattern)
            ]
            assigned, first_sequence = last_ranks, first_sequence + num_sequences
        names = ["width", "first_rank", "last_rank", "first_sequence", "sequences"]
        columns = np.array(ranges, np.int64).reshape(-1, len(names)).T
        return self._stored.sparkSession.createDataFrame(pa.table(list(columns), names))
