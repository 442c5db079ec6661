"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

Each fingerprint is split into three segments. A blocking key combines the index of a codeword near one
segment, which tolerates two bit errors there, with bits from the other segments that must match exactly.
By the pigeonhole principle, the key layouts cover every distribution of the errors, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import golay, linking
from skyledger.llm.batches import map_slices, text_or_empty
from skyledger.operators.components import connected_components
from skyledger.session import checkpoint, repartition_across_cores

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SLICE_SIZE = 1024

_SEED = 42
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
_HASH_BATCH_SIZE = 1 << 16
_NIBBLE_MASKS = tuple(0xF << shift for shift in range(0, 64, 4))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    Only A to Z are lower-cased and only ASCII whitespace separates words. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` for every row. A null text is treated as empty."""

    def fingerprint_batch(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> Sequence:
        return (
            doc_ids,
            text_hashes,
            [fingerprint(text, shingle_words) for text in texts.to_pylist()],
        )

    texts_df = docs.select(*_doc_key_columns(), text_or_empty().cast("binary"))
    return map_slices(
        texts_df, "doc_id long, text_hash long, fingerprint long", fingerprint_batch
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    lowest ID in the connected component. Null and empty texts have fingerprint zero and are clustered as usual.
    Texts are never truncated. Duplicate rows are preserved, a row with a null ID joins a cluster but never
    supplies its ``component_id``, and other columns are ignored. Empty input gives empty output.
    """
    return cluster_fingerprints(
        checkpoint(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the one with the lowest ID, with all its columns.

    A row with a null ID is kept only if every ID in its cluster is null. Rows with the same ID in different
    clusters are deduplicated independently. Ties on ID within a cluster are broken by the text hash.
    """

    def sort_key(doc_id: Column, text_hash: Column) -> Column:
        return F.struct(F.isnull(doc_id).alias("is_nameless"), doc_id, text_hash)

    fingerprints = compute_fingerprints(docs, shingle_words)
    assignments = _assign_components(
        fingerprints,
        sort_key(F.col("doc_id"), F.col("text_hash")),
        max_distance,
        MAX_SLICE_SIZE,
    )
    representative_keys = checkpoint(
        assignments.groupBy("component").agg(F.min("lowest").alias("key")).select("key")
    )
    keyed_df = docs.select(
        sort_key(*_doc_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed_df.join(representative_keys, "key", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_slice_size: int = MAX_SLICE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id`` and ``fingerprint`` rows. Identical fingerprints share one node."""
    assignments = checkpoint(
        _assign_components(fingerprints, F.col("doc_id"), max_distance, max_slice_size)
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    fingerprint_components = linking.adaptive_skew_join(
        assignments, component_ids, "component"
    ).selectExpr("node AS fingerprint", "component_id")
    return linking.salted_join(
        fingerprints, fingerprint_components, "fingerprint", "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def build_key_layouts(max_distance: int) -> list[tuple[range, tuple[range, ...]]]:
    """Return each key layout as the segment to decode and the bit ranges that must match exactly."""
    if not 0 <= max_distance < len(_SEGMENTS) * (golay.MAX_BIT_ERRORS + 1):
        raise ValueError("max_distance must be between 0 and 8.")
    if max_distance > 3:
        return [(segment, ()) for segment in _SEGMENTS]
    # Either some segment has no bit errors and the next one has at most two ...
    layouts = [(segment, (_SEGMENTS[i - 1],)) for i, segment in enumerate(_SEGMENTS)]
    if max_distance == 3:
        # ... or every segment has exactly one, so one half of each segment matches exactly.
        halves = [
            (segment[: len(segment) // 2], segment[len(segment) // 2 :])
            for segment in _SEGMENTS[1:]
        ]
        layouts += [(_SEGMENTS[0], exact_ranges) for exact_ranges in product(*halves)]
    return layouts


def generate_fuzzy_keys(
    fingerprints: np.ndarray, layouts: Sequence[tuple[range, tuple[range, ...]]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all blocking keys and the fingerprint that produced each key."""

    def extract_bits(values: np.ndarray, bit_range: range) -> np.ndarray:
        return values >> bit_range.start & (1 << len(bit_range)) - 1

    keys, source_fingerprints = [], []
    for layout_index, (segment, exact_ranges) in enumerate(layouts):
        indices, key = golay.find_nearby_codewords(extract_bits(fingerprints, segment))
        for bit_range in exact_ranges:
            key = key << len(bit_range) | extract_bits(fingerprints[indices], bit_range)
        keys.append(key * len(layouts) + layout_index)
        source_fingerprints.append(fingerprints[indices])
    return np.concatenate(keys), np.concatenate(source_fingerprints)


def _doc_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _assign_components(
    fingerprints: DataFrame, rank: Column, max_distance: int, max_slice_size: int
) -> DataFrame:
    """Return one row per distinct fingerprint (``node``), with its minimum ``rank`` (``lowest``) and its ``component``."""
    nodes = checkpoint(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(rank).alias("lowest")
        )
    )
    group_members = checkpoint(
        linking.collision_groups(
            _keys(repartition_across_cores(nodes.select("node"), "node"), max_distance)
        )
    )

    def within_distance(values: list[int]) -> np.ndarray:
        bits = np.array(values, np.int64).view(np.uint64)
        blocks = np.array_split(bits, len(bits) // 256 + 1)
        return np.concatenate(
            [
                np.bitwise_count(block[:, None] ^ bits) <= max_distance
                for block in blocks
            ]
        )

    sliced_members = linking.with_slice_count(group_members, F.lit(1 / max_slice_size))
    components = connected_components(
        linking.build_verified_edges(
            sliced_members, _comparison_tiles(max_distance), "node", within_distance
        )
    )
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    layouts = build_key_layouts(max_distance)
    return map_slices(
        nodes,
        "key long, node long",
        lambda values: generate_fuzzy_keys(values.to_numpy(), layouts),
    )


def _comparison_tiles(max_distance: int) -> Column:
    """Tile each group by slice pairs, unless it has so many slices that a fixed number of tiles per member is cheaper.

    Three bit errors affect at most three nibbles, so such a group is tiled by the bits that remain after masking
    out each combination of three nibbles. These tiles hold at most 4,096 fingerprints, so the cost stays linear.
    """
    if max_distance > 3:
        return linking.slice_pair_tiles()
    masks = (
        ~np.array(
            [sum(masked_nibbles) for masked_nibbles in combinations(_NIBBLE_MASKS, 3)],
            np.uint64,
        )
    ).view(np.int64)
    masks_col = F.from_json(F.lit(str(masks.tolist())), "array<long>")
    nibble_tiles = F.transform(
        masks_col, lambda mask: F.xxhash64(mask, F.col("node").bitwiseAND(mask))
    )
    return F.when(F.col("slices") > len(masks), nibble_tiles).otherwise(
        linking.slice_pair_tiles()
    )
