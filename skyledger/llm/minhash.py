"""Document fingerprinting with one-permutation MinHash, using only built-in column functions.

Each shingle is hashed once. The hash's top bits select a bin and each bin keeps its minimum (Li,
Owen and Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own random probe
order (optimal densification: Shrivastava, ICML 2017). Only the low-order bits of each minimum are
stored, and the estimate corrects for chance collisions (Li and König, WWW 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, let

_WORD_BITS = 32
_HEX_DIGITS_PER_WORD = _WORD_BITS // 4


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of ``bins * bits`` bits over lowercased word shingles."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32 on, and bits one of 1, 2, 4, 8 and 16."
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the packed fingerprint of the full text as a binary column.

        A text shorter than a shingle is treated as a single shingle. Null, empty and blank texts therefore
        share the fingerprint of the empty shingle, which matches only itself.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(as_column(text), F.lit(""))), r"\s"), ""
        )
        minima = let(F.sort_array(let(words, self._shingle_hashes)), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints. Null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            folded = diff_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(diff_bits, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        mismatch_counts = F.zip_with(
            self._unpacked(as_column(left)),
            self._unpacked(as_column(right)),
            count_mismatched_bins,
        )
        match_rate = (
            1
            - F.aggregate(mismatch_counts, F.lit(0), lambda acc, count: acc + count)
            / self.bins
        )
        collision_prob = 2.0**-self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return one long per non-empty bin: the bin ID followed by the low-order bits of its minimum hash."""

        def get_bin_id(value: Column) -> Column:
            return F.shiftrightunsigned(value, 65 - self.bins.bit_length())

        min_hashes = F.filter(
            sorted_hashes,
            lambda value, i: (i == 0)
            | (get_bin_id(value) != get_bin_id(F.get(sorted_hashes, i - 1))),
        )
        return F.transform(
            min_hashes,
            lambda value: F.shiftleft(get_bin_id(value), self.bits).bitwiseOR(
                self._low(value)
            ),
        )

    def _densified(self, minima: Column) -> Column:
        def fill_empty_bin(empty_bin_id: Column) -> Column:
            # An empty bin's probe order is given by hashing its ID with each non-empty bin's ID, lowest hash first.
            def add_probe_rank(entry: Column) -> Column:
                probe_rank = F.xxhash64(empty_bin_id, F.shiftright(entry, self.bits))
                return F.shiftleft(probe_rank, self.bits).bitwiseOR(self._low(entry))

            return F.array_min(F.transform(minima, add_probe_rank))

        def fill_all_bins(filled_bin_ids: Column) -> Column:
            def get_bin_value(bin_id: Column) -> Column:
                bin_minimum = F.get(
                    minima, F.array_position(filled_bin_ids, bin_id).cast("int") - 1
                )
                return self._low(F.coalesce(bin_minimum, fill_empty_bin(bin_id)))

            return F.transform(
                F.sequence(F.lit(0).cast("long"), F.lit(self.bins - 1)), get_bin_value
            )

        return let(
            F.transform(minima, lambda entry: F.shiftright(entry, self.bits)),
            fill_all_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_hex_word(start: Column) -> Column:
            zero = F.lit(0).cast("long")
            word = F.aggregate(
                F.slice(values, start, bins_per_word),
                zero,
                lambda acc, value: acc * 2**self.bits + value,
            )
            return F.lpad(F.hex(word), _HEX_DIGITS_PER_WORD, "0")

        return F.unhex(
            F.array_join(
                F.transform(
                    F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word)),
                    encode_hex_word,
                ),
                "",
            )
        )

    def _unpacked(self, fingerprint: Column) -> Column:
        word_bytes = _WORD_BITS // 8
        starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(word_bytes)
        )
        return F.transform(
            starts,
            lambda start: F.conv(
                F.hex(F.substring(fingerprint, start, word_bytes)), 16, 10
            ).cast("long"),
        )

    def _low(self, value: Column) -> Column:
        return value.bitwiseAND((1 << self.bits) - 1)


def add_fingerprints(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``, replacing any existing column with that name.

    Rows are processed independently, so there is no shuffle, and duplicate rows and null IDs pass through.
    """
    return docs.withColumn(output_col, hasher.fingerprint(text_col))
