"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, The Computer Journal, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a word
and its 23 single-bit neighbours gives one or six codewords. Two words within Hamming distance 2 share a
neighbour, and therefore a codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
MAX_BIT_ERRORS = 2
_CHECK_BITS = 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_MAX_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(WORD_BITS - _CHECK_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to the XOR masks that give its nearby codewords, padded with -1."""
    bit_masks = 1 << np.arange(WORD_BITS)
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    neighbour_corrections = (
        error_by_syndrome[_compute_syndromes(error_by_syndrome[:, None] ^ bit_masks)]
        ^ bit_masks
    )
    unique_corrections = [sorted(set(row)) for row in neighbour_corrections.tolist()]
    return np.array(
        [row + [-1] * (_MAX_CODEWORDS - len(row)) for row in unique_corrections],
        np.int32,
    )


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into ``words`` and the 12-bit indices of their nearby codewords."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    word_indices, correction_indices = np.nonzero(corrections >= 0)
    return (
        word_indices,
        (words[word_indices] ^ corrections[word_indices, correction_indices])
        >> _CHECK_BITS,
    )
