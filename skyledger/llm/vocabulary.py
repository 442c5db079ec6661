"""An open vocabulary for n-gram models: a token id combines the word's shape and hash, so no word list is needed."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_slices, lengths_to_offsets
from skyledger.llm.packets import MAX_UINT16, LongHashTable
from skyledger.session import checkpoint

HASH_BITS = 40
# A word equal to the previous two becomes STUTTER. Models never train on that token, so repetition is always penalised.
_SPECIAL_TOKENS = NOTHING, START, END, STUTTER = tuple(
    shape << HASH_BITS for shape in range(1, 5)
)
_FIRST_WORD_SHAPE = len(_SPECIAL_TOKENS) + 1
_LETTERINGS = 7
_LENGTH_STEPS = (4, 7, 11, 21)
_ENDINGS = 4
NUM_SHAPES = _FIRST_WORD_SHAPE + _LETTERINGS * (len(_LENGTH_STEPS) + 1) * _ENDINGS


@dataclass(frozen=True)
class TokenBatch:
    """The concatenated, dictionary-encoded tokens of a batch of texts.

    ``seats`` holds each token's index into the distinct ``ids``, and ``sizes`` the token count per text.
    Every text is followed by ``END`` and then ``START``.
    """

    ids: np.ndarray
    seats: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, skip_stutter: bool = False) -> TokenBatch:
        words, text_indices = _split_words(texts)
        encoded = words.dictionary_encode()
        word_bytes = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = (
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
            )
            >> 64 - HASH_BITS
        )
        ids = (
            _FIRST_WORD_SHAPE + _compute_word_shapes(encoded.dictionary)
        ) << HASH_BITS | hashes.view(np.int64)

        indices = encoded.indices.to_numpy() + len(_SPECIAL_TOKENS)
        is_repeat = np.zeros(len(indices), bool)
        is_repeat[2:] = (
            (indices[2:] == indices[1:-1])
            & (indices[2:] == indices[:-2])
            & (text_indices[2:] == text_indices[:-2])
        )
        indices[is_repeat] = _SPECIAL_TOKENS.index(STUTTER)
        if skip_stutter:
            indices = indices[~is_repeat]
            text_indices = text_indices[~is_repeat]
        sizes = np.bincount(text_indices, minlength=len(texts))
        separators = np.tile(
            [_SPECIAL_TOKENS.index(END), _SPECIAL_TOKENS.index(START)], len(texts)
        )
        return cls(
            np.r_[_SPECIAL_TOKENS, ids],
            np.insert(indices, np.repeat(lengths_to_offsets(sizes)[1:], 2), separators),
            sizes + 2,
        )

    def trigrams(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the codes of the first, middle and last word of the trigram ending at each token."""
        codes = codebook.encode(self.ids)
        start_code = codes[_SPECIAL_TOKENS.index(START)]
        text_offsets = lengths_to_offsets(self.sizes)[:-1]
        last = codes[self.seats]
        middle = np.roll(last, 1)
        middle[text_offsets] = start_code
        first = np.roll(middle, 1)
        first[text_offsets] = start_code
        return first, middle, last


@dataclass(frozen=True)
class Codebook:
    """Maps frequent words to short codes. Other words keep their id, so encoding saves space without changing results."""

    ids_by_code: np.ndarray

    @cached_property
    def _codes(self) -> LongHashTable:
        return LongHashTable(self.ids_by_code, np.arange(len(self.ids_by_code)))

    def encode(self, ids: np.ndarray) -> np.ndarray:
        return self._codes.get(ids, ids)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        ids, is_short = codes.copy(), codes < MAX_UINT16
        ids[is_short] = self.ids_by_code[codes[is_short]]
        return ids


def build_codebook(texts: DataFrame, size: int = MAX_UINT16) -> tuple[Codebook, int]:
    """Return a codebook of at most ``size`` frequent words in a text column, and the total token count."""

    def count_tokens(batch: pa.Array) -> Sequence:
        tokens = TokenBatch.of(batch)
        counts = np.bincount(tokens.seats, minlength=len(tokens.ids))
        # Words that occur only once in a slice are pooled under NOTHING, so they only count towards the total.
        counts[_SPECIAL_TOKENS.index(NOTHING)] = np.count_nonzero(counts == 1)
        keep_mask = (counts > 1) | (tokens.ids == NOTHING)
        return tokens.ids[keep_mask], counts[keep_mask]

    totals = checkpoint(
        map_slices(texts, "id long, uses long", count_tokens)
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"))
    )
    # Checkpointing merges the per-partition candidates on an executor, so the driver collects only the final top ids.
    top_ids = checkpoint(
        totals.orderBy(F.desc("uses"), "id").limit(min(size, MAX_UINT16)).select("id")
    )
    ids = top_ids.toArrow()["id"].to_numpy()
    return Codebook(ids), totals.agg(F.sum("uses")).first()[0] or 0


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the words with the index of each word's source text."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's character class, length bucket and trailing punctuation as a single integer."""

    def to_mask(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)

    stripped = pc.ascii_rtrim(words, string.punctuation)
    length = pc.utf8_length(stripped).to_numpy()
    char_class_masks = [
        length == 0,
        ~to_mask(pc.utf8_is_alnum(stripped)),
        to_mask(pc.utf8_is_decimal(stripped)),
        ~to_mask(pc.utf8_is_alpha(stripped)),
        to_mask(pc.utf8_is_title(stripped)),
        to_mask(pc.utf8_is_upper(stripped)),
    ]
    punct_count = (
        pc.binary_length(words).to_numpy() - pc.binary_length(stripped).to_numpy()
    )
    ends_sentence = to_mask(pc.not_equal(pc.ascii_rtrim(words, ".!?"), words))
    punct_class = np.select(
        [punct_count == 0, punct_count > 1, ends_sentence],
        range(_ENDINGS - 1),
        _ENDINGS - 1,
    )
    char_class = np.select(char_class_masks, range(_LETTERINGS - 1), _LETTERINGS - 1)
    return (
        char_class * (len(_LENGTH_STEPS) + 1) + np.digitize(length, _LENGTH_STEPS)
    ) * _ENDINGS + punct_class
