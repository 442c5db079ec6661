"""Byte-level BPE tokenization with a per-worker cache, so that repeated words are encoded only once."""

from __future__ import annotations

import json
import os
import string
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    from_binary_buffers,
    to_binary_buffers,
    lengths_to_offsets,
)

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# A cache entry takes about 150 bytes. Frequent words tend to appear early, so no eviction is needed.
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 256


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_VISIBLE = _build_byte_mask(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_PAIR = _build_byte_mask(bytes(range(0xC3, 0xE0)))
_BLANKS, _MARKS = " \n", ".,;:!?"
_BLANK = _build_byte_mask(_BLANKS.encode())
_MARK = _build_byte_mask(_MARKS.encode())


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE
    ).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level pre-tokenizer has no lookbehind, and always ends a token between a visible character and
    whitespace or between a letter and punctuation. Splitting there leaves the IDs unchanged, so words can be
    cached instead of rerunning the BPE merges. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and the offsets that delimit each text. Texts must be non-null."""
        data, text_offsets = to_binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            positions = np.flatnonzero((_BLANK | _MARK)[data[2:]]) + 2
            follows_visible = (
                _VISIBLE[data[positions - 1]] | _VISIBLE_PAIR[data[positions - 2]]
            )
            is_boundary[positions] = (
                _ALPHANUMERIC[data[positions - 1]]
                | _BLANK[data[positions]] & follows_visible
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = from_binary_buffers(data, word_offsets).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, id_offsets = to_binary_buffers(encoded.take(words.indices))
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = list(
            compress(range(len(words)), [ids is None for ids in encoded])
        )
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._merge([words[index].decode() for index in batch_indices]),
            ):
                encoded[index] = ids
                if len(self._known) < WORD_CACHE_SIZE and len(words[index]) <= 32:
                    self._known[words[index]] = ids
        return encoded

    def _merge(self, words: list[str]) -> list[bytes]:
        ids_per_word = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        ids = np.fromiter(
            (token_id for word_ids in ids_per_word for token_id in word_ids),
            TOKEN_DTYPE,
        )
        return (
            from_binary_buffers(
                ids, lengths_to_offsets(np.fromiter(map(len, ids_per_word), np.int64))
            )
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_BLANKS + _MARKS)
        for token in definition["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or has_cross_word_tokens
    )
