"""Vectorised word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lakemirror.llm.arrays import sizes_to_bounds

# The golden-ratio multiplier and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace, with the words dictionary-encoded against a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        bounds = sizes_to_bounds(pc.list_value_length(word_lists).to_numpy())
        is_word = pc.binary_length(words).to_numpy() > 0
        if not is_word.all():
            words = words.filter(is_word)
            bounds = sizes_to_bounds(is_word)[bounds]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxh3_64_intdigest, vocab_bytes, repeat(seed))
        return np.fromiter(hashes, np.uint64, len(vocab_bytes))[self.codes]


def get_window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of every window of ``width`` words that fits within one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(width, len(ends) + width) <= ends)


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of every window of ``width`` hashes by repeated doubling."""
    if len(hashes) < width:
        return hashes[:0]
    window_hashes, length = hashes, 1
    for bit in f"{width:b}"[1:]:
        window_hashes = (
            window_hashes[:-length] * np.uint64(pow(_HASH_BASE, length, 1 << 64))
            + window_hashes[length:]
        )
        length *= 2
        if bit == "1":
            window_hashes = window_hashes[:-1] * np.uint64(_HASH_BASE) + hashes[length:]
            length += 1
    return mix_hashes(window_hashes)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)
