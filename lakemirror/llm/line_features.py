"""Compute the inputs to the quality rules: counts to sum per text, and features for each line."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemirror.llm.arrays import (
    sizes_to_bounds,
    coverage_mask,
    factorize,
    item_row_indices,
    row_sums,
    utf8_bytes,
)
from lakemirror.llm.words import TokenizedTexts, get_window_starts

# Line features and their weights before training. Positive weights indicate content.
PRIOR_WEIGHTS = {
    "constant": 0.5,
    "length": 2.0,
    "ends_sentence": 1.0,
    "symbols": -8.0,
    "exclamations": -4.0,
    "capitals": -4.0,
    "digits": -3.0,
    "repeats_earlier_line": -1.5,
    "repeated_phrases": -2.0,
    "stutter": -6.0,
}

REPEAT_WINDOW = 3

# Byte classes in UTF-8 text. A continuation byte does not start a character.
_BYTE_CLASSES = {
    "other": b"",
    "space": string.whitespace.encode(),
    "continuation": bytes(range(0x80, 0xC0)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
}
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _kind

_SENTENCE_TERMINATORS = pa.array(list(".?!\"')’”»。！？"))


@dataclass(frozen=True)
class LineBatch:
    """The non-blank lines of a batch. Text ``i`` spans lines ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        line_lists = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_rtrim_whitespace(line_lists.flatten())
        is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
        lines = line_lists.flatten().filter(is_non_blank)
        bounds = sizes_to_bounds(is_non_blank)[
            sizes_to_bounds(pc.list_value_length(line_lists).to_numpy())
        ]

        words = TokenizedTexts.of(lines)
        byte_counts = _count_byte_classes(lines)
        char_counts = (
            sum(byte_counts.values())
            - byte_counts["space"]
            - byte_counts["continuation"]
        )
        repeated_word_counts = row_sums(
            _repeated_ngram_mask(words, words.bounds[bounds]), words.bounds
        )
        line_ids = factorize(item_row_indices(bounds) * len(lines) + factorize(lines))
        is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
        last_chars = pc.utf8_slice_codeunits(trimmed, -1).filter(is_non_blank)
        counts = {
            "n_words": words.counts,
            "word_chars": char_counts,
            "n_symbols": byte_counts["symbol"],
            "n_dup_lines": is_duplicate,
            "n_repeat_words": repeated_word_counts,
        }
        features = {
            "constant": np.ones(len(lines)),
            "length": np.minimum(np.log(words.counts) / np.log(20), 1),
            "ends_sentence": pc.is_in(last_chars, _SENTENCE_TERMINATORS).to_numpy(
                zero_copy_only=False
            ),
            "symbols": np.minimum(byte_counts["symbol"] / words.counts, 1),
            "exclamations": np.minimum(byte_counts["exclamation"] / words.counts, 1),
            "capitals": byte_counts["capital"] / char_counts,
            "digits": byte_counts["digit"] / char_counts,
            "repeats_earlier_line": is_duplicate,
            "repeated_phrases": repeated_word_counts / words.counts,
            "stutter": row_sums(_equals_previous_word(words), words.bounds)
            / words.counts,
        }
        return cls(
            bounds, counts, np.column_stack([features[name] for name in PRIOR_WEIGHTS])
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return row_sums(values, self.bounds)


def _count_byte_classes(lines: pa.Array) -> dict[str, np.ndarray]:
    content, bounds = utf8_bytes(lines)
    bin_indices = np.repeat(np.arange(len(lines)) * len(_BYTE_CLASSES), np.diff(bounds))
    bin_indices += _BYTE_CLASS_LOOKUP[content]
    counts = np.bincount(bin_indices, minlength=len(lines) * len(_BYTE_CLASSES))
    return dict(zip(_BYTE_CLASSES, counts.reshape(-1, len(_BYTE_CLASSES)).T))


def _repeated_ngram_mask(words: TokenizedTexts, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in their text."""
    starts = get_window_starts(text_bounds, REPEAT_WINDOW)
    ngram_ids = item_row_indices(text_bounds)[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    return coverage_mask(
        starts[np.bincount(ngram_ids)[ngram_ids] > 1], REPEAT_WINDOW, len(words)
    )


def _equals_previous_word(words: TokenizedTexts) -> np.ndarray:
    mask = np.diff(words.codes, prepend=-1) == 0
    mask[words.bounds[:-1]] = False
    return mask
