"""Encode texts with a ``tokenizers`` file, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakemirror.llm.arrays import utf8_bytes

ID_TYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CHUNKS_PER_CALL = 1024

# Cache limits per encoder: the number of chunks, and the size of each chunk in bytes.
_REMEMBERED_CHUNKS = 800_000
_LONGEST_REMEMBERED = 32
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Bit flags for the roles a byte can have at a chunk boundary.
_SPACE = 1
_WORD_START = 2
_LETTER = 4
_PUNCTUATION = 8


class ChunkEncoder:
    """A caching encoder whose output matches encoding each full text without adding special tokens.

    A byte-level tokenizer always starts a new token at the last whitespace before a word, and at
    punctuation that follows a letter. Texts are split into chunks at those positions, and each
    chunk's token ids are cached. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        self._roles = self._byte_roles()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        text_bytes, text_bounds = utf8_bytes(texts)
        roles = self._roles[text_bytes]
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[:-2] = (roles[:-1] & _SPACE > 0) & (roles[1:] & _WORD_START > 0)
        is_boundary[1:-1] |= (roles[:-1] & _LETTER > 0) & (roles[1:] & _PUNCTUATION > 0)
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_bounds), pa.py_buffer(text_bytes)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_bounds) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_bounds, text_bounds)],
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``chunks``, encoding only cache misses."""
        chunk_indices = pc.index_in(self._known_chunks, chunks)
        hit_indices = chunk_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = pa.array(self._encode_each(new_chunks), _ID_LIST_TYPE)
        ids = pa.concat_arrays(
            [self._known_ids.filter(chunk_indices.is_valid()), new_ids]
        )
        if len(self._known_chunks) < _REMEMBERED_CHUNKS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_chunks), _LONGEST_REMEMBERED
            )
            self._known_chunks = pa.concat_arrays(
                [self._known_chunks, new_chunks.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_each(self, chunks: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            texts = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield encoding.ids

    def _byte_roles(self) -> np.ndarray:
        """Build the byte-to-role lookup table so that no chunk boundary touches an added token."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
        )
        added_bytes = set("".join(token.content for token in added_tokens).encode())
        added_first_bytes = {token.content.encode()[0] for token in added_tokens}
        roles = np.zeros(256, np.uint8)
        if splits_at_spaces:
            roles[list(string.whitespace.encode())] |= _SPACE
            roles[
                list(
                    set(range(33, 256))
                    - set(_UNICODE_SPACE_LEAD_BYTES)
                    - added_first_bytes
                )
            ] |= _WORD_START
            roles[list(string.ascii_letters.encode())] |= _LETTER
            roles[list(set(string.punctuation.encode()) - added_bytes)] |= _PUNCTUATION
        return roles


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> ChunkEncoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(definition)
