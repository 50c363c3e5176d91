"""Vectorised word splitting for batches of texts, without allocating a Python object per word.

Separators are always ASCII, so splitting operates on UTF-8 bytes and never breaks a multi-byte character.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.workers import sizes_to_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the slices of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``vocabulary[ids[borders[i]:borders[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Split each text into words, defined as maximal runs of bytes in the byte class ``word_bytes``."""
        data, offsets = concat_text_bytes(texts)
        in_word = byte_class_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = split_bytes(
            np.frombuffer(data, np.uint8)[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``ngram_size`` consecutive symbols."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    num_ngrams = max(0, len(symbols) - ngram_size + 1)
    hashes = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes += symbols[offset : offset + num_ngrams]
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(32)
    hashes *= multiplier
    return hashes
