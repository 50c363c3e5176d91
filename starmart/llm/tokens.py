"""Encode text with a ``tokenizers`` file, producing the same token ids as the library but several times faster.

Subword tokenizers never merge across pre-tokenizer boundaries. Texts are therefore split at positions guaranteed to be
such boundaries, and the library encodes each distinct piece once per worker instead of at every occurrence.
If splitting is not known to be safe for a tokenizer's configuration, whole texts are encoded instead.
"""

import json
import os
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from starmart.llm.words import (
    byte_class,
    split_bytes,
    byte_class_mask,
    concat_text_bytes,
)

# Token ids are packed into a binary column using this dtype.
ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 2 * 1024 * 1024
# Per-worker cache limits: the number of cached pieces and the size of each piece in bytes.
MAX_REMEMBERED = 1_000_000
MAX_CACHE_KEY_BYTES = 32

# Tokenizer components that preserve the boundaries found by ``_piece_borders``.
_SPLIT_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_SPACE = byte_class(rb"[ \t\n\r]")
# Leading bytes of characters that cannot be whitespace. All non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE = byte_class(rb"[!-~\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_NEWLINE = byte_class(rb"\n")


def broadcast_tokenizer(
    spark: SparkSession,
    name: str,
    folder: str | None = None,
    *,
    special_as_text: bool = False,
) -> Broadcast:
    """Broadcast a tokenizer file. A relative ``name`` is resolved against ``folder`` (default ``$TOKENIZER_DIR``).

    As in the library, a literal special token in the text, such as ``<|endoftext|>``, maps to that token's id. With
    ``special_as_text`` it is encoded as plain text, which prevents a document from injecting a document separator.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
    return spark.sparkContext.broadcast(
        (path.read_text(encoding="utf-8"), special_as_text)
    )


def count_token_ids(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str, special_as_text: bool = False):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        self._may_cut = _preserves_boundaries(config)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        data, text_offsets = concat_text_bytes(texts)
        piece_offsets = self._piece_borders(data, text_offsets)
        pieces = split_bytes(data, piece_offsets).dictionary_encode()
        encoded = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        id_bytes, offsets = concat_text_bytes(encoded.take(pieces.indices))
        ids = np.frombuffer(id_bytes, ID_TYPE)
        offsets = offsets[np.searchsorted(piece_offsets, text_offsets)]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:] // ID_TYPE.itemsize, end_id)
            offsets = offsets + ID_TYPE.itemsize * np.arange(len(offsets))
        return split_bytes(ids, offsets).cast(pa.binary())

    def _piece_borders(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before a word's leading space, between letter and punctuation, after a lone newline."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            next_is_visible = byte_class_mask(data, _VISIBLE)[1:]
            is_boundary[:-2] = byte_class_mask(data, _SPACE)[:-1] & next_is_visible
            is_boundary[1:-1] |= byte_class_mask(data, _NEWLINE)[:-1] & next_is_visible
            is_boundary[1:-1] |= (
                byte_class_mask(data, _LETTER)[:-1]
                & byte_class_mask(data, _PUNCTUATION)[1:]
            )
            for token in self._added_tokens:
                # The library extracts added tokens first, which changes how the preceding whitespace is split.
                pos = data.find(token)
                while pos >= 0:
                    is_boundary[max(0, pos - 1) : pos + len(token)] = False
                    pos = data.find(token, pos + 1)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        token_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        if len(self._known) + len(cache_misses) > MAX_REMEMBERED:
            # Frequent pieces tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED // 2))
        texts = [pieces[i].decode(errors="replace") for i in cache_misses]
        for i, encoding in zip(
            cache_misses,
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
        ):
            token_ids[i] = np.array(encoding.ids, ID_TYPE).tobytes()
            if len(pieces[i]) <= MAX_CACHE_KEY_BYTES:
                self._known[pieces[i]] = token_ids[i]
        return token_ids


@lru_cache(maxsize=1)
def encoder_of(definition: str, special_as_text: bool) -> Encoder:
    """Return the worker's encoder, reused across tasks. Its cache affects only performance, never results."""
    return Encoder(definition, special_as_text)


def _preserves_boundaries(config: dict) -> bool:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return [] if component is None else component.get(steps_key, [component])

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        return (
            step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            and step.get("use_regex", True) == use_regex
        )

    if any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word", "normalized")
    ):
        return False
    normalizers = get_steps(config["normalizer"], "normalizers")
    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [only_step]:
            return is_byte_level(only_step, True) and not normalizers
        case [first_step, second_step]:
            has_safe_normalizers = all(
                step in _SPLIT_SAFE_NORMALIZERS for step in normalizers
            )
            return (
                first_step == _WORD_SPLIT
                and is_byte_level(second_step, False)
                and has_safe_normalizers
            )
    return False
