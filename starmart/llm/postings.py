"""Positional inverted index and phrase search for one segment of a corpus.

A position is a word offset into the segment's concatenated documents. Terms are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.words import ALPHANUMERIC, Words
from starmart.llm.workers import bounded_slices, sizes_to_offsets, concat_ranges

# ``frequencies`` holds the length of each term's posting list, and ``gaps`` holds the delta-encoded positions of the
# concatenated lists.
SEGMENT_SCHEMA = "doc_ids array<long>, word_counts array<long>, terms array<binary>, frequencies binary, gaps binary"

_STORAGE_DTYPE = np.dtype("<i4")
_CANDIDATE_BATCH_SIZE = 500_000
# A posting's search key is ``term * _TERM_STRIDE + position``, which keeps the key ranges of different terms far apart.
_TERM_STRIDE = 2**33
_NO_TERM = -1


def extract_terms(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def invert(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Build the inverted index for a batch of ``doc_id`` and ``text``, as a single ``SEGMENT_SCHEMA`` row."""
    words = extract_terms(documents["text"])
    positions = np.sort(
        words.ids.astype(np.int64) * _TERM_STRIDE + np.arange(len(words.ids))
    ) & (_TERM_STRIDE - 1)
    list_columns = {
        "doc_ids": documents["doc_id"],
        "word_counts": pa.array(words.counts),
        "terms": words.vocabulary.cast(pa.binary()),
    }
    binary_columns = {
        "frequencies": np.bincount(words.ids),
        "gaps": np.diff(positions, prepend=0),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {
            name: pa.array([values.astype(_STORAGE_DTYPE).tobytes()])
            for name, values in binary_columns.items()
        }
    )


@dataclass(frozen=True)
class Phrases:
    """Phrase queries built from sliding word windows over test items.

    ``windows`` has one matrix per window length. Each row is a window: its item index, followed by its term IDs.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    windows: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "Phrases":
        """Extract all ``window_size``-word windows from each ``text``. A shorter item with any words is one window."""
        words = extract_terms(items["text"].combine_chunks())
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        lengths = np.minimum(words.counts, window_size)
        windows = []
        for length in np.unique(lengths[lengths > 0]):
            item_rows = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_rows] - length + 1
            terms = words.ids[
                concat_ranges(words.borders[item_rows], window_counts)[:, None]
                + np.arange(length)
            ]
            item_windows = np.column_stack(
                [
                    np.repeat(encoded_ids.indices.to_numpy()[item_rows], window_counts),
                    terms,
                ]
            )
            windows.append(np.unique(item_windows, axis=0))
        return cls(encoded_ids.dictionary, words.vocabulary.cast(pa.binary()), windows)


class Segment:
    """A searchable index segment, decoded from a stored ``SEGMENT_SCHEMA`` row."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.borders = sizes_to_offsets(row["word_counts"][0].values.to_numpy())
        self._terms = row["terms"][0].values
        self._frequencies = np.frombuffer(
            row["frequencies"][0].as_buffer(), _STORAGE_DTYPE
        )
        self._list_starts = sizes_to_offsets(self._frequencies)
        self._positions = np.frombuffer(
            row["gaps"][0].as_buffer(), _STORAGE_DTYPE
        ).cumsum(dtype=np.int64)
        postings = (
            np.repeat(np.arange(len(self._terms)) * _TERM_STRIDE, self._frequencies)
            + self._positions
        )
        self._postings = np.concatenate(
            [[-_TERM_STRIDE], postings, [len(self._terms) * _TERM_STRIDE]]
        )

    def search(self, phrases: Phrases, slop: int) -> np.ndarray:
        """Return matches as a 3 x N array of item index, start and exclusive end. Overlaps are merged per item."""
        segment_term_ids = np.full(len(phrases.vocabulary), _NO_TERM)
        query_term_ids = (
            pc.index_in(self._terms, phrases.vocabulary).fill_null(_NO_TERM).to_numpy()
        )
        segment_term_ids[query_term_ids[query_term_ids != _NO_TERM]] = np.flatnonzero(
            query_term_ids != _NO_TERM
        )
        matches = [np.empty((3, 0), np.int64)]
        for windows in phrases.windows:
            windows = windows[
                (segment_term_ids != _NO_TERM)[windows[:, 1:]].all(axis=1)
            ]
            items = windows[:, 0]
            terms = segment_term_ids[windows[:, 1:]]
            for batch in bounded_slices(
                self._frequencies[terms].min(axis=1), _CANDIDATE_BATCH_SIZE
            ):
                window_idx, first, last = self._occurrences(terms[batch], slop)
                in_same_document = self.document_at(first) == self.document_at(last)
                matches.append(
                    _joined(
                        np.stack([items[batch][window_idx], first, last + 1])[
                            :, in_same_document
                        ]
                    )
                )
        return _joined(np.concatenate(matches, axis=1))

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, positions, "right") - 1

    def _occurrences(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index into ``terms``, the first position and the last position of each occurrence.

        Candidate start positions come from the posting list of a window's rarest term, minus that term's offset. They
        are intersected with the other lists in ascending frequency order, so long lists are probed rather than scanned.
        """
        length = terms.shape[1]
        frequency_order = np.argsort(self._frequencies[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        window_idx = np.repeat(np.arange(len(terms)), self._frequencies[rarest])
        start = (
            self._positions[
                concat_ranges(self._list_starts[rarest], self._frequencies[rarest])
            ]
            - frequency_order[window_idx, 0]
        )
        for rank in range(1, length):
            offset = frequency_order[window_idx, rank]
            within_slop = (
                self._next(terms[window_idx, offset], start + offset - slop)
                <= start + offset + slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        if not slop:
            return window_idx, start, start + length - 1

        # Every term is within ``slop`` of its expected position. Scan forward and then backward to verify term order
        # and find the minimal span.
        anchor = frequency_order[window_idx, 0]
        first = start + anchor
        for offset in reversed(range(length - 1)):
            first = np.where(
                offset < anchor,
                self._previous(terms[window_idx, offset], first - 1),
                first,
            )
        last = first - 1
        for offset in range(length):
            last = self._next(terms[window_idx, offset], last + 1)
        first = last
        for offset in reversed(range(length - 1)):
            first = self._previous(terms[window_idx, offset], first - 1)
        is_match = (last < len(self._positions)) & (last - first < length + slop)
        return window_idx[is_match], first[is_match], last[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a sentinel far past the segment end."""
        base = terms * _TERM_STRIDE
        next_positions = (
            self._postings[np.searchsorted(self._postings, base + positions)] - base
        )
        return np.where(
            next_positions < len(self._positions), next_positions, _TERM_STRIDE // 2
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before its position, or -1 if there is none."""
        base = terms * _TERM_STRIDE
        return np.maximum(
            self._postings[
                np.searchsorted(self._postings, base + positions, "right") - 1
            ]
            - base,
            -1,
        )


def _joined(matches: np.ndarray) -> np.ndarray:
    items, starts, ends = matches[:, np.lexsort(matches[1::-1])]
    running_max_end = np.maximum.accumulate(items * _TERM_STRIDE + ends)
    group_offsets = np.flatnonzero(
        items * _TERM_STRIDE + starts >= np.concatenate([[0], running_max_end])[:-1]
    )
    return np.stack(
        [
            items[group_offsets],
            starts[group_offsets],
            np.maximum.reduceat(ends, group_offsets),
        ]
    )
