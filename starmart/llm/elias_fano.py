"""Elias-Fano encoding: store n sorted integers below u in about n * (2 + log2(u / n)) bits, with random access.

The low bits of each value are stored verbatim. The high bits are unary-coded: value i sets bit ``high part + i`` of a
bit vector, so decoding it requires finding the i-th set bit (a select query).
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<IIB")
_BLOCK_BITS = 256
_RANK_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``blocks`` is the unary bit vector; ``ones_before`` counts set bits before each block."""

    count: int
    low_width: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must be in rising order.")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )
        unary = np.zeros(
            (((max_value >> low_width) + count) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        unary.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = unary.sum(axis=1)
        ranks = (popcounts.cumsum() - popcounts).astype(_RANK_TYPE)
        return cls(
            count,
            low_width,
            np.packbits(low_bits[:, :low_width]),
            np.packbits(unary, axis=1),
            ranks,
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``. Each lookup binary-searches the block ranks and scans one block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} values.")
        block_ids = (
            np.searchsorted(self.ones_before, indices.astype(_RANK_TYPE), "right") - 1
        )
        local_ranks = np.unpackbits(self.blocks[block_ids], axis=1).cumsum(
            axis=1, dtype=np.int16
        )
        bit_offsets = (
            local_ranks > (indices - self.ones_before[block_ids])[:, None]
        ).argmax(axis=1)
        values = (block_ids * _BLOCK_BITS + bit_offsets - indices).astype(
            np.uint64
        ) << np.uint64(self.low_width)
        for bit in range(self.low_width):
            byte, shift = np.divmod(indices * self.low_width + bit, 8)
            values |= (self.lows[byte] >> (7 - shift) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.blocks), self.low_width)
        return (
            header
            + self.lows.tobytes()
            + self.blocks.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, block_count, low_width = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        lows, blocks, ranks = np.split(
            body,
            np.cumsum([-(-count * low_width // 8), block_count * _BLOCK_BITS // 8]),
        )
        return cls(
            count,
            low_width,
            lows,
            blocks.reshape(block_count, -1),
            ranks.view(_RANK_TYPE).copy(),
        )
