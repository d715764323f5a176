"""Wavelet matrix: a self-indexing representation of a sequence.

Each bit plane stores one bit of every symbol, most significant first. Between planes, symbols are stably sorted by the
bit just stored, so rank maps a position to the next plane and select maps it back.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


class BitPlane:
    """Packed bit vector, indexed for rank and select by the cumulative popcount before each 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        padded = packed.ljust((size // BLOCK_BITS + 1) * BLOCK_BITS // 8, b"\0")
        self.blocks = np.frombuffer(padded, "<u8").reshape(-1, WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of the given bit before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        ones_in_block = np.bitwise_count(
            self.blocks[block_indices] << (64 - prefix_lengths)
        ).sum(axis=1, dtype=np.int64)
        ones = self.ones_before[block_indices] + ones_in_block
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.blocks)) - self.ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * BLOCK_BITS
        for power in reversed(range(BLOCK_BITS.bit_length() - 1)):
            positions += (self.rank(bit, positions + (1 << power)) <= ranks) << power
        return positions

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        return self.rank(bits, positions) + bits * self.zeros


@dataclass(frozen=True)
class WaveletMatrix:
    """Token IDs stored as indices into ``alphabet``, sorted by descending frequency so high-order planes compress."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def build(cls, token_ids: np.ndarray) -> Self:
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol.take(token_ids), []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & 1 << shift != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(token_ids))
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype(token_ids.dtype), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def decode(self) -> np.ndarray:
        """Decode all token IDs. Inverting the sorts plane by plane is much faster than accessing each position."""
        symbols = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            unsorted = np.empty_like(symbols)
            unsorted[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = symbols[plane.zeros :] | 1 << shift
            symbols = unsorted
        return self.alphabet.take(symbols)

    def count(self, token_id: int) -> int:
        _, start, stop = self._run_of(token_id)
        return stop - start

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of a token ID in ascending order."""
        symbol, start, stop = self._run_of(token_id)
        positions = np.arange(start, stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run_of(self, token_id: int) -> tuple[int, int, int]:
        """Return a token's symbol and the start and stop of its contiguous range after the last plane's sort."""
        if token_id not in self.alphabet:
            return 0, 0, 0
        symbol = int(np.argmax(self.alphabet == token_id))
        bounds = np.array([0, len(self)])
        for level, plane in enumerate(self.planes, start=1):
            bounds = plane.descend(symbol >> len(self.planes) - level & 1, bounds)
        return symbol, *bounds.tolist()
