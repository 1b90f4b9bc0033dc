"""A canonical, length-limited Huffman code over token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A code plus a bit offset of up to seven must fit in one 32-bit read.
MAX_CODE_LENGTH = 25


@dataclass(frozen=True)
class HuffmanCode:
    """A Huffman code in which id `i` takes `lengths[i]` bits; ids of length 0 cannot be encoded.

    Codes are assigned in ascending (length, id) order, so the lengths fully determine them.
    """

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> HuffmanCode:
        """Build the optimal code for these counts, with code lengths limited to `max_bits`.

        Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
        """
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
            raise ValueError(
                f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        weights = counts[used_ids].astype(np.int64)

        levels, packages = [], weights[:0]
        for _ in range(max_bits):
            items = np.concatenate([weights, packages])
            order = np.argsort(items, kind="stable")
            levels.append(order < len(weights))
            packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.uint8)
        # A single id still needs one bit.
        n_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(levels):
            n_leaves = int(is_leaf[:n_selected].sum())
            lengths[used_ids[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode ids MSB first, returning the payload and the starting bit offset of each block."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("An id that was never counted has no code")
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Shift each code into a 64-bit window starting at the 32-bit word that holds its first bit.
        word_idx = starts >> np.uint64(5)
        shifted_codes = self._codes.take(ids) >> (starts & np.uint64(31))
        group_starts = np.concatenate(
            [[0], np.flatnonzero(word_idx[1:] != word_idx[:-1]) + 1]
        )
        word_pairs = np.bitwise_or.reduceat(shifted_codes, group_starts)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        payload = words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8]
        return payload, starts[::block_tokens].astype(np.int64)

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_tokens: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids from the blocks that start at the given bit offsets.

        Blocks are independent, so decoding is vectorised across them with one table lookup per step.
        """
        padded = payload + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        max_length = int(self.lengths.max(initial=0))
        bit_offsets = np.array(block_offsets, np.int64)
        ids = np.empty((min(block_tokens, count), len(bit_offsets)), np.int32)
        for step_ids in ids:
            # Clip the index, since a short final block reads past the end of the payload.
            bits = windows.take(bit_offsets >> 3, mode="clip") >> (
                32 - max_length - (bit_offsets & 7)
            )
            step_ids[:] = self._table.take(bits & (2**max_length - 1), mode="clip")
            bit_offsets += self.lengths.take(step_ids)
        return ids.T.ravel()[:count]

    @cached_property
    def _ordered(self) -> np.ndarray:
        used_ids = np.flatnonzero(self.lengths)
        return used_ids[np.argsort(self.lengths[used_ids], kind="stable")]

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code of each id, left-aligned in 64 bits."""
        increments = np.uint64(1) << (64 - self.lengths[self._ordered]).astype(
            np.uint64
        )
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = np.cumsum(increments) - increments
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit string to the id whose code is its prefix."""
        lengths = self.lengths[self._ordered].astype(np.int64)
        return np.repeat(self._ordered.astype(np.int32), 1 << (lengths.max() - lengths))
