"""Vectorized canonical, length-limited Huffman coding for token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Tokens per block. Decoding can start at any block, from its stored bit offset.
BLOCK_TOKENS = 256
# Bounds the decoding table, which has 2 ** (longest code length) entries.
_LONGEST_CODE = 24


@dataclass(frozen=True)
class HuffmanCode:
    """A Huffman code in which id ``i`` takes ``lengths[i]`` bits; 0 marks an unused id.

    Only the lengths need to be stored, since codes are assigned in order of length, then id.
    """

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal ``max_bits``-limited code by package-merge (Larmore, Hirschberg, 1990)."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= _LONGEST_CODE or len(used_ids) > 2**max_bits:
            raise ValueError(
                f"max_bits must be at most {_LONGEST_CODE} and fit {len(used_ids)} ids"
            )
        ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
        weights = counts[ids_by_frequency]
        leaf_masks, packages = [], weights[:0]
        for _ in range(max_bits):
            items = np.concatenate([weights, packages])
            order = np.argsort(items, kind="stable")
            leaf_masks.append(order < len(weights))
            packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(weights) - 2, len(weights))
        for is_leaf in reversed(leaf_masks):
            n_leaves = int(is_leaf[:n_selected].sum())
            lengths[ids_by_frequency[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the encoded ids, most significant bit first, and the bit offset of each block."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError(f"Id {ids[lengths == 0][0]} has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Align each code within a 64-bit pair: the 32-bit word where it starts and the next one.
        aligned_codes = self._left_aligned_codes.take(ids) >> (bit_offsets & 31)
        first_in_word = np.searchsorted(
            bit_offsets, np.arange(0, bit_offsets[-1] + 1, 32, dtype=np.uint64)
        )
        word_pairs = np.bitwise_or.reduceat(aligned_codes, first_in_word)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::BLOCK_TOKENS].astype(
            np.int64
        )

    def decode(
        self, encoded: bytes, block_offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only their blocks in a vectorized pass."""
        first_block, n_skipped = divmod(start, BLOCK_TOKENS)
        bit_offsets = block_offsets[first_block : -(-stop // BLOCK_TOKENS)].astype(
            np.uint64
        )
        # Pad the buffer, since decoding a partial last block reads past the end of the data.
        words = np.frombuffer(encoded + bytes(4 * BLOCK_TOKENS), ">u4").astype(
            np.uint64
        )
        word_pairs = words[:-1] << 32 | words[1:]
        table = self._table
        lookup_shift = 64 - self._width
        entries = np.empty((BLOCK_TOKENS, len(bit_offsets)), np.uint32)
        for step in range(BLOCK_TOKENS):
            lookahead = word_pairs.take((bit_offsets >> 5).view(np.int64)) << (
                bit_offsets & 31
            )
            entries[step] = entry = table.take(
                (lookahead >> lookup_shift).view(np.int64)
            )
            bit_offsets += entry & 31
        return (entries >> 5).T.ravel()[n_skipped : n_skipped + stop - start]

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ids_and_shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical code order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        ids, entry_counts = self._ids_and_shares
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = np.cumsum(entry_counts) - entry_counts
        return codes << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from lookahead bits to an id, with its code length in the low five bits."""
        ids, entry_counts = self._ids_and_shares
        return np.repeat((ids << 5 | self.lengths[ids]).astype(np.uint32), entry_counts)
