"""Canonical, length-limited Huffman coding of token IDs, vectorized over batches of documents.

A document's codes are concatenated most significant bit first and padded to a byte boundary. A
checkpoint records the bit offset of each block of IDS_PER_BLOCK IDs. Decoding can start at any
checkpoint, so all blocks in a batch are decoded together, with one table lookup per ID.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from rxlake.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    sizes_to_offsets,
)

IDS_PER_BLOCK = 128
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from token counts. Unused IDs get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, smaller IDs
    get the longer codes.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of {max_bits} bits; the most is {MAX_CODE_LENGTH}."
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[ids_by_count]
    level_weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        weights = np.concatenate(
            [leaf_weights, level_weights[:-1:2] + level_weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        level_weights = weights[order]
        leaf_masks.append(order < len(leaf_weights))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaf_weights) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, with codes assigned in order of length and then token ID."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_rows = 1 << (self.max_bits - lengths[self._ids].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each token ID, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = sizes_to_offsets(self._table_rows)[:-1].astype(
            np.uint64
        ) << (64 - self.max_bits)
        return codes

    @cached_property
    def table(self) -> np.ndarray:
        """The decoding table, mapping each ``max_bits``-bit pattern to ``id << 5 | length`` for its leading code."""
        entries = np.repeat(
            self._ids << 5 | self.lengths[self._ids], self._table_rows
        ).astype(np.uint32)
        return np.pad(entries, (0, (1 << self.max_bits) - len(entries)))

    def pack(
        self, doc_sizes: np.ndarray, ids: np.ndarray
    ) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Encode flat token IDs into per-document checkpoints and payloads, given each document's token count."""
        id_offsets = sizes_to_offsets(doc_sizes)
        ids = ids.astype(np.intp)
        widths = self.lengths.take(ids)
        non_empty = np.flatnonzero(doc_sizes)
        widths[id_offsets[non_empty + 1] - 1] += (
            -np.add.reduceat(widths, id_offsets[non_empty], dtype=np.uint8) % 8
        )
        bit_offsets = sizes_to_offsets(widths)

        # Codes never overlap, so summing those that start in a 32-bit word yields that word and its overflow.
        starts = bit_offsets[:-1].view(np.uint64)
        shifts = starts & 31
        prefix_sums = np.cumsum(self.codes.take(ids) >> shifts)
        sums = np.diff(
            np.concatenate(
                [
                    np.zeros(1, np.uint64),
                    prefix_sums[shifts + widths >= 32],
                    prefix_sums[-1:],
                ]
            )
        )
        stream = np.zeros(len(sums) + 1, np.uint32)
        stream[:-1] = sums >> 32
        stream[1:] |= sums.astype(np.uint32)

        block_offsets, doc_index, start_in_doc = _compute_block_layout(doc_sizes)
        checkpoints = (
            bit_offsets[id_offsets[doc_index] + start_in_doc]
            - bit_offsets[id_offsets[doc_index]]
        )
        return to_list_array(block_offsets, checkpoints), to_binary_array(
            bit_offsets[id_offsets] // 8, stream.astype(">u4").view(np.uint8)
        )

    def unpack(
        self, doc_sizes: np.ndarray, checkpoints: pa.ListArray, payloads: pa.Array
    ) -> np.ndarray:
        """Decode payloads into a flat array of token IDs in document order, given each document's token count."""
        byte_counts, data = from_binary_array(payloads, "u1")
        _, doc_index, start_in_doc = _compute_block_layout(doc_sizes)
        bit_offsets = (
            8 * sizes_to_offsets(byte_counts)[doc_index]
            + checkpoints.flatten().to_numpy()
        )

        # Partial blocks read past their end; the extra IDs are discarded after decoding.
        padded = np.pad(data, (0, IDS_PER_BLOCK * MAX_CODE_LENGTH // 8 + 4))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for row in entries:
            lookahead = windows.take(bit_offsets >> 3) << (
                bit_offsets.astype(np.uint32) & 7
            )
            row[:] = self.table.take(lookahead >> (32 - self.max_bits))
            bit_offsets += row & 31
        return (entries.T >> 5)[
            np.arange(IDS_PER_BLOCK) < (doc_sizes[doc_index] - start_in_doc)[:, None]
        ]


def _compute_block_layout(
    doc_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-document block offsets, plus each block's document index and token offset within that document."""
    block_counts = -(-doc_sizes // IDS_PER_BLOCK)
    block_offsets = sizes_to_offsets(block_counts)
    doc_index = np.repeat(np.arange(len(doc_sizes)), block_counts)
    return (
        block_offsets,
        doc_index,
        (np.arange(len(doc_index)) - block_offsets[doc_index]) * IDS_PER_BLOCK,
    )
