"""Byte-level substring deduplication using suffix arrays built by deep-shallow sorting.

The sort follows Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004):
multikey quicksort orders suffixes to a shallow depth, and blind tries break the remaining ties.
Both stages are vectorized across all groups in a block and advance one level per pass.
"""

import numpy as np
from pyspark.sql import DataFrame

from lakeweir.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from lakeweir.llm.excerpts import WindowConfig, remove_repeats
from lakeweir.llm.texts import ByteSequences, sliding_uint64_view

SHALLOW_BYTES = 16


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which
    are binary because a span may start or end inside a multi-byte character. Substrings are matched against the
    original input and never cross document boundaries.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are excluded from matching
    on both sides. Rows with the same id are processed independently and never matched against each other. Empty input
    produces no rows, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    window_config = WindowConfig(
        ByteSequences, min_bytes, gram=max(1, min(24, min_bytes // 2)), unit_bytes=1
    )
    return remove_repeats(
        docs, window_config, _find_repeated_suffixes
    ).withColumnRenamed("n_units", "n_bytes")


def deep_shallow_sort(
    data: np.ndarray, suffixes: np.ndarray, start_mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes within each bucket. ``start_mask`` marks where buckets start.

    Returns the suffix array and a mask of the suffixes that differ from their predecessor.
    """
    suffixes = suffixes.copy()
    start_mask = start_mask.copy()
    chunks = sliding_uint64_view(data, ">")
    _multikey_quicksort(chunks, suffixes, start_mask, min(depth, SHALLOW_BYTES))
    if depth > SHALLOW_BYTES and len(tied_idx := np.flatnonzero(_is_tied(start_mask))):
        starts, lengths = run_starts_and_lengths(start_mask[tied_idx])
        tries = _BlindTries(
            data,
            suffixes[tied_idx] + SHALLOW_BYTES,
            starts,
            lengths,
            depth - SHALLOW_BYTES,
        )
        ranks = np.repeat(starts, lengths) + tries.ranks()
        order = np.argsort(ranks, kind="stable")
        suffixes[tied_idx], start_mask[tied_idx] = suffixes[
            tied_idx[order]
        ], run_start_mask(ranks[order])
    return suffixes, start_mask


def _find_repeated_suffixes(
    block: ByteSequences, doc_ids: np.ndarray, anchors: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the rows, starts and ends of duplicate substrings of ``length`` bytes.

    Equal substrings are adjacent in the suffix array. In each run, all but those with the smallest id are duplicates.
    """
    counts = block.lengths - length + 1
    bucket_mask = run_start_mask(np.repeat(anchors, counts))
    suffixes, start_mask = deep_shallow_sort(
        block.data, concat_ranges(block.offsets[:-1], counts), bucket_mask, length
    )
    rows = lengths_to_segment_ids(block.lengths)[suffixes]
    starts, sizes = run_starts_and_lengths(start_mask)
    is_duplicate = doc_ids[rows] > np.repeat(
        np.minimum.reduceat(doc_ids[rows], starts), sizes
    )
    rows, local_starts = (
        rows[is_duplicate],
        suffixes[is_duplicate] - block.offsets[rows[is_duplicate]],
    )
    return rows, local_starts, local_starts + length


def _is_tied(start_mask: np.ndarray) -> np.ndarray:
    return ~(start_mask & np.append(start_mask[1:], True))


def _read_sort_keys(
    chunks: np.ndarray, positions: np.ndarray, remaining: np.ndarray | int
) -> np.ndarray:
    """Read eight bytes at each position as an order-preserving integer, zeroing any past the ``remaining`` depth."""
    unused_bits = np.asarray(8 * np.maximum(0, 8 - remaining), np.uint64)
    return chunks[positions].astype(np.uint64) >> unused_bits << unused_bits


def _multikey_quicksort(
    chunks: np.ndarray, suffixes: np.ndarray, start_mask: np.ndarray, max_depth: int
) -> None:
    """Sort groups in place by three-way partitioning on random pivots. Only the equal part advances to the next key."""
    rng = np.random.default_rng(0)
    active_idx = np.flatnonzero(_is_tied(start_mask))
    depths = np.zeros(len(active_idx), np.int64)
    keys = _read_sort_keys(chunks, suffixes[active_idx], max_depth)
    while len(active_idx):
        starts, lengths = run_starts_and_lengths(start_mask[active_idx])
        pivots = np.repeat(keys[starts + rng.integers(lengths)], lengths)
        is_less, is_equal = keys < pivots, keys == pivots
        order = np.empty(len(active_idx), np.int64)
        write_offsets = starts
        for partition_mask in (is_less, is_equal, ~(is_less | is_equal)):
            sizes = np.add.reduceat(partition_mask, starts, dtype=np.int64)
            order[concat_ranges(write_offsets, sizes)] = np.flatnonzero(partition_mask)
            start_mask[active_idx[write_offsets[sizes > 0]]] = True
            write_offsets = write_offsets + sizes
        suffixes[active_idx] = suffixes[active_idx[order]]
        depths += 8 * is_equal
        unsorted_idx = np.flatnonzero(
            _is_tied(start_mask[active_idx]) & (depths[order] < max_depth)
        )
        active_idx = active_idx[unsorted_idx]
        order = order[unsorted_idx]
        depths = depths[order]
        keys = keys[order]
        equal_idx = np.flatnonzero(is_equal[order])
        keys[equal_idx] = _read_sort_keys(
            chunks,
            suffixes[active_idx[equal_idx]] + depths[equal_idx],
            max_depth - depths[equal_idx],
        )


class _BlindTries:
    """One binary blind trie per group of ``length``-byte strings.

    A node stores only the position of the bit at which its subtrees differ. A lookup follows those bits to a leaf and
    compares the string with that leaf only. ``links`` stores the root of each trie, followed by the two children of
    each node; a link ``>= 0`` is an internal node, and ``~i`` is the leaf for string ``i``.
    """

    def __init__(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        length: int,
    ):
        self.data = data
        self.strings = positions
        self.length = length
        self.roots = lengths_to_segment_ids(sizes)
        self.groups = len(starts)
        self.bits = np.zeros(len(positions), np.int64)
        self.links = np.append(~starts, np.zeros(2 * len(positions), np.int64))
        self.nodes = 0
        pending_ids = concat_ranges(starts + 1, sizes - 1)
        while len(pending_ids):
            pending_ids = self._insert(pending_ids)

    def ranks(self) -> np.ndarray:
        """Return each string's rank: the number of smaller strings in its group."""
        ranks = np.zeros(len(self.strings), np.int64)
        string_ids = np.arange(len(ranks))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            string_ids = string_ids[is_internal]
            nodes = nodes[is_internal]
            branches = self._bit(string_ids, self.bits[nodes])
            ranks[string_ids] += (
                branches
                * np.bincount(nodes[branches == 0], minlength=self.nodes)[nodes]
            )
            nodes = self.links[self.groups + 2 * nodes + branches]
        return ranks

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert one leaf at each link where a new string diverges. Return the strings that conflicted, to retry."""
        leaves = ~self.links[
            self._descend(string_ids, np.full(len(string_ids), 8 * self.length))
        ]
        diff_bits = self._first_difference(string_ids, leaves)
        string_ids = string_ids[diff_bits >= 0]
        diff_bits = diff_bits[diff_bits >= 0]
        link_idx, insert_idx = np.unique(
            self._descend(string_ids, diff_bits), return_index=True
        )
        new_nodes = self.nodes + np.arange(len(insert_idx))
        branches = self._bit(string_ids[insert_idx], diff_bits[insert_idx])
        self.bits[new_nodes] = diff_bits[insert_idx]
        self.links[self.groups + 2 * new_nodes + branches] = ~string_ids[insert_idx]
        self.links[self.groups + 2 * new_nodes + 1 - branches] = self.links[link_idx]
        self.links[link_idx] = new_nodes
        self.nodes += len(new_nodes)
        return np.delete(string_ids, insert_idx)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link index where each string reaches a leaf, or a node that tests a bit at or past its limit."""
        link_idx = self.roots[string_ids]
        active_idx = np.arange(len(string_ids))
        while len(active_idx):
            nodes = self.links[link_idx[active_idx]]
            can_descend = (nodes >= 0) & (self.bits[nodes] < bit_limits[active_idx])
            active_idx = active_idx[can_descend]
            nodes = nodes[can_descend]
            link_idx[active_idx] = (
                self.groups
                + 2 * nodes
                + self._bit(string_ids[active_idx], self.bits[nodes])
            )
        return link_idx

    def _bit(self, string_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.strings[string_ids] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
            & 1
        )

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the position of the first differing bit for each pair of strings, or -1 if they are equal."""
        chunks = sliding_uint64_view(self.data, ">")
        diff_bits = np.full(len(left_ids), -1)
        left = self.strings[left_ids]
        right = self.strings[right_ids]
        for depth in reversed(range(0, self.length, 8)):
            remaining = self.length - depth
            xor = _read_sort_keys(chunks, left + depth, remaining) ^ _read_sort_keys(
                chunks, right + depth, remaining
            )
            rows = np.flatnonzero(xor)
            bits = np.unpackbits(xor[rows].astype(">u8").view(np.uint8)).reshape(-1, 64)
            diff_bits[rows] = 8 * depth + bits.argmax(axis=1)
        return diff_bits
