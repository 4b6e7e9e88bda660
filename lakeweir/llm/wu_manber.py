"""Word-level Wu-Manber multi-pattern search (1994), using n-grams of test items as the patterns."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from lakeweir.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    slice_by_weight,
)
from lakeweir.llm.texts import WordSequences

BLOCK_WORDS = 2
_LANE_WORDS = 128
_COMPARED_PAIRS = 20_000
_HASHED_BLOCKS = 200_000


class PatternIndex:
    """An index of all n-grams of ``width`` words in the items selected by ``rows``.

    ``shifts`` maps the hash of a block of words to how far the search can skip when its window ends with that block.
    ``keys`` sorts the patterns by the hash of their last block, then by the hash of their first block.
    """

    def __init__(self, items: WordSequences, rows: np.ndarray, width: int):
        self.items = items
        self.width = width
        self.block = min(BLOCK_WORDS, width)
        lengths = items.lengths[rows]
        self.slot_shift = 64 - max(16, int(4 * lengths.sum()).bit_length())
        self.shifts = np.full(
            1 << (64 - self.slot_shift), min(255, width - self.block + 1), np.uint8
        )
        # Every block ends a pattern (shift 0), except an item's leading blocks, which shift to its first pattern's end.
        block_counts = lengths - self.block + 1
        ends = concat_ranges(np.full(len(rows), self.block), block_counts)
        slots = (
            self._block_hashes(
                items, np.repeat(items.offsets[rows], block_counts) + ends
            )
            >> self.slot_shift
        )
        np.minimum.at(
            self.shifts, slots, np.clip(width - ends, 0, 255).astype(np.uint8)
        )

        starts = concat_ranges(items.offsets[rows], lengths - width + 1)
        item_rows = np.repeat(rows, lengths - width + 1)
        keys = self._keys(items, starts)
        ngram_hashes = items.gram_hashes(0, items.offsets[-1] - width + 1, width)[
            starts
        ]
        order = np.lexsort((ngram_hashes, item_rows, keys))
        order = order[
            run_start_mask(keys[order], item_rows[order], ngram_hashes[order])
        ]
        self.keys = keys[order]
        self.starts = starts[order]
        self.owners = item_rows[order].astype(np.int32)

    def occurrences(
        self, texts: WordSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (starting word positions, row indices of the matched items)."""
        starts = self._stops(texts) - self.width
        keys = self._keys(texts, starts)
        first = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first
        for batch in slice_by_weight(counts, _COMPARED_PAIRS):
            text_pos = np.repeat(starts[batch], counts[batch])
            patterns = concat_ranges(first[batch], counts[batch])
            item_pos = self.starts[patterns]
            mask = pc.equal(
                texts.cut(text_pos, text_pos + self.width),
                self.items.cut(item_pos, item_pos + self.width),
            )
            mask = mask.to_numpy(zero_copy_only=False)
            yield text_pos[mask], self.owners[patterns[mask]]

    def _stops(self, texts: WordSequences) -> np.ndarray:
        """Return the end positions of candidate windows (shift 0). Texts are split into lanes for a vectorized scan."""
        lanes = -(-np.maximum(0, texts.lengths - self.width + 1) // _LANE_WORDS)
        rows = lengths_to_segment_ids(lanes)
        ends = (
            texts.offsets[rows]
            + self.width
            + _LANE_WORDS * concat_ranges(np.zeros_like(lanes), lanes)
        )
        limits = np.minimum(ends + _LANE_WORDS, texts.offsets[rows + 1] + 1)
        candidates = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._block_hashes(texts, ends) >> self.slot_shift]
            candidates.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidates)

    def _keys(self, texts: WordSequences, starts: np.ndarray) -> np.ndarray:
        suffix, prefix = (
            self._block_hashes(texts, starts + end) >> 32
            for end in (self.width, self.block)
        )
        return suffix << 32 | prefix

    def _block_hashes(self, texts: WordSequences, ends: np.ndarray) -> np.ndarray:
        chunks = np.array_split(ends, 1 + len(ends) // _HASHED_BLOCKS)
        return np.concatenate(
            [texts.hashes(chunk - self.block, chunk) for chunk in chunks]
        )
