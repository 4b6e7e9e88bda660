"""Word shingle sets and an in-memory similarity join over the few thousand sets that a task holds at a time."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from lakeweir.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from lakeweir.llm.texts import WHITESPACE_LOWERCASE_TABLE, WordSequences

_LENGTH_BITS = 5
_STRIPE_TEXTS = 512


class ShingleSets:
    """The distinct shingles of each text as 64-bit keys, sorted in ascending order.

    The high bits of a key decrease as its words get longer. Sorting by key therefore gives a global ordering that
    tends to put rare shingles first without computing frequencies.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = WordSequences(texts, WHITESPACE_LOWERCASE_TABLE)
        widths = np.minimum(words.lengths, width)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        ends = starts + np.repeat(widths, counts)
        hashes = np.zeros(len(starts), np.uint64)
        num_grams = int(words.offsets[-1]) - width + 1
        if num_grams > 0:
            hashes = mix64(words.gram_hashes(0, num_grams, width)).take(
                starts, mode="clip"
            )
        short_idx = offsets[:-1][(widths > 0) & (widths < width)]
        hashes[short_idx] = words.hashes(starts[short_idx], ends[short_idx])
        length_ranks = np.maximum(
            0,
            (1 << _LENGTH_BITS)
            - 1
            - 2 * (words.bounds[ends] - words.bounds[starts]) // width,
        )
        keys = (
            length_ranks.astype(np.uint64) << (64 - _LENGTH_BITS)
            | hashes >> _LENGTH_BITS
        )
        _sort_segments(keys, offsets)
        rows = lengths_to_segment_ids(counts)
        distinct_mask = run_start_mask(rows, keys)
        self.keys = keys[distinct_mask]
        self.rows = rows[distinct_mask]
        self.offsets = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.offsets)

    def prefixes(
        self, threshold: Fraction, min_shared: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the indices of each set's prefix, for prefix filtering.

        A prefix is long enough to contain the first ``min_shared`` elements that the set shares with any similar set.
        """
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        return concat_ranges(
            self.offsets[:-1],
            np.minimum(self.sizes, self.sizes - min_overlap + min_shared),
        )


class LocalSimilarityJoin:
    """An in-memory Jaccard self-join. Only pairs that pass the size filter and every prefix filter are verified."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self.sets = sets
        self.threshold = threshold
        self.count = len(sets.sizes)
        _, self._tokens, doc_freqs = np.unique(
            sets.keys, return_inverse=True, return_counts=True
        )
        self._candidates = build_candidate_bitmap(
            sets, self._tokens, doc_freqs, threshold
        )
        self._held = np.zeros(len(doc_freqs), bool)

    def links_of(self, row: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``mask`` that match ``row`` at the threshold, and their Jaccard similarities to it."""
        sets, (numerator, denominator) = self.sets, self.threshold.as_integer_ratio()
        candidates = np.flatnonzero(
            np.unpackbits(self._candidates[row], count=self.count, bitorder="little")
            & mask
        )
        if not len(candidates):
            return candidates, np.empty(0)
        size = sets.sizes[row]
        probe_tokens = self._tokens[sets.offsets[row] : sets.offsets[row + 1]]
        candidates = candidates[
            np.minimum(sets.sizes[candidates], size) * denominator
            >= np.maximum(sets.sizes[candidates], size) * numerator
        ]
        candidate_sizes = sets.sizes[candidates]
        self._held[probe_tokens] = True
        is_shared = self._held[
            self._tokens[concat_ranges(sets.offsets[candidates], candidate_sizes)]
        ]
        self._held[probe_tokens] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(candidate_sizes)[:-1], dtype=np.int64
        )
        union = size + candidate_sizes - intersection
        is_match = intersection * denominator >= union * numerator
        return candidates[is_match], intersection[is_match] / union[is_match]

    def first_rows(self) -> np.ndarray:
        """Return the smallest row in each row's connected component. Already connected pairs are not verified."""
        roots = np.arange(self.count)
        unvisited = np.ones(self.count, bool)
        for root in range(self.count):
            if unvisited[root]:
                unvisited[root], component = False, [root]
                for row in component:
                    neighbors, _ = self.links_of(row, unvisited)
                    unvisited[neighbors] = False
                    component.extend(neighbors.tolist())
                roots[component] = root
        return roots


def build_candidate_bitmap(
    sets: ShingleSets, tokens: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build a bit matrix of the pairs whose prefixes overlap in all three orderings: longest, rarest and random."""
    by_length = np.arange(len(doc_freqs))
    orderings = [
        by_length,
        doc_freqs << 32 | by_length,
        mix64(by_length.astype(np.uint64) + np.uint64(1)),
    ]
    prefixes = sets.prefixes(threshold)
    bitmaps = []
    for ranks in orderings:
        token_ranks = ranks[tokens]
        _sort_segments(token_ranks, sets.offsets)
        bitmaps.append(
            _build_overlap_bitmap(
                sets.rows[prefixes], token_ranks[prefixes], len(sets.sizes)
            )
        )
    return np.bitwise_and.reduce(bitmaps)


def _build_overlap_bitmap(
    rows: np.ndarray, tokens: np.ndarray, num_rows: int
) -> np.ndarray:
    """Build one bitmap per row, marking every row that shares a token with it."""
    _, tokens, doc_freqs = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = doc_freqs > 1
    rows = rows[is_shared[tokens]]
    tokens = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
    starts = np.flatnonzero(run_start_mask(rows))
    bitmap = np.zeros(
        (num_rows, -(-num_rows // _STRIPE_TEXTS), _STRIPE_TEXTS // 64), "<u8"
    )
    for stripe in range(bitmap.shape[1]):
        in_stripe = rows // _STRIPE_TEXTS == stripe
        bits = (rows[in_stripe] % _STRIPE_TEXTS).astype(np.uint64)
        posting_bitmaps = np.zeros((is_shared.sum(), bitmap.shape[2]), np.uint64)
        np.bitwise_or.at(
            posting_bitmaps, (tokens[in_stripe], bits >> 6), np.uint64(1) << (bits & 63)
        )
        bitmap[rows[starts], stripe] = np.bitwise_or.reduceat(
            posting_bitmaps[tokens], starts
        )
    return bitmap.reshape(num_rows, -1).view(np.uint8)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
