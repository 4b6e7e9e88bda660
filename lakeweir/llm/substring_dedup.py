"""Word-level substring deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference. It is partitioned into blocks so that each passage is co-located with every
earlier text that could match it over a full window. Each block is indexed, and its passages are factorized against
its earlier documents.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import lengths_to_segment_ids, concat_ranges, run_start_mask
from lakeweir.llm.excerpts import WindowConfig, remove_repeats
from lakeweir.llm.texts import WordSequences, to_binary_array


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row: ``doc_id``,
    ``n_words``, the maximal removed ``spans`` of word positions, and the ``kept`` words joined by single spaces.
    Passages are matched against the original input, not the deduplicated output.

    Null or blank texts have no words, and long texts are never truncated. Rows with a null id are excluded from
    matching on both sides. Rows with the same id are processed independently and never matched against each other.
    Empty input produces no rows, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    window_config = WindowConfig(
        WordSequences, min_words, gram=max(1, min(12, min_words // 2)), unit_bytes=4
    )
    deduped_df = remove_repeats(docs, window_config, long_factors).withColumnRenamed(
        "n_units", "n_words"
    )
    return deduped_df.withColumn("kept", F.rtrim(F.col("kept").cast("string")))


def long_factors(
    block: WordSequences, doc_ids: np.ndarray, anchors: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Greedily factorize a block and return the rows, starts and ends of matches of at least ``length`` words.

    A greedy parse misses matches that start inside one factor and end in a later one, so windows that cross a factor
    boundary are looked up as well.
    """
    index = ReferenceIndex(block, doc_ids)
    positions = block.offsets[:-1]
    last_starts = block.offsets[1:] - length
    starts, sizes, crossing_starts = [], [], []
    while len(positions):
        match_lengths = index.longest_matches(positions)
        starts.append(positions)
        sizes.append(match_lengths)
        boundaries = positions + np.maximum(match_lengths, 1)
        first_starts = np.maximum(positions + 1, boundaries - length + 1)
        crossing_starts.append(
            concat_ranges(
                first_starts,
                np.maximum(0, np.minimum(boundaries, last_starts + 1) - first_starts),
            )
        )
        is_active = boundaries <= last_starts
        positions = boundaries[is_active]
        last_starts = last_starts[is_active]
    starts.append(np.concatenate(crossing_starts))
    sizes.append(index.longest_matches(starts[-1]))
    starts = np.concatenate(starts)
    sizes = np.concatenate(sizes)
    starts = starts[sizes >= length]
    sizes = sizes[sizes >= length]
    rows = index.rows[starts]
    return rows, starts - block.offsets[rows], starts - block.offsets[rows] + sizes


class ReferenceIndex:
    """A word-level suffix array over a block, for finding a position's longest match in an earlier document."""

    def __init__(self, block: WordSequences, doc_ids: np.ndarray):
        self.rows = lengths_to_segment_ids(block.lengths)
        self.size = len(self.rows)
        self.remaining = block.offsets[1:][self.rows] - np.arange(self.size)
        # Prefix doubling: names[k][i] identifies the 2**k words from position i, truncated at the end of the passage.
        self.names = [
            to_binary_array(block.data, block.bounds)
            .dictionary_encode()
            .indices.to_numpy()
        ]
        for level in range(max(1, int(block.lengths.max() - 1).bit_length())):
            self._double(1 << level)
        self.places = np.empty(self.size, np.int64)
        self.places[self.suffixes] = np.arange(self.size)
        # Sparse table: earliest[k][i] is the minimum document rank among the 2**k suffixes from suffix array index i.
        self.ages = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)[
            self.rows
        ]
        self.earliest = [self.ages[self.suffixes]]
        for level in range(self.size.bit_length() - 1):
            self.earliest.append(
                np.minimum(
                    self.earliest[-1][: -(1 << level)], self.earliest[-1][1 << level :]
                )
            )

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of each position's longest match in an earlier document.

        The longest match is the nearest suffix from an earlier document on either side in the suffix array.
        """
        max_lengths = np.zeros(len(positions), np.int64)
        for ranks in self._nearest_earlier(positions):
            valid_idx = np.flatnonzero((ranks >= 0) & (ranks < self.size))
            lcp = self._common_words(
                positions[valid_idx], self.suffixes[ranks[valid_idx]]
            )
            max_lengths[valid_idx] = np.maximum(max_lengths[valid_idx], lcp)
        return max_lengths

    def _double(self, step: int) -> None:
        pairs = self.names[-1].astype(np.int64) << 32
        pairs[:-step] |= np.where(
            self.remaining[:-step] > step, self.names[-1][step:] + 1, 0
        )
        self.suffixes = np.argsort(pairs)
        ranks = np.empty(self.size, np.int32)
        ranks[self.suffixes] = np.cumsum(
            run_start_mask(pairs[self.suffixes]), dtype=np.int32
        )
        self.names.append(ranks)

    def _nearest_earlier(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array index of the nearest suffix from an earlier document on each side.

        Uses binary lifting to expand the range around each suffix while it contains no earlier document.
        """
        doc_ranks = self.ages[positions]
        low = self.places[positions]
        high = low + 1
        for level, range_mins in reversed(list(enumerate(self.earliest))):
            step = 1 << level
            low -= step * (
                (low >= step) & (range_mins.take(low - step, mode="clip") >= doc_ranks)
            )
            high += step * (
                (high < len(range_mins))
                & (range_mins.take(high, mode="clip") >= doc_ranks)
            )
        return low - 1, high

    def _common_words(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self.remaining[left], self.remaining[right])
        lcp = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            is_equal = ranks.take(left + lcp, mode="clip") == ranks.take(
                right + lcp, mode="clip"
            )
            lcp += (is_equal & (lcp + (1 << level) <= max_lcp)) * (1 << level)
        return lcp
