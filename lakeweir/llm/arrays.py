"""Array idioms that the tasks share. Ragged data is a flat array cut by ``offsets``, as in Arrow."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts begins, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before them."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_starts_and_lengths(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that a mask of their first rows marks."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch become one."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    heads = np.ones(len(starts), bool)
    heads[1:] = starts[1:] > reach[:-1]
    first, lengths = run_starts_and_lengths(heads)
    return starts[first], reach[first + lengths - 1]


def merge_spans_by_group(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the spans of each owner separately. Returns owners, starts and ends, ordered by owner and start."""
    base = owners.astype(np.int64) << 32
    starts, ends = merge_spans(base + starts, base + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into slices that exceed a total weight of ``limit`` by their last element at most."""
    starts, lengths = run_starts_and_lengths(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    )
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
