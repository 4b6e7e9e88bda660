"""Flat byte and word arrays for batches of texts, so that tasks can use vectorized operations, not Python loops."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeweir.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    slice_by_weight,
)

CHUNK_BYTES = 1 << 20
_MIN_ROW_BYTES = 256
_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r", lower=False)
WHITESPACE_LOWERCASE_TABLE = make_translation_table(b" \t\n\v\f\r", lower=True)
ALPHANUMERIC_LOWERCASE_TABLE = make_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower=True
)


class ByteSequences:
    """Texts in one byte buffer: text ``i`` spans units ``offsets[i]`` to ``offsets[i + 1]``. Nulls count as empty."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = flatten_bytes(texts)
        self.data = _pad_bytes(data)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def byte_positions(self, positions: np.ndarray) -> np.ndarray:
        return positions

    def gram_hashes(self, start: int, stop: int, length: int) -> np.ndarray:
        """Return a rolling hash of the n-gram of ``length`` units at each position from ``start`` to ``stop``.

        The high bits of each hash are the best mixed.
        """
        chunks = (
            sliding_uint64_view(self.data)[start : stop + max(0, length - 8)]
            & _LOW_BYTE_MASKS[min(length, 8)]
        )
        return _polynomial_hash(
            chunks, [*range(0, length - 8, 8), max(0, length - 8)], stop - start
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each range of units."""
        starts = self.byte_positions(starts)
        chunks = sliding_uint64_view(self.data)
        lengths = self.byte_positions(ends) - starts
        acc = (
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        if len(long_idx := np.flatnonzero(lengths > 8)):
            counts = (lengths[long_idx] - 1) >> 3
            range_ids = np.repeat(long_idx, counts)
            byte_offsets = concat_ranges(np.ones_like(counts), counts) << 3
            tails = (
                chunks[starts[range_ids] + byte_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
            )
            acc[long_idx] += np.add.reduceat(
                mix64(tails + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
                lengths_to_offsets(counts)[:-1],
            )
        return mix64(acc)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each range of units."""
        starts = self.byte_positions(starts)
        lengths = self.byte_positions(ends) - starts
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(
        self, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the bytes of each text with the given spans removed.

        Spans must be sorted and non-overlapping, and are measured in units from the start of their text.
        """
        starts, ends = (
            self.byte_positions(self.offsets[row_ids] + positions)
            for positions in (starts, ends)
        )
        byte_offsets = self.byte_positions(self.offsets)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=byte_offsets[-1]
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_counts = np.bincount(
            row_ids, ends - starts, len(byte_offsets) - 1
        ).astype(np.int64)
        return to_binary_array(
            self.data[: byte_offsets[-1]][keep_mask],
            byte_offsets - lengths_to_offsets(removed_counts),
        )


class WordSequences(ByteSequences):
    """Tokenized texts whose units are words. In ``data``, each word is followed by exactly one space."""

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        raw, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        raw = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = raw != _SPACE
        is_terminator = np.zeros(len(raw), bool)
        np.greater(in_word[:-1], in_word[1:], out=is_terminator[1:])
        self.offsets = np.searchsorted(np.flatnonzero(is_terminator), offsets)
        self.data = _pad_bytes(raw[in_word | is_terminator])
        self.bounds = np.append(0, np.flatnonzero(self.data == _SPACE) + 1)

    def byte_positions(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds[positions]

    def gram_hashes(self, start: int, stop: int, length: int) -> np.ndarray:
        positions = np.arange(start, stop + length - 1)
        return _polynomial_hash(
            self.hashes(positions, positions + 1), range(length), stop - start
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(row_ids: np.ndarray, num_rows: int, values: pa.Array) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row id."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)).astype(np.int32),
        values,
    )


def to_span_lists(
    row_ids: np.ndarray, num_rows: int, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return to_list_array(
        row_ids, num_rows, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each position as one integer."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` bytes of ``text`` to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in slice_by_weight(_row_bytes(batch), chunk_bytes):
            yield batch[row_slice]


def chunk_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``chunk_batches``, but keep rows with the same key in one chunk. Batches must be sorted by ``key``."""
    remainder = None
    for chunk in chunk_batches(batches, chunk_bytes):
        buffered = chunk if remainder is None else pa.concat_batches([remainder, chunk])
        last_group_start = run_starts_and_lengths(
            run_start_mask(buffered[key].to_numpy())
        )[0][-1]
        if last_group_start:
            yield buffered[:last_group_start]
        remainder = buffered[last_group_start:]
    if remainder is not None:
        yield remainder


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return np.maximum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _MIN_ROW_BYTES
    )


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(8, np.uint8)])


def _polynomial_hash(
    symbols: np.ndarray, shifts: Iterable[int], count: int
) -> np.ndarray:
    acc = np.zeros(count, np.uint64)
    for shift in shifts:
        acc += symbols[shift : shift + count]
        acc *= GOLDEN_GAMMA
    return acc
