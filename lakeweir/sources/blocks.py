"""Format-independent representation of a decoded upload.

Each version is split into one or more blocks of consecutive data rows. For each column, a block holds the cell
``texts`` (null for missing values) and their ``kinds`` (workbook cell types). Every block includes the header,
so it can be processed independently without a join, and Spark row size does not grow with file size.

A version without data rows has one empty block. An unreadable version has one block with a ``reason`` and, if
its content was quarantined, the quarantine location in ``kept_at``.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, zip_longest

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    LongType,
    StringType,
    TimestampNTZType,
)

from lakeweir.functions.cells import NULL_MARKERS
from lakeweir.schemas import build_schema
from lakeweir.tasks import SLICE_BYTES

# Upload rejection reasons.
UNSUPPORTED_FORMAT = "unsupported_format"
LEGACY_XLS = "legacy_xls"
BAD_ENCODING = "bad_encoding"
BAD_WORKBOOK = "bad_workbook"
MISSING_SHEET = "missing_sheet"
NO_HEADER = "no_header"
BAD_RECORD = "bad_record"

# Not a rejection: the file was overwritten after some of its blocks were emitted, so those blocks must be ignored.
WITHDRAWN = "withdrawn"

BLOCK_SCHEMA = build_schema(
    object_key=StringType(),
    last_modified=TimestampNTZType(),
    byte_count=LongType(),
    reason=StringType(),
    kept_at=StringType(),
    header=ArrayType(StringType()),
    first_row=LongType(),
    row_count=LongType(),
    columns=ArrayType(
        build_schema(texts=ArrayType(StringType()), kinds=ArrayType(ByteType()))
    ),
)

BLOCK_BYTES = 1024 * 1024
MAX_BUFFERED_BYTES = 64 * 1024 * 1024

# A row's cell texts and cell types. The types are empty if all cells are plain text.
Row = tuple[Sequence[str], Sequence[int]]

_BYTES_PER_CELL = 16
_NULL_MARKERS = frozenset(NULL_MARKERS)


class UnreadableUploadError(Exception):
    """Raised with the rejection reason when an upload cannot be read."""


def cut_into_blocks(
    read_rows: Callable[[], Iterator[Row]],
    block_bytes: int = BLOCK_BYTES,
    held_bytes: int = MAX_BUFFERED_BYTES,
) -> Iterator[dict]:
    """Eagerly validate a whole file and return its blocks. The first row from ``read_rows`` is the header.

    A corrupt final row must reject the file before any block is emitted, so rows are buffered until the end, or
    read a second time if they exceed ``held_bytes``. Memory use is bounded regardless of file size.
    As Python objects, short rows take ten times their estimated size, so all but the latest chunk are pickled.
    """
    pickled_chunks = []
    chunk = []
    num_columns = 0
    size = 0
    pickled_size = 0
    for row in read_rows():
        num_columns = max(num_columns, len(row[0]))
        if size <= held_bytes:
            if size - pickled_size >= SLICE_BYTES:
                pickled_chunks.append(pickle.dumps(chunk))
                chunk, pickled_size = [], size
            chunk.append(row)
            size += _estimate_row_bytes(row, len(row[0]))
    if not chunk:
        raise UnreadableUploadError(NO_HEADER)
    buffered_rows = chain(chain.from_iterable(map(pickle.loads, pickled_chunks)), chunk)
    return _iter_blocks(
        buffered_rows if size <= held_bytes else read_rows(), num_columns, block_bytes
    )


def weigh(block: dict) -> int:
    """Estimate the size of a block in bytes, including its header."""
    header = block.get("header", ())
    return block.get("size", 0) + _estimate_row_bytes((header, ()), len(header))


def _iter_blocks(
    rows: Iterator[Row], num_columns: int, block_bytes: int
) -> Iterator[dict]:
    fields, _ = next(rows)
    header = [*fields, *[""] * (num_columns - len(fields))]
    first_row = 1
    for chunk, size in _chunk_rows(rows, num_columns, block_bytes):
        if chunk or first_row == 1:
            columns = _transpose_rows(chunk, num_columns)
            yield {
                "header": header,
                "first_row": first_row,
                "row_count": len(chunk),
                "columns": columns,
                "size": size,
            }
            first_row += len(chunk)


def _chunk_rows(
    rows: Iterable[Row], num_columns: int, block_bytes: int
) -> Iterator[tuple[list[Row], int]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _estimate_row_bytes(row, num_columns)
        if size >= block_bytes:
            yield chunk, size
            chunk, size = [], 0
    yield chunk, size


def _transpose_rows(rows: list[Row], num_columns: int) -> list[tuple]:
    texts = list(zip_longest(*[row[0] for row in rows]))
    texts += [[None] * len(rows)] * (num_columns - len(texts))
    values = [
        [None if text in _NULL_MARKERS else text for text in column] for column in texts
    ]
    return list(
        zip_longest(values, zip_longest(*[row[1] for row in rows]), fillvalue=())
    )


def _estimate_row_bytes(row: Row, num_columns: int) -> int:
    return len("".join(row[0])) + num_columns * _BYTES_PER_CELL
