"""Workbook cell helpers for sparse rows, number formats and the 1900 and 1904 date systems."""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from lakeweir.functions.cells import DATE, DECIMAL, INTEGER
from lakeweir.sources.blocks import Row

# A cell is a (text, kind) pair. A stored row is a sparse mapping of column indexes to populated cells.
StoredCell = tuple[str, int]
StoredRow = dict[int, StoredCell]
ERROR = 0

# IDs of the built-in date and time number formats.
_BUILTIN_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)

_EMPTY_CELL: StoredCell = ("", ERROR)


def iter_dense_rows(sheet: Iterable[StoredRow]) -> Iterator[Row]:
    """Yield non-empty rows in dense form, starting at column A. Error cells below the header are treated as empty."""
    for row_index, sparse_row in enumerate(filter(None, sheet)):
        texts, kinds = zip(
            *[
                sparse_row.get(index, _EMPTY_CELL)
                for index in range(max(sparse_row) + 1)
            ]
        )
        if row_index and ERROR in kinds:
            texts = ["" if kind == ERROR else text for text, kind in zip(texts, kinds)]
        yield texts, kinds


def is_date_format(format_id: int, custom_code: str | None) -> bool:
    """Return whether a number format displays a date or time, ignoring quoted, bracketed and escaped parts."""
    if custom_code is None:
        return format_id in _BUILTIN_DATE_FORMAT_IDS
    return _DATE_LETTERS.search(_FORMAT_LITERALS.sub("", custom_code)) is not None


def make_number_cell(number: float) -> StoredCell:
    if number.is_integer():
        return str(int(number)), INTEGER if -(2**63) <= number < 2**63 else DECIMAL
    return repr(number), DECIMAL


def make_date_cell(serial_date: float, use_1904_epoch: bool) -> StoredCell:
    """Convert an Excel serial date to a date cell, rounded to the nearest millisecond."""
    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if use_1904_epoch
        else datetime(1899, 12, 31 if 1 <= serial_date < 60 else 30)
    )
    try:
        return (
            str(epoch + timedelta(milliseconds=round(serial_date * 86_400_000))),
            DATE,
        )
    except (OverflowError, ValueError):
        return "#VALUE!", ERROR
