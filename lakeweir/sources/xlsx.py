"""Read one sheet of an ``.xlsx`` workbook (ECMA-376) using the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Iterable, Iterator
from datetime import datetime
from string import ascii_uppercase, digits
from typing import BinaryIO
from xml.etree import ElementTree

from lakeweir.functions.cells import BOOLEAN, DATE, TEXT
from lakeweir.sources.blocks import (
    BAD_WORKBOOK,
    MISSING_SHEET,
    Row,
    UnreadableUploadError,
)
from lakeweir.sources.workbooks import (
    ERROR,
    StoredCell,
    StoredRow,
    make_date_cell,
    iter_dense_rows,
    is_date_format,
    make_number_cell,
)

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")
_LETTER_VALUES = {letter: value for value, letter in enumerate(ascii_uppercase, 1)}
_MAX_COLUMNS = 16_384
_SMALL_PART_BYTES = 256 * 1024


def read_xlsx(stream: BinaryIO, sheet: str | None = None) -> Iterator[Row]:
    """Yield the rows of the named sheet, or of the first sheet by default."""
    content = stream.read()
    try:
        yield from iter_dense_rows(_Workbook(content).rows(sheet))
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableUploadError(BAD_WORKBOOK) from error


class _PackedStrings:
    """A list of strings packed into a single buffer.

    A workbook can have millions of shared strings, and each Python string adds 50 bytes of overhead.
    """

    def __init__(self, texts: Iterable[str]):
        self._bytes, self._ends = bytearray(), array("q")
        for text in texts:
            self._bytes += text.encode()
            self._ends.append(len(self._bytes))

    def __getitem__(self, index: int) -> str:
        end = self._ends[index]
        start = self._ends[index - 1] if index % len(self._ends) else 0
        return self._bytes[start:end].decode()


class _Workbook:
    def __init__(self, content: bytes):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        main_part = self._related_to("")["officeDocument"]
        self._parts = self._related_to(main_part)
        root = self._parse(main_part)
        self._sheets = root.findall("{*}sheets/{*}sheet")
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self._namespace = root.tag.removesuffix("workbook")
        self._value, self._inline, self._text, self._run = (
            self._namespace + tag for tag in ("v", "is", "t", "r")
        )
        self._date_styles = (
            self._read_date_styles() if "styles" in self._parts else set()
        )
        shared_strings = (
            self._stream(self._parts["sharedStrings"], "si")
            if "sharedStrings" in self._parts
            else ()
        )
        self._shared_texts = _PackedStrings(map(self._rich_text, shared_strings))

    def rows(self, sheet_name: str | None) -> Iterator[StoredRow]:
        sheets = [
            sheet for sheet in self._sheets if sheet_name in (None, sheet.get("name"))
        ]
        if self._sheets and not sheets:
            raise UnreadableUploadError(MISSING_SHEET)
        (relationship_id,) = (
            value for attribute, value in sheets[0].items() if attribute.endswith("}id")
        )
        for row in self._stream(self._parts[relationship_id], "row"):
            sparse_row, index = {}, -1
            for element in row:
                index = (
                    _parse_column_index(address)
                    if (address := element.get("r"))
                    else index + 1
                )
                if cell := self._cell(element):
                    sparse_row[index] = cell
            yield sparse_row

    def _cell(self, element: ElementTree.Element) -> StoredCell | None:
        cell_type = element.get("t", "n")
        value = element.findtext(self._value)
        if cell_type == "inlineStr":
            inline = element.find(self._inline)
            return None if inline is None else (self._rich_text(inline), TEXT)
        if cell_type == "str":
            return None if value is None else (_unescape(value), TEXT)
        if not value:
            return None
        if cell_type == "n":
            is_date = element.get("s", "0") in self._date_styles
            return (
                make_date_cell(float(value), self._from_1904)
                if is_date
                else make_number_cell(float(value))
            )
        if cell_type == "s":
            return self._shared_texts[int(value)], TEXT
        if cell_type == "b":
            return str(value in ("1", "true")), BOOLEAN
        return _parse_iso_date_cell(value) if cell_type == "d" else (value, ERROR)

    def _rich_text(self, element: ElementTree.Element) -> str:
        """Concatenate all rich text runs, excluding the phonetic guides that East Asian workbooks add."""
        return _unescape(
            "".join(
                [
                    run.findtext(self._text, "")
                    for run in (element, *element.findall(self._run))
                ]
            )
        )

    def _read_date_styles(self) -> set[str]:
        styles = self._parse(self._parts["styles"])
        format_codes = {
            item.get("numFmtId"): item.get("formatCode")
            for item in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        format_ids = [
            item.get("numFmtId", "0") for item in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format(int(format_id), format_codes.get(format_id))
        }

    def _related_to(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for relationship in self._parse(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            target = posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/")
            targets[relationship.attrib["Id"]] = targets[
                posixpath.basename(relationship.attrib["Type"])
            ] = target
        return targets

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._package.read(part))

    def _stream(self, part: str, tag_name: str) -> Iterator[ElementTree.Element]:
        """Yield elements with the given tag. Small parts are parsed whole for speed; large parts are streamed."""
        tag = self._namespace + tag_name
        if self._package.getinfo(part).file_size <= _SMALL_PART_BYTES:
            yield from self._parse(part).iter(tag)
            return
        with self._package.open(part) as stream:
            yield from _iter_elements(stream, tag)


def _iter_elements(stream: BinaryIO, tag: str) -> Iterator[ElementTree.Element]:
    """Yield each fully parsed element with the given tag, discarding finished elements to limit memory use."""
    events = ElementTree.iterparse(stream, ("start", "end"))
    parents = []
    for event, element in events:
        if element.tag == tag:
            yield next(candidate for _, candidate in events if candidate is element)
        elif event == "start":
            parents.append(element)
            continue
        else:
            parents.pop()
        if parents:
            parents[-1].clear()


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip(digits):
        column_number = column_number * 26 + _LETTER_VALUES[letter]
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_number - 1


def _parse_iso_date_cell(text: str) -> StoredCell:
    try:
        return str(datetime.fromisoformat(text).replace(tzinfo=None)), DATE
    except ValueError:
        return text, TEXT


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, used for control characters that XML cannot represent."""
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
