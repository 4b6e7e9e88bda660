"""Read CSV uploads with mixed dialects.

Spark's CSV source supports one delimiter and one schema per read, and tolerates malformed quoting. This reader
detects the delimiter and column count per file, rejects malformed files entirely, and reads any mix in one job.
"""

import codecs
import csv
import re
import sys
from collections import deque
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.sources.blocks import BAD_ENCODING, BAD_RECORD, Row, UnreadableUploadError
from lakeweir.sources.objects import with_content

# Candidate delimiters to look for in the header, in order of preference.
DELIMITERS = {"comma": ",", "tab": "\t", "semicolon": ";", "bar": "|"}
NO_DELIMITER = "none"

_HEADER_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_QUOTED_TEXT_PATTERN = r'"[^"]*+"?'
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")
_CLOSING_QUOTE_PATTERN = re.compile(r'(?:[^"]++|"")*+"')

# Surrogates never occur in valid UTF-8, so they are safe sentinels. One is the delimiter for single-column files;
# the other masks bare carriage returns, which the ``csv`` module would treat as line endings.
_NEVER_SPLIT, _HIDDEN_RETURN = "\ud800", "\ud801"


def detect_dialect(files: DataFrame) -> DataFrame:
    """Detect each version's byte order mark, UTF-8 validity, delimiter and column count.

    The delimiter is inferred from the unquoted part of the first non-empty line.
    """
    has_bom = F.startswith("content", F.lit(codecs.BOM_UTF8))
    text = F.substr(
        "content", F.when(has_bom, len(codecs.BOM_UTF8) + 1).otherwise(1)
    ).cast("string")
    header = F.when(
        F.col("valid_utf8"), F.regexp_extract(text, _HEADER_LINE_PATTERN, 1)
    )
    unquoted = F.col("unquoted")
    counts = {
        name: F.regexp_count(unquoted, F.lit(f"[{char}]"))
        for name, char in DELIMITERS.items()
    }
    candidates = [F.when(count > 0, name) for name, count in counts.items()]
    delimiter = F.coalesce(*candidates, F.when(unquoted.isNotNull(), NO_DELIMITER))
    delimiter_count = F.coalesce(
        *map(F.nullifzero, counts.values()), F.when(unquoted.isNotNull(), 0)
    )
    return (
        with_content(files)
        .withColumns(
            {
                "has_bom": has_bom,
                "valid_utf8": F.is_valid_utf8(F.col("content").cast("string")),
            }
        )
        .withColumn("header", header)
        .withColumn(
            "unquoted",
            F.when(
                F.col("header") != "",
                F.regexp_replace("header", _QUOTED_TEXT_PATTERN, ""),
            ),
        )
        .withColumns(
            {
                "delimiter": delimiter,
                "column_count": (delimiter_count + 1).cast("bigint"),
            }
        )
        .select(
            *OBJECT_VERSION_COLUMNS,
            "has_bom",
            "valid_utf8",
            "delimiter",
            "column_count",
        )
        .distinct()
    )


def read_csv(stream: BinaryIO) -> Iterator[Row]:
    """Yield the header and records of one file, skipping empty lines. Field length is unlimited."""
    try:
        try:
            yield from _parse_records(stream)
        except csv.Error as error:
            # Decode the rest of the file, since a later encoding error is the more likely root cause.
            deque(map(bytes.decode, stream), maxlen=0)
            raise UnreadableUploadError(BAD_RECORD) from error
    except UnicodeDecodeError as error:
        raise UnreadableUploadError(BAD_ENCODING) from error


def _parse_records(stream: BinaryIO) -> Iterator[Row]:
    lines = map(bytes.decode, stream)
    lines = chain([next(lines, "").removeprefix("\N{BYTE ORDER MARK}")], lines)
    header = next((line for line in lines if line not in ("", "\n", "\r\n")), "")
    unquoted = re.sub(_QUOTED_TEXT_PATTERN, "", header)
    delimiter = next(
        (char for char in DELIMITERS.values() if char in unquoted), _NEVER_SPLIT
    )
    has_masked_cr = within_record = False

    def preprocess_lines() -> Iterator[str]:
        nonlocal has_masked_cr, within_record
        quote_end_offset = 0
        for line in chain([header], lines):
            if line.count("\r") != line.endswith("\r\n"):
                line, has_masked_cr = _BARE_CR_PATTERN.sub(_HIDDEN_RETURN, line), True
            within_record = True
            yield line
            if within_record and stream.tell() >= quote_end_offset:
                quote_end_offset = _find_quoted_field_end(stream, delimiter)

    csv.field_size_limit(sys.maxsize)
    num_columns = None
    for record in csv.reader(preprocess_lines(), delimiter=delimiter, strict=True):
        num_columns, within_record = num_columns or len(record), False
        if len(record) > num_columns:
            raise csv.Error("a record has more fields than the header")
        if record:
            yield (
                [field.replace(_HIDDEN_RETURN, "\r") for field in record]
                if has_masked_cr
                else record
            ), ()


def _find_quoted_field_end(stream: BinaryIO, delimiter: str) -> int:
    """Scan ahead line by line and return the end offset of the line that closes an open quote.

    This detects an unterminated quote before the rest of a large file is buffered as a single field.
    """
    start = stream.tell()
    for line in map(bytes.decode, stream):
        if quote_match := _CLOSING_QUOTE_PATTERN.match(line):
            if (
                line[quote_match.end() :] not in ("", "\n", "\r\n")
                and line[quote_match.end()] != delimiter
            ):
                break
            end = stream.tell()
            stream.seek(start)
            return end
    raise csv.Error("a quoted field is not closed")
