"""Tests for decoding CSV files and XLSX workbooks. The corrupt and randomized input files are synthetic."""

import csv
import io
import random
import tracemalloc
from contextlib import suppress
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.operators.profiling import (
    explode_column_profiles,
    profile_versions,
    summarize_blocks,
)
from lakeweir.sources import uploads
from lakeweir.sources.blocks import UnreadableUploadError, cut_into_blocks
from lakeweir.sources.csv import read_csv
from lakeweir.sources.xlsx import read_xlsx
from tests.support import plain_uploads
from tests.support.compare import assert_rows
from tests.support.files import RawCell, time_at, make_objects_df, make_workbook

CSV_TOKENS = [
    b",",
    b";",
    b"\t",
    b"|",
    b'"',
    b'""',
    b"\n",
    b"\r\n",
    b"\r",
    b"a",
    b" ",
    b"\\",
    b"\0",
    "ñ".encode(),
]


def read_text_rows(reader, content):
    return [list(texts) for texts, _ in reader(io.BytesIO(content))]


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.sampled_from([b"", b"\xef\xbb\xbf"]),
    st.lists(st.sampled_from(CSV_TOKENS)),
    st.sampled_from([b"", b"\xef"]),
)
def test_csv_reader_matches_reference_parser(bom, tokens, suffix):
    content = bom + b"".join(tokens) + suffix
    try:
        expected = plain_uploads.parse_csv_records(content)
    except plain_uploads.RejectedError as error:
        expected = str(error)
    try:
        actual = read_text_rows(read_csv, content) or "no_header"
    except UnreadableUploadError as error:
        actual = str(error)
    assert actual == expected


def test_file_exceeding_buffer_limit_is_read_twice_with_same_result():
    content = b"a,b\n" + b"1,x\n2\n" * 500
    read_calls = []

    def read_rows():
        read_calls.append(1)
        return read_csv(io.BytesIO(content))

    buffered_blocks = list(cut_into_blocks(read_rows, block_bytes=1000))
    assert len(read_calls) == 1 and len(buffered_blocks) > 10
    assert (
        list(cut_into_blocks(read_rows, block_bytes=1000, held_bytes=500))
        == buffered_blocks
    )
    assert len(read_calls) == 3


def test_large_file_with_malformed_last_record_is_rejected_before_yielding_blocks():
    with pytest.raises(UnreadableUploadError, match="bad_record"):
        cut_into_blocks(
            lambda: read_csv(io.BytesIO(b"a,b\n" + b"1,2\n" * 500 + b'"')),
            100,
            held_bytes=100,
        )


def test_csv_reader_detects_unclosed_quote_in_bounded_memory_and_accepts_large_fields():
    lines = (b"x" * 99 + b"\n") * 50_000
    stream = io.BytesIO(b'a,b\n1,"' + lines)
    tracemalloc.start()
    with pytest.raises(UnreadableUploadError, match="bad_record"):
        list(read_csv(stream))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(lines) / 20
    assert read_text_rows(read_csv, b'a,b\n1,"' + lines + b'"') == [
        ["a", "b"],
        ["1", lines.decode()],
    ]
    assert csv.field_size_limit() > 2**40


def test_row_numbering_and_type_inference_span_blocks(spark):
    content = b"n,late_decimal,late_word,late_value\n" + b"".join(
        b"%d,1,1,\n" % n for n in range(1, 300)
    )
    objects_df = make_objects_df(
        spark, ("ingest/a.csv", time_at(0), content + b"300,1.5,x,true\n")
    )
    blocks_df = uploads.decode_uploads(objects_df, block_bytes=500)
    assert blocks_df.count() > 30
    numbers_df = (
        uploads.extract_fields(blocks_df).filter("col_no = 1").select("row_no", "value")
    )
    assert_rows(numbers_df, [(number, str(number)) for number in range(1, 301)])
    profiles_df = explode_column_profiles(
        profile_versions(summarize_blocks(blocks_df))
    ).select("col_no", "type", "non_null")
    assert_rows(
        profiles_df,
        [(1, "bigint", 300), (2, "double", 300), (3, "string", 300), (4, "boolean", 1)],
    )


@pytest.mark.parametrize("from_1904", [False, True])
def test_workbook_dates_preserve_milliseconds_in_both_date_systems(from_1904):
    content = make_workbook(
        ["when"], [datetime(2025, 10, 26, 2, 30, 15, 123_400)], from_1904=from_1904
    )
    assert read_text_rows(read_xlsx, content)[1] == ["2025-10-26 02:30:15.123000"]


def test_error_cells_are_empty_except_in_the_header():
    error_cell = RawCell('t="e"', "<v>#REF!</v>")
    assert read_text_rows(
        read_xlsx, make_workbook([error_cell, "b"], [error_cell, 1])
    ) == [["#REF!", "b"], ["", "1"]]


def test_large_sheet_parsed_in_chunks_returns_all_rows():
    rows = [[f"text {number}", number] for number in range(8000)]
    assert read_text_rows(read_xlsx, make_workbook(*rows)) == [
        [text, str(number)] for text, number in rows
    ]


def test_corrupt_workbook_raises_only_unreadable_upload_error():
    valid_content = make_workbook(["a", "b"], [1, "x"], [time_at(0), True])
    rng = random.Random(1)
    for _ in range(3000):
        corrupt_content = bytearray(valid_content)
        corrupt_content[rng.randrange(len(valid_content))] = rng.randrange(256)
        with suppress(UnreadableUploadError):
            read_text_rows(read_xlsx, corrupt_content)
