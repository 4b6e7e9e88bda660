"""Tests for column expressions, covering parity with Python and edge cases."""

import os
from datetime import UTC, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeweir import paths
from lakeweir.functions import cells, headers, keys, times


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame(
            pa.table({"value": list(values)}), f"value {data_type}"
        )
        return df.select(expression(F.col("value"))).toArrow()[0].to_pylist()

    return evaluate_expression


def test_stem_matches_python_splitext(evaluate):
    names = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("ab.", repeat=length)
    ]
    assert evaluate(keys.stem, [f"x.y/{name}" for name in names]) == [
        os.path.splitext(name)[0] for name in names
    ]


def test_table_name_preserves_unicode_letters_and_numbers(evaluate):
    expected = {
        "ingest/Ventas-Año 2025(ñ).xlsx": "ventas_año_2025_ñ_",
        "ingest/Año 😀.csv": "an_o__",
        "ingest/在庫½.csv": "在庫½",
        "ingest/ΟΔΟΣ.csv": "οδος",
        "ingest/İ.csv": "i̇",
        "ingest/x.tar.gz": "x_tar",
    }
    assert evaluate(keys.table_name, expected) == list(expected.values())


def test_table_aliases_are_unique_ascii_identifiers(evaluate):
    aliases = evaluate(
        keys.table_alias, ["ventas_2025", "año", "aéo", "_a", "x" * 300, "x" * 301]
    )
    assert aliases[0] == "ventas_2025"
    assert len(set(aliases)) == 6
    assert all(
        alias.isascii() and alias.isidentifier() and len(alias) <= 128
        for alias in aliases
    )


def test_upload_format_is_detected_from_key_suffix(evaluate):
    expected = {
        "a.CSV": "csv",
        ".xls": "xls",
        "a.XlsX": "xlsx",
        "a.csv ": None,
        "a.xlsm": None,
        "a.cſv": None,
    }
    assert evaluate(keys.upload_format, expected) == list(expected.values())


def test_key_path_stays_under_root_and_round_trips():
    assert paths.key_to_path_segments("a/50% [x].csv") == ["a", "50% [x].csv"]
    for key in [
        "../../x",
        "/a//./b",
        "ñ" * 200 + ".parquet",
        "a\0b/\ufdd0/\ufdd00",
        "\0" * 300,
    ]:
        segments = paths.key_to_path_segments(key)
        path = "/".join(segments)
        assert os.path.normpath(f"root/{path}") == f"root/{path}" and "\0" not in path
        assert paths.path_to_key(path) == key and all(
            len(segment.encode()) <= 255 for segment in segments
        )
        assert segments[-1].endswith(".parquet") == key.endswith(".parquet")


@pytest.mark.parametrize("zone", ["Europe/Madrid", "Asia/Kathmandu"])
def test_minute_parts_use_local_time_across_dst_transitions(evaluate, zone):
    start_times = [
        datetime(2025, 3, 29, 22),
        datetime(2025, 10, 25, 21),
        datetime(2024, 12, 31, 20),
    ]
    timestamps = [
        start + timedelta(minutes=29 * step)
        for start in start_times
        for step in range(12)
    ]
    expected = [
        f"{timestamp.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)):year=%Y/month=%m/day=%d/hour=%H/minute=%M}"
        for timestamp in timestamps
    ]
    folders = evaluate(
        lambda utc: times.partition_folder(times.minute_parts(utc, zone)),
        timestamps,
        "timestamp_ntz",
    )
    assert folders == expected


def test_iso_text_matches_python_isoformat_and_round_trips(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, microsecond)
        for microsecond in (0, 1, 120_000, 999_999)
    ]
    iso_strings = evaluate(times.iso_text, timestamps, "timestamp_ntz")
    assert iso_strings == [
        timestamp.replace(tzinfo=UTC).isoformat() for timestamp in timestamps
    ]
    assert evaluate(times.parse_instant, iso_strings) == timestamps


def test_column_names_are_trimmed_defaulted_and_deduplicated(evaluate):
    raw_headers = [[" id ", "Año x"], ["", " ", "_c0"], ["a", "A", "a_3", "a"]]
    expected = [["id", "Año x"], ["_c0", "_c1", "_c0_2"], ["a", "A_1", "a_3", "a_3_3"]]
    assert evaluate(headers.column_names, raw_headers, "array<string>") == expected


def test_infers_narrowest_type_that_fits_all_column_values(evaluate):
    expected = {
        ("007", " +4\t", "-9223372036854775808"): "bigint",
        ("1", "9223372036854775808"): "double",
        (".5", "12.", "1E-3", "2"): "double",
        ("True", "FALSE"): "boolean",
        ("true", "1"): "string",
        ("2,5",): "string",
        ("inf",): "string",
        ("1_0",): "string",
        ("１",): "string",
        ("2025-01-02",): "string",
        (): "string",
    }
    empty_kinds = F.array().cast("array<tinyint>")
    inferred_types = evaluate(
        lambda values: cells.infer_column_type(
            cells.infer_common_kind(values, empty_kinds)
        ),
        expected,
        "array<string>",
    )
    assert inferred_types == list(expected.values())
