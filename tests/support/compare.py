"""Helpers for comparing query results as multisets of rows, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from lakeweir import storage


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def sort_rows(rows):
    def floats_last_key(row):
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, rows), key=floats_last_key)


def assert_rows(df, expected):
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_duckdb(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, rows = run_duckdb(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def local_path(location):
    return Path(storage.resolve(location)[1])


def get_file_stats(location):
    """Return the size and modification time of every file under ``location``, keyed by relative path."""
    root = local_path(location)
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected and type(found) is type(expected)
