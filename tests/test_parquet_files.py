"""Tests for reading Parquet files produced by external writers. The corrupt files are synthetic."""

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from lakeweir import storage
from lakeweir.sources.objects import list_folder
from lakeweir.sources.parquet import (
    infer_column_types,
    inspect_files,
    build_merged_schema,
    read_files,
    read_value_counts,
    flag_type_conflicts,
)
from tests.support.compare import assert_rows, local_path
from tests.support.files import time_at, drop, make_objects_df, make_parquet_file

SPLIT_BYTES = 1000


def test_large_file_is_split_across_tasks_and_preserves_row_numbers(spark, lake):
    drop(lake, ("large.parquet", time_at(0), make_parquet_file(n=range(1, 201))))
    files_df = inspect_files(list_folder(spark, lake.root), SPLIT_BYTES)
    assert_rows(files_df.select("reason", "row_count"), [(None, 200)])
    actual_df = read_files(
        files_df,
        build_merged_schema(infer_column_types(files_df)),
        split_bytes=SPLIT_BYTES,
    )
    assert_rows(actual_df.select("row_no", "data.n"), [(n, n) for n in range(1, 201)])
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_entire_file_is_rejected_when_one_split_is_corrupt(spark, lake):
    content = bytearray(make_parquet_file(n=range(200)))
    page_offset = (
        pq.read_metadata(pa.BufferReader(content))
        .row_group(60)
        .column(0)
        .data_page_offset
    )
    content[page_offset : page_offset + 20] = b"\xff" * 20
    drop(
        lake,
        ("late.parquet", time_at(0), content),
        ("empty.parquet", time_at(0), b""),
        ("text.parquet", time_at(0), b"a,b"),
    )
    reasons_df = inspect_files(list_folder(spark, lake.root), SPLIT_BYTES).select(
        "object_key", "reason"
    )
    expected = {
        "late.parquet": "damaged_parquet",
        "empty.parquet": "empty_file",
        "text.parquet": "not_parquet",
    }
    assert_rows(reasons_df, expected.items())


def test_storage_error_propagates_instead_of_marking_file_corrupt(
    spark, lake, monkeypatch
):
    class TimeoutFileIO(io.FileIO):
        def read(self, size=-1):
            raise TimeoutError("the store is slow")

    drop(lake, ("large.parquet", time_at(0), make_parquet_file(n=range(200))))
    listing_df = list_folder(spark, lake.root)
    path = str(local_path(lake.path("large.parquet")))
    monkeypatch.setattr(
        storage, "open_file", lambda location: pa.PythonFile(TimeoutFileIO(path), "r")
    )
    with pytest.raises(PythonException, match="the store is slow"):
        inspect_files(listing_df, SPLIT_BYTES).collect()


def test_schema_merge_is_lossless_and_flags_type_conflicts(spark):
    files_df = make_objects_df(
        spark,
        (
            "a",
            time_at(0),
            make_parquet_file(
                n=pa.array([1], pa.int8()),
                x=[1],
                id=[2**53 + 1],
                hour=[True],
                tags=[["p"]],
            ),
        ),
        (
            "b",
            time_at(0),
            make_parquet_file(
                n=[2],
                x=[0.5],
                id=[7.0],
                N=["other"],
                blank=pa.nulls(1),
                tags=pa.nulls(1),
            ),
        ),
        ("word", time_at(0), make_parquet_file(n=["w"])),
        ("fraction", time_at(0), make_parquet_file(id=[0.5])),
        ("c", time_at(0), make_parquet_file(id=[2**53 + 3])),
    )
    schema = build_merged_schema(
        infer_column_types(inspect_files(files_df)), reserved=["hour"]
    )
    conflicts_df = (
        flag_type_conflicts(inspect_files(files_df), schema)
        .filter("reason = 'type_conflict'")
        .select("object_key")
    )
    assert_rows(conflicts_df, [("word",), ("fraction",)])
    actual_df = read_files(files_df.filter("length(object_key) = 1"), schema).select(
        "data.*"
    )
    expected = [
        (1, 1.0, 2**53 + 1, True, ["p"], None, None),
        (2, 0.5, 7, None, None, "other", None),
    ]
    expected.append((None, None, 2**53 + 3, None, None, None, None))
    assert_rows(
        actual_df.select("n", "x", "id", "hour_", "tags", "N_", "blank"), expected
    )


def test_value_counts_include_all_row_groups(spark, lake):
    drop(
        lake,
        (
            "a.parquet",
            time_at(0),
            make_parquet_file(
                some=[1, None, 3, None, 5], none=pa.nulls(5, pa.string())
            ),
        ),
    )
    assert_rows(
        read_value_counts(list_folder(spark, lake.root)),
        [("a.parquet", 0, 5, 3), ("a.parquet", 1, 5, 0)],
    )
