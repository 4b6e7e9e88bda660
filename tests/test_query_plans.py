"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from lakeweir.plans import bucket, runs, uploads
from lakeweir.sources.tables import read_table
from tests.support.compare import get_query_plan


def get_scanned_columns(plan):
    """Return the column names read by each scan in the plan."""
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [uploads.infer_column_types, uploads.file_profile, uploads.clean_header_names],
)
def test_uploads_of_all_formats_are_scanned_and_decoded_once(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir))
    assert (
        len(get_scanned_columns(plan)) == len(re.findall(r"\) MapInArrow", plan)) == 1
    )


@pytest.mark.parametrize(
    "query", [bucket.list_ingest_objects, bucket.table_names, runs.pending_objects]
)
def test_ingest_prefix_filter_is_pushed_down_to_scan(spark, awkward_dir, query):
    assert "StringStartsWith(object_key,ingest/)" in get_query_plan(
        query(spark, awkward_dir)
    )
