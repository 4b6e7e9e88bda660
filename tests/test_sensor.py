"""Tests for the sensor cursor and file name validation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeweir.functions.times import utc_literal
from lakeweir.jobs.sensor import Sensor
from lakeweir.operators import backlog
from lakeweir.operators.routing import UnsupportedUploadError, classify_uploads
from lakeweir.plans import bucket, bucket_sql
from lakeweir.schemas import LISTED_OBJECT_SCHEMA
from lakeweir.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.files import time_at, drop, make_df
from tests.support.stops import stopped_at


def test_restarted_sensor_resumes_from_stored_cursor(spark, lake, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "bucket_listings")
    Sensor(lake).poll(
        listings_df.filter(F.col("listed_at") <= utc_literal(datetime(2025, 11, 5)))
    )
    with stopped_at("commit"):
        Sensor(lake).poll(listings_df)
    for _ in range(2):
        Sensor(lake).poll(listings_df)
    assert_matches_sql(
        Sensor(lake).requests.read(), bucket_sql.RUN_REQUESTS, awkward_dir
    )


def test_poll_folder_requests_only_objects_strictly_newer_than_cursor(lake):
    drop(lake, ("ingest/a.csv", time_at(1), b""))
    assert_rows(
        Sensor(lake).poll_folder().select("run_key"),
        [("2025-10-20T08:01:00+00:00|ingest/a.csv",)],
    )
    drop(
        lake, ("ingest/tie.csv", time_at(1), b""), ("ingest/newer.csv", time_at(2), b"")
    )
    assert_rows(Sensor(lake).poll_folder().select("s3_key"), [("ingest/newer.csv",)])
    assert Sensor(lake).progress()["cursor"] == "2025-10-20T08:02:00+00:00"


def test_first_poll_of_empty_folder_sets_cursor_to_poll_time(lake):
    sensor = Sensor(lake)
    assert_rows(sensor.poll_folder(), [])
    assert sensor.progress()["cursor"] == sensor.progress()["last_poll"]


def test_discovery_without_cursor_returns_all_objects(spark, awkward_dir):
    objects_df = bucket.list_ingest_objects(spark, awkward_dir)
    assert (
        bucket.discover_since_cursor(spark, awkward_dir, cursor=None).count()
        == objects_df.count()
    )


def test_strict_validation_error_includes_rejected_key(spark):
    objects_df = make_df(
        spark, [("ingest/a.CSV",), ("ingest/notes.txt",)], LISTED_OBJECT_SCHEMA
    )
    with pytest.raises(UnsupportedUploadError, match="notes.txt"):
        classify_uploads(objects_df, strict=True)
    assert (
        classify_uploads(
            objects_df.filter("object_key LIKE '%CSV'"), strict=True
        ).count()
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_backlog_is_batched_into_runs_in_key_order(spark):
    minutes_by_key = {"a": 0, "b": 60, "c": 1, "d": 120, "e": 61}
    backlog_df = make_df(
        spark,
        [
            (key, time_at(minutes_by_key[key]), 10**exponent)
            for exponent, key in enumerate(minutes_by_key)
        ],
        LISTED_OBJECT_SCHEMA,
    )
    assert_rows(
        backlog.mark_next_run(backlog_df, 2).filter("in_next_run").select("object_key"),
        [("a",), ("b",)],
    )
    expected = [
        (1, 2, 11, "a", "b", 2, 2, 11),
        (2, 2, 1100, "c", "d", 2, 1, 1101),
        (3, 1, 10000, "e", "e", 1, 0, 10010),
    ]
    assert_rows(backlog.run_totals(backlog_df, 2), expected)
