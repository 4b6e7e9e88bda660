"""Tests for streaming jobs with out-of-order micro-batches, duplicate deliveries, restarts and batch replays."""

import random

import pyarrow.parquet as pq
import pytest

from lakeweir.functions.times import HOUR_PARTS
from lakeweir.jobs.audit import with_silver_row_counts
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.organize import Organizer
from lakeweir.plans import streams_sql
from lakeweir.plans.hourly import compute_hourly_totals
from lakeweir.schemas import (
    BATCH_ROW_SCHEMA,
    OBJECT_VERSION_COLUMNS,
    SOURCE_VERSION_COLUMNS,
    TRANSACTION_SCHEMA,
    TRANSACTION_ID,
)
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sinks.silver import SilverTable
from lakeweir.sources.tables import stream_table
from lakeweir.streaming import jobs
from lakeweir.streaming.jobs import AVAILABLE_NOW
from tests.support import plain_parquet, plain_uploads
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.files import time_at, drop, make_parquet_file


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table in three overlapping micro-batches. After the first, the job restarts and replays that batch."""

    def run_stream(table_name, start_query):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        source_dir = tmp_path / f"{table_name}.parquet"
        row_order = random.Random(6).sample(range(len(table)), len(table))
        checkpoint = tmp_path / "checkpoint"
        batches = [
            table.take(row_order[index::3] + row_order[:4]) for index in range(3)
        ]

        def process_batches(*indexes):
            for index in indexes:
                pq.write_table(batches[index], source_dir / f"{index}.parquet")
            start_query(
                stream_table(spark, tmp_path, table_name, files_per_batch=1),
                str(checkpoint),
            ).awaitTermination()

        source_dir.mkdir()
        process_batches(0)
        for commit_file in (checkpoint / "commits").iterdir():
            commit_file.unlink()
        process_batches(1, 2)
        assert (checkpoint / "commits" / "2").exists()

    return run_stream


def test_each_upload_is_ingested_once(lake, deliver, awkward_dir):
    deliver(
        "ingest_objects",
        lambda df, checkpoint: jobs.ingest_uploads(
            df, UploadIngestion(lake), checkpoint, AVAILABLE_NOW
        ),
    )
    ingestion = UploadIngestion(lake)
    actual_df = with_silver_row_counts(
        ingestion.ledger().select(
            *OBJECT_VERSION_COLUMNS, "table_name", "reason", "folder"
        ),
        ingestion,
    )
    assert_rows(actual_df, plain_uploads.stream_ingest_files(awkward_dir))
    assert_rows(
        ingestion.quarantine.read().drop("kept_at"),
        plain_uploads.quarantine_files(awkward_dir),
    )


def test_each_version_is_requested_once(spark, lake, deliver, awkward_dir):
    requests_path = lake.path("requests")
    deliver(
        "bucket_listings",
        lambda df, checkpoint: jobs.request_runs(
            df, requests_path, checkpoint, every=AVAILABLE_NOW
        ),
    )
    actual_df = spark.read.parquet(requests_path).select(
        "run_key", "s3_key", "s3_last_modified"
    )
    assert_matches_sql(actual_df, streams_sql.VERSION_REQUESTS, awkward_dir)


def test_each_row_is_appended_once(lake, deliver, awkward_dir):
    silver = SilverTable(lake, "batches", BATCH_ROW_SCHEMA)
    deliver(
        "batch_rows",
        lambda df, checkpoint: jobs.append_to_silver(
            df, silver, checkpoint, AVAILABLE_NOW
        ),
    )
    assert_matches_sql(silver.table(), streams_sql.BATCH_ROWS_BY_MINUTE, awkward_dir)


def test_upsert_keeps_latest_row_per_transaction(lake, deliver, awkward_dir):
    table = lake.keyed_table("transactions", [TRANSACTION_ID])
    deliver(
        "transaction_rows",
        lambda df, checkpoint: jobs.upsert_rows(
            df, table, lake.quarantine("t"), checkpoint, AVAILABLE_NOW
        ),
    )
    actual_df = table.read().select(
        *TRANSACTION_SCHEMA.names, *SOURCE_VERSION_COLUMNS, "row_no"
    )
    assert_matches_sql(actual_df, streams_sql.NEWEST_TRANSACTIONS, awkward_dir)


def test_late_arriving_files_update_their_hourly_partitions(lake, deliver, awkward_dir):
    dataset = HourlyDataset(lake)
    deliver(
        "landing_objects",
        lambda df, checkpoint: jobs.organize_files(
            df, Organizer(dataset), checkpoint, AVAILABLE_NOW
        ),
    )
    actual_df = compute_hourly_totals(dataset).select(
        *HOUR_PARTS, "data_files", "row_count", "units", "last_event", "canal_rows"
    )
    assert_rows(actual_df, plain_parquet.stream_organize_hourly(awkward_dir))


def stop_after_one_tick(query):
    while query.lastProgress is None:
        query.awaitTermination(1)
    query.stop()


def test_restarted_watcher_ingests_overwritten_upload(lake, tmp_path):
    for version in (1, 2):
        drop(lake, ("ingest/t.csv", time_at(version), b"n\n%d\n" % version))
        stop_after_one_tick(
            jobs.watch_drop_folder(UploadIngestion(lake), str(tmp_path), every="1 hour")
        )
    assert_rows(lake.catalog.table("t").select("n"), [(1,), (2,)])


def test_landing_folder_watcher_partitions_files_by_hour(lake, tmp_path):
    drop(lake, ("landing/parquet/a.parquet", time_at(0), make_parquet_file(n=[1])))
    dataset = HourlyDataset(lake)
    stop_after_one_tick(jobs.watch_landing_folder(Organizer(dataset), str(tmp_path)))
    assert_rows(
        dataset.parquet_files().select("folder"),
        [("year=2025/month=10/day=20/hour=08",)],
    )
