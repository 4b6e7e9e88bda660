"""Tests for polling a drop folder and launching the requested runs. All files are synthetic."""

import pytest

from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.launch import RunLauncher
from lakeweir.operators.runs import find_versions_to_repair, find_unlaunched_versions
from lakeweir.sources.objects import list_folder
from tests.support.compare import assert_rows, get_file_stats
from tests.support.files import time_at, drop
from tests.support.stops import stopped_at

UPLOADS = [
    ("ingest/a.csv", time_at(5), b"n\n1\n"),
    ("ingest/x/a.csv", time_at(6), b"n\nword\n"),
    ("ingest/b.txt", time_at(7), b""),
]
EXPECTED_RUNS = [
    (1, 1, "SUCCESS", None),
    (2, 1, "FAILURE", "type_mismatch"),
    (3, 1, "FAILURE", "unsupported_format"),
]


@pytest.fixture
def launcher(lake):
    drop(lake, *UPLOADS)
    return RunLauncher(UploadIngestion(lake))


def read_runs(lake):
    return lake.catalog.table("ingestion_runs").select(
        "run_id", "poll_no", "status", "reason"
    )


def test_each_version_runs_once_even_if_it_fails_or_arrives_late(spark, lake, launcher):
    launcher.run_folder()
    drop(lake, ("ingest/late/a.csv", time_at(0), b"n\n2\n"))
    pending_df = find_unlaunched_versions(
        list_folder(spark, lake.root, "ingest"), launcher.history()
    )
    assert_rows(pending_df.select("object_key"), [("ingest/late/a.csv",)])
    launcher.run_folder()
    stats_before = get_file_stats(lake.root)
    launcher.run_folder()
    assert get_file_stats(lake.root) == stats_before
    assert_rows(read_runs(lake), [*EXPECTED_RUNS, (4, 2, "SUCCESS", None)])
    assert_rows(
        find_versions_to_repair(launcher.history()).select("s3_key"),
        [("ingest/x/a.csv",), ("ingest/b.txt",)],
    )


@pytest.mark.parametrize(
    "stop",
    [("publish", 1), ("commit", 5)],
    ids=["before any row", "before the history"],
)
def test_restart_runs_pending_requests_without_duplicates(lake, launcher, stop):
    with stopped_at(*stop):
        launcher.run_folder()
    RunLauncher(UploadIngestion(lake)).run_folder()
    assert_rows(read_runs(lake), EXPECTED_RUNS)
    assert lake.catalog.table("a").count() == 1


def test_request_for_overwritten_file_is_canceled_and_new_version_runs(lake, launcher):
    launcher.poll("ingest/a.csv")
    drop(lake, ("ingest/a.csv", time_at(9), b"n\n3\n"))
    launcher.run_folder("ingest/a.csv")
    assert_rows(read_runs(lake), [(1, 1, "CANCELED", None), (2, 2, "SUCCESS", None)])
    assert_rows(lake.catalog.table("a").select("n"), [(3,)])
