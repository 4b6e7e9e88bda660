"""Tests for the jobs that relocate and rewrite the hourly dataset's files. The corrupt files are synthetic."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType

from lakeweir import storage
from lakeweir.jobs import organize
from lakeweir.jobs.organize import Organizer, RowCountError
from lakeweir.jobs.relocate import relocate
from lakeweir.jobs.repair import resolve_staging_folders
from lakeweir.lake import Lake
from lakeweir.plans.hourly import relocate_loose_files
from lakeweir.schemas import build_schema
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sinks.objects import export_objects
from lakeweir.sources.objects import list_folder
from tests.support.compare import assert_rows, get_file_stats, collect_sorted_rows
from tests.support.files import time_at, drop, make_objects_df, make_parquet_file
from tests.support.stops import stopped_at

DAY_PARTITION = "year=2025/month=10/day=20"
ROWS_BEFORE = [("08", 1), ("12", 2)]
ROWS_AFTER = [("08", 1), ("08", 3), ("08", 3), ("09", 4), ("12", 2)]
FAILURE_POINTS = [
    ("publish", 1),
    ("files", 1),
    ("files", 2),
    ("files", 3),
    ("commit", 1),
    ("close", 1),
]


def partitioned_object(name, content):
    return f"silver/parquet_by_hour/{DAY_PARTITION}/hour={name}", time_at(0), content


def landing_object(name, minutes, content):
    return f"landing/parquet/{name}", time_at(minutes), content


@pytest.fixture
def dataset(lake):
    drop(
        lake,
        partitioned_object("08/p.parquet", make_parquet_file(n=[1])),
        partitioned_object("08/notes.txt", b"kept"),
        partitioned_object("12/p.parquet", make_parquet_file(n=[2])),
        landing_object("a/p.parquet", 0, make_parquet_file(n=[3], extra=["x"])),
        landing_object("b/p.parquet", 1, make_parquet_file(n=[3], extra=["x"])),
        landing_object("c/q.parquet", 60, make_parquet_file(n=[4])),
        landing_object("d/cut.parquet", 0, b"PAR1"),
        landing_object("e/p.parquet.tmp", 0, b""),
    )
    return HourlyDataset(lake)


def read_hourly_rows(dataset):
    return collect_sorted_rows(
        dataset.read(build_schema(n=LongType())).selectExpr("right(folder, 2)", "n")
    )


def list_landing_files(dataset):
    return sorted(get_file_stats(dataset.lake.path("landing/parquet")))


def count_files_per_hour(dataset):
    return dict(
        dataset.parquet_files()
        .selectExpr("right(folder, 2) AS hour")
        .groupBy("hour")
        .count()
        .collect()
    )


def test_organizer_rewrites_only_affected_partitions_and_is_idempotent(spark, dataset):
    untouched_stats = get_file_stats(f"{dataset.root}/{DAY_PARTITION}/hour=12")
    Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) == ROWS_AFTER
    assert count_files_per_hour(dataset) == {"08": 1, "09": 1, "12": 1}
    assert get_file_stats(f"{dataset.root}/{DAY_PARTITION}/hour=12") == untouched_stats
    assert f"{DAY_PARTITION}/hour=08/_notes.txt" in get_file_stats(dataset.root)
    assert_rows(
        spark.read.parquet(f"{dataset.root}/{DAY_PARTITION}/hour=08/*.parquet"),
        [(1, None), (3, "x"), (3, "x")],
    )
    assert list_landing_files(dataset) == ["e/p.parquet.tmp"]
    assert len(get_file_stats(dataset.quarantine)) == 1
    assert_rows(
        dataset.history().filter("fate = 'quarantined'").select("reason"),
        [("damaged_parquet",)],
    )
    stats_before = get_file_stats(dataset.lake.root)
    Organizer(dataset).run_folder()
    assert get_file_stats(dataset.lake.root) == stats_before


def test_runs_with_max_files_process_backlog_in_key_order(dataset):
    Organizer(dataset).run_folder(max_files=1)
    assert list_landing_files(dataset)[0] == "b/p.parquet"
    Organizer(dataset).run_folder(max_files=3)
    assert read_hourly_rows(dataset) == ROWS_AFTER


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_rewrite_is_atomic_for_readers_and_completes_on_restart(
    dataset, stop
):
    with stopped_at(*stop):
        Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) in (ROWS_BEFORE, ROWS_AFTER)
    Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) == ROWS_AFTER
    assert list_landing_files(dataset) == ["e/p.parquet.tmp"]
    assert dataset.history().filter("fate = 'absorbed'").count() == 3


@pytest.mark.parametrize("step", [2, 3], ids=["clearing hours", "filling hours"])
def test_readers_see_complete_partitions_during_object_store_swap(
    dataset, monkeypatch, step
):
    monkeypatch.setattr(storage, "is_object_store", lambda location: True)
    with stopped_at("files", step):
        Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) == ROWS_AFTER
    Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) == ROWS_AFTER
    assert f"{DAY_PARTITION}/hour=08/_notes.txt" in get_file_stats(dataset.root)


@pytest.mark.parametrize(
    ("on_object_store", "stop"),
    [
        (False, ("files", 2)),
        (True, ("publish", 1)),
        (True, ("files", 2)),
        (True, ("files", 3)),
        (True, ("close", 1)),
    ],
)
def test_catalog_table_is_consistent_at_each_failure_point(
    spark, dataset, monkeypatch, on_object_store, stop
):
    def read_table_rows(dataset):
        return collect_sorted_rows(
            dataset.table().selectExpr("lpad(hour, 2, '0')", "n")
        )

    Organizer(dataset).adopt()
    assert read_table_rows(dataset) == ROWS_BEFORE
    monkeypatch.setattr(storage, "is_object_store", lambda location: on_object_store)
    with stopped_at(*stop):
        Organizer(dataset).run_folder()
    reopened_dataset = HourlyDataset(
        Lake(spark, dataset.lake.root, f"{dataset.lake.catalog.database}_new")
    )
    reopened_dataset.register()
    assert (
        read_table_rows(dataset)
        == read_table_rows(reopened_dataset)
        == (ROWS_BEFORE if stop[0] == "publish" else ROWS_AFTER)
    )
    Organizer(dataset).run_folder()
    assert read_table_rows(dataset) == ROWS_AFTER
    assert (
        dataset.table()
        .filter("extra = 'x' AND _metadata.file_path LIKE '%/silver/parquet_by_hour/%'")
        .count()
        == 2
    )


def test_rewrite_preserves_values_and_keeps_partition_schemas_mergeable(spark, lake):
    dataset = HourlyDataset(lake)
    large_id = 9007199254740993
    drop(
        lake,
        landing_object(
            "a.parquet", 0, make_parquet_file(id_cliente=[large_id], hour=[1])
        ),
        landing_object("doubles.parquet", 0, make_parquet_file(id_cliente=[7.0])),
        landing_object("fraction.parquet", 0, make_parquet_file(cantidad=[2.5])),
        landing_object(
            "b.parquet",
            60,
            make_parquet_file(id_cliente=[8.0], cantidad=[2], note=["n"]),
        ),
    )
    Organizer(dataset).run_folder()
    drop(
        lake,
        landing_object("c.parquet", 1, make_parquet_file(hour=[2])),
        landing_object("list.parquet", 120, make_parquet_file(note=[["ñ"]])),
    )
    Organizer(dataset).run_folder()
    expected = [(large_id, None, 1), (7, None, None), (8, 2, None), (None, None, 2)]
    for df in (spark.read.parquet(dataset.root, mergeSchema=True), dataset.table()):
        assert_rows(df.select("id_cliente", "cantidad", "hour_"), expected)
    assert spark.read.parquet(f"{dataset.root}/{DAY_PARTITION}/hour=08").columns == [
        "id_cliente",
        "hour_",
    ]
    quarantined_df = (
        dataset.history()
        .filter("reason = 'type_conflict'")
        .selectExpr("substring_index(object_key, '/', -1)")
    )
    assert_rows(quarantined_df, [("fraction.parquet",), ("list.parquet",)])
    assert len(get_file_stats(dataset.quarantine)) == 2


def test_organize_and_repair_do_not_access_unaffected_partitions(dataset, monkeypatch):
    original_resolve = storage.resolve

    def resolve_with_access_check(location):
        if "hour=12" in location:
            raise PermissionError(location)
        return original_resolve(location)

    drop(dataset.lake, partitioned_object("10_tmp/p.parquet", make_parquet_file(n=[5])))
    with monkeypatch.context() as patcher:
        patcher.setattr(storage, "resolve", resolve_with_access_check)
        Organizer(dataset).run_folder()
        resolve_staging_folders(dataset)
    assert collect_sorted_rows(
        dataset.table().selectExpr("lpad(hour, 2, '0')", "n")
    ) == sorted([*ROWS_AFTER, ("10", 5)])


def test_unlimited_run_drains_large_backlog_including_keys_with_path_conflicts(
    spark, lake
):
    names = [f"{i}.parquet" for i in range(1100)] + ["0.parquet/part-0.parquet"]
    content = make_parquet_file(n=[1])
    dataset = HourlyDataset(lake)
    export_objects(
        make_objects_df(spark, *[landing_object(name, 0, content) for name in names]),
        lake.root,
    )
    Organizer(dataset).run_folder()
    assert dataset.table().count() == len(names) and list_landing_files(dataset) == []


def test_compaction_skips_already_compacted_partitions(dataset):
    drop(dataset.lake, partitioned_object("08/q.parquet", make_parquet_file(n=[5])))
    untouched_stats = get_file_stats(f"{dataset.root}/{DAY_PARTITION}/hour=12")
    Organizer(dataset).compact()
    assert count_files_per_hour(dataset) == {"08": 1, "12": 1}
    assert read_hourly_rows(dataset) == [("08", 1), ("08", 5), ("12", 2)]
    assert get_file_stats(f"{dataset.root}/{DAY_PARTITION}/hour=12") == untouched_stats


def test_landing_file_overwritten_mid_run_is_merged_by_next_run(dataset):
    with stopped_at("files", 2):
        Organizer(dataset).run_folder()
    minutes_per_century = 60 * 24 * 36_524
    drop(
        dataset.lake,
        landing_object(
            "c/q.parquet", minutes_per_century + 120, make_parquet_file(n=[5])
        ),
    )
    Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) == sorted([*ROWS_AFTER, ("10", 5)])


def test_row_count_mismatch_aborts_rewrite(dataset, monkeypatch):
    original_splits = organize.splits
    monkeypatch.setattr(
        organize,
        "splits",
        lambda files_df: original_splits(files_df).filter(
            "object_key NOT LIKE '%b/p.parquet'"
        ),
    )
    with pytest.raises(RowCountError):
        Organizer(dataset).run_folder()
    assert read_hourly_rows(dataset) == ROWS_BEFORE
    assert len(list_landing_files(dataset)) == 5


@pytest.mark.parametrize(
    ("options", "allowed"),
    [
        ({"files_per_partition": 0, "target_file_bytes": 1}, {1}),
        ({"files_per_partition": 3, "target_file_bytes": 1}, {3}),
        ({"files_per_partition": None, "target_file_bytes": 1000}, range(2, 100)),
    ],
    ids=["at least one", "the limit", "by size"],
)
def test_compaction_options_control_files_per_partition(lake, options, allowed):
    drop(
        lake,
        *[
            partitioned_object(f"08/{name}.parquet", make_parquet_file(n=range(60)))
            for name in "abcde"
        ],
    )
    dataset = HourlyDataset(lake)
    rows_before = read_hourly_rows(dataset)
    Organizer(dataset, **options).compact()
    assert count_files_per_hour(dataset)["08"] in allowed
    assert read_hourly_rows(dataset) == rows_before


def test_interrupted_relocation_resumes_without_duplicates(spark, dataset):
    def run_relocation():
        relocate(dataset, list_folder(spark, dataset.lake.root, "landing"))

    with stopped_at("files"):
        run_relocation()
    run_relocation()
    assert read_hourly_rows(dataset) == ROWS_AFTER
    assert count_files_per_hour(dataset) == {"08": 4, "09": 1, "12": 1}
    assert list_landing_files(dataset) == ["e/p.parquet.tmp"]


def test_relocation_preserves_content_and_renames_only_on_collision(spark, data_dir):
    objects = {
        row["object_key"]: row
        for row in pq.read_table(f"{data_dir}/landing_objects.parquet").to_pylist()
    }
    destinations = {
        key: (
            f"silver/parquet_by_hour/{row['last_modified']:year=%Y/month=%m/day=%d/hour=%H}/",
            key.split("/")[-1],
        )
        for key, row in objects.items()
        if key.lower().endswith(".parquet")
    }
    destination_counts = Counter(destinations.values())
    actual_rows = collect_sorted_rows(relocate_loose_files(spark, data_dir))
    assert sorted(row[0] for row in actual_rows) == sorted(
        key for key in objects if not key.endswith("/")
    )
    assert len({row[2:4] for row in actual_rows if row[1]}) == len(destinations)
    for key, moved, folder, name, byte_count, digest in actual_rows:
        content = objects[key]["content"]
        destination = destinations.get(key, (None, None))
        assert (byte_count, digest) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert (moved, folder) == (key in destinations, destination[0])
        assert name == destination[1] or (
            destination_counts[destination] > 1 and name.endswith(".parquet")
        )


def test_interrupted_repair_can_be_rerun_without_modifying_data_files(lake):
    values_by_file = {
        "08/a": 1,
        "08_tmp/a": 1,
        "09_tmp/a": 2,
        "09_tmp/b": 3,
        "10_tmp/a": 4,
    }
    drop(
        lake,
        *[
            partitioned_object(f"{name}.parquet", make_parquet_file(n=[n]))
            for name, n in values_by_file.items()
        ],
    )
    drop(lake, partitioned_object("10/cut.parquet", b"PAR1"))
    dataset = HourlyDataset(lake)
    staged_stats = get_file_stats(f"{dataset.root}/{DAY_PARTITION}/hour=09_tmp")
    with stopped_at("files"):
        resolve_staging_folders(dataset)
    resolve_staging_folders(dataset)
    assert read_hourly_rows(dataset) == [("08", 1), ("09", 2), ("09", 3), ("10", 4)]
    assert get_file_stats(f"{dataset.root}/{DAY_PARTITION}/hour=09") == staged_stats
    repaired_stats = get_file_stats(dataset.root)
    assert not any("_tmp" in name for name in repaired_stats)
    resolve_staging_folders(dataset)
    assert get_file_stats(dataset.root) == repaired_stats
    assert dataset.history().filter("fate = 'reported'").count() == 1
