"""Tests for listing, reading and moving files on a real filesystem."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeweir import s3a, storage, tasks
from lakeweir.schemas import build_schema
from lakeweir.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    scratch_scope,
)
from lakeweir.session import create_single_row_df, qualify_path, session_settings
from lakeweir.sinks.moves import MoveJournal, carry_out, build_moves
from lakeweir.sinks.objects import export_objects
from lakeweir.sources.objects import list_folder, with_content
from lakeweir.sources.uploads import decode_uploads
from tests.support.compare import assert_rows, get_file_stats, local_path
from tests.support.files import time_at, drop, make_objects_df
from tests.support.stops import stopped_at


def list_objects(lake, prefix, **options):
    return list_folder(lake.spark, lake.root, prefix, **options).drop("location")


def test_listing_includes_files_skipped_by_spark_sources(lake):
    names = [
        "_oculto.csv",
        ".punto",
        "a/_b/50% [x]=y|z*.csv",
        "año:😀 .xlsx",
        "línea\nrota",
    ]
    drop(
        lake,
        *[
            (f"ingest/{name}", time_at(size), b"x" * size)
            for size, name in enumerate(names)
        ],
    )
    drop(lake, ("ingest_viejo/a.csv", time_at(0), b""))
    assert_rows(
        list_objects(lake, "ingest/"),
        [(f"ingest/{name}", time_at(size), size) for size, name in enumerate(names)],
    )
    assert_rows(list_objects(lake, "ingest/.punto"), [("ingest/.punto", time_at(1), 1)])
    assert_rows(list_objects(lake, "absent/"), [])


def test_listing_is_complete_when_tree_exceeds_entries_per_task(lake):
    keys = [
        f"ingest/{top_folder}/{'deep/' * depth}f"
        for top_folder in range(4)
        for depth in range(top_folder + 2)
    ]
    drop(lake, *[(key, time_at(0), b"") for key in keys])
    assert_rows(
        list_objects(lake, "ingest", entries_per_task=2),
        [(key, time_at(0), 0) for key in keys],
    )


def test_small_tree_listing_is_parallelized_at_first_branch(lake):
    drop(
        lake,
        *[(f"landing/parquet/{folder}/f", time_at(0), b"") for folder in range(20)],
    )
    assert list_objects(lake, "").select(F.input_file_name()).distinct().count() > 1


def test_file_changed_after_listing_is_deferred_to_next_poll(spark, lake):
    drop(
        lake,
        *[
            (f"ingest/{name}", time_at(0), b"a\n1\n")
            for name in ("same.csv", "new.csv", "new.txt", "gone.csv")
        ],
    )
    listing_df = list_folder(spark, lake.root, "ingest")
    drop(
        lake,
        ("ingest/new.csv", time_at(1), b'a\n"half'),
        ("ingest/new.txt", time_at(1), b""),
    )
    local_path(lake.path("ingest/gone.csv")).unlink()
    assert_rows(
        with_content(listing_df).select("object_key", "content"),
        [("ingest/same.csv", b"a\n1\n")],
    )
    assert_rows(
        decode_uploads(listing_df).select("object_key", "row_count"),
        [("ingest/same.csv", 1)],
    )


def test_exported_objects_stay_under_their_root(spark, tmp_path):
    objects_df = make_objects_df(
        spark,
        ("../outside", time_at(0), b"1"),
        ("a//b", time_at(0), b"2"),
        ("folder/", time_at(0), b""),
    )
    listing_df = export_objects(objects_df, str(tmp_path / "root"))
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert_rows(
        with_content(listing_df).select("object_key", "content"),
        [("../outside", b"1"), ("a//b", b"2")],
    )


@pytest.mark.parametrize("loads", [[[0, 1, 2]], [[0], [1, 2], [0]], [[2], [1], [0, 2]]])
def test_export_preserves_key_that_is_directory_prefix_of_another(spark, lake, loads):
    objects = [
        (key, time_at(0), key.encode())
        for key in ("x.parquet", "x.parquet/p.parquet", "x.parquet/p.parquet/q")
    ]
    for load in loads:
        export_objects(
            make_objects_df(spark, *[objects[index] for index in load]), lake.root
        )
    assert_rows(
        with_content(list_folder(spark, lake.root)).select(
            "object_key", "last_modified", "content"
        ),
        objects,
    )


def test_export_fails_on_conflicting_existing_file(spark, lake):
    drop(lake, ("a", time_at(0), b"theirs"))
    with pytest.raises(PythonException, match="FileExistsError"):
        export_objects(make_objects_df(spark, ("a", time_at(0), b"ours")), lake.root)


def test_object_store_write_skips_temp_file_and_leaves_no_partial_file(
    tmp_path, monkeypatch
):
    def yield_chunk_then_fail():
        yield b"half"
        raise ConnectionError

    monkeypatch.setattr(storage, "is_object_store", lambda location: True)
    monkeypatch.setattr(storage, "move", Mock())
    storage.write_bytes(f"{tmp_path}/a", b"whole")
    with pytest.raises(ConnectionError):
        storage.create_file(f"{tmp_path}/b", yield_chunk_then_fail())
    assert list(get_file_stats(str(tmp_path))) == ["a"] and not storage.move.called


def test_tasks_use_session_s3_config(spark):
    def describe_filesystem(row):
        filesystem, path = storage.resolve(row["location"])
        yield {"path": path, **filesystem.__reduce__()[1][0]}

    # The host and credentials are dummy values; no connection is made.
    settings = {
        "fs.s3a.endpoint": "store.invalid:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "everyone",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.bucket.lake.access.key": "ours",
        "fs.s3a.endpoint.region": "us-east-1",
    }
    with session_settings(spark, settings):
        location_df = create_single_row_df(spark).select(
            F.lit(qualify_path(spark, "s3a://lake/a/")).alias("location")
        )
    column_names = ["path", "scheme", "endpoint_override", "access_key", "secret_key"]
    actual_df = tasks.flat_map(
        location_df,
        describe_filesystem,
        build_schema(**dict.fromkeys(column_names, StringType())),
    )
    assert_rows(
        actual_df, [("lake/a", "http", "store.invalid:9000", "ours", "made-up")]
    )
    assert s3a.build_arrow_options(
        {"endpoint": "http://h/", "path.style.access": "true"}, "b"
    ) == {
        "scheme": "http",
        "endpoint_override": "h",
        "force_virtual_addressing": False,
    }
    assert s3a.build_arrow_options({}, "b") == {"scheme": "https"}


def test_write_bytes_does_not_overwrite_existing_file(tmp_path):
    storage.write_bytes(f"{tmp_path}/a", b"first")
    with pytest.raises(FileExistsError):
        storage.write_bytes(f"{tmp_path}/a", b"second")
    assert storage.read_bytes(f"file:{tmp_path}/a") == b"first"
    assert list(get_file_stats(str(tmp_path))) == ["a"]


@pytest.mark.parametrize("stop", [("files", 1), ("files", 2), ("close", 1)])
def test_object_store_per_file_folder_swap_recovers_after_crash(
    spark, tmp_path, monkeypatch, stop
):
    for name in ("staged/a", "staged/deep/b", "live/a", "live/c"):
        storage.write_bytes(f"{tmp_path}/data/{name}", name.encode())
    monkeypatch.setattr(storage, "is_object_store", lambda location: True)
    journal = MoveJournal(spark, f"{tmp_path}/journal")
    moves_df = build_moves(
        create_single_row_df(spark),
        *[F.lit(f"{tmp_path}/data/{name}") for name in ("staged", "live", "archive")],
    )
    with stopped_at(*stop):
        journal.commit(journal.begin(), [moves_df])
    journal.begin()
    contents = {
        name: (tmp_path / "data" / name).read_text()
        for name in get_file_stats(f"{tmp_path}/data")
    }
    assert contents == {
        "live/a": "staged/a",
        "live/deep/b": "staged/deep/b",
        "archive/a": "live/a",
        "archive/c": "live/c",
    }


def test_swap_that_keeps_source_is_idempotent(tmp_path):
    for name in ("staged/a", "live/a"):
        storage.write_bytes(f"{tmp_path}/{name}", name.encode())
    for _ in range(2):
        carry_out(
            f"{tmp_path}/staged",
            f"{tmp_path}/live",
            f"{tmp_path}/archive",
            keeps_source=True,
        )
    contents = {
        name: (tmp_path / name).read_text() for name in get_file_stats(str(tmp_path))
    }
    assert contents == {
        "staged/a": "staged/a",
        "live/a": "staged/a",
        "archive/a": "live/a",
    }


def test_swap_interrupted_between_renames_can_resume(tmp_path):
    for name in ("staged/new", "archive/old"):
        storage.write_bytes(f"{tmp_path}/{name}", b"")
    for _ in range(2):
        carry_out(f"{tmp_path}/staged", f"{tmp_path}/live", f"{tmp_path}/archive")
    assert sorted(get_file_stats(str(tmp_path))) == ["archive/old", "live/new"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "any")


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up_only_by_owning_scope(
    spark,
):
    scratch_dir = local_path(new_scratch_path(spark, "any")).parent
    assert scratch_dir == local_path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(scratch_dir.iterdir())
    with scratch_scope():
        assert materialize(outer_df).count() == 3
        assert set(scratch_dir.iterdir()) > initial_paths
    assert set(scratch_dir.iterdir()) == initial_paths
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(outer_df).repartition(2)
    )
    assert (
        result_df.count() == 3 and len(set(scratch_dir.iterdir()) - initial_paths) == 1
    )
