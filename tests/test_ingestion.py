"""Tests for ingestion job output and recovery from interruptions and task failures. All files are synthetic."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeweir import storage
from lakeweir.jobs import audit
from lakeweir.jobs.declared import BATCH_FEED, load_feed
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.lake import Lake
from lakeweir.models.project import Model, Project
from lakeweir.operators.alignment import Alignment
from lakeweir.session import session_settings
from lakeweir.sinks import upload_files
from lakeweir.sources import uploads
from lakeweir.sources.blocks import cut_into_blocks
from lakeweir.sources.objects import list_folder
from tests.support.compare import assert_rows, get_file_stats, local_path
from tests.support.files import time_at, drop, make_objects_df, make_workbook
from tests.support.stops import stopped_at

UPLOADS = [
    ("ingest/a.csv", time_at(0), b"n\n1\n1\n"),
    ("ingest/x/a.csv", time_at(1), b"n\n2\n"),
    ("ingest/y/a.csv", time_at(1), b"n\nword\n"),
    ("ingest/b.xlsx", time_at(2), make_workbook(["t"], ["x"])),
    ("ingest/bad.csv", time_at(2), b'n\n"open'),
]

# (outcome, silver row count, table row count) for each upload.
EXPECTED_OUTCOMES = [
    ("created", 2, 2),
    ("appended", 1, 1),
    ("type_mismatch", 1, 0),
    ("created", 1, 1),
    ("quarantined", 0, 0),
]
FAILURE_POINTS = [
    ("publish", 1),
    ("files", 1),
    ("files", 2),
    ("register", 1),
    ("commit", 3),
    ("close", 1),
]


def assert_ingested_exactly_once(ingestion):
    ledger_df = ingestion.ledger().select("object_key", "last_modified", "outcome")
    actual_df = audit.with_table_row_counts(
        audit.with_silver_row_counts(ledger_df, ingestion), ingestion
    )
    assert_rows(
        actual_df,
        [
            (key, modified, *outcome)
            for (key, modified, _), outcome in zip(UPLOADS, EXPECTED_OUTCOMES)
        ],
    )
    assert_rows(ingestion.lake.catalog.table("a").select("n"), [(1,), (1,), (2,)])
    ((reason, quarantine_path),) = (
        ingestion.quarantine.read().select("reason", "kept_at").collect()
    )
    assert (reason, storage.read_bytes(quarantine_path)) == ("bad_record", b'n\n"open')


def test_values_are_typed_and_partitioned_by_local_minute(lake):
    sold_at = datetime(2025, 3, 9, 2, 30)
    header = [" n ", "precio €", "ok", "when", "a`b", "year"]
    workbook = make_workbook(
        header, [" +7", 1, "TRUE", sold_at, "NA", 1], [8, 2.5, False]
    )
    drop(lake, ("ingest/Año 2025.xlsx", datetime(2025, 3, 7, 8, 5), workbook))
    ingestion = UploadIngestion(lake)
    ingestion.run_folder()
    table_df = lake.catalog.table(ingestion.tables.definitions().first()["alias"])
    assert table_df.columns == [
        "n",
        "precio €",
        "ok",
        "when",
        "a`b",
        "year",
        "month",
        "day",
        "hour",
        "minute",
    ]
    assert_rows(
        table_df,
        [
            (7, 1.0, True, sold_at, None, 2025, 3, 7, 9, 5),
            (8, 2.5, False, None, None, 2025, 3, 7, 9, 5),
        ],
    )
    (file,) = local_path(
        lake.path("silver/year=2025/month=03/day=07/hour=09/minute=05")
    ).iterdir()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert pq.ParquetFile(file).read()["year_"].to_pylist() == [1, None]


def test_incremental_runs_ingest_only_new_or_modified_files(lake):
    drop(lake, *UPLOADS)
    ingestion = UploadIngestion(lake)
    ingestion.run_folder("ingest/a.csv")
    assert ingestion.ledger().count() == 1
    ingestion.run_folder()
    assert_ingested_exactly_once(ingestion)
    stats_before = get_file_stats(lake.root)
    ingestion.run_folder()
    assert get_file_stats(lake.root) == stats_before
    drop(lake, ("ingest/a.csv", time_at(9), b"n\n1\n1\n3\n"))
    ingestion.run_folder()
    assert lake.catalog.table("a").count() == 6
    assert_rows(ingestion.table_totals(), [("a", "a", 6, 3, 1), ("b", "b", 1, 1, 0)])


@pytest.mark.parametrize(
    ("align", "second_row"),
    [(Alignment.POSITION, (3, 4.0)), (Alignment.NAME, (4, 3.0))],
)
def test_reordered_columns_are_aligned_by_position_or_name(
    spark, lake, align, second_row
):
    objects_df = make_objects_df(
        spark,
        ("t.csv", time_at(0), b"a,b\n1,0.5\n"),
        ("t.csv", time_at(1), b"B;A\n3;4\n"),
    )
    UploadIngestion(lake, align).run(objects_df)
    assert_rows(lake.catalog.table("t").select("a", "b"), [(1, 0.5), second_row])


def test_schema_evolution_preserves_rows_when_adding_and_widening_columns(spark, lake):
    def ingest(minute, content):
        UploadIngestion(lake, Alignment.EVOLVE).run(
            make_objects_df(spark, ("t.csv", time_at(minute), content))
        )
        return lake.catalog.table("t").drop("year", "month", "day", "hour", "minute")

    ingest(0, b"a,b\n1,\n")
    assert_rows(ingest(1, b"C,A\ntrue,2\n"), [(1, None, None), (2, None, True)])
    with stopped_at("register"):
        ingest(2, b"a,b,c\n0.5,7,word\n")
    assert_rows(
        ingest(3, b"a\n3\n"),
        [(1.0, None, None), (2.0, None, "true"), (0.5, 7, "word"), (3.0, None, None)],
    )
    profile_df = audit.profile_table_columns(UploadIngestion(lake)).select(
        "column_name", "data_type", "non_null", "table_rows"
    )
    assert_rows(
        profile_df,
        [("a", "double", 4, 4), ("b", "bigint", 1, 4), ("c", "string", 2, 4)],
    )
    with pytest.raises(ValueError, match="all evolve"):
        UploadIngestion(lake, Alignment.NAME)


@pytest.mark.parametrize(
    ("align", "words_first"),
    [
        (Alignment.POSITION, True),
        (Alignment.NAME, True),
        (Alignment.EVOLVE, True),
        (Alignment.EVOLVE, False),
    ],
)
def test_string_columns_preserve_raw_text_of_numeric_and_boolean_cells(
    spark, lake, align, words_first
):
    rows = [
        ("00701", "1.50", "TRUE", "12345678901234567890123"),
        (" +8", "1e3", "false", "12345678901234567890124"),
    ]
    batches = [[("w", "x", "y", "z")], rows]
    for minute, batch in enumerate(batches if words_first else batches[::-1]):
        content = "\n".join(map(",".join, ["abcd", *batch])).encode()
        UploadIngestion(lake, align).run(
            make_objects_df(spark, ("t.csv", time_at(minute), content))
        )
    assert_rows(lake.catalog.table("t").select(*"abcd"), batches[0] + rows)
    ingestion = UploadIngestion(lake)
    assert_rows(
        audit.with_table_row_counts(ingestion.ledger(), ingestion).select("table_rows"),
        [(1,), (2,)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_upload_is_published_atomically(spark, lake, monkeypatch):
    monkeypatch.setattr(upload_files, "UPLOAD_BYTES_PER_FILE", 1000)
    UploadIngestion(lake).run(make_objects_df(spark, ("t.csv", time_at(0), b"n\n0\n")))
    large_uploads = [
        (f"{n}/t.csv", time_at(0), b"n\n" + b"%d\n" % n * 150_000) for n in (1, 2)
    ]
    with stopped_at("files", 2):
        UploadIngestion(lake).run(make_objects_df(spark, *large_uploads))
    spark.catalog.refreshTable(lake.catalog.full_name("_t"))
    assert_rows(
        lake.catalog.table("t").groupBy("n").count().select("count"), [(1,), (150_000,)]
    )
    assert_rows(
        lake.catalog.sql("SHOW PARTITIONS _t"), [("year=2025/month=10/day=20",)]
    )


def test_quarantine_preserves_file_content_regardless_of_size(spark, lake):
    drop(lake, ("ingest/huge.bin", time_at(0), b"first"))
    ingestion = UploadIngestion(lake)
    ingestion.run(
        list_folder(spark, lake.root, "ingest").withColumn("size_bytes", F.lit(2**40))
    )
    drop(lake, ("ingest/huge.bin", time_at(1), b"second"))
    assert (
        storage.read_bytes(ingestion.quarantine.read().first()["kept_at"]) == b"first"
    )


def test_large_upload_overwritten_mid_read_is_deferred_to_next_poll(lake, monkeypatch):
    drop(lake, ("ingest/t.csv", time_at(0), b"n\n" + b"1\n" * 100))
    path = str(local_path(lake.path("ingest/t.csv")))

    def simulate_overwrite_between_reads(read_rows, block_bytes):
        blocks = cut_into_blocks(read_rows, block_bytes=100, held_bytes=100)
        os.utime(path, (0, 0))
        return blocks

    ingestion = UploadIngestion(lake)
    with monkeypatch.context() as patcher:
        patcher.setattr(uploads, "cut_into_blocks", simulate_overwrite_between_reads)
        ingestion.run_folder()
    assert ingestion.ledger().isEmpty()
    ingestion.run_folder()
    assert lake.catalog.table("t").count() == 100


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_restart_after_interruption_ingests_rows_exactly_once(spark, lake, stop):
    with stopped_at(*stop):
        UploadIngestion(lake).run(make_objects_df(spark, *UPLOADS))
    restarted_ingestion = UploadIngestion(lake)
    restarted_ingestion.run(make_objects_df(spark, *UPLOADS))
    assert_ingested_exactly_once(restarted_ingestion)


def test_files_from_failed_task_attempts_are_not_published(spark, lake, monkeypatch):
    original_write_group = upload_files._write_group

    def fail_on_first_attempt(*args):
        write_result = original_write_group(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return write_result

    monkeypatch.setattr(upload_files, "_write_group", fail_on_first_attempt)
    ingestion = UploadIngestion(lake)
    ingestion.run(make_objects_df(spark, *UPLOADS))
    assert any("/staged/" in name for name in get_file_stats(lake.root))
    assert_ingested_exactly_once(ingestion)


def test_hot_table_is_written_by_multiple_tasks(spark, lake, monkeypatch):
    monkeypatch.setattr(upload_files, "UPLOAD_BYTES_PER_FILE", 4000)
    objects_df = make_objects_df(
        spark,
        *[(f"{n}/t.csv", time_at(0), b"n\n" + b"%d\n" % n * 50) for n in range(200)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    ):
        UploadIngestion(lake).run(objects_df)
    assert 1 < len(get_file_stats(lake.path("silver"))) < 50
    assert_rows(
        lake.catalog.table("t").groupBy("n").count(), [(n, 50) for n in range(200)]
    )


def test_silver_only_run_does_not_create_tables(spark, lake):
    ingestion = UploadIngestion(lake, silver_only=True)
    ingestion.run(make_objects_df(spark, UPLOADS[0], UPLOADS[-1]))
    actual_df = audit.with_silver_row_counts(ingestion.ledger(), ingestion).select(
        "outcome", "silver_rows"
    )
    assert_rows(actual_df, [("silver_only", 2), ("quarantined", 0)])
    assert not lake.catalog.has_table("a") and ingestion.table_totals().isEmpty()


def test_existing_tables_can_be_registered_in_new_catalog(spark, lake):
    UploadIngestion(lake).run(make_objects_df(spark, *UPLOADS))
    reopened_ingestion = UploadIngestion(
        Lake(spark, lake.root, f"{lake.catalog.database}_new")
    )
    reopened_ingestion.tables.register()
    assert_ingested_exactly_once(reopened_ingestion)


def test_name_collision_with_view_preserves_view_and_does_not_fail_ingestion(
    spark, lake
):
    lake.catalog.create_view("b", "SELECT 'mine' AS owner")
    ingestion = UploadIngestion(lake)
    ingestion.run(make_objects_df(spark, *UPLOADS))
    assert_ingested_exactly_once(ingestion)
    assert_rows(lake.catalog.table("b"), [("mine",)])


def test_models_with_available_sources_are_built_after_each_load(spark, lake):
    models = [
        Model(f"{name}_rows", f"SELECT count(*) AS n FROM {{{{ ref('{name}') }}}}")
        for name in "ab"
    ]
    ingestion = UploadIngestion(lake, project=Project(["a", "b"], models))
    ingestion.run(make_objects_df(spark, UPLOADS[0]))
    assert_rows(lake.catalog.table("a_rows"), [(2,)])
    assert not lake.catalog.has_table("b_rows")
    for _ in range(2):
        ingestion.run(make_objects_df(spark, *UPLOADS))
    assert_rows(
        lake.catalog.sql("SELECT n FROM a_rows UNION ALL SELECT n FROM b_rows"),
        [(3,), (1,)],
    )
    assert lake.state("build_reports").commit().number == 2


@pytest.mark.parametrize("stop", [("register", 1), ("commit", 2)])
def test_interrupted_feed_load_can_be_retried(spark, lake, stop):
    objects_df = make_objects_df(
        spark,
        ("lote_001.csv", time_at(0), b"valor,ID\n1,5\n1,5\n"),
        ("lote_002.csv", time_at(1), b""),
        ("lote_final.csv", time_at(2), b"id\n9\n"),
    )
    with stopped_at(*stop):
        load_feed(lake, BATCH_FEED, objects_df)
    table_df = load_feed(lake, BATCH_FEED, objects_df).table()
    assert_rows(
        table_df.select("batch_no", "id", "fecha", "valor"), [("001", 5, None, 1.0)] * 2
    )
    assert_rows(
        lake.quarantine(BATCH_FEED.table).read().select("reason"), [("no_header",)]
    )
    assert lake.catalog.table(BATCH_FEED.view).count() == 2
