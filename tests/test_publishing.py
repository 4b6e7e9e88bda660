"""Tests for mirroring tables for use by other query engines."""

from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.mirror import mirror_tables
from tests.support.compare import assert_rows
from tests.support.files import time_at, make_objects_df
from tests.support.stops import stopped_at


def test_accepted_uploads_are_mirrored_exactly_once_after_interruption(spark, lake):
    ingestion = UploadIngestion(lake)
    database = f"spark_catalog.{lake.catalog.database}_mirror"
    ingestion.run(make_objects_df(spark, ("t.csv", time_at(0), b"n\n1\n1\n")))
    with stopped_at("commit"):
        mirror_tables(ingestion, database, "parquet")
    ingestion.run(
        make_objects_df(
            spark,
            ("x/t.csv", time_at(0), b"n\n2\n"),
            ("t.csv", time_at(1), b"n\nrefused\n"),
        )
    )
    for _ in range(2):
        mirror_tables(ingestion, database, "parquet")
    assert_rows(
        spark.table(f"{database}.t").select("n", "hour"), [(1, 10), (1, 10), (2, 10)]
    )


def test_concurrent_mirroring_writes_rows_to_correct_tables(spark, lake):
    ingestion = UploadIngestion(lake)
    database = f"spark_catalog.{lake.catalog.database}_mirror"
    ingestion.run(
        make_objects_df(
            spark,
            *[(f"t{n}.csv", time_at(0), f"c{n}\n{n}\n".encode()) for n in range(5)],
        )
    )
    mirror_tables(ingestion, database, "parquet", at_once=3)
    for n in range(5):
        assert_rows(spark.table(f"{database}.t{n}").select(f"c{n}"), [(n,)])
