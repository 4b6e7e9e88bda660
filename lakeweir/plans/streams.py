"""Queries that stream all available rows of an input table into a fresh lake and read back the result."""

from pyspark.sql import DataFrame, SparkSession

from lakeweir.functions.times import HOUR_PARTS
from lakeweir.jobs.audit import with_silver_row_counts
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.organize import Organizer
from lakeweir.lake import Lake
from lakeweir.models.incremental import daily_batch_totals
from lakeweir.plans.hourly import compute_hourly_totals
from lakeweir.schemas import (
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


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of uploads and return each upload's outcome and silver row count.

    New versions are identified by the ledger rather than the stream offset, so late and duplicate deliveries are safe.
    """
    lake = Lake.fresh(spark)
    objects = stream_table(spark, data_dir, "ingest_objects")
    ingestion = UploadIngestion(lake, silver_only=True)
    jobs.ingest_uploads(
        objects, ingestion, _checkpoint_path(lake), AVAILABLE_NOW
    ).awaitTermination()
    return with_silver_row_counts(
        ingestion.ledger().select(
            *OBJECT_VERSION_COLUMNS, "table_name", "reason", "folder"
        ),
        ingestion,
    )


def stream_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one run request per object version from a stream of listings, including late-arriving versions."""
    lake = Lake.fresh(spark)
    listings = stream_table(spark, data_dir, "bucket_listings")
    requests_path = lake.path("state", "run_requests")
    jobs.request_runs(
        listings, requests_path, _checkpoint_path(lake), every=AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.schema(
        "run_key string, s3_key string, s3_last_modified string"
    ).parquet(requests_path)


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed batch row to silver exactly once and return the catalog table."""
    lake = Lake.fresh(spark)
    rows = stream_table(spark, data_dir, "batch_rows")
    silver = SilverTable(lake, "batches", rows.schema)
    jobs.append_to_silver(
        rows, silver, _checkpoint_path(lake), AVAILABLE_NOW
    ).awaitTermination()
    return silver.table()


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order versions and return the latest row for each transaction."""
    lake = Lake.fresh(spark)
    rows = stream_table(spark, data_dir, "transaction_rows")
    table = lake.keyed_table("transactions", [TRANSACTION_ID])
    jobs.upsert_rows(
        rows,
        table,
        lake.quarantine("transactions"),
        _checkpoint_path(lake),
        AVAILABLE_NOW,
    ).awaitTermination()
    return table.read(if_absent=rows.schema).select(
        *TRANSACTION_SCHEMA.names, *SOURCE_VERSION_COLUMNS, "row_no"
    )


def stream_organize_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and compact the hourly dataset from a stream of landing files, and summarize each partition."""
    lake = Lake.fresh(spark)
    objects = stream_table(spark, data_dir, "landing_objects")
    dataset = HourlyDataset(lake)
    jobs.organize_files(
        objects, Organizer(dataset), _checkpoint_path(lake), AVAILABLE_NOW
    ).awaitTermination()
    return compute_hourly_totals(dataset).select(
        *HOUR_PARTS, "data_files", "row_count", "units", "last_event", "canal_rows"
    )


def stream_refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh and return the daily totals of streamed batch files, excluding superseded versions.

    Each micro-batch recomputes only the days it affects.
    """
    lake = Lake.fresh(spark)
    rows = stream_table(spark, data_dir, "batch_rows")
    model = daily_batch_totals(lake)
    jobs.refresh_model(
        rows, model, _checkpoint_path(lake), AVAILABLE_NOW
    ).awaitTermination()
    return model.target.read()


def _checkpoint_path(lake: Lake) -> str:
    return lake.path("state", "stream")
