"""Streaming versions of the batch jobs.

A stream resumed from a checkpoint may replay its last micro-batch, and sources may redeliver data, so every
batch is processed by an idempotent job. No watermarks are used: late-arriving uploads are never dropped.

Each function starts a query with ``every`` as its trigger interval. With ``AVAILABLE_NOW``, the query processes
all available input and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeweir.functions.keys import DROP_PREFIX, LANDING_PREFIX
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.launch import RunLauncher
from lakeweir.jobs.merge import replace_sources, upsert_newest
from lakeweir.jobs.organize import Organizer
from lakeweir.models.incremental import IncrementalModel
from lakeweir.operators.discovery import filter_by_prefix, run_tags
from lakeweir.schemas import OBJECT_VERSION_COLUMNS, SOURCE_ROW_COLUMNS
from lakeweir.scratch import materialize, scratch_scope
from lakeweir.session import session_settings, get_parallelism
from lakeweir.sinks.committed import AppendTable, KeyedTable
from lakeweir.sinks.silver import SilverTable

POLL_INTERVAL = "3 seconds"
ORGANIZE_INTERVAL = "1 hour"
AVAILABLE_NOW = None

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def ingest_uploads(
    objects: DataFrame,
    ingestion: UploadIngestion,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Ingest each object version in the stream exactly once."""
    return _for_each_batch(objects, ingestion.run, checkpoint, every)


def watch_drop_folder(
    ingestion: UploadIngestion | RunLauncher,
    checkpoint: str,
    prefix: str = DROP_PREFIX,
    every: str = POLL_INTERVAL,
) -> StreamingQuery:
    """Poll the drop folder on every trigger and ingest new file versions.

    Spark's file source is unsuitable because it never rereads a path, and workbooks are frequently overwritten.
    """
    return _for_each_batch(
        _create_tick_stream(ingestion.lake.spark),
        lambda _: ingestion.run_folder(prefix),
        checkpoint,
        every,
    )


def watch_landing_folder(
    organizer: Organizer,
    checkpoint: str,
    prefix: str = LANDING_PREFIX,
    max_files: int | None = None,
    every: str = ORGANIZE_INTERVAL,
) -> StreamingQuery:
    """Run the hourly partitioning job on the landing folder on every trigger, for deployments without a scheduler."""
    ticks = _create_tick_stream(organizer.dataset.lake.spark)
    return _for_each_batch(
        ticks, lambda _: organizer.run_folder(prefix, max_files), checkpoint, every
    )


def request_runs(
    listings: DataFrame,
    output_path: str,
    checkpoint: str,
    prefix: str = DROP_PREFIX,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Deduplicate listings and append one run request per object version to ``output_path`` as Parquet.

    The deduplication state never expires, so it is stored on disk in RocksDB.
    """
    spark = listings.sparkSession
    versions = (
        filter_by_prefix(listings, prefix)
        .select(*OBJECT_VERSION_COLUMNS)
        .dropDuplicates()
    )
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": get_parallelism(spark),
    }
    with session_settings(spark, settings):
        return (
            _create_stream_writer(versions.select(*run_tags()), checkpoint, every)
            .format("parquet")
            .start(output_path)
        )


def append_to_silver(
    rows: DataFrame,
    table: SilverTable,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append sheet rows to a silver table, deduplicating against its partitions instead of using streaming state."""
    table.register()
    return _for_each_batch(
        rows,
        lambda batch: table.append_missing(batch, SOURCE_ROW_COLUMNS),
        checkpoint,
        every,
    )


def upsert_rows(
    rows: DataFrame,
    table: KeyedTable,
    quarantine: AppendTable,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest row for each key, even when versions arrive out of order."""
    return _for_each_batch(
        rows, lambda batch: upsert_newest(table, batch, quarantine), checkpoint, every
    )


def organize_files(
    objects: DataFrame,
    organizer: Organizer,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Merge incoming Parquet files, however late, into hourly partitions, rewriting only the affected partitions."""

    @scratch_scope()
    def process_batch(batch: DataFrame) -> None:
        # The job scans the keys more often than the file contents; materializing the batch makes those scans cheap.
        organizer.absorb(materialize(batch.dropDuplicates(OBJECT_VERSION_COLUMNS)))

    return _for_each_batch(objects, process_batch, checkpoint, every)


def refresh_model(
    rows: DataFrame,
    model: IncrementalModel,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Update a model's source table to the latest version of each file and refresh the model after every commit."""

    def process_batch(batch: DataFrame) -> None:
        replace_sources(model.source, batch)
        model.refresh()

    return _for_each_batch(rows, process_batch, checkpoint, every)


def _create_tick_stream(spark: SparkSession) -> DataFrame:
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def _for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    return (
        _create_stream_writer(stream, checkpoint, every)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .start()
    )


def _create_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(availableNow=True)
        if every is AVAILABLE_NOW
        else writer.trigger(processingTime=every)
    )
