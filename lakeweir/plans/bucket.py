"""Queries over bucket listings for object discovery, routing and storage usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.keys import DROP_PREFIX, LANDING_PREFIX
from lakeweir.jobs.sensor import Sensor
from lakeweir.lake import Lake
from lakeweir.operators import backlog, discovery, routing, usage
from lakeweir.sources.tables import read_table


def list_ingest_objects(
    spark: SparkSession, data_dir: str, prefix: str = DROP_PREFIX
) -> DataFrame:
    """Recursively list the current objects under the drop prefix, with their keys relative to it."""
    objects = discovery.filter_by_prefix(_read_latest_listing(spark, data_dir), prefix)
    return objects.withColumn(
        "relative_key", F.substr("object_key", F.lit(len(prefix) + 1))
    )


def discover_since_cursor(
    spark: SparkSession, data_dir: str, cursor: str | None = "2025-10-26T23:59:59+00:00"
) -> DataFrame:
    """Return the uploads modified after ``cursor`` in processing order, with the cursor for the next poll.

    The cursor is exclusive. If it is ``None``, all uploads are returned.
    """
    return discovery.discover(
        discovery.filter_by_prefix(_read_latest_listing(spark, data_dir)), cursor
    )


def sensor_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor over all listings and return the stored run requests.

    The first poll requests every upload, and later polls only those strictly newer than the cursor. Each request
    contains the object key, the version timestamp, and a run key combining both.
    """
    sensor = Sensor(Lake.fresh(spark))
    sensor.poll(_read_listings(spark, data_dir))
    return sensor.requests.read()


def cursor_after_each_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensor's cursor position and the objects and bytes requested for each poll."""
    return discovery.build_poll_report(_read_listings(spark, data_dir))


def cursor_missed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving uploads that the timestamp cursor skips, so they can be backfilled.

    Their modification time equals (``tie``) or precedes (``late``) the cursor of the poll that first lists them.
    """
    return discovery.find_missed_versions(_read_listings(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects added, overwritten and deleted between consecutive listings."""
    return discovery.diff_listings(_read_listings(spark, data_dir))


def classify_formats(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Infer the file format of every key ever uploaded from its extension, without reading the file."""
    return routing.classify_uploads(_read_uploaded_keys(spark, data_dir), strict)


def table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every key ever uploaded to its target catalog table."""
    return routing.with_table_names(_read_uploaded_keys(spark, data_dir))


def table_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differently named files that map to the same table.

    Their rows would be combined or rejected. ``is_first`` flags the file stem that defines the table.
    """
    return routing.find_table_name_collisions(
        discovery.filter_by_prefix(_read_listings(spark, data_dir))
    )


def scan_loose_parquet(
    spark: SparkSession,
    data_dir: str,
    prefix: str = LANDING_PREFIX,
    max_files: int = backlog.FILES_PER_RUN,
) -> DataFrame:
    """List all Parquet files in the landing zone and flag those selected for the next run."""
    return backlog.mark_next_run(
        backlog.filter_landing_files(_read_latest_listing(spark, data_dir), prefix),
        max_files,
    )


def hour_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's destination, flagging overwrites and data loss from a naive move by file name.

    Files are moved in key order, so when several share a destination only the last would be kept.
    """
    listing = _read_latest_listing(spark, data_dir)
    return backlog.plan_moves(backlog.filter_landing_files(listing), listing)


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions to compact in each scheduled run needed to clear the backlog."""
    return backlog.partitions_per_run(
        backlog.filter_landing_files(_read_latest_listing(spark, data_dir))
    )


def organize_backlog_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, hourly partitions and bytes in each scheduled run needed to clear the backlog.

    ``rewritten_bytes`` shows the write amplification of a low file limit: each run recompacts every hour it adds to.
    """
    return backlog.run_totals(
        backlog.filter_landing_files(_read_latest_listing(spark, data_dir))
    )


def small_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the silver and warehouse folders, flagging those with too many files for their total size."""
    return usage.estimate_compaction_needs(_read_latest_listing(spark, data_dir))


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the object count and total bytes under each folder in the bucket."""
    return usage.compute_folder_totals(
        discovery.filter_by_prefix(_read_latest_listing(spark, data_dir), "")
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_listings")


def _read_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.get_latest_listing(_read_listings(spark, data_dir))


def _read_uploaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        discovery.filter_by_prefix(_read_listings(spark, data_dir))
        .select("object_key")
        .distinct()
    )
