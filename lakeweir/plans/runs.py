"""Queries over the history of ingestion runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.times import utc_literal
from lakeweir.operators import durations, runs
from lakeweir.operators.discovery import get_listed_versions
from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 10, 29)


def pending_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed object versions for which no run was launched, without using a cursor.

    A run matches a version by the key and timestamp in its tags, regardless of the run's status or the tag's UTC
    offset.
    """
    listings = read_table(spark, data_dir, "bucket_listings")
    still_listed = F.col("last_listed_at") == listings.agg(F.max("listed_at")).scalar()
    pending = runs.find_unlaunched_versions(
        get_listed_versions(listings), _runs(spark, data_dir)
    )
    return pending.select(
        *OBJECT_VERSION_COLUMNS, "first_listed_at", still_listed.alias("still_listed")
    )


def runs_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions that were launched but never ingested, or ingested more than once.

    The first kind must be retried; the second has its rows in a table twice and must be deduplicated.
    """
    return runs.find_versions_to_repair(_runs(spark, data_dir))


def run_tag_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ingestion time from its tag, falling back to its start time if the tag is missing.

    A tag that is present but is not a full ISO 8601 timestamp with an offset is invalid and yields null.
    """
    runs_with_times = runs.with_ingest_time(_runs(spark, data_dir))
    return runs_with_times.select(
        "run_id", "tag_state", "ingest_utc", "ingest_local", "iso_text"
    )


def silver_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's partition and timestamp-based file name, reporting collisions that would overwrite a file."""
    return runs.build_timestamped_file_keys(_runs(spark, data_dir))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from upload to availability in the table.

    Quantiles use mergeable sketches to avoid sorting a day's delays on a single node. Count and maximum are exact.
    """
    return runs.compute_daily_delays(_runs(spark, data_dir))


def run_duration_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on runs started before ``learn_before`` and return actual and predicted durations for the rest.

    File format and size are the only features. Predictions help size backfills and identify abnormally slow runs.
    """
    versions = get_listed_versions(read_table(spark, data_dir, "bucket_listings"))
    run_durations = durations.get_run_durations(_runs(spark, data_dir), versions)
    is_training = F.col("started_at") < utc_literal(learn_before)
    predictions = durations.predict(
        run_durations.filter(~is_training),
        durations.fit(run_durations.filter(is_training)),
    )
    return predictions.select(
        "run_id", "format", "size_bytes", "actual_seconds", "predicted_seconds"
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_history")
