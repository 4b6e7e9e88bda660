"""Queries that write spreadsheet rows to silver partitions and tables, and read them back."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.times import DEFAULT_ZONE, MINUTE_PARTS
from lakeweir.jobs.merge import FileCorrectionMerger, replace_sources, upsert_newest
from lakeweir.jobs.tables import VersionedSources, append_to_source_tables, table_growth
from lakeweir.lake import Lake
from lakeweir.operators import versions
from lakeweir.operators.components import group_sources_by_shared_keys
from lakeweir.plans.loads import SECOND_LOAD_START, split_into_loads
from lakeweir.schemas import (
    SOURCE_VERSION_COLUMNS,
    TRANSACTION_SCHEMA,
    TRANSACTION_ID,
    TRANSACTION_VALUES,
)
from lakeweir.scratch import materialize
from lakeweir.sinks.silver import SilverTable
from lakeweir.sources.tables import read_table

# Daylight saving time ends on this date in the default time zone, so the day has 25 hours.
LONGEST_DAY = date(2025, 10, 26)


def silver_write_minutes(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Write the transaction rows to silver, partitioned by local upload minute, and read them back.

    Redelivered rows are deduplicated. When DST ends, two UTC hours map to the partitions of the same local hour.
    """
    return _write_to_silver(
        versions.delivered_once(_read_transactions(spark, data_dir)), zone
    ).read()


def silver_read_day(
    spark: SparkSession, data_dir: str, day: date = LONGEST_DAY
) -> DataFrame:
    """Summarize uploads per minute for one local day, reading only that day's partitions."""
    return (
        _write_to_silver(_read_transactions(spark, data_dir), drop_redeliveries=True)
        .read_day(day)
        .groupBy("hour", "minute")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*SOURCE_VERSION_COLUMNS).alias("versions"),
            F.count_distinct(TRANSACTION_ID).alias("transactions"),
            F.min("source_modified").alias("first_upload"),
            F.max("source_modified").alias("last_upload"),
        )
    )


def silver_reload_day(
    spark: SparkSession, data_dir: str, day: date = LONGEST_DAY
) -> DataFrame:
    """Reload one day with only its current rows and return each silver partition's row count before and after.

    The whole day is overwritten, so minute partitions with no incoming rows are cleared. Other days are untouched.
    """
    rows = _read_transactions(spark, data_dir)
    silver = _write_to_silver(rows)

    def count_partition_rows(alias: str) -> DataFrame:
        return silver.read().groupBy(*MINUTE_PARTS).agg(F.count("*").alias(alias))

    counts_before = materialize(count_partition_rows("rows_before"))
    silver.replace_day(day, versions.get_current_rows(rows))
    return counts_before.join(
        count_partition_rows("rows_after"), MINUTE_PARTS, "left"
    ).fillna(0, "rows_after")


def register_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each workbook version to the table named after it, and report each table's growth.

    Every version is appended in full, including rows already present in an earlier version.
    """
    lake = Lake.fresh(spark)
    append_to_source_tables(lake, _read_transactions(spark, data_dir))
    return table_growth(lake)


def table_as_of(
    spark: SparkSession, data_dir: str, time: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Load all uploads and return a snapshot of the transaction table as of ``time``.

    The snapshot has each workbook's latest version at that time. ``replaced_at`` is the next version's upload time.
    """
    table = VersionedSources(Lake.fresh(spark), "transactions")
    table.load(_read_transactions(spark, data_dir))
    return table.read(time)


def replace_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after two loads in which each new version replaces all rows of its workbook.

    Rows missing from the latest version are deleted. Loads are idempotent and order-independent.
    """
    table = Lake.fresh(spark).keyed_table("transactions", ["source_key"])
    for load in split_into_loads(_read_transactions(spark, data_dir)):
        replace_sources(table, load)
    return table.read()


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two loads and return the latest row for each transaction.

    The latest row across all workbooks replaces the existing row in full, including nulls. IDs are never deleted,
    and rows without an ID are quarantined.
    """
    lake = Lake.fresh(spark)
    table = lake.keyed_table("transactions", [TRANSACTION_ID])
    for load in split_into_loads(_read_transactions(spark, data_dir)):
        upsert_newest(table, load, lake.quarantine("transactions"))
    return table.read().select(
        *TRANSACTION_SCHEMA.names, *SOURCE_VERSION_COLUMNS, "row_no", "first_seen"
    )


def upsert_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a second load of batch files with corrected or removed rows, and return the merge action for each ID.

    Each ID is ``inserted``, ``updated``, ``unchanged`` or, if it is no longer in any current file, ``deleted``.
    """
    merger = FileCorrectionMerger(Lake.fresh(spark), "batches", "id")
    first_load, second_load = split_into_loads(
        read_table(spark, data_dir, "batch_rows")
    )
    merger.merge(first_load)
    first_commit = merger.table.commit().number
    merger.merge(second_load)
    return merger.actions_since(first_commit).select(
        "id", "action", "fecha", "valor", *SOURCE_VERSION_COLUMNS
    )


def source_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of inserted, updated and deleted transactions from full workbook snapshots.

    Each version is compared with the previous one by ID. Changes in row position alone are ignored.
    """
    return versions.build_change_feed(
        _read_transactions(spark, data_dir), TRANSACTION_ID, TRANSACTION_VALUES
    )


def append_duplication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row duplication caused by appending every upload of a workbook in full.

    ``inflation`` is the ratio of appended rows to rows in the latest version.
    """
    return versions.compute_duplication_stats(
        _read_transactions(spark, data_dir), TRANSACTION_SCHEMA.names
    )


def linked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workbooks that share transactions, directly or transitively, and so must be reloaded together.

    Each group is a connected component identified by its smallest key. An unlinked workbook forms its own group.
    """
    return group_sources_by_shared_keys(
        _read_transactions(spark, data_dir), TRANSACTION_ID
    )


def batch_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID gaps in the current batch files, which indicate lost rows or missing files."""
    return versions.find_id_gaps(
        versions.get_current_rows(read_table(spark, data_dir, "batch_rows"))
    )


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transactions, customers and products in each table.

    Sketches allow a single pass with an error of about 1%. Row counts are exact.
    """
    distinct_count_columns = {
        "transactions": TRANSACTION_ID,
        "customers": "id_cliente",
        "products": "id_producto",
    }
    return versions.compute_approx_profile(
        _read_transactions(spark, data_dir), TRANSACTION_ID, distinct_count_columns
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_rows")


def _write_to_silver(
    rows: DataFrame, zone: str = DEFAULT_ZONE, drop_redeliveries: bool = False
) -> SilverTable:
    silver = SilverTable(
        Lake.fresh(rows.sparkSession, zone), "transactions", rows.schema
    )
    if drop_redeliveries:
        silver.append_delivered_once(rows)
    else:
        silver.append(rows)
    return silver
