"""Reconcile the ingestion ledger against the data actually in storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.headers import UPLOAD_ID
from lakeweir.functions.keys import join_path, version_id
from lakeweir.functions.times import DAY_PARTS
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.launch import RunLauncher
from lakeweir.operators.alignment import Alignment
from lakeweir.operators.keyed import semi_join_keys
from lakeweir.operators.profiling import explode_column_profiles
from lakeweir.operators.runs import with_version
from lakeweir.sinks.partitioned import (
    list_day_folders,
    parallel_listing,
    read_parquet_recursive,
)
from lakeweir.sources.objects import list_folder
from lakeweir.sources.parquet import filter_parquet_objects, read_value_counts


def with_silver_row_counts(entries: DataFrame, ingestion: UploadIngestion) -> DataFrame:
    """Add ``silver_rows``, each version's actual row count in silver, to the ledger entries."""
    spark = ingestion.lake.spark
    root = ingestion.lake.silver_root
    day_paths = [f"{root}/{day}" for day in list_day_folders(root)]
    with parallel_listing(spark):
        silver_df = spark.read.schema(f"{UPLOAD_ID} string").parquet(
            *day_paths, recursiveFileLookup=True
        )
    return _with_counts(entries, silver_df.groupBy(UPLOAD_ID).count(), "silver_rows")


def with_table_row_counts(entries: DataFrame, ingestion: UploadIngestion) -> DataFrame:
    """Add ``table_rows``, each version's row count from a single scan of all table files, to the ledger entries."""
    warehouse = ingestion.lake.catalog.location
    counts = (
        read_parquet_recursive(ingestion.lake.spark, warehouse, f"{UPLOAD_ID} string")
        .groupBy(UPLOAD_ID, "path")
        .count()
    )
    if ingestion.tables.align is Alignment.EVOLVE:
        # Earlier table generations remain in storage, so count only the current table locations.
        location = join_path(
            warehouse, F.element_at(F.split("path", "/"), -len(DAY_PARTS) - 2)
        )
        counts = counts.withColumn("table_location", location)
        counts = semi_join_keys(
            counts, ingestion.tables.locations(), ["table_location"]
        )
    return _with_counts(
        entries,
        counts.groupBy(UPLOAD_ID).agg(F.sum("count").alias("count")),
        "table_rows",
    )


def audit_runs(launcher: RunLauncher) -> DataFrame:
    """Return each recorded run with its outcome and its version's row counts in silver and the target table."""
    runs = with_table_row_counts(
        with_silver_row_counts(with_version(launcher.history()), launcher.ingestion),
        launcher.ingestion,
    )
    run_columns = [
        "run_key",
        "poll_no",
        "s3_key",
        "s3_last_modified",
        "table_name",
        "status",
        "reason",
    ]
    return runs.select(*run_columns, "silver_rows", "table_rows")


def profile_table_columns(ingestion: UploadIngestion) -> DataFrame:
    """Return each column's type, source version count and stored value counts for tables using schema evolution."""
    warehouse = ingestion.lake.catalog.location
    value_counts = (
        read_value_counts(
            filter_parquet_objects(list_folder(ingestion.lake.spark, warehouse))
        )
        .groupBy(
            join_path(warehouse, F.substring_index("object_key", "/", 1)).alias(
                "table_location"
            ),
            "index",
        )
        .agg(
            F.sum("non_null").alias("non_null"), F.sum("row_count").alias("table_rows")
        )
    )
    column_history = (
        explode_column_profiles(ingestion.ledger())
        .groupBy("table_name", F.lower("name").alias("column_name"))
        .agg(
            F.count("*").alias("versions"),
            F.min("last_modified").alias("first_modified"),
        )
    )
    return (
        ingestion.tables.locations()
        .select(
            "table_name",
            "table_location",
            F.posexplode("table_columns").alias("index", "column"),
        )
        .withColumns(
            {"column_name": F.col("column.name"), "data_type": F.col("column.type")}
        )
        .join(column_history, ["table_name", "column_name"])
        .join(value_counts, ["table_location", "index"], "left")
        .fillna(0, ["non_null", "table_rows"])
        .select(
            "table_name",
            "column_name",
            "data_type",
            "versions",
            "first_modified",
            "non_null",
            "table_rows",
        )
    )


def _with_counts(entries: DataFrame, counts: DataFrame, count_column: str) -> DataFrame:
    return (
        entries.withColumn(
            UPLOAD_ID, version_id(F.col("object_key"), F.col("last_modified"))
        )
        .join(counts.withColumnRenamed("count", count_column), UPLOAD_ID, "left")
        .fillna(0, count_column)
        .drop(UPLOAD_ID)
    )
