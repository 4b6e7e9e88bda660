"""Queries over unpartitioned Parquet landing files and the hourly dataset.

Queries that move files first export the objects to a directory tree in a fresh lake.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions import keys, times
from lakeweir.jobs.organize import Organizer
from lakeweir.jobs.relocate import relocate
from lakeweir.jobs.repair import resolve_staging_folders
from lakeweir.lake import Lake
from lakeweir.operators.census import profile_partition_columns
from lakeweir.operators.keyed import join_lookup
from lakeweir.operators.versions import delivered_once
from lakeweir.schemas import (
    CHANNEL_TRANSACTION_SCHEMA,
    OBJECT_VERSION_COLUMNS,
    type_names,
)
from lakeweir.scratch import materialize
from lakeweir.sinks import hourly
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sinks.objects import export_objects
from lakeweir.sinks.partitioned import read_partitioned
from lakeweir.sinks.silver import SilverTable
from lakeweir.sources import parquet
from lakeweir.sources.objects import with_content
from lakeweir.sources.tables import read_table


def parquet_read_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions from all Parquet landing files using a merged schema.

    Columns are matched by name, integer types are widened, and nanoseconds are truncated to microseconds. Files that
    are unreadable or contain a value that does not fit its column's type are quarantined.
    """
    files = parquet.filter_parquet_objects(
        read_table(spark, data_dir, "landing_objects")
    )
    inspected = materialize(parquet.inspect_files(files))
    schema = parquet.build_merged_schema(
        parquet.infer_column_types(inspected), declared=CHANNEL_TRANSACTION_SCHEMA
    )
    invalid_files = (
        parquet.flag_type_conflicts(inspected, schema)
        .filter("reason IS NOT NULL")
        .select(*OBJECT_VERSION_COLUMNS, "reason")
    )
    Lake.fresh(spark).quarantine("parquet").append(
        join_lookup(files, invalid_files, OBJECT_VERSION_COLUMNS)
    )
    rows = parquet.read_files(
        join_lookup(files, invalid_files, OBJECT_VERSION_COLUMNS, "left_anti"), schema
    )
    return rows.select(
        "object_key",
        "row_no",
        *[f"data.{name}" for name in CHANNEL_TRANSACTION_SCHEMA.names],
    )


def parquet_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that are missing or inconsistently typed across each hour's landing files."""
    return profile_partition_columns(
        parquet.inspect_files(
            parquet.filter_parquet_objects(
                read_table(spark, data_dir, "landing_objects")
            )
        )
    )


def organize_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full hourly job, merging all landing files into the dataset, and summarize each partition.

    Files are assigned to the UTC hour of their modification time. A partition that receives a file is rewritten with
    its existing and new rows and the union of their columns; other partitions are left unchanged.
    """
    dataset = _prepare_hourly_dataset(spark, data_dir)
    Organizer(dataset).absorb(
        export_objects(
            read_table(spark, data_dir, "landing_objects"), dataset.lake.root
        )
    )
    moved_counts = (
        dataset.history()
        .groupBy("folder")
        .agg(F.count_if(F.col("fate") == hourly.ABSORBED).alias("moved_files"))
    )
    return (
        compute_hourly_totals(dataset)
        .filter(F.col("row_count") > 0)
        .join(moved_counts, "folder", "left")
        .fillna(0, "moved_files")
        .select(
            *times.HOUR_PARTS,
            "moved_files",
            "data_files",
            "row_count",
            "units",
            "last_event",
            "canal_rows",
        )
    )


def organize_recover_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from interrupted compactions and summarize each hourly partition.

    A leftover staging folder is discarded as a duplicate if its partition still has data. Otherwise it holds the
    only copy of the rows and is promoted.
    """
    dataset = _prepare_hourly_dataset(spark, data_dir)
    resolve_staging_folders(dataset)
    repairs = dataset.history().filter(
        F.col("fate").isin(hourly.DISCARDED, hourly.PROMOTED)
    )
    actions = repairs.select("folder", F.col("fate").alias("action")).distinct()
    totals = (
        compute_hourly_totals(dataset)
        .join(actions, "folder", "left")
        .fillna("none", "action")
    )
    return totals.select(
        *times.HOUR_PARTS, "action", "data_files", "row_count", "units"
    )


def compact_hour_partitions(
    spark: SparkSession, data_dir: str, files_per_partition: int = 2
) -> DataFrame:
    """Compact every hourly partition and return all rows with their partition's new file count."""
    dataset = _prepare_hourly_dataset(spark, data_dir)
    Organizer(dataset, files_per_partition).compact(every_hour=True)
    dataset.extend_schema(type_names(CHANNEL_TRANSACTION_SCHEMA))
    dataset.register()
    file_counts = (
        dataset.parquet_files()
        .groupBy(*hourly.parse_partition_values(F.col("folder")))
        .agg(F.count("*").alias("data_files"))
    )
    return join_lookup(
        dataset.table().select(*times.HOUR_PARTS, *CHANNEL_TRANSACTION_SCHEMA.names),
        file_counts,
        times.HOUR_PARTS,
    )


def relocate_loose_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Parquet files into hourly partitions and return each landing object's final location and checksum.

    Files are moved without being parsed and are renamed on name collisions within a partition to avoid overwrites.
    Checksums are computed from the bytes at the final location.
    """
    dataset = HourlyDataset(Lake.fresh(spark))
    listing = export_objects(
        read_table(spark, data_dir, "landing_objects"), dataset.lake.root
    )
    relocate(dataset, listing)
    locations = listing.join(dataset.history(), "object_key", "left").select(
        "object_key",
        F.col("final_location").isNotNull().alias("moved"),
        F.concat(F.lit(keys.HOURLY_PREFIX), "folder", F.lit("/")).alias("folder"),
        keys.file_name(F.col("final_location")).alias("file_name"),
        F.coalesce("final_location", "location").alias("location"),
    )
    fingerprint_columns = {
        "byte_count": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }
    return (
        with_content(locations)
        .withColumns(fingerprint_columns)
        .drop("location", "content")
    )


def compact_minutes_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the batch rows by local minute, compact them into one file per UTC hour, and summarize each hour."""
    lake = Lake.fresh(spark)
    rows = delivered_once(read_table(spark, data_dir, "batch_rows"))
    silver = SilverTable(lake, "batches", rows.schema)
    dataset = HourlyDataset(lake)
    silver.append(rows)
    Organizer(dataset).fold_minutes(silver)
    compacted = read_partitioned(
        spark, dataset.root, rows.schema, times.HOUR_PARTS, with_files=True
    )
    local_minute = F.struct(
        *times.minute_parts(F.col("source_modified"), lake.zone).values()
    )
    upload_totals = compacted.groupBy(
        *times.HOUR_PARTS, "source_modified", "file.name"
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.when(F.abs("valor") < float("inf"), F.col("valor"))).alias("valor"),
    )
    hourly_totals = upload_totals.groupBy(*times.HOUR_PARTS).agg(
        F.count_distinct(local_minute).alias("minute_folders"),
        F.count_distinct("name").alias("data_files"),
        F.sum("row_count").alias("row_count"),
        F.sum("valor").alias("valor_sum"),
    )
    id_counts = compacted.groupBy(*times.HOUR_PARTS).agg(
        F.count_distinct("id").alias("id_count")
    )
    return hourly_totals.join(id_counts, times.HOUR_PARTS).select(
        *times.HOUR_PARTS,
        "minute_folders",
        "data_files",
        "row_count",
        "id_count",
        "valor_sum",
    )


def compute_hourly_totals(dataset: HourlyDataset) -> DataFrame:
    """Aggregate the stored data in each hourly partition that has at least one data file.

    Returns the file count, row count, total units, latest event time and number of rows with a non-null channel.
    """
    read_schema = StructType(
        [
            CHANNEL_TRANSACTION_SCHEMA[name]
            for name in ("cantidad", "fecha_evento", "canal")
        ]
    )
    files = materialize(dataset.data_files(read_schema).drop("columns"))
    row_totals = (
        parquet.read_files(files, read_schema, ["folder"])
        .select("folder", "data.*")
        .groupBy("folder")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("cantidad").alias("units"),
            F.max("fecha_evento").alias("last_event"),
            F.count("canal").alias("canal_rows"),
        )
    )
    hourly_totals = (
        files.groupBy("folder")
        .agg(F.count("*").alias("data_files"))
        .join(row_totals, "folder", "left")
    )
    return hourly_totals.fillna(0, ["row_count", "canal_rows"]).select(
        "*", *hourly.parse_partition_values(F.col("folder"))
    )


def _prepare_hourly_dataset(spark: SparkSession, data_dir: str) -> HourlyDataset:
    lake = Lake.fresh(spark)
    export_objects(read_table(spark, data_dir, "hourly_objects"), lake.root)
    return HourlyDataset(lake)
