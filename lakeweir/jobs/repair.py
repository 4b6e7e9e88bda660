"""Repair the hourly dataset after another tool's interrupted compaction left ``hour=HH_tmp`` folders behind."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir import storage, tasks
from lakeweir.functions import keys
from lakeweir.functions.keys import join_path
from lakeweir.functions.times import HOUR_PARTS
from lakeweir.operators.keyed import with_group_aggregates
from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.scratch import materialize, scratch_scope
from lakeweir.sinks import hourly
from lakeweir.sinks.catalog import list_partition_folders
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sinks.moves import build_moves
from lakeweir.sources.parquet import inspect_files, filter_parquet_objects


@scratch_scope()
def resolve_staging_folders(dataset: HourlyDataset) -> None:
    """Discard each staging folder if its hour partition still has data files, and promote it otherwise.

    Discarded folders are archived. Only partitions with a staging folder are scanned. Files are never merged or
    modified; unreadable ones are reported in the dataset's ledger. The plan is persisted before the first move,
    so the repair itself is safe to interrupt.
    """
    run = dataset.journal.begin()
    staging_folders = list_partition_folders(
        dataset.root, HOUR_PARTS, keys.STAGING_SUFFIX
    )
    listing = dataset.listing(
        staging_folders
        + [folder.removesuffix(keys.STAGING_SUFFIX) for folder in staging_folders]
    )
    files = materialize(
        inspect_files(
            filter_parquet_objects(listing).filter(F.col("folder").isNotNull())
        )
    )
    is_readable = F.col("reason").isNull()
    is_staged = F.col("is_staged")
    action = F.col("fate")
    archive_path = dataset.archive(run, "discarded")
    staging_action = F.when(F.col("hour_has_data"), hourly.DISCARDED).otherwise(
        hourly.PROMOTED
    )
    final_location = F.when(
        action == hourly.DISCARDED, join_path(archive_path, "object_key")
    ).when(
        action == hourly.PROMOTED,
        join_path(dataset.root, "folder", keys.file_name(F.col("object_key"))),
    )
    already_reported = dataset.history().filter(action == hourly.REPORTED)
    plan = dataset.plan(
        run,
        with_group_aggregates(
            files,
            ["folder"],
            F.bool_or(is_readable & ~is_staged).alias("hour_has_data"),
        )
        .filter(is_staged | ~is_readable)
        .withColumn(
            "fate", F.when(is_readable, staging_action).otherwise(hourly.REPORTED)
        )
        .withColumn("final_location", final_location)
        .join(already_reported, [*OBJECT_VERSION_COLUMNS, "fate"], "left_anti"),
    )

    def select_partitions(*actions: str) -> DataFrame:
        return plan.filter(action.isin(*actions)).select("folder").distinct()

    # Publish promoted files like a rewritten partition, so they appear in the catalog table atomically.
    staged_path = join_path(run.stage, "folder", keys.file_name(F.col("location")))
    copies = plan.filter(action == hourly.PROMOTED).select(
        F.col("location").alias("source"), staged_path.alias("target")
    )
    tasks.for_each(copies, storage.copy)
    staging_folder = F.concat("folder", F.lit(keys.STAGING_SUFFIX))
    resolved = select_partitions(hourly.DISCARDED, hourly.PROMOTED)
    cleanup_moves = build_moves(
        resolved,
        join_path(dataset.root, staging_folder),
        join_path(archive_path, staging_folder),
    )
    dataset.journal.commit(
        run,
        [dataset.swaps(run, select_partitions(hourly.PROMOTED)).union(cleanup_moves)],
    )
