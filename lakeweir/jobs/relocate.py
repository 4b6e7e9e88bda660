"""Move Parquet landing files into their UTC hour partitions without rewriting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys
from lakeweir.functions.keys import join_path
from lakeweir.operators.keyed import join_lookup
from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.scratch import scratch_scope
from lakeweir.sinks import hourly
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sources.parquet import filter_parquet_objects

# A stem of this length plus a version id stays within any file system's file name limit.
_MAX_STEM_LENGTH = 48


@scratch_scope()
def relocate(dataset: HourlyDataset, listing: DataFrame) -> None:
    """Move every listed Parquet file without opening it, and record its destination in the dataset's ledger.

    A file keeps its name unless it collides with another in the same partition, in which case its version id is
    appended. Names are persisted before the first move, so a restart reuses them and creates no duplicates.
    """
    run = dataset.journal.begin()
    object_key = F.col("object_key")
    join_keys = ["folder", "file_name"]
    incoming = dataset.ledger.unseen(
        filter_parquet_objects(listing), OBJECT_VERSION_COLUMNS
    ).withColumns(
        {
            "folder": hourly.hour_folder(F.col("last_modified")),
            "file_name": keys.file_name(F.col("location")),
        }
    )
    existing = dataset.parquet_files(incoming.select("folder")).select(
        "folder", keys.file_name(object_key).alias("file_name")
    )
    name_counts = (
        incoming.select(*join_keys)
        .union(existing)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("claims"))
    )
    short_stem = F.left(keys.stem(F.col("file_name")), F.lit(_MAX_STEM_LENGTH))
    unique_name = F.format_string(
        "%s-%s.parquet", short_stem, keys.version_id(object_key, F.col("last_modified"))
    )
    target_name = F.when(F.col("claims") == 1, F.col("file_name")).otherwise(
        unique_name
    )
    destination = join_path(dataset.root, "folder", target_name)
    plan = dataset.plan(
        run,
        join_lookup(incoming, name_counts, join_keys).withColumns(
            {"fate": F.lit(hourly.RELOCATED), "final_location": destination}
        ),
    )
    dataset.journal.commit(run, [dataset.departures(run, plan)])
