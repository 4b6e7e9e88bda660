"""Plan the moves of landing Parquet files into the hourly dataset from a file listing, without moving any files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys, times
from lakeweir.operators.keyed import join_lookup
from lakeweir.operators.ordered import OrderedGroups, rows_before, sum_before

# Maximum number of files per manual run and per scheduled hourly run.
FILES_PER_RUN = 500
FILES_PER_SCHEDULED_RUN = 1000


def filter_landing_files(
    listing: DataFrame, prefix: str = keys.LANDING_PREFIX
) -> DataFrame:
    """Return the Parquet files at any depth under the landing prefix."""
    key = F.col("object_key")
    return listing.filter(key.startswith(prefix) & keys.has_extension(key, "parquet"))


def select_next_run_files(
    landing_files: DataFrame, max_files: int = FILES_PER_RUN
) -> DataFrame:
    """Select the first ``max_files`` files in key order for the next run, deferring the rest to later runs."""
    _validate_max_files(max_files)
    return landing_files.orderBy("object_key").limit(max_files)


def mark_next_run(
    landing_files: DataFrame, max_files: int = FILES_PER_RUN
) -> DataFrame:
    """Add an ``in_next_run`` flag to every landing file."""
    cutoff_key = (
        select_next_run_files(landing_files, max_files)
        .agg(F.max("object_key"))
        .scalar()
    )
    return landing_files.withColumn("in_next_run", F.col("object_key") <= cutoff_key)


def plan_moves(
    landing_files: DataFrame,
    listing: DataFrame,
    target_prefix: str = keys.HOURLY_PREFIX,
) -> DataFrame:
    """Compute each file's destination under its current name, and flag whether it would overwrite or be overwritten."""
    moves = landing_files.select(
        "object_key",
        *_hour_labels(),
        _destination_key(target_prefix).alias("destination_key"),
    )
    existing_keys = listing.select(
        F.col("object_key").alias("destination_key"), F.lit(True).alias("occupied")
    )
    destinations = (
        moves.groupBy("destination_key")
        .agg(
            F.count("*").alias("same_destination"),
            F.max("object_key").alias("survivor"),
        )
        .join(
            existing_keys.filter(F.col("destination_key").startswith(target_prefix)),
            "destination_key",
            "left",
        )
    )
    return join_lookup(moves, destinations, ["destination_key"]).select(
        *moves.columns,
        "same_destination",
        (F.col("object_key") != F.col("survivor")).alias("would_be_lost"),
        F.col("occupied").isNotNull().alias("destination_exists"),
    )


def partitions_per_run(
    landing_files: DataFrame,
    max_files: int = FILES_PER_SCHEDULED_RUN,
    target_prefix: str = keys.HOURLY_PREFIX,
) -> DataFrame:
    """Return the hourly partitions each run must compact, with the files it moves there (at most ``max_files``)."""
    moves = F.sort_array(
        F.collect_list(
            F.struct("object_key", _destination_key(target_prefix).alias("destination"))
        )
    )
    return (
        _with_run_no(landing_files, max_files)
        .groupBy("run_no", *_hour_labels())
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.array_join(moves["destination"], "\n").alias("destination_keys"),
        )
    )


def run_totals(
    landing_files: DataFrame, max_files: int = FILES_PER_SCHEDULED_RUN
) -> DataFrame:
    """Summarize the data each run moves and rewrites, including what earlier runs wrote to the same partitions."""
    run_partitions = (
        _with_run_no(landing_files, max_files)
        .groupBy(
            "run_no", times.truncate_to_hour(F.col("last_modified")).alias("hour_start")
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("moved_bytes"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
    )
    prior_totals = {
        "earlier_visits": rows_before(),
        "earlier_bytes": sum_before(F.col("moved_bytes")),
    }
    return (
        OrderedGroups(["hour_start"], ["run_no"])
        .scan(run_partitions, prior_totals)
        .groupBy("run_no")
        .agg(
            F.sum("files").alias("files"),
            F.sum("moved_bytes").alias("moved_bytes"),
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
            F.count("*").alias("touched_hours"),
            F.count_if(F.col("earlier_visits") == 0).alias("new_hours"),
            F.sum(F.col("earlier_bytes") + F.col("moved_bytes")).alias(
                "rewritten_bytes"
            ),
        )
    )


def _with_run_no(landing_files: DataFrame, max_files: int) -> DataFrame:
    _validate_max_files(max_files)
    indexed = OrderedGroups([], ["object_key"]).scan(
        landing_files, {"files_before": rows_before()}
    )
    return indexed.withColumn("run_no", F.expr(f"files_before div {max_files:d} + 1"))


def _validate_max_files(max_files: int) -> None:
    if max_files < 1:
        raise ValueError(f"a run must take at least one file, not {max_files}")


def _hour_labels() -> list[Column]:
    labels = times.zero_pad_parts(times.hour_parts(F.col("last_modified")))
    labels["year"] = F.year("last_modified")
    return [label.alias(name) for name, label in labels.items()]


def _destination_key(target_prefix: str) -> Column:
    folder = times.partition_folder(times.hour_parts(F.col("last_modified")))
    return F.concat(
        F.lit(target_prefix), folder, F.lit("/"), keys.file_name(F.col("object_key"))
    )
