"""Read and write Parquet datasets with zero-padded time partitions."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeweir import storage
from lakeweir.functions.times import DAY_PARTS, MINUTE_PARTS, zero_pad_parts
from lakeweir.session import (
    force_parallelism,
    create_empty_df,
    session_settings,
    get_parallelism,
)
from lakeweir.sinks.catalog import list_partition_folders
from lakeweir.sinks.parquet import write_parquet

_FILE_METADATA_TYPE = "struct<name: string, path: string, size: bigint>"

# List in parallel above this many sibling directories. Kept low because one day can have 1,440 minute partitions.
_PARALLEL_LISTING_THRESHOLD = 4

PreWriteTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


def rebalanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that each small partition is written as one file and skewed partitions are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def write_partitioned(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str],
    gather: PreWriteTransform = rebalanced,
) -> list[str]:
    """Append rows as partitioned Snappy Parquet and return the time partition directories written to.

    ``gather`` is the last transform before the write. It sees partition values as formatted in the directory names.
    """
    time_columns = [name for name in partition_by if name in MINUTE_PARTS]
    padded_df = rows.withColumns(
        zero_pad_parts({name: F.col(name) for name in time_columns})
    )
    partition_path = F.concat_ws(
        "/", *[F.concat(F.lit(f"{name}="), name) for name in time_columns]
    )
    observation = Observation()
    output_df = gather(padded_df, partition_by).observe(
        observation, F.collect_set(partition_path).alias("folders")
    )
    with force_parallelism(rows.sparkSession):
        write_parquet(output_df, root, partition_by, append=True)
    return sorted(observation.get["folders"])


def read_parquet_recursive(
    spark: SparkSession, root: str, schema: StructType | str
) -> DataFrame:
    """Recursively read the ``schema`` columns of all Parquet files under ``root``, adding each row's file ``path``."""
    if not storage.exists(root):
        return create_empty_df(spark, schema).withColumn("path", F.lit(""))
    with parallel_listing(spark):
        df = spark.read.schema(schema).parquet(root, recursiveFileLookup=True)
    return df.withColumn("path", F.col("_metadata.file_path"))


def read_partitioned(
    spark: SparkSession,
    root: str,
    schema: StructType,
    parts: Sequence[str],
    folders: Sequence[str] | None = None,
    with_files: bool = False,
) -> DataFrame:
    """Read the given partition directories (all by default), with the time partition columns as integers.

    ``with_files`` adds ``file``, a struct with the ``name``, ``path`` and ``size`` of each row's file.
    """
    schema = StructType([*schema, *[StructField(name, LongType()) for name in parts]])
    paths = [
        f"{root}/{folder}"
        for folder in (list_day_folders(root) if folders is None else folders)
    ]
    if paths := list(filter(storage.exists, paths)):
        with parallel_listing(spark):
            df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        file_metadata = F.struct(
            "_metadata.file_name", "_metadata.file_path", "_metadata.file_size"
        )
    else:
        df = create_empty_df(spark, schema)
        file_metadata = F.lit(None)
    return (
        df.withColumn("file", file_metadata.cast(_FILE_METADATA_TYPE))
        if with_files
        else df
    )


def list_day_folders(root: str) -> list[str]:
    """List day partitions, e.g. ``year=2025/month=03/day=07``. Given these, Spark lists their contents in one job."""
    return list_partition_folders(root, DAY_PARTS)


def parallel_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables parallel partition discovery, with many directories per task."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": _PARALLEL_LISTING_THRESHOLD,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
    }
    return session_settings(spark, settings)
