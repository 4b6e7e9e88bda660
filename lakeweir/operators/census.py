"""Compare the schemas of Parquet files before they are compacted together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.times import truncate_to_hour


def profile_partition_columns(file_metadata: DataFrame) -> DataFrame:
    """Count readable files per hour, column and stored type, and flag whether that covers all of the hour's files.

    Each file counts toward the hourly total only once, at its first column. The window that sums these counts
    processes one row per column and type rather than one per file.
    """
    return (
        file_metadata.filter(F.col("reason").isNull())
        .select(
            truncate_to_hour(F.col("last_modified")).alias("hour_start"),
            "row_count",
            F.posexplode_outer(F.array_distinct("columns")).alias("index", "column"),
        )
        .groupBy(
            "hour_start",
            F.col("column.name").alias("column_name"),
            F.col("column.stored_type"),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("row_count").alias("row_count"),
            F.count_if(F.zeroifnull("index") == 0).alias("hour_files"),
        )
        .withColumn(
            "hour_files", F.sum("hour_files").over(Window.partitionBy("hour_start"))
        )
        .withColumn("uniform", F.col("files") == F.col("hour_files"))
        .filter(F.col("column_name").isNotNull())
    )
