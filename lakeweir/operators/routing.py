"""Determine an upload's file format and target table from its object key alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys
from lakeweir.operators.keyed import with_group_aggregates


class UnsupportedUploadError(ValueError):
    """Raised in strict mode when an object key does not match a supported format."""


def classify_uploads(objects: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``format`` and ``accepted``. In strict mode, fail fast and report a rejected key."""
    upload_format = keys.upload_format(F.col("object_key"))
    if strict and (
        rejected_row := objects.filter(upload_format.isNull())
        .select("object_key")
        .first()
    ):
        raise UnsupportedUploadError(
            f"{rejected_row['object_key']!r} is none of: {', '.join(keys.UPLOAD_FORMATS)}"
        )
    return objects.withColumns(
        {"format": upload_format, "accepted": upload_format.isNotNull()}
    )


def with_table_names(objects: DataFrame, database: str = "silver") -> DataFrame:
    """Add the file name, its stem, and the unqualified and database-qualified target table names."""
    key = F.col("object_key")
    return objects.withColumns(
        {
            "file_name": keys.file_name(key),
            "stem": keys.stem(key),
            "table_name": keys.table_name(key),
        }
    ).withColumn("full_name", F.concat(F.lit(f"{database}."), "table_name"))


def find_table_name_collisions(objects: DataFrame) -> DataFrame:
    """Return distinct file stems that map to the same table name, flagging the earliest for each table."""
    uploads = objects.groupBy("object_key").agg(
        F.min("last_modified").alias("last_modified")
    )
    stems = (
        with_table_names(classify_uploads(uploads).filter("accepted"))
        .groupBy("table_name", "stem")
        .agg(
            F.count("*").alias("objects"),
            F.min("last_modified").alias("first_modified"),
        )
    )
    arrival_order = F.struct("first_modified", "stem")
    return (
        with_group_aggregates(
            stems,
            ["table_name"],
            F.count("*").alias("stems"),
            F.min(arrival_order).alias("first"),
        )
        .filter(F.col("stems") > 1)
        .withColumn("is_first", arrival_order == F.col("first"))
        .select("table_name", "stem", "stems", "objects", "first_modified", "is_first")
    )
