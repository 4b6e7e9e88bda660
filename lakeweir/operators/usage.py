"""Analyze bucket storage usage: folder sizes, duplicate content and small files that need compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys
from lakeweir.operators.keyed import with_group_aggregates
from lakeweir.schemas import ARRIVAL_ORDER, OBJECT_VERSION_COLUMNS

TARGET_FILE_BYTES = 128 * 1024 * 1024


def estimate_compaction_needs(
    listing: DataFrame,
    prefixes: Sequence[str] = (keys.SILVER_PREFIX, keys.WAREHOUSE_PREFIX),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compare each folder's Parquet file count with the number of files needed at the target file size."""
    key = F.col("object_key")
    size = F.col("size_bytes")
    matches_prefix = F.array_contains(
        F.array(*[key.startswith(prefix) for prefix in prefixes]), True
    )
    return (
        listing.filter(matches_prefix & keys.has_extension(key, "parquet"))
        .groupBy(keys.parent_folder(key).alias("folder"))
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("total_bytes"),
            F.min(size).alias("smallest_bytes"),
            F.max(size).alias("largest_bytes"),
            F.count_if(size < target_bytes).alias("small_files"),
        )
        .withColumn(
            "target_files",
            F.expr(f"greatest(total_bytes - 1, 0) div {target_bytes:d} + 1"),
        )
        .withColumn("needs_compaction", F.col("files") > F.col("target_files"))
        .withColumn("is_staging", F.col("folder").endswith(f"{keys.STAGING_SUFFIX}/"))
    )


def compute_folder_totals(objects: DataFrame) -> DataFrame:
    """Roll up object counts and bytes for every folder at every depth. The empty path is the bucket root.

    Objects are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    parent_totals = objects.groupBy(
        keys.parent_folder(F.col("object_key")).alias("parent")
    ).agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("last_modified").alias("oldest"),
        F.max("last_modified").alias("newest"),
    )
    ancestor = F.expr("if(depth = 0, '', substring_index(parent, '/', depth) || '/')")
    return (
        parent_totals.withColumn("parent_depth", F.regexp_count("parent", F.lit("/")))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "parent_depth")))
        .groupBy(ancestor.alias("folder"), F.col("depth").cast("bigint").alias("depth"))
        .agg(
            F.sum("objects").alias("objects"),
            F.sum(F.expr("if(depth = parent_depth, objects, 0)")).alias(
                "direct_objects"
            ),
            F.sum("total_bytes").alias("total_bytes"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
        )
    )


def compute_fingerprints(objects: DataFrame) -> DataFrame:
    """Compute each version's SHA-256 digest and identify the earliest version with identical content."""
    digests = objects.select(
        *OBJECT_VERSION_COLUMNS,
        F.length("content").cast("bigint").alias("byte_count"),
        F.sha2("content", 256).alias("sha256"),
    ).distinct()
    arrival_order = F.struct(*ARRIVAL_ORDER)
    return with_group_aggregates(
        digests,
        ["sha256"],
        F.count("*").alias("copies"),
        F.min(arrival_order).alias("first"),
    ).select(
        *digests.columns,
        "copies",
        F.col("first.object_key").alias("first_key"),
        F.col("first.last_modified").alias("first_modified"),
        (~arrival_order.eqNullSafe(F.col("first"))).alias("is_resend"),
    )
