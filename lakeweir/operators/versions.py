"""Operators for spreadsheet rows from versioned source files, where each upload is a full snapshot.

Rows are identified by ``source_key``, ``source_modified`` and ``row_no``. Duplicates on these columns are redeliveries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions import keys
from lakeweir.functions.times import utc_literal
from lakeweir.operators.keyed import top_row_per_key, join_lookup, deduplicate_by_key
from lakeweir.operators.ordered import OrderedGroups, following, previous
from lakeweir.schemas import SOURCE_ROW_COLUMNS, SOURCE_VERSION_COLUMNS

# Ids are bucketed by dropping this many low bits, which bounds the size of each window partition.
_ID_BUCKET_BITS = 16

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def delivered_once(rows: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate redelivered rows and sort each partition by ``sorted_by``, which must match across duplicates."""
    return deduplicate_by_key(rows, [*sorted_by, *SOURCE_ROW_COLUMNS])


def get_latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_key").agg(
        F.max("source_modified").alias("source_modified")
    )


def get_current_rows(rows: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each source's latest version."""
    return delivered_once(
        join_lookup(
            rows, get_latest_versions(rows), SOURCE_VERSION_COLUMNS, "left_semi"
        )
    )


def get_rows_as_of(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows current at ``as_of``, with the timestamp of their source's next version as ``replaced_at``."""
    modified = F.col("source_modified")
    is_visible = modified <= utc_literal(as_of)
    versions = rows.groupBy("source_key").agg(
        F.max(F.when(is_visible, modified)).alias("source_modified"),
        F.min(F.when(~is_visible, modified)).alias("replaced_at"),
    )
    return join_lookup(rows.filter(is_visible), versions, SOURCE_VERSION_COLUMNS)


def build_change_feed(
    rows: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes in each version relative to its source's previous version.

    Each row is joined only to the same key in the next version, so sources with many versions do not cause skew.
    """
    uploads = rows.select(*SOURCE_VERSION_COLUMNS).distinct()
    version_groups = OrderedGroups.sized_for(
        uploads, ["source_key"], ["source_modified"]
    )
    versions = version_groups.scan(
        uploads, {"next_modified": following(F.col("source_modified"))}
    )
    join_keys = [key, "source_modified", "source_key"]
    deduplicated = top_row_per_key(
        rows.filter(F.col(key).isNotNull()), join_keys, ["row_no"]
    )
    new_rows = deduplicated.select(*join_keys, F.struct(*value_columns).alias("new"))
    old_rows = (
        join_lookup(
            deduplicated,
            versions.filter(F.col("next_modified").isNotNull()),
            SOURCE_VERSION_COLUMNS,
        )
        .withColumn("source_modified", F.col("next_modified"))
        .select(*join_keys, F.struct(*value_columns).alias("old"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        new_rows.join(old_rows, join_keys, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumns({"change": change_type, "shown": F.coalesce("new", "old")})
        .select(*SOURCE_VERSION_COLUMNS, "change", key, "shown.*")
    )


def compute_duplication_stats(
    rows: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Compare each source's row count from appending every version with its current and distinct row counts."""
    version_stats = (
        rows.groupBy(*SOURCE_VERSION_COLUMNS)
        .agg(
            F.count("*").alias("delivered"), F.count_distinct("row_no").alias("stored")
        )
        .groupBy("source_key")
        .agg(
            F.count("*").alias("versions"),
            F.sum("stored").alias("appended_rows"),
            F.sum(F.col("delivered") - F.col("stored")).alias("redelivered_rows"),
            F.max_by("stored", "source_modified").alias("current_rows"),
        )
    )
    distinct_rows = rows.select("source_key", *value_columns).distinct()
    distinct_counts = distinct_rows.groupBy("source_key").agg(
        F.count("*").alias("distinct_rows")
    )
    return version_stats.join(distinct_counts, "source_key").withColumn(
        "inflation", F.col("appended_rows") / F.col("current_rows")
    )


def find_id_gaps(rows: DataFrame, key: str = "id") -> DataFrame:
    """Return the missing id ranges between the minimum and maximum id, with the source before and after each gap.

    Ids inside a contiguous range are filtered out per bucket, so only range boundaries need a global sort.
    """
    id_col = F.col(key)
    bucket_window = Window.partitionBy(F.shiftright(id_col, _ID_BUCKET_BITS)).orderBy(
        key
    )
    adjacency_flags = {
        "continues_run": (F.lag(id_col).over(bucket_window) + 1).eqNullSafe(id_col),
        "run_goes_on": (F.lead(id_col).over(bucket_window) - 1).eqNullSafe(id_col),
    }
    boundaries = (
        rows.filter(id_col.isNotNull())
        .groupBy(key)
        .agg(F.min("source_key").alias("source_key"))
        .withColumns(adjacency_flags)
        .filter(~(F.col("continues_run") & F.col("run_goes_on")))
    )
    gap_start = F.col("below")[key] + 1
    return (
        OrderedGroups([], [key])
        .scan(boundaries, {"below": previous(F.struct(key, "source_key"))})
        .filter(~F.col("continues_run") & (gap_start < id_col))
        .select(
            gap_start.alias("gap_start"),
            (id_col - 1).alias("gap_end"),
            F.try_subtract(id_col, gap_start).alias("missing_ids"),
            F.col("below.source_key").alias("source_before"),
            F.col("source_key").alias("source_after"),
        )
    )


def compute_approx_profile(
    rows: DataFrame, key: str, columns_by_alias: dict[str, str]
) -> DataFrame:
    """Return each table's exact row and null key counts, and approximate distinct counts for ``columns_by_alias``.

    Sketches are built per file name and merged per table, so each name is sanitized once instead of once per row.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    return (
        rows.groupBy(keys.file_name(F.col("source_key")).alias("file_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_ids"),
            *[
                build_hll_sketch(column).alias(alias)
                for alias, column in columns_by_alias.items()
            ],
        )
        .groupBy(keys.table_name(F.col("file_name")).alias("table_name"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_ids").alias("null_ids"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(alias)).alias(alias)
                for alias in columns_by_alias
            ],
        )
    )
