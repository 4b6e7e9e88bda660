"""Profile uploads: row counts, column names, and column types inferred from all values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys
from lakeweir.functions.cells import infer_common_kind, infer_column_type
from lakeweir.functions.headers import column_names
from lakeweir.schemas import OBJECT_VERSION_COLUMNS

PROFILE_SCHEMA = (
    "object_key string, last_modified timestamp_ntz, byte_count bigint, reason string, row_count bigint, "
    "table_name string, columns array<struct<name: string, type: string, kinds: int, non_null: bigint>>"
)


def summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Add a ``summary`` to each block with the inferred ``kinds`` and non-null count of each column."""

    def drop_nulls(column: Column) -> Column:
        return column.withField("texts", F.array_compact(column["texts"]))

    def summarize_column(column: Column) -> Column:
        kinds = infer_common_kind(column["texts"], column["kinds"])
        return F.struct(kinds.alias("kinds"), F.size(column["texts"]).alias("non_null"))

    return blocks.withColumn(
        "summary", F.transform(F.transform("columns", drop_nulls), summarize_column)
    )


def profile_versions(block_summaries: DataFrame) -> DataFrame:
    """Build one profile per version. ``columns`` holds each column's ``name``, ``type``, ``kinds`` and ``non_null``.

    Only block summaries are shuffled: a few numbers per column for each megabyte of a file.
    """

    def profile_column(name: Column, stats: Column) -> Column:
        kinds = stats["kinds"].alias("kinds")
        non_null_count = stats["non_null"].alias("non_null")
        return F.struct(
            name.alias("name"),
            infer_column_type(stats["kinds"]).alias("type"),
            kinds,
            non_null_count,
        )

    version_cols = [*OBJECT_VERSION_COLUMNS, "byte_count", "reason"]
    columns = F.when(
        F.col("reason").isNull(),
        F.zip_with(column_names(F.col("totals.header")), "totals", profile_column),
    )
    return (
        block_summaries.select(
            *version_cols,
            "row_count",
            F.arrays_zip("header", "summary").alias("columns")
        )
        .repartition(*OBJECT_VERSION_COLUMNS)
        .select(
            *version_cols,
            "row_count",
            F.posexplode_outer("columns").alias("index", "column")
        )
        .groupBy(*version_cols, "index", "column.header")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.bit_or("column.summary.kinds").alias("kinds"),
            F.sum("column.summary.non_null").alias("non_null"),
        )
        .groupBy(*version_cols, "row_count")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("index", "header", "kinds", "non_null"))
            ).alias("totals")
        )
        .withColumns(
            {"table_name": keys.table_name(F.col("object_key")), "columns": columns}
        )
        .drop("totals")
    )


def filter_readable(profiles: DataFrame) -> DataFrame:
    return profiles.filter(F.col("reason").isNull())


def explode_column_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per column of each readable version, with its 1-based position in ``col_no``."""
    return (
        profiles.select(
            *OBJECT_VERSION_COLUMNS,
            "table_name",
            F.posexplode_outer("columns").alias("index", "column")
        )
        .filter(F.col("index").isNotNull())
        .select(
            *OBJECT_VERSION_COLUMNS,
            "table_name",
            (F.col("index") + 1).cast("bigint").alias("col_no"),
            "column.*"
        )
    )


def compute_file_statistics(blocks: DataFrame) -> DataFrame:
    """Return the format and the byte, row, column and null cell counts of each readable version."""
    column_count = F.size("header").cast("bigint").alias("column_count")
    null_count = F.size(
        F.filter(F.flatten("columns.texts"), lambda text: text.isNull())
    )
    upload_format = keys.upload_format(F.col("object_key")).alias("format")
    return (
        filter_readable(blocks)
        .groupBy(*OBJECT_VERSION_COLUMNS, "byte_count", column_count)
        .agg(
            F.sum("row_count").alias("row_count"), F.sum(null_count).alias("null_cells")
        )
        .select(
            *OBJECT_VERSION_COLUMNS,
            upload_format,
            "byte_count",
            "row_count",
            "column_count",
            "null_cells"
        )
    )
