"""Queries that ingest the uploads into a fresh lake and report its resulting state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.times import MINUTE_PARTS
from lakeweir.jobs import audit
from lakeweir.jobs.declared import BATCH_FEED, TRANSACTION_FEED, load_feed
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.lake import Lake
from lakeweir.models.build import build_nodes, run_sql
from lakeweir.models.project import sales_project
from lakeweir.operators.alignment import Alignment, stored_columns
from lakeweir.operators.profiling import (
    profile_versions,
    filter_readable,
    summarize_blocks,
)
from lakeweir.plans.loads import split_into_loads
from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.sinks.upload_tables import UploadTables
from lakeweir.sources.tables import read_table
from lakeweir.sources.uploads import decode_uploads

MONTHLY_REVENUE = """
    SELECT trunc(event_date, 'MONTH') AS month, region,
           count(*) AS transactions, sum(cantidad) AS units, sum(amount) AS revenue
    FROM {{ ref('model_clean_transactions') }}
    GROUP BY ALL
"""


def ingest_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion job and return each version's outcome and its silver and target table row counts.

    Every readable version is written to silver. It is also appended to the table named after its file if its columns
    are positionally compatible with the table's first version. Both counts come from the stored files, not the ledger.
    """
    ingestion = _run_ingestion(spark, data_dir, Alignment.POSITION)
    entries = ingestion.ledger().select(
        *OBJECT_VERSION_COLUMNS, "table_name", "outcome", "folder"
    )
    return audit.with_table_row_counts(
        audit.with_silver_row_counts(entries, ingestion), ingestion
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: one run completes, a second stops after writing silver, and a third resumes.

    This is the worst-case failure point: rows are published but not yet recorded in the ledger. Each version's rows
    must still appear in silver exactly once.
    """
    lake = Lake.fresh(spark)
    objects = _read_ingest_objects(spark, data_dir)
    first_run = UploadIngestion(lake, silver_only=True)
    first_run.run(split_into_loads(objects, "last_modified")[0])
    first_run_versions = first_run.ledger().select(
        *OBJECT_VERSION_COLUMNS, F.lit(True).alias("in_first_run")
    )
    UploadIngestion(lake, silver_only=True).write_silver(objects)
    resumed_run = UploadIngestion(lake, silver_only=True)
    resumed_run.run(objects)
    entries = (
        resumed_run.ledger()
        .join(first_run_versions, OBJECT_VERSION_COLUMNS, "left")
        .fillna(False, "in_first_run")
    )
    return audit.with_silver_row_counts(entries, resumed_run).select(
        *OBJECT_VERSION_COLUMNS,
        "in_first_run",
        F.col("reason").isNotNull().alias("quarantined"),
        "silver_rows",
    )


def table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty tables, each with the schema of its first upload, and return their column definitions.

    The five time-part columns come last and replace any file columns with the same names. Later uploads never change
    the schema.
    """
    tables = UploadTables(Lake.fresh(spark))
    tables.define(
        profile_versions(
            summarize_blocks(decode_uploads(_read_ingest_objects(spark, data_dir)))
        )
    )
    tables.register()
    time_parts_ddl = [F.lit(f"`{name}` bigint") for name in MINUTE_PARTS]
    return tables.definitions().select(
        "table_name",
        "defined_by.object_key",
        "defined_by.last_modified",
        (F.size(stored_columns(tables.align)) + len(time_parts_ddl))
        .cast("bigint")
        .alias("column_count"),
        F.concat_ws(", ", F.nullif("columns_ddl", F.lit("")), *time_parts_ddl).alias(
            "columns_ddl"
        ),
    )


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploads by column position, reporting rejected uploads and columns written under a different name.

    A file must have the same column count as its table. A column is compatible if it has the target type, is all
    null, targets a string column, or widens from ``bigint`` to ``double``, so values are never truncated.
    """
    return _build_append_report(
        _run_ingestion(spark, data_dir, Alignment.POSITION), "misplaced_columns"
    )


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploads by column name, rejecting those with mismatched columns or incompatible types.

    Matching ignores column order and case. Type compatibility rules are the same as for positional appends.
    """
    return _build_append_report(
        _run_ingestion(spark, data_dir, Alignment.NAME),
        "missing_columns",
        "extra_columns",
    )


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every readable upload with schema evolution and profile the resulting table columns.

    New columns are added. A mix of integers and decimals widens to ``double``, and any other mix to ``string``.
    Versions with no values in a column do not affect its type.
    """
    return audit.profile_table_columns(
        _run_ingestion(spark, data_dir, Alignment.EVOLVE)
    )


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV and XLSX transaction uploads into one typed, partitioned table.

    Only files with the ID column are loaded. Values of the wrong type and missing columns become null.
    """
    return load_feed(
        Lake.fresh(spark), TRANSACTION_FEED, _read_ingest_objects(spark, data_dir)
    ).table()


def ingest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all numbered batch files into a single table instead of one table per file.

    Files are filtered by the name pattern ``lote_<digits>`` before being read, and the digits become ``batch_no``.
    """
    return load_feed(
        Lake.fresh(spark), BATCH_FEED, _read_ingest_objects(spark, data_dir)
    ).table()


def ingest_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files, build the staging view, and aggregate revenue by month and region.

    The view keeps the latest row per transaction, so re-uploading a workbook with added rows does not double-count.
    """
    lake = Lake.fresh(spark)
    load_feed(lake, TRANSACTION_FEED, _read_ingest_objects(spark, data_dir))
    build_nodes(sales_project().select("model_clean_transactions"), lake)
    return run_sql(lake, MONTHLY_REVENUE)


def _read_ingest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_objects")


def _run_ingestion(
    spark: SparkSession, data_dir: str, align: Alignment
) -> UploadIngestion:
    ingestion = UploadIngestion(Lake.fresh(spark), align)
    ingestion.run(_read_ingest_objects(spark, data_dir))
    return ingestion


def _build_append_report(
    ingestion: UploadIngestion, *schema_diff_columns: str
) -> DataFrame:
    return audit.with_table_row_counts(
        filter_readable(ingestion.ledger()), ingestion
    ).select(
        *OBJECT_VERSION_COLUMNS,
        "table_name",
        F.col("outcome").alias("verdict"),
        *schema_diff_columns,
        F.col("table_rows").alias("inserted_rows"),
    )
