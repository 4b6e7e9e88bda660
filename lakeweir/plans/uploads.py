"""Queries that parse and profile the uploaded CSV files and workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.lake import Lake
from lakeweir.operators import alignment, profiling, usage
from lakeweir.operators.discovery import get_latest_objects, filter_by_prefix
from lakeweir.schemas import OBJECT_VERSION_COLUMNS, TRANSACTION_SCHEMA
from lakeweir.scratch import materialize
from lakeweir.sources import uploads
from lakeweir.sources.csv import detect_dialect
from lakeweir.sources.tables import read_table
from lakeweir.sources.uploads import decode_uploads, filter_by_extension
from lakeweir.sources.xlsx import read_xlsx


def fetch_and_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upload's content hash and flag duplicates, regardless of object key.

    Among versions with identical content, the earliest is the original and the rest are marked as resends.
    """
    return usage.compute_fingerprints(_read_ingest_objects(spark, data_dir))


def csv_detect_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the byte order mark, delimiter and column count of every CSV upload.

    Detection uses only the header. Delimiter and column count are null if a file is not UTF-8 or has no header.
    """
    return detect_dialect(
        filter_by_extension(_read_ingest_objects(spark, data_dir), "csv")
    )


def csv_read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fields of readable CSV uploads, treating missing fields, empty fields and markers like ``NA`` as null.

    Fields are not trimmed, and quoted fields keep their delimiters and line breaks. A file with an invalid encoding,
    malformed quoting or an overlong record produces no rows.
    """
    return uploads.extract_fields(
        decode_uploads(
            filter_by_extension(_read_ingest_objects(spark, data_dir), "csv")
        )
    ).drop("stored_kind")


def xlsx_read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell values from the first sheet of every readable workbook, typed as text, number, boolean or date.

    The first non-empty row is the header, and empty rows are not counted. Formulas return their cached result; error
    cells and null markers such as ``NA`` are omitted.
    """
    return uploads.extract_typed_cells(
        decode_uploads(
            filter_by_extension(_read_ingest_objects(spark, data_dir), "xlsx")
        )
    )


def xlsx_read_named_sheet(
    spark: SparkSession, data_dir: str, sheet: str = "registros"
) -> DataFrame:
    """Read transactions from ``sheet`` in each workbook's latest version, quarantining workbooks without that sheet.

    The result represents the workbooks' current state, so an unusable version never falls back to an older one.
    """
    workbooks = get_latest_objects(
        filter_by_extension(_read_ingest_objects(spark, data_dir), "xlsx")
    )
    quarantine = Lake.fresh(spark).quarantine("workbooks")
    blocks = decode_uploads(
        workbooks, {"xlsx": partial(read_xlsx, sheet=sheet)}, quarantine=quarantine.root
    )
    typed_rows = materialize(uploads.read_with_schema(blocks, TRANSACTION_SCHEMA))
    quarantine.append(uploads.get_rejected_versions(typed_rows))
    return uploads.select_data_rows(typed_rows)


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable upload's header fields and the trimmed, unique column names derived from them."""
    return uploads.extract_headers(
        decode_uploads(_read_ingest_objects(spark, data_dir))
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every readable upload from all of its values.

    Sampling is avoided because it could miss a value of a different type, which would then be lost on write.
    """
    return profiling.explode_column_profiles(_profile_uploads(spark, data_dir)).select(
        *OBJECT_VERSION_COLUMNS,
        "col_no",
        F.col("name").alias("column_name"),
        F.col("type").alias("data_type"),
        "non_null"
    )


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte, row, column and missing value counts of every readable upload.

    Every uploaded version appears either here or in the quarantine.
    """
    return profiling.compute_file_statistics(
        decode_uploads(_read_ingest_objects(spark, data_dir))
    )


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the uploads that cannot be ingested and return them with their rejection reasons.

    The raw bytes are retained because the source object may be overwritten before the failure is investigated.
    """
    quarantine = Lake.fresh(spark).quarantine("uploads")
    quarantine.append(
        uploads.get_rejected_versions(
            decode_uploads(
                _read_ingest_objects(spark, data_dir), quarantine=quarantine.root
            )
        )
    )
    return quarantine.read().drop("kept_at")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between consecutive uploads to the same table.

    Returns one row per added, removed, retyped or reordered column, to help explain why a file was rejected.
    """
    return alignment.detect_schema_drift(
        materialize(profiling.filter_readable(_profile_uploads(spark, data_dir)))
    )


def _read_ingest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_prefix(read_table(spark, data_dir, "ingest_objects"), "")


def _profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_versions(
        profiling.summarize_blocks(
            decode_uploads(_read_ingest_objects(spark, data_dir))
        )
    )
