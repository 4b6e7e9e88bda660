"""Read input tables stored at ``<folder>/<name>.parquet``, as either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from lakeweir import schemas

DECLARED_SCHEMAS = {
    "ingest_objects": schemas.STORED_OBJECT_SCHEMA,
    "landing_objects": schemas.STORED_OBJECT_SCHEMA,
    "hourly_objects": schemas.STORED_OBJECT_SCHEMA,
    "bucket_listings": schemas.POLLED_OBJECT_SCHEMA,
    "run_history": schemas.RUN_SCHEMA,
    "transaction_rows": schemas.TRANSACTION_ROW_SCHEMA,
    "batch_rows": schemas.BATCH_ROW_SCHEMA,
}


def table_location(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_location(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a streaming DataFrame. The table must have a declared schema."""
    # The file source treats a plain path as a folder; a glob pattern also matches a single file.
    pattern = table_location(folder, f"{{{name}}}")
    reader = spark.readStream.schema(DECLARED_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
