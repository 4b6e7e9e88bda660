"""Shared helpers for queries that load a table in two steps or depend on an already loaded table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.times import utc_literal
from lakeweir.lake import Lake
from lakeweir.sources.tables import DECLARED_SCHEMAS, table_location

SECOND_LOAD_START = datetime(2025, 10, 27)


def split_into_loads(
    df: DataFrame, timestamp_column: str = "source_modified"
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into two loads: before ``SECOND_LOAD_START``, and at or after it."""
    is_first_load = F.col(timestamp_column) < utc_literal(SECOND_LOAD_START)
    return df.filter(is_first_load), df.filter(~is_first_load)


def create_lake_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lake:
    """Create a fresh lake and register the given input tables in its catalog at their existing locations."""
    lake = Lake.fresh(spark)
    for name in table_names:
        lake.catalog.register_files(
            name, table_location(data_dir, name), DECLARED_SCHEMAS.get(name)
        )
    return lake
