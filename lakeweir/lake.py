"""Data lake layout: the folders in a single bucket and the associated catalog database.

=========================  ==============================================================
``ingest/``                raw uploads, left in place
``landing/parquet/``       unpartitioned Parquet files awaiting the hourly job
``silver/``                typed Parquet, partitioned by time
``warehouse/``             data files for catalog tables and committed tables
``quarantine/``            rejected files and rows, with reasons
``archive/``               replaced or merged files; never purged by any job
``state/``                 job progress and staged data
=========================  ==============================================================
"""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from lakeweir.functions.keys import SILVER_PREFIX
from lakeweir.functions.times import DEFAULT_ZONE
from lakeweir.scratch import new_scratch_path
from lakeweir.session import qualify_path
from lakeweir.sinks.catalog import Catalog
from lakeweir.sinks.committed import AppendTable, KeyedTable


class Lake:
    """A lake's paths, tables and catalog. ``zone`` is the time zone that ingestion uses for partition folders."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "silver",
        zone: str = DEFAULT_ZONE,
        silver_prefix: str = SILVER_PREFIX,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.zone = zone
        self.silver_root = self.path(silver_prefix)
        self.catalog = Catalog(spark, database, self.path("warehouse", "catalog"))

    @classmethod
    def fresh(cls, spark: SparkSession, zone: str = DEFAULT_ZONE) -> Self:
        """Create an empty lake with its own database under the session's checkpoint directory."""
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            f"silver_{uuid.uuid4().hex[:12]}",
            zone,
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[part.strip("/") for part in parts]])

    def state(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path("state", name))

    def quarantine(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path("quarantine", name))

    def keyed_table(
        self, name: str, keys: Sequence[str], area: str = "warehouse"
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(area, name), keys)
