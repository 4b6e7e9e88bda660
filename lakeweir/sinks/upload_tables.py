"""Catalog tables that uploads are appended to, one per file name.

Each table is partitioned by day. Spark puts partition columns last, so users query a view that exposes the
five time columns in their natural order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.headers import columns_ddl
from lakeweir.functions.keys import table_alias, join_path
from lakeweir.functions.times import (
    TIME_OF_DAY_PARTS,
    DAY_PARTS,
    MINUTE_PARTS,
    day_folder,
)
from lakeweir.lake import Lake
from lakeweir.operators import alignment
from lakeweir.operators.alignment import Alignment
from lakeweir.operators.keyed import semi_join_keys, anti_join_keys
from lakeweir.operators.profiling import filter_readable
from lakeweir.sinks.catalog import ExternalTable
from lakeweir.sinks.upload_files import MANIFEST_SCHEMA, copy_aligned


class UploadTables:
    """Defines tables from upload profiles and copies silver files into them. Every step is idempotent.

    ``align`` defaults to the alignment mode last used in this lake, or to positional matching in a new lake.
    """

    def __init__(self, lake: Lake, align: Alignment | None = None):
        self.lake = lake
        self._stored = lake.keyed_table(
            "ingestion/tables", ["table_name"], area="state"
        )
        self._copied_files = lake.state("ingestion/files")
        previous_mode = self._stored.commit().note
        self.align = Alignment(align or previous_mode or Alignment.POSITION)
        self._evolve = self.align is Alignment.EVOLVE
        if previous_mode and (previous_mode == Alignment.EVOLVE) != self._evolve:
            raise ValueError(
                "the tables of a lake either all evolve or all keep their first columns"
            )

    def definitions(self) -> DataFrame:
        """Return each table's definition with its catalog ``alias``, its location and the DDL of its data columns."""
        return self.locations().withColumn(
            "columns_ddl", columns_ddl(alignment.stored_columns(self.align))
        )

    def locations(self) -> DataFrame:
        """Return the definitions with ``alias`` and ``table_location``. Each table generation has its own directory."""
        version_suffix = F.when(
            F.col("generation") > 1, F.format_string("v%d", "generation")
        )
        return (
            self._known()
            .withColumn("alias", table_alias(F.col("table_name")))
            .withColumn(
                "table_location",
                join_path(
                    self.lake.catalog.location,
                    F.concat_ws(".", "alias", version_suffix),
                ),
            )
        )

    def define(self, profiles: DataFrame) -> None:
        """Store the definitions that these versions call for, before any row depends on them."""
        changed_definitions = alignment.find_changed_definitions(
            filter_readable(profiles), self._known(), self.align
        )
        self._stored.replace(changed_definitions, note=self.align)

    def with_verdicts(self, profiles: DataFrame) -> DataFrame:
        """Annotate each version with whether it is compatible with its table and how their schemas differ."""
        return alignment.with_verdicts(profiles, self._known(), self.align)

    def register(self) -> None:
        """Create any defined tables missing from the catalog, e.g. after a restart without a metastore."""
        self._register(
            self.definitions().withColumn("folder", F.lit(None).cast("string"))
        )

    def append(self, manifest: DataFrame, run_id: str) -> None:
        """Copy the silver files of the run identified by ``run_id`` into their defined tables, where compatible."""
        files = (
            manifest.union(self._files_of_widened_tables())
            if self._evolve
            else manifest
        )
        compatible_files = alignment.filter_compatible_files(
            files, self.definitions(), self.align
        )
        copy_aligned(
            compatible_files.select(
                join_path(self.lake.silver_root, "folder", "file").alias("source"),
                F.concat_ws(
                    "/", "table_location", day_folder(F.col("folder")), "file"
                ).alias("target"),
                "folder",
                alignment.stored_columns(self.align, with_sources=True).alias(
                    "columns"
                ),
            )
        )
        self._register(compatible_files)
        if self._evolve:
            copied_files = manifest.join(self._known(), "table_name").select(
                *manifest.columns, "generation"
            )
            self._copied_files.append_once(copied_files, run_id)

    def _known(self) -> DataFrame:
        return self._stored.read(if_absent=alignment.DEFINITION_SCHEMA)

    def _files_of_widened_tables(self) -> DataFrame:
        """Return the silver files to backfill for tables that just widened a type and moved to a new directory."""
        copied_files = self._copied_files.read(
            if_absent=f"{MANIFEST_SCHEMA}, generation int"
        )
        widened_tables = anti_join_keys(
            self._known(), copied_files, ["table_name", "generation"]
        )
        return semi_join_keys(copied_files, widened_tables, ["table_name"]).drop(
            "generation"
        )

    def _register(self, files: DataFrame) -> None:
        """Register tables one by one, as the catalog requires. Only definitions and day partitions reach the driver."""
        time_columns_ddl = [F.lit(f"{name} bigint") for name in TIME_OF_DAY_PARTS]
        ddl = F.concat_ws(", ", F.nullif("columns_ddl", F.lit("")), *time_columns_ddl)
        tables_df = files.groupBy("alias", "table_location", ddl).agg(
            F.collect_set(day_folder(F.col("folder")))
        )
        tables = (
            ExternalTable(*table, DAY_PARTS, days, MINUTE_PARTS)
            for *table, days in tables_df.toLocalIterator()
        )
        self.lake.catalog.register(tables, redefine=self._evolve)
