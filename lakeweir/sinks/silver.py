"""A silver table with a declared schema, partitioned by the local minute of each row's upload."""

import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.times import (
    MINUTE_PARTS,
    is_on_local_date,
    minute_parts,
    partition_folder,
)
from lakeweir.lake import Lake
from lakeweir.operators.keyed import has_hot_key, deduplicate_by_key
from lakeweir.operators.versions import delivered_once
from lakeweir.schemas import RECENCY_ORDER, SOURCE_ROW_COLUMNS
from lakeweir.session import create_single_row_df
from lakeweir.sinks.catalog import ExternalTable, schema_ddl
from lakeweir.sinks.moves import MoveJournal, Run, build_moves
from lakeweir.sinks.partitioned import (
    PreWriteTransform,
    list_day_folders,
    read_partitioned,
    rebalanced,
    write_partitioned,
)

# Write tasks sort their rows, which take several times as much space in memory as in Parquet.
_WRITERS_PER_INPUT_TASK = 4


class SilverTable:
    """A table stored under ``silver/<name>/year=.../minute=...`` and registered in the catalog as ``name``.

    ``upload_time`` names the UTC column that determines a row's partition, in the lake's time zone.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: StructType,
        upload_time: str = "source_modified",
    ):
        self.lake = lake
        self.name = name
        self.schema = schema
        self.upload_time = upload_time
        self.root = f"{lake.silver_root}/{name}"

    def has_files(self) -> bool:
        return bool(list_day_folders(self.root))

    def read(self, with_files: bool = False) -> DataFrame:
        """Read the table directly from storage, including its time partition columns."""
        return read_partitioned(
            self.lake.spark, self.root, self.schema, MINUTE_PARTS, with_files=with_files
        )

    def read_around(self, uploads: DataFrame) -> DataFrame:
        """Read only the minute partitions that the given uploads fall in."""
        partition_path = partition_folder(
            minute_parts(F.col(self.upload_time), self.lake.zone)
        )
        partitions = [
            row[0] for row in uploads.select(partition_path).distinct().collect()
        ]
        return read_partitioned(
            self.lake.spark, self.root, self.schema, MINUTE_PARTS, partitions
        )

    def table(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.lake.catalog.table(self.name)

    def read_day(self, day: date) -> DataFrame:
        """Read one local day. The catalog prunes all other partitions before listing files."""
        return self.table().filter(
            f"year = {day.year} AND month = {day.month} AND day = {day.day}"
        )

    def register(self, new_partitions: Sequence[str] = ()) -> None:
        """Create the catalog table if it does not exist and add the given partitions."""
        table = ExternalTable(
            self.name, self.root, schema_ddl(self.schema), MINUTE_PARTS, new_partitions
        )
        self.lake.catalog.register([table])

    def append(self, df: DataFrame, gather: PreWriteTransform = rebalanced) -> None:
        """Append rows without modifying existing files."""
        self.register(
            write_partitioned(self._with_parts(df), self.root, MINUTE_PARTS, gather)
        )

    def append_delivered_once(self, df: DataFrame) -> None:
        """Append sheet rows from a materialized table, deduplicating redeliveries with one shuffle and one sort.

        Range partitioning by upload time, source and row co-locates duplicates, keeps most small partitions intact
        and splits skewed ones. It cannot split a hot key, so if one would fill a task, rows are deduplicated first.
        """
        num_writers = _WRITERS_PER_INPUT_TASK * max(1, df.rdd.getNumPartitions())
        if has_hot_key(df, SOURCE_ROW_COLUMNS, num_writers):
            self.append(delivered_once(df))
        else:
            self.append(
                df.repartitionByRange(num_writers, *RECENCY_ORDER),
                gather=delivered_once,
            )

    def append_missing(
        self, df: DataFrame, key_columns: Sequence[str], are_distinct: bool = False
    ) -> None:
        """Append one row for each key that is not yet in the table. Safe to retry after a partial write.

        ``key_columns`` must include the upload time, so that only the affected hour partitions need to be scanned.
        Set ``are_distinct`` to skip a shuffle when the input is already unique by key.
        """
        if self.upload_time not in key_columns:
            raise ValueError(f"the identity of a row must include {self.upload_time}")
        deduplicated_df = df if are_distinct else deduplicate_by_key(df, key_columns)
        if not self.has_files():
            self.append(deduplicated_df)
            return
        partitions = self._folders_of(df)
        hour_partitions = sorted(
            {posixpath.dirname(partition) for partition in partitions}
        )
        existing_df = read_partitioned(
            self.lake.spark, self.root, self.schema, MINUTE_PARTS, hour_partitions
        )
        missing_df = deduplicated_df.join(
            existing_df.select(*key_columns), list(key_columns), "left_anti"
        )
        write_partitioned(self._with_parts(missing_df), self.root, MINUTE_PARTS)
        self.register(partitions)

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite a local day's partition with the input rows for that day, archiving its previous contents."""
        spark = self.lake.spark
        partition = f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        journal = MoveJournal(
            spark,
            self.lake.path("state", "reloads", self.name),
            self._synchronize_catalog,
        )
        run = journal.begin()
        day_df = df.filter(
            is_on_local_date(F.col(self.upload_time), day, self.lake.zone)
        )
        staged_partitions = write_partitioned(
            self._with_parts(day_df), run.stage, MINUTE_PARTS
        )
        archive_root = self.lake.path("archive", self.name, run.name)
        staged, live, archived = (
            F.lit(f"{root}/{partition}")
            for root in (run.stage, self.root, archive_root)
        )
        move_paths = (staged, live, archived) if staged_partitions else (live, archived)
        journal.commit(run, [build_moves(create_single_row_df(spark), *move_paths)])

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Collect the rows' minute partition paths. The result is bounded by the time range, not the row count."""
        path = partition_folder({name: F.col(name) for name in MINUTE_PARTS})
        return [
            row[0]
            for row in self._with_parts(df)
            .select(*MINUTE_PARTS)
            .distinct()
            .select(path)
            .collect()
        ]

    def _synchronize_catalog(self, _: Run) -> None:
        self.register()
        self.lake.catalog.synchronize_partitions(self.name)

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumns(
            minute_parts(F.col(self.upload_time), self.lake.zone)
        )
