"""The hourly dataset: Parquet files partitioned by UTC hour and replaced one whole partition at a time."""

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir import storage, tasks
from lakeweir.functions import keys
from lakeweir.functions.keys import join_path
from lakeweir.functions.times import (
    HOUR_PARTS,
    hour_parts,
    partition_folder,
    utc_literal,
)
from lakeweir.lake import Lake
from lakeweir.operators.keyed import anti_join_keys
from lakeweir.schemas import CHANNEL_TRANSACTION_SCHEMA, OBJECT_VERSION_COLUMNS
from lakeweir.sinks.catalog import ExternalTable, list_partition_folders, schema_ddl
from lakeweir.sinks.moves import MoveJournal, Run, carry_out, build_moves
from lakeweir.sinks.parquet import write_file
from lakeweir.sinks.partitioned import list_day_folders
from lakeweir.sources import parquet
from lakeweir.sources.objects import list_folders

# Per-file outcomes of a run, recorded in the ledger's ``fate`` column.
ABSORBED = "absorbed"
REWRITTEN = "rewritten"
RELOCATED = "relocated"
QUARANTINED = "quarantined"
PROMOTED = "promoted"
DISCARDED = "discarded"
REPORTED = "reported"

LEDGER_SCHEMA = (
    "object_key string, last_modified timestamp_ntz, folder string, fate string, reason string, "
    "row_count bigint, final_location string, run string"
)

_HOUR_FOLDER_PATTERN = "year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=[0-9]{2}"
_COMPACTED_FILE_PATTERN = r"/compacted-[0-9T]{21}-[0-9a-f]{8}-[0-9]+\.snappy\.parquet\z"
_MARKER_FILE_PATTERN = r"/(?:_SUCCESS|\.[^/]*\.crc)\z"


def hour_folder(utc_timestamp: Column) -> Column:
    return partition_folder(hour_parts(utc_timestamp))


def parse_partition_labels(folder: Column) -> dict[str, Column]:
    """Extract the zero-padded partition values from an hourly partition path."""
    levels = {
        name: F.substring_index(folder, "/", depth)
        for depth, name in enumerate(HOUR_PARTS, 1)
    }
    return {name: F.substring_index(level, "=", -1) for name, level in levels.items()}


def parse_partition_values(folder: Column) -> list[Column]:
    return [
        label.cast("bigint").alias(name)
        for name, label in parse_partition_labels(folder).items()
    ]


def stage_hours(
    run: Run, splits_df: DataFrame, schema: StructType, num_writers: int
) -> None:
    """Compact splits into one staged file per ``folder`` and ``file_no``, with the columns listed in ``names``.

    Tasks read rows directly from the source files, so only the split metadata is shuffled.
    """
    fields = parquet.fields_by_stored_name(schema)

    def write_compacted_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (target, names), splits in groupby(
            tasks.iter_rows(batches), itemgetter("target", "names")
        ):
            selected_columns = {fields[name].name for name in names}
            reader = parquet.SplitReader(
                StructType(
                    [field for field in schema if field.name in selected_columns]
                )
            )
            with suppress(FileExistsError):
                write_file(
                    target,
                    reader.schema,
                    (batch for split in splits for _, batch in reader.read(split)),
                )
        return iter(())

    file_name = F.format_string(f"compacted-{run.name}-%d.snappy.parquet", "file_no")
    # Assign each hour's files to consecutive tasks so that a skewed hour is spread across all writers.
    writer_id = F.pmod(F.hash("folder") + F.col("file_no"), F.lit(num_writers)).cast(
        "int"
    )
    partitioned_df = splits_df.withColumn(
        "target", join_path(run.stage, "folder", file_name)
    ).repartitionById(num_writers, writer_id)
    sorted_df = partitioned_df.sortWithinPartitions(
        "target", *OBJECT_VERSION_COLUMNS, "split_no"
    )
    sorted_df.mapInArrow(write_compacted_files, "done boolean").write.format(
        "noop"
    ).mode("append").save()


class HourlyDataset:
    """An hourly partitioned dataset with one type per column, exposed as the catalog table ``name``.

    New data is staged outside the dataset. While a partition's folder is being replaced, the catalog points to the
    staged copy, so each partition changes atomically on any storage. The ``ledger`` records the outcome for each file
    in each run. Only one job at a time may modify the dataset.

    A new column takes its type from ``declared`` if listed there; otherwise it gets the type that fits most files.
    """

    def __init__(
        self,
        lake: Lake,
        prefix: str = keys.HOURLY_PREFIX,
        declared: StructType = CHANNEL_TRANSACTION_SCHEMA,
    ):
        self.lake = lake
        self.declared = declared
        self.root = lake.path(prefix)
        self.name = re.sub(
            "[^a-z0-9_]", "_", prefix.strip("/").rpartition("/")[2].lower()
        )
        self.quarantine = lake.path("quarantine", self.name)
        self.ledger = lake.state(f"{self.name}/ledger")
        self.journal = MoveJournal(
            lake.spark, lake.path("state", self.name), self._settle, self._divert
        )
        self._schemas = lake.path("state", self.name, "schemas")

    def schema(self) -> StructType:
        """Return the current schema. Columns are only ever added, so the widest stored schema is the latest."""
        schema_files = [
            entry.base_name
            for entry in storage.entries(self._schemas)
            if entry.extension == "json"
        ]
        if not schema_files:
            return StructType()
        return StructType.fromJson(
            json.loads(storage.read_bytes(f"{self._schemas}/{max(schema_files)}"))
        )

    def extend_schema(self, column_types: dict[str, str]) -> StructType:
        """Add any new columns to the stored schema and return the merged schema."""
        declared_types = {
            field.name: field.dataType.simpleString()
            for field in self.declared
            if field.name in column_types
        }
        current_schema = self.schema()
        schema = parquet.build_merged_schema(
            column_types | declared_types, current_schema, reserved=HOUR_PARTS
        )
        if len(schema) > len(current_schema):
            storage.write_bytes(
                f"{self._schemas}/{len(schema):06d}.json", schema.json().encode()
            )
        return schema

    def register(self) -> None:
        """Create the catalog table if it is missing and the dataset has columns. Safe to call during a run."""
        self._register()
        for run in self.journal.open_runs():
            self._divert(run)

    def table(self) -> DataFrame:
        return self.lake.catalog.table(self.name)

    def listing(self, folders: DataFrame | list[str] | None = None) -> DataFrame:
        """List files in the given folders (default: all), with their partition ``folder`` and an ``is_staged`` flag.

        ``folder`` is null unless the file is directly inside an hourly partition folder or its ``_tmp`` sibling.
        """
        return _list_hourly_files(self.lake, self.root, folders)

    def parquet_files(self, folders: DataFrame | None = None) -> DataFrame:
        """List Parquet files in the given partitions (default: all), treating in-progress moves as complete."""
        listing_df = self.listing(folders)
        for run in self.journal.open_runs():
            rewritten_df = run.stored("files", LEDGER_SCHEMA).filter(
                F.col("fate") == REWRITTEN
            )
            staged_df = _list_hourly_files(self.lake, run.stage, folders)
            listing_df = (
                anti_join_keys(listing_df, rewritten_df, ["object_key"])
                .union(staged_df)
                .dropDuplicates(["object_key"])
            )
        files_df = parquet.filter_parquet_objects(listing_df).filter(
            F.col("folder").isNotNull() & ~F.col("is_staged")
        )
        return files_df.drop("is_staged").withColumn(
            "is_trusted", F.col("object_key").rlike(_COMPACTED_FILE_PATTERN)
        )

    def data_files(self, schema: StructType) -> DataFrame:
        """Inspect ``parquet_files`` and return those that are readable with the given schema."""
        return parquet.flag_type_conflicts(
            parquet.inspect_files(self.parquet_files()), schema
        ).filter("reason IS NULL")

    def read(self, schema: StructType) -> DataFrame:
        """Read all ``data_files`` with a ``folder`` column, including files that Spark cannot read natively."""
        return parquet.read_files(self.data_files(schema), schema, ["folder"]).select(
            "folder", "data.*"
        )

    def hide_strays(self) -> None:
        """Prefix non-Parquet files in partition folders with an underscore so that readers skip them."""
        moves_df = self.listing().select(
            "location", _hide_non_data_path(F.col("location")).alias("target")
        )
        tasks.for_each(moves_df.filter("location != target"), _move_if_target_absent)

    def history(self) -> DataFrame:
        """Return all ledger entries."""
        return self.ledger.read(if_absent=LEDGER_SCHEMA)

    def recent_runs(self) -> DataFrame:
        """Return file, hour and row counts by run and outcome, latest run first."""
        totals_df = (
            self.history()
            .groupBy("run", "fate")
            .agg(
                F.count("*").alias("files"),
                F.count_distinct("folder").alias("hours"),
                F.sum("row_count").alias("rows"),
            )
        )
        return totals_df.orderBy(F.desc("run"), "fate")

    def archive(self, run: Run, category: str) -> str:
        return self.lake.path("archive", self.name, run.name, category)

    def swaps(self, run: Run, hours_df: DataFrame) -> DataFrame:
        """Build the moves that archive each partition ``folder`` and replace it with a copy of its staged folder."""
        paths = (
            join_path(root, "folder")
            for root in (run.stage, self.root, self.archive(run, "replaced"))
        )
        return build_moves(hours_df, *paths, keeps_source=True)

    def departures(self, run: Run, entries_df: DataFrame) -> DataFrame:
        """Build the moves that send planned files to their ``final_location``, skipping any overwritten since."""
        modified_cutoff = F.greatest("last_modified", utc_literal(run.started))
        files_df = entries_df.filter(F.col("location").isNotNull())
        return build_moves(
            files_df,
            F.col("location"),
            F.col("final_location"),
            written_by=modified_cutoff,
        )

    def plan(self, run: Run, files_df: DataFrame) -> DataFrame:
        """Persist the run's planned action for each file and return the stored plan."""
        return run.store("files", files_df.withColumn("run", F.lit(run.name)))

    def _register(self, new_folders: Iterable[str] = ()) -> None:
        if (table := self._definition(new_folders)).columns_ddl:
            self.lake.catalog.register([table])

    def _definition(self, new_folders: Iterable[str] = ()) -> ExternalTable:
        columns_ddl = schema_ddl(self.schema())
        return ExternalTable(
            self.name,
            self.root,
            columns_ddl,
            HOUR_PARTS,
            list(new_folders),
            gains_columns=True,
        )

    def _divert(self, run: Run) -> None:
        self._point_staged_hours(run, run.stage)

    def _point_staged_hours(self, run: Run, root: str) -> None:
        if self.lake.catalog.has_registered(self._definition()):
            self._register()
            self.lake.catalog.point_partitions(
                self.name, root, list_partition_folders(run.stage, HOUR_PARTS)
            )

    def _settle(self, run: Run) -> None:
        """Restore files archived with a replaced partition but not rewritten, then update the catalog and ledger."""
        files_df = run.stored("files", LEDGER_SCHEMA)
        object_key = F.col("object_key")
        if storage.exists(archive_root := self.archive(run, "replaced")):
            archived_df = _list_hourly_files(self.lake, archive_root).filter(
                ~object_key.rlike(_MARKER_FILE_PATTERN)
            )
            to_restore_df = archived_df.join(
                files_df.filter(F.col("fate") == REWRITTEN), "object_key", "left_anti"
            )
            original_path = join_path(
                self.root, F.substr("location", F.lit(len(archive_root) + 2))
            )
            tasks.for_each(
                to_restore_df.select(
                    "location", _hide_non_data_path(original_path).alias("target")
                ),
                _move_if_target_absent,
            )
        self._point_staged_hours(run, self.root)
        target_folders_df = (
            files_df.filter(F.col("fate") == RELOCATED).select("folder").distinct()
        )
        self._register(
            []
            if storage.exists(run.stage)
            else [folder for (folder,) in target_folders_df.collect()]
        )
        self.ledger.append_once(files_df, run.name)


def _list_hourly_files(
    lake: Lake, root: str, folders: DataFrame | list[str] | None = None
) -> DataFrame:
    if not isinstance(folders, DataFrame):
        folder_names = pa.array(
            list_day_folders(root) if folders is None else folders, pa.string()
        )
        folders = lake.spark.createDataFrame(pa.table({"folder": folder_names}))
    key_pattern = rf"\A({_HOUR_FOLDER_PATTERN})({keys.STAGING_SUFFIX})?/[^/]*\z"
    return list_folders(root, folders).withColumns(
        {
            "folder": F.nullif(
                F.regexp_extract("object_key", key_pattern, 1), F.lit("")
            ),
            "is_staged": F.regexp_extract("object_key", key_pattern, 2) != "",
        }
    )


def _hide_non_data_path(location: Column) -> Column:
    """Return the file's location, prefixing its name with an underscore if the table would mistake it for data."""
    file_name = keys.file_name(location)
    should_hide = (
        F.col("folder").isNotNull()
        & ~keys.has_extension(file_name, "parquet")
        & ~file_name.rlike(r"\A[._]")
    )
    return F.when(
        should_hide, F.concat(keys.parent_folder(location), F.lit("_"), file_name)
    ).otherwise(location)


def _move_if_target_absent(location: str, target: str) -> None:
    with suppress(FileExistsError):
        carry_out(location, target)
