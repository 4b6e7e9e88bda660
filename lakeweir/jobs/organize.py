"""Hourly job that merges unpartitioned Parquet landing files into UTC hour partitions and compacts them."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions import keys
from lakeweir.functions.keys import join_path
from lakeweir.functions.times import HOUR_PARTS
from lakeweir.operators.backlog import select_next_run_files
from lakeweir.operators.keyed import join_lookup, with_group_aggregates
from lakeweir.operators.usage import TARGET_FILE_BYTES
from lakeweir.schemas import OBJECT_VERSION_COLUMNS, type_names
from lakeweir.scratch import materialize_and_measure, scratch_scope
from lakeweir.session import get_parallelism
from lakeweir.sinks import hourly
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sinks.moves import Run
from lakeweir.sinks.objects import export_objects
from lakeweir.sinks.parquet import write_parquet
from lakeweir.sinks.partitioned import read_partitioned
from lakeweir.sinks.silver import SilverTable
from lakeweir.sources.objects import list_folder
from lakeweir.sources.parquet import (
    infer_column_types,
    inspect_files,
    filter_parquet_objects,
    splits,
    flag_type_conflicts,
)

_BYTES_PER_WRITER = 512 * 1024**2

logger = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """A rewrite's row count did not match its input, so it was not published."""


@dataclass(frozen=True)
class Organizer:
    """Rewrites a run's hour partitions in one Spark job and validates their row counts before swapping them in.

    Each partition gets one file per ``target_file_bytes`` of input, capped at ``files_per_partition`` unless that
    is ``None``. Each file is written by one task, so only ``None`` spreads a skewed partition across the cluster.
    """

    dataset: HourlyDataset
    files_per_partition: int | None = 1
    target_file_bytes: int = TARGET_FILE_BYTES

    @scratch_scope()
    def run_folder(
        self, prefix: str = keys.LANDING_PREFIX, max_files: int | None = None
    ) -> None:
        """Merge the landing files under a lake prefix, optionally limited to the first ``max_files`` by key."""
        lake = self.dataset.lake
        self.absorb(list_folder(lake.spark, lake.root, prefix), max_files)

    @scratch_scope()
    def absorb(self, objects: DataFrame, max_files: int | None = None) -> None:
        """Merge landing files with the existing rows of their hour partitions, leaving other partitions untouched.

        Source files are archived once their rows are published. Files that are unreadable or conflict with the
        dataset's column types are quarantined. Versions already recorded in the ledger are skipped.
        """
        run = self.dataset.journal.begin()
        incoming = self.dataset.ledger.unseen(
            filter_parquet_objects(objects), OBJECT_VERSION_COLUMNS
        )
        if max_files is not None:
            incoming = select_next_run_files(incoming, max_files)
        incoming = incoming.withColumns(
            {
                "folder": hourly.hour_folder(F.col("last_modified")),
                "is_loose": F.lit(True),
            }
        )
        existing = self._resident_files(incoming.select("folder"))
        self._rewrite(
            run,
            incoming.unionByName(existing, allowMissingColumns=True),
            touches=F.col("is_loose"),
        )

    @scratch_scope()
    def compact(self, every_hour: bool = False) -> None:
        """Compact partitions with too many files, or all if ``every_hour`` is set, preserving all rows and columns."""
        run = self.dataset.journal.begin()
        files = self._resident_files()
        if not every_hour:
            hours = files.groupBy("folder").agg(
                (F.count("*") > self._file_count()).alias("has_too_many")
            )
            files = join_lookup(
                files, hours.filter("has_too_many"), ["folder"], "left_semi"
            )
        self._rewrite(run, files, touches=F.lit(True))

    @scratch_scope()
    def adopt(self) -> None:
        """Register partitions written by other tools in the catalog, rewriting only those that Spark cannot read.

        A partition is rewritten if it has a corrupt file, a hidden file name, nanosecond timestamps, or a mismatched
        column name or type. Non-Parquet files are kept under hidden names.
        """
        self._rewrite(
            self.dataset.journal.begin(), self._resident_files(), touches=None
        )
        self.dataset.hide_strays()
        self.dataset.register()

    @scratch_scope()
    def fold_minutes(self, silver: SilverTable) -> None:
        """Copy a silver table into the dataset, partitioned by UTC upload hour. Its minute partitions are unchanged."""
        run = self.dataset.journal.begin()
        silver_rows = silver.read(with_files=True).withColumn(
            "folder", hourly.hour_folder(F.col(silver.upload_time))
        )
        grouped_by_file = silver_rows.groupBy(
            "folder", "file.path", F.col("file.size").alias("size_bytes")
        )
        hours, num_writers = self._size_hours(
            grouped_by_file.agg(F.count("*").alias("row_count"))
        )
        rows = join_lookup(
            silver_rows.select("folder", F.struct(*silver.schema.names).alias("data")),
            hours,
            ["folder"],
        )
        _stage_rows(run, rows.withColumn("salt", F.xxhash64("data")), num_writers)
        _check_row_counts(run, hours)
        outdated = self._resident_files(hours.select("folder"))
        self.dataset.extend_schema(type_names(silver.schema))
        self.dataset.plan(run, outdated.withColumn("fate", F.lit(hourly.REWRITTEN)))
        self.dataset.journal.commit(run, [self.dataset.swaps(run, hours)])

    def _rewrite(self, run: Run, files: DataFrame, touches: Column | None) -> None:
        """Rewrite each partition that has a valid file matching the ``touches`` predicate.

        If ``touches`` is ``None``, match the files that Spark cannot read natively.
        """
        file_counts = F.struct(F.count("*"), F.count("reason"))
        inspected, (num_files, num_unreadable) = materialize_and_measure(
            inspect_files(files), file_counts
        )
        logger.info(
            "run %s opened %d files, of which %d are unreadable",
            run.name,
            num_files,
            num_unreadable,
        )
        if not num_files:
            return
        schema = self.dataset.extend_schema(infer_column_types(inspected))
        touches = _is_incompatible_file(schema) if touches is None else touches
        file_actions = self._with_fates(
            run, flag_type_conflicts(inspected, schema), touches
        )
        action = F.col("fate")
        plan = self.dataset.plan(run, file_actions)
        inputs = plan.filter(action != hourly.QUARANTINED)
        unreadable = plan.filter(action == hourly.QUARANTINED)

        column_names = F.array_distinct(F.flatten(F.collect_set("columns.name"))).alias(
            "names"
        )
        hours, num_writers = self._size_hours(inputs, column_names)
        input_splits = splits(
            inputs.filter("row_count > 0").select(
                *OBJECT_VERSION_COLUMNS, "size_bytes", "location", "folder"
            )
        )
        split_rank = F.row_number().over(
            Window.partitionBy("folder").orderBy(
                "size_bytes", *OBJECT_VERSION_COLUMNS, "split_no"
            )
        )
        assigned_splits = join_lookup(input_splits, hours, ["folder"]).withColumn(
            "file_no", split_rank % F.col("file_count")
        )
        hourly.stage_hours(
            run, _with_inline_content(assigned_splits, files), schema, num_writers
        )
        _check_row_counts(run, hours)

        if "content" in files.columns and not unreadable.isEmpty():
            inline_files = _with_inline_content(
                unreadable.filter(F.col("location").isNull()), files
            )
            export_objects(
                inline_files, self.dataset.quarantine, _versioned_file_name()
            )
        steps = [
            self.dataset.departures(run, unreadable),
            self.dataset.swaps(run, hours),
            self.dataset.departures(run, plan.filter(action == hourly.ABSORBED)),
        ]
        self.dataset.journal.commit(run, steps)

    def _with_fates(self, run: Run, inspected: DataFrame, touches: Column) -> DataFrame:
        """Return the files affected by the run, each with its planned action (``fate``) and ``final_location``."""
        is_readable = F.col("reason").isNull()
        is_incoming = F.col("is_loose")
        partition_aggs = [
            F.bool_or(touches & is_readable).alias("is_touched"),
            F.sum("row_count").alias("hour_rows"),
        ]
        action = (
            F.when(
                ~is_readable, F.when(touches | F.col("is_touched"), hourly.QUARANTINED)
            )
            .when(is_incoming, hourly.ABSORBED)
            .when(F.col("is_touched") & (F.col("hour_rows") > 0), hourly.REWRITTEN)
        )
        final_location = (
            F.when(
                ~is_readable, join_path(self.dataset.quarantine, _versioned_file_name())
            )
            .when(
                is_incoming,
                join_path(self.dataset.archive(run, "loose"), _versioned_file_name()),
            )
            .otherwise(join_path(self.dataset.archive(run, "replaced"), "object_key"))
        )
        return (
            with_group_aggregates(inspected, ["folder"], *partition_aggs)
            .withColumns({"fate": action, "final_location": final_location})
            .filter(F.col("fate").isNotNull())
        )

    def _size_hours(
        self, files: DataFrame, *extra_aggs: Column
    ) -> tuple[DataFrame, int]:
        """Return the non-empty partitions with ``expected_rows`` and ``file_count``, and the number of writer tasks."""
        hours = files.groupBy("folder").agg(
            F.sum("row_count").alias("expected_rows"),
            F.sum("size_bytes").alias("hour_bytes"),
            self._file_count().alias("file_count"),
            *extra_aggs,
        )
        writers_for_size = F.ceil(F.sum("hour_bytes") / _BYTES_PER_WRITER)
        num_writers = F.greatest(
            writers_for_size,
            F.max("file_count"),
            F.lit(get_parallelism(files.sparkSession)),
        )
        return materialize_and_measure(
            hours.filter(F.col("expected_rows") > 0), num_writers
        )

    def _file_count(self) -> Column:
        """Return an aggregate expression that computes a partition's target file count from its input files."""
        limit = (
            None
            if self.files_per_partition is None
            else max(1, self.files_per_partition)
        )
        return F.greatest(
            F.least(F.ceil(F.sum("size_bytes") / self.target_file_bytes), F.lit(limit)),
            F.lit(1),
        )

    def _resident_files(self, folders: DataFrame | None = None) -> DataFrame:
        return self.dataset.parquet_files(folders).withColumn("is_loose", F.lit(False))


def _is_incompatible_file(schema: StructType) -> Column:
    """Return whether Spark's native reader would skip an inspected file or fail to read it with ``schema``."""
    schema_columns = F.lit(list(map(" ".join, type_names(schema).items()))).cast(
        "array<string>"
    )

    def is_incompatible_column(column: Column) -> Column:
        matches_schema = F.array_contains(
            schema_columns, F.concat_ws(" ", column["name"], column["read_as"])
        )
        return ~matches_schema | column["stored_type"].isin("timestamp_ns", "other")

    is_hidden = keys.file_name(F.col("object_key")).rlike(r"\A[._]")
    return F.col("reason").isNotNull() | (
        ~F.col("is_trusted") & (is_hidden | F.exists("columns", is_incompatible_column))
    )


def _stage_rows(run: Run, rows: DataFrame, num_writers: int) -> None:
    """Stage each row's ``data`` in one of its partition's ``file_count`` files, selected by ``salt``."""
    partition_columns = [
        label.alias(name)
        for name, label in hourly.parse_partition_labels(F.col("folder")).items()
    ]
    # Assign an hour's output files to consecutive tasks so that no two of them share a task.
    writer_id = F.pmod(
        F.hash("folder") + F.pmod("salt", "file_count"), F.lit(num_writers)
    )
    repartitioned = rows.repartitionById(num_writers, writer_id.cast("int"))
    write_parquet(
        repartitioned.select("data.*", *partition_columns),
        run.stage,
        HOUR_PARTS,
        append=True,
    )


def _check_row_counts(run: Run, hours: DataFrame) -> None:
    actual = (
        read_partitioned(run.spark, run.stage, StructType(), HOUR_PARTS)
        .groupBy(*HOUR_PARTS)
        .count()
    )
    expected = hours.select(
        "expected_rows", *hourly.parse_partition_values(F.col("folder"))
    )
    mismatches = expected.join(actual, HOUR_PARTS, "left").filter(
        ~F.col("count").eqNullSafe(F.col("expected_rows"))
    )
    if mismatch := mismatches.first():
        raise RowCountError(
            f"no hour was replaced, as a staged hour has other rows than its input: {mismatch}"
        )


def _with_inline_content(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Join ``content`` back onto the entries, for files supplied as inline bytes rather than by location."""
    if "content" not in files.columns:
        return entries
    return join_lookup(
        files.select(*OBJECT_VERSION_COLUMNS, "content").dropDuplicates(
            OBJECT_VERSION_COLUMNS
        ),
        entries,
        OBJECT_VERSION_COLUMNS,
    )


def _versioned_file_name() -> Column:
    return F.concat(
        keys.version_id(F.col("object_key"), F.col("last_modified")), F.lit(".parquet")
    )
