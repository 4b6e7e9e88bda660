"""The command line: one command per job, for a scheduler or a person to run."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeweir.functions import keys
from lakeweir.functions.times import DEFAULT_ZONE
from lakeweir.jobs.declared import FEEDS, load_feed
from lakeweir.jobs.ingest import UploadIngestion
from lakeweir.jobs.launch import RunLauncher
from lakeweir.jobs.merge import MERGED_TABLES
from lakeweir.jobs.mirror import mirror_tables
from lakeweir.jobs.organize import Organizer, RowCountError
from lakeweir.jobs.registry import register_stored_tables
from lakeweir.jobs.relocate import relocate
from lakeweir.jobs.repair import resolve_staging_folders
from lakeweir.jobs.sensor import Sensor
from lakeweir.lake import Lake
from lakeweir.models.build import (
    build_nodes,
    build_project,
    prune_unloaded_nodes,
    run_sql,
)
from lakeweir.models.project import Project, sales_project
from lakeweir.operators.alignment import Alignment
from lakeweir.operators.quality import DataTestError
from lakeweir.plans import get_builtin_queries
from lakeweir.schemas import CHANNEL_TRANSACTION_SCHEMA
from lakeweir.scratch import scratch_scope
from lakeweir.session import build_session
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sources.objects import list_folder
from lakeweir.streaming.jobs import (
    ORGANIZE_INTERVAL,
    POLL_INTERVAL,
    watch_drop_folder,
    watch_landing_folder,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Failures that lie in the request or in the data, and so need a message rather than a stack trace.
_USER_FACING_ERRORS = (
    ValueError,
    FileNotFoundError,
    AnalysisException,
    DataTestError,
    RowCountError,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, show or store its result, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeweir").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf))
    try:
        with scratch_scope():
            result = options.command(spark, options)
            if result is not None and options.output:
                result.write.parquet(options.output)
            elif result is not None:
                result.show(options.rows, truncate=False)
    except _USER_FACING_ERRORS as error:
        print(f"lakeweir: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write new uploads to silver, append them to their tables, record their runs, and show every table's rows."""
    lake = _open_lake(spark, options, with_tables=options.project is not None)
    ingestion = UploadIngestion(
        lake, options.align, _load_project(options), silver_only=options.silver_only
    )
    if options.watch:
        checkpoint = lake.path("state", "ingestion", "watch")
        watch_drop_folder(
            RunLauncher(ingestion), checkpoint, options.prefix, options.watch
        ).awaitTermination()
    else:
        RunLauncher(ingestion).run_folder(options.prefix)
    return ingestion.table_totals().orderBy("table_name")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the new uploads of a feed into its one table, and show the table's rows."""
    lake = _open_lake(spark, options)
    table = load_feed(
        lake, FEEDS[options.feed], list_folder(spark, lake.root, options.prefix)
    )
    return table.read().groupBy().count()


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge what a feed has newly loaded into its table of current rows, and show that table's rows."""
    lake = _open_lake(spark, options)
    MERGED_TABLES[options.table].merge_feed(lake)
    return lake.catalog.table(options.table).groupBy().count()


def _poll(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Request a run for each upload that is newer than the stored cursor, and show the new requests."""
    return (
        Sensor(_open_lake(spark, options), options.prefix)
        .poll_folder()
        .orderBy("position")
    )


def _organize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fold loose Parquet files into their UTC hours, and compact those hours."""
    dataset = _open_dataset(spark, options)
    organizer = Organizer(dataset, options.files_per_partition or None)
    max_files = options.max_files or None
    if options.watch:
        checkpoint = dataset.lake.path("state", dataset.name, "watch")
        watch_landing_folder(
            organizer, checkpoint, options.prefix, max_files, options.watch
        ).awaitTermination()
    else:
        organizer.run_folder(options.prefix, max_files)
    return dataset.recent_runs()


def _relocate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Move loose Parquet files into their UTC hours as they are."""
    dataset = _open_dataset(spark, options)
    relocate(dataset, list_folder(spark, dataset.lake.root, options.prefix))
    return dataset.recent_runs()


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite the hours of the hourly data set that have too many files."""
    dataset = _open_dataset(spark, options)
    Organizer(dataset, options.files_per_partition or None).compact(options.every_hour)
    return dataset.recent_runs()


def _adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Make hours that other tools wrote readable through the catalog, rewriting only those that need it."""
    dataset = _open_dataset(spark, options)
    Organizer(dataset, options.files_per_partition or None).adopt()
    return dataset.recent_runs()


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Discard or promote the hour=HH_tmp folders that another tool's compaction left behind."""
    dataset = _open_dataset(spark, options)
    resolve_staging_folders(dataset)
    return dataset.recent_runs()


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a project's views and snapshots over the loaded tables, and run its data tests."""
    lake = _open_lake(spark, options, with_tables=True)
    return build_project(
        prune_unloaded_nodes(_load_project(options), lake), lake, options.strict
    ).orderBy("kind", "node")


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL over all that the lake stores, and over a project's models."""
    lake = _open_lake(spark, options, with_tables=True)
    if project := _load_project(options):
        build_nodes(prune_unloaded_nodes(project, lake), lake, update_snapshots=False)
    return run_sql(lake, options.text)


def _mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the copies of the ingested tables in another catalog's database up to date."""
    mirror_tables(
        UploadIngestion(_open_lake(spark, options)), options.target, options.format
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return get_builtin_queries()[options.name](spark, options.data_dir)


def _open_lake(
    spark: SparkSession, options: argparse.Namespace, with_tables: bool = False
) -> Lake:
    """The lake that the options name. ``with_tables`` refills a catalog that, lacking a metastore, starts empty."""
    lake = Lake(
        spark, options.root, options.database, options.zone, options.silver_prefix
    )
    if with_tables:
        register_stored_tables(lake, options.dataset)
    return lake


def _open_dataset(spark: SparkSession, options: argparse.Namespace) -> HourlyDataset:
    declared = (
        StructType.fromDDL(options.columns)
        if options.columns
        else CHANNEL_TRANSACTION_SCHEMA
    )
    return HourlyDataset(_open_lake(spark, options), options.dataset, declared)


def _load_project(options: argparse.Namespace) -> Project | None:
    if options.project is None:
        return None
    return (
        sales_project()
        if options.project == "sales"
        else Project.from_folder(Path(options.project))
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeweir", description="Turn files dropped into a bucket into tables."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for add_options in (*groups, _session_options):
            add_options(added)
        return added

    project_help = "a folder of SQL models, or 'sales' for the bundled ones"
    ingest = add(_ingest, _lake_options, _drop_options)
    alignments = [alignment.value for alignment in Alignment]
    ingest.add_argument(
        "--align",
        choices=alignments,
        help="how columns are matched; as before, or by position",
    )
    ingest.add_argument(
        "--silver-only",
        action="store_true",
        help="keep these uploads out of the tables",
    )
    ingest.add_argument("--project", help=f"built after the load: {project_help}")
    ingest.add_argument(
        "--watch",
        nargs="?",
        const=POLL_INTERVAL,
        metavar="INTERVAL",
        help="repeat (%(const)s)",
    )
    add(_load, _lake_options, _drop_options).add_argument("feed", choices=FEEDS)
    add(_merge, _lake_options).add_argument("table", choices=MERGED_TABLES)
    add(_poll, _lake_options, _drop_options)
    organize = add(
        _organize,
        _lake_options,
        _dataset_options,
        _landing_options,
        _compaction_options,
    )
    organize.add_argument(
        "--max-files",
        type=int,
        help="leave all but this many to later runs (default: take all)",
    )
    organize.add_argument(
        "--watch",
        nargs="?",
        const=ORGANIZE_INTERVAL,
        metavar="INTERVAL",
        help="repeat (%(const)s)",
    )
    add(_relocate, _lake_options, _dataset_options, _landing_options)
    compact = add(_compact, _lake_options, _dataset_options, _compaction_options)
    compact.add_argument(
        "--every-hour",
        action="store_true",
        help="also rewrite the hours that are compact",
    )
    add(_adopt, _lake_options, _dataset_options, _compaction_options)
    add(_repair, _lake_options, _dataset_options)
    build = add(_build, _lake_options)
    build.add_argument("project", help=project_help)
    build.add_argument("--strict", action="store_true", help="fail if a data test does")
    sql = add(_sql, _lake_options)
    sql.add_argument("text", help="one statement")
    sql.add_argument("--project", help=project_help)
    mirror = add(_mirror, _lake_options)
    mirror.add_argument("target", help="the database, like iceberg.silver")
    mirror.add_argument(
        "--format", default="iceberg", help="the format of its tables (%(default)s)"
    )
    query = add(_query)
    query.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "data_dir", help="the folder with one <table>.parquet per input table"
    )
    return parser


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("root", help="the bucket or folder of the lake")
    parser.add_argument(
        "--database",
        default="silver",
        help="the catalog database of its tables (%(default)s)",
    )
    parser.add_argument(
        "--zone",
        default=DEFAULT_ZONE,
        help="the time zone of its minute folders (%(default)s)",
    )
    parser.add_argument(
        "--silver-prefix",
        default=keys.SILVER_PREFIX,
        help="where those folders lie (%(default)s)",
    )
    parser.add_argument(
        "--dataset",
        default=keys.HOURLY_PREFIX,
        help="its hourly data set (%(default)s)",
    )


def _drop_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--prefix",
        default=keys.DROP_PREFIX,
        help="the drop folder or one file's key (%(default)s)",
    )


def _landing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--prefix",
        default=keys.LANDING_PREFIX,
        help="the folder of loose files (%(default)s)",
    )


def _dataset_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--columns",
        help="the types of new columns, like 'id bigint' (default: those of transactions)",
    )


def _compaction_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-partition",
        type=int,
        help="at most this many per hour (default: by size)",
    )


def _session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows of the result to show (%(default)s)",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark installation"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark",
    )
