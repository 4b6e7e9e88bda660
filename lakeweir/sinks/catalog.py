"""Manage external Parquet tables and views in one database of the session catalog."""

import hashlib
import logging
import posixpath
import re
import threading
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeweir import storage
from lakeweir.session import qualify_path, session_settings

_CONCURRENT_STATEMENTS = 8
_PARTITIONS_PER_STATEMENT = 1000
_DIGEST_PROPERTY = "lakeweir.definition"
_VIEW_PROPERTY = "lakeweir.shows"
_DDL_SETTINGS = {
    # Column names come from uploaded files and must never be expanded as ``${variables}``.
    "spark.sql.variable.substitute": "false",
    # Prevents normalizing ``month=03`` to ``month=3``, which the catalog would treat as a separate partition.
    "spark.sql.legacy.skipTypeValidationOnAlterPartition": "true",
    "spark.sql.hive.gatherFastStats": "false",
}

# The current database is session-wide, so streams for different lakes must not change it concurrently.
_current_database_lock = threading.Lock()

logger = logging.getLogger(__name__)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote(column.name)} {column.dataType.simpleString()}" for column in schema
    )


@dataclass(frozen=True)
class ExternalTable:
    """An external Parquet table definition. Partition columns are ``bigint`` and follow those in ``columns_ddl``.

    If ``last_columns`` is set, ``name`` refers to a view that places those columns last, in the given order. Setting
    ``gains_columns`` enables schema evolution: registering additional columns adds them to the existing table.
    """

    name: str
    location: str
    columns_ddl: str
    partitioned_by: Sequence[str] = ()
    new_folders: Sequence[str] = ()
    last_columns: Sequence[str] = ()
    gains_columns: bool = False

    @property
    def stored_name(self) -> str:
        return f"_{self.name}" if self.last_columns else self.name

    @property
    def definition(self) -> str:
        columns = [
            self.columns_ddl,
            *[f"{quote(column)} bigint" for column in self.partitioned_by],
        ]
        partition_columns = ", ".join(map(quote, self.partitioned_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        return f"({', '.join(columns)}) USING parquet {partition_clause} LOCATION {quote_literal(self.location)}"

    @property
    def digest(self) -> str:
        return hashlib.sha256(
            (self.location if self.gains_columns else self.definition).encode()
        ).hexdigest()


class Catalog:
    """Manages one database. Creation is idempotent, and dropping an external table leaves its files intact."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = qualify_path(spark, location)

    def full_name(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def has_registered(self, table: ExternalTable) -> bool:
        """Return whether the catalog has a table with the same name and definition digest."""
        return (
            self.has_table(table.stored_name)
            and self._digest_of(self.full_name(table.stored_name)) == table.digest
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def sql(self, text: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table and view names against this database."""
        self._create_database()
        with _current_database_lock:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(quote(self.database))
            try:
                return self.spark.sql(text)
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def create_view(self, name: str, query: str) -> None:
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS\n{query}")

    def register_files(
        self, name: str, location: str, schema: StructType | None = None
    ) -> None:
        """Register existing Parquet files as a table without copying them. The schema is inferred if not given."""
        location = qualify_path(self.spark, location)
        self.register(
            [
                ExternalTable(
                    name,
                    location,
                    schema_ddl(schema or self.spark.read.parquet(location).schema),
                )
            ]
        )

    def register(self, tables: Iterable[ExternalTable], redefine: bool = False) -> None:
        """Create missing tables, and refresh existing ones to pick up new files and partitions.

        With ``redefine``, a table previously registered here is recreated if its schema or location has changed.
        An externally created table or view with the same name is never modified.
        """
        self._create_database()
        with session_settings(self.spark, _DDL_SETTINGS), ThreadPoolExecutor(
            _CONCURRENT_STATEMENTS
        ) as pool:
            for batch in batched(tables, 8 * _CONCURRENT_STATEMENTS):
                list(pool.map(lambda table: self._register(table, redefine), batch))

    def point_partitions(self, name: str, root: str, folders: Sequence[str]) -> None:
        """Set each partition's location to its folder (e.g. ``day=07``) under ``root``, atomically per partition."""

        def set_partition_location(folder: str) -> None:
            location = quote_literal(f"{root}/{folder}")
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} {_partition_spec(folder)} SET LOCATION {location}"
            )

        with session_settings(self.spark, _DDL_SETTINGS), ThreadPoolExecutor(
            _CONCURRENT_STATEMENTS
        ) as pool:
            self._add_partitions(self.full_name(name), root, folders)
            list(pool.map(set_partition_location, folders))

    def synchronize_partitions(self, name: str) -> None:
        """Sync a table's partitions with storage, dropping those whose folders no longer exist."""
        with session_settings(self.spark, _DDL_SETTINGS):
            self.spark.sql(f"REPAIR TABLE {self.full_name(name)} SYNC PARTITIONS")

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION {quote_literal(self.location)}"
        )

    def _register(self, table: ExternalTable, redefine: bool) -> None:
        name = self.full_name(table.stored_name)
        if not self.has_table(table.stored_name):
            self._create(name, table)
        elif (digest := self._digest_of(name)) == table.digest:
            if table.gains_columns:
                self._add_columns(name, StructType.fromDDL(table.columns_ddl))
            self._add_partitions(name, table.location, table.new_folders)
            self.spark.catalog.refreshTable(name)
        elif digest and redefine:
            self.spark.sql(f"DROP TABLE {name}")
            self._create(name, table)
        else:
            _warn_name_conflict(name, table)
            return
        if table.last_columns:
            self._show_in_order(table, redefine)

    def _create(self, name: str, table: ExternalTable) -> None:
        self._create_once(
            f"CREATE TABLE IF NOT EXISTS {name} {table.definition} {_table_properties_ddl(table)}"
        )
        if table.partitioned_by:
            self._add_partitions(
                name,
                table.location,
                list_partition_folders(table.location, table.partitioned_by),
            )

    def _show_in_order(self, table: ExternalTable, redefine: bool) -> None:
        name = self.full_name(table.name)
        last_columns = ", ".join(map(quote, table.last_columns))
        query = f"SELECT * EXCEPT ({last_columns}), {last_columns} FROM {self.full_name(table.stored_name)}"
        view_ddl = f"{name} {_table_properties_ddl(table, _VIEW_PROPERTY)} AS {query}"
        if not self.has_table(table.name):
            self._create_once(f"CREATE VIEW IF NOT EXISTS {view_ddl}")
        elif not (digest := self._digest_of(name, _VIEW_PROPERTY)):
            _warn_name_conflict(name, table)
        elif redefine and digest != table.digest:
            self.spark.sql(f"CREATE OR REPLACE VIEW {view_ddl}")

    def _create_once(self, statement: str) -> None:
        try:
            self.spark.sql(statement)
        except AnalysisException as error:
            # IF NOT EXISTS is not atomic in Spark, so a concurrent run can create the object after the check.
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise

    def _add_columns(self, name: str, schema: StructType) -> None:
        existing_columns = self.spark.table(name).columns
        if new_columns := [
            column for column in schema if column.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({schema_ddl(StructType(new_columns))})"
            )

    def _add_partitions(self, name: str, root: str, folders: Sequence[str]) -> None:
        for batch in batched(folders, _PARTITIONS_PER_STATEMENT):
            partitions = (
                f"{_partition_spec(folder)} LOCATION {quote_literal(f'{root}/{folder}')}"
                for folder in batch
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def _digest_of(self, name: str, key: str = _DIGEST_PROPERTY) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)


def list_partition_folders(
    root: str, partition_columns: Sequence[str], suffix: str = ""
) -> list[str]:
    """List zero-padded time partitions (e.g. ``year=2025/month=03``) under ``root`` without listing their contents.

    If ``suffix`` is given, the last partition value must be followed by it. The calendar bounds the result size.
    """
    folders = [""]
    for column in partition_columns:
        pattern = (
            f"{column}="
            + "[0-9]" * (4 if column == "year" else 2)
            + (suffix if column == partition_columns[-1] else "")
        )
        children = (
            (folder, entry.base_name)
            for folder in folders
            for entry in storage.entries(f"{root}/{folder}")
        )
        folders = [
            posixpath.join(folder, name)
            for folder, name in children
            if re.fullmatch(pattern, name)
        ]
    return folders


def _table_properties_ddl(table: ExternalTable, key: str = _DIGEST_PROPERTY) -> str:
    return f"TBLPROPERTIES ('{key}' = '{table.digest}')"


def _warn_name_conflict(name: str, table: ExternalTable) -> None:
    logger.warning(
        "%s is another table or view, so it does not show the files in %s",
        name,
        table.location,
    )


def _partition_spec(folder: str) -> str:
    parts = (part.partition("=") for part in folder.split("/"))
    return f"PARTITION ({', '.join(f'{quote(name)} = {quote_literal(value)}' for name, _, value in parts)})"
