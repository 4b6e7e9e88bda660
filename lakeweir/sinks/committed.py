"""Parquet tables with atomic commits on non-transactional storage.

Each load is written to its own folder and becomes visible only when a small numbered commit file references it.
An interrupted load leaves an orphaned folder that readers ignore. Committed files are never modified or deleted, so
earlier snapshots stay readable. Each table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir import storage
from lakeweir.operators.keyed import semi_join_keys, join_lookup, deduplicate_by_key
from lakeweir.scratch import materialize_and_measure, scratch_scope
from lakeweir.session import create_empty_df, qualify_path
from lakeweir.sinks.catalog import quote
from lakeweir.sinks.parquet import write_parquet

# A table compacts its most recent loads once it has this many.
MAX_LOAD_FOLDERS = 16

# Tables up to this row count are joined in full; larger ones are first filtered to the keys of a small load.
SMALL_TABLE_ROWS = 5_000_000
_SMALL_LOAD_RATIO = 0.1

# Target rows per bucket. Keyed tables bucket loads larger than SMALL_TABLE_ROWS by their first key column.
BUCKET_ROWS = 500_000


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the row count of each load folder, oldest first, and writer-defined metadata in ``note``."""

    number: int = 0
    loads: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    note: int | str | None = None

    @property
    def row_count(self) -> int:
        """Total row count across all loads, including rows superseded by later loads."""
        return sum(self.loads.values())


class CommittedTable:
    """Base class that manages the commit log and load folders for append-only and keyed tables."""

    def __init__(
        self, spark: SparkSession, root: str, max_loads: int = MAX_LOAD_FOLDERS
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.max_loads = max_loads
        self._known_number = 0

    def commit(self, number: int | None = None) -> Commit:
        """Return the given commit, or the latest by default. Commit 0 is the empty state before the first load."""
        number = self._latest_number() if number is None else number
        return (
            Commit(**json.loads(storage.read_bytes(self._commit_file(number))))
            if number
            else Commit()
        )

    def read(
        self, as_of: int | None = None, if_absent: StructType | str | None = None
    ) -> DataFrame:
        """Read a snapshot, by default the latest. Before the first commit, return no rows with schema ``if_absent``."""
        commit = self.commit(as_of)
        if commit.number:
            return self._visible(self._combine(commit, list(commit.loads)))
        if if_absent is None:
            raise FileNotFoundError(f"no table has been committed at {self.root}")
        return create_empty_df(self.spark, if_absent)

    def is_small(self, as_of: int | None = None) -> bool:
        return self.commit(as_of).row_count <= SMALL_TABLE_ROWS

    def read_matching(
        self, load: DataFrame, keys: Sequence[str], as_of: int | None = None
    ) -> DataFrame:
        """Read the stored rows whose keys appear in ``load``. The result may include other rows.

        The keys of a small load are materialized so that Spark knows their size and can broadcast them to the
        table scan. Merging a small load into a large table then shuffles only the matching rows.
        """
        if self.is_small(as_of):
            return self.read(as_of, if_absent=load.schema)
        keys_df, key_count = materialize_and_measure(
            load.select(*keys).distinct(), F.count("*")
        )
        if key_count > self.commit(as_of).row_count * _SMALL_LOAD_RATIO:
            return self.read(as_of)
        return join_lookup(self._read_near(keys_df, as_of), keys_df, keys, "left_semi")

    def _read_near(self, keys_df: DataFrame, as_of: int | None) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``."""
        return self.read(as_of)

    def _add_load(self, rows: DataFrame, note: int | str | None) -> None:
        previous = self.commit()
        if len(previous.loads) >= self.max_loads:
            previous = self._fold_newest_loads(previous)
        loads = previous.loads | self._write(rows)
        old_schema = (
            StructType.fromJson(previous.schema) if previous.schema else StructType()
        )
        schema = StructType(
            [
                *old_schema,
                *[
                    column
                    for column in rows.schema
                    if column.name not in old_schema.names
                ],
            ]
        )
        if previous.number == 0 or loads != previous.loads or note != previous.note:
            self._publish(Commit(previous.number + 1, loads, schema.jsonValue(), note))

    def _fold_newest_loads(self, commit: Commit) -> Commit:
        """Compact recent loads, stopping at a much larger older load so that large loads are rarely rewritten."""
        retained, to_compact = list(commit.loads), []
        while retained and (
            len(to_compact) < 2
            or commit.loads[retained[-1]]
            <= 2 * sum(commit.loads[name] for name in to_compact)
        ):
            to_compact.insert(0, retained.pop())
        compacted = self._write(self._combine(commit, to_compact).hint("rebalance"))
        loads = {name: commit.loads[name] for name in retained} | compacted
        return self._publish(
            Commit(commit.number + 1, loads, commit.schema, commit.note)
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        name = f"load-{uuid.uuid4().hex}"
        observation = Observation()
        write_parquet(
            rows.observe(observation, F.count("*").alias("rows")), f"{self.root}/{name}"
        )
        return {name: observation.get["rows"]} if observation.get["rows"] else {}

    def _publish(self, commit: Commit) -> Commit:
        storage.write_bytes(
            self._commit_file(commit.number), json.dumps(asdict(commit)).encode()
        )
        return commit

    def _scan(self, commit: Commit, loads: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not loads:
            return create_empty_df(self.spark, schema)
        folders = [f"{self.root}/{name}" for name in loads]
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _combine(self, commit: Commit, loads: Sequence[str]) -> DataFrame:
        return self._scan(commit, loads)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows

    def _commit_file(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not storage.exists(self._commit_file(number))

        last_known, step = self._known_number, 1
        while not is_unused(last_known + step):
            step *= 2
        self._known_number = last_known + bisect_left(
            range(last_known + 1, last_known + step), True, key=is_unused
        )
        return self._known_number


class AppendTable(CommittedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, note: int | str | None = None) -> None:
        self._add_load(rows, note)

    def append_once(self, rows: DataFrame, idempotency_token: str) -> None:
        """Append the rows unless the latest commit has the same token, making an interrupted step safe to retry."""
        if self.commit().note != idempotency_token:
            self.append(rows, idempotency_token)

    def append_missing(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows with new keys, deduplicated by key, so that repeating a load is a no-op."""
        with scratch_scope():
            self.append(deduplicate_by_key(self.unseen(rows, key_columns), key_columns))

    def as_sql(self) -> str:
        """Return a SQL query that reads the table's load folders. The table must not be empty."""
        folders = (quote(f"{self.root}/{name}") for name in self.commit().loads)
        return " UNION ALL ".join(
            f"SELECT * FROM parquet.{folder}" for folder in folders
        )

    def unseen(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        if not self.commit().loads:
            return rows
        return join_lookup(
            rows,
            self.read_matching(rows, key_columns).select(*key_columns),
            key_columns,
            "left_anti",
        )


class KeyedTable(CommittedTable):
    """A merge-on-read table in which each load replaces all existing rows for its keys.

    A load writes only the changed keys, regardless of table size. Reads filter out superseded rows with a
    single join. Large loads are bucketed so that a small load scans only the buckets containing its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_loads: int = MAX_LOAD_FOLDERS,
    ):
        super().__init__(spark, root, max_loads)
        self.keys = list(keys)

    def replace(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        note: int | str | None = None,
    ) -> None:
        """Delete the existing rows for every key in ``rows`` or ``removed`` and insert ``rows``, in one commit."""
        load = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            load = load.unionByName(
                removed.select(*self.keys, F.lit(True).alias("_removed")),
                allowMissingColumns=True,
            )
        self._add_load(load, note)

    def rows_changed_since(self, number: int) -> DataFrame:
        """Return the rows added or removed since a commit. After compaction, this may include unchanged rows."""
        latest = self.commit()
        earlier = self.commit(number)
        added_df = self._scan(
            latest, [name for name in latest.loads if name not in earlier.loads]
        )
        replaced_df = semi_join_keys(
            self.read_matching(added_df, self.keys, number), added_df, self.keys
        )
        return self._visible(added_df).unionByName(
            replaced_df, allowMissingColumns=True
        )

    def as_sql(self) -> str:
        """Return a SQL query that reads the current snapshot from the load folders, for use in a catalog view."""
        schema = self.read().schema
        loads = [
            f"parquet.{quote(f'{self.root}/{name}')}" for name in self.commit().loads
        ]
        if not loads:
            nulls = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {quote(column.name)}"
                for column in schema
            )
            return f"SELECT {', '.join(nulls)} LIMIT 0"
        columns = ", ".join(map(quote, schema.names))
        load_queries = (
            f"SELECT {columns}, _removed, {index} AS _load FROM {load}"
            for index, load in enumerate(loads)
        )
        join_condition = " AND ".join(
            f"kept.{quote(key)} <=> later.{quote(key)}" for key in self.keys
        )
        return f"""
            WITH loads AS ({" UNION ALL ".join(load_queries)})
            SELECT {columns}
            FROM loads kept LEFT ANTI JOIN loads later ON {join_condition} AND later._load > kept._load AND later._load > 0
            WHERE NOT _removed
        """

    def _write(self, rows: DataFrame) -> dict[str, int]:
        written_load = super()._write(rows)
        if (row_count := sum(written_load.values())) <= max(
            SMALL_TABLE_ROWS, BUCKET_ROWS
        ):
            return written_load
        (name,), num_buckets = written_load, -(-row_count // BUCKET_ROWS)
        unbucketed_df = self.spark.read.schema(rows.schema).parquet(
            f"{self.root}/{name}"
        )
        bucketed_df = unbucketed_df.withColumn(
            "_bucket", self._bucket(num_buckets)
        ).hint("rebalance", "_bucket")
        write_parquet(bucketed_df, f"{self.root}/{name}.{num_buckets}", ["_bucket"])
        filesystem, unbucketed_path = storage.resolve(f"{self.root}/{name}")
        filesystem.delete_dir(unbucketed_path)
        return {f"{name}.{num_buckets}": row_count}

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(num_buckets)
        )

    def _read_near(self, keys_df: DataFrame, as_of: int | None) -> DataFrame:
        @cache
        def get_bucket_ids(num_buckets: str) -> list[int]:
            return [
                bucket
                for (bucket,) in keys_df.select(self._bucket(int(num_buckets)))
                .distinct()
                .collect()
            ]

        def get_pruned_folders(load: str) -> list[str]:
            if (
                not (num_buckets := load.partition(".")[2])
                or self.keys[0] not in keys_df.columns
            ):
                return [load]
            existing_folders = {
                entry.base_name for entry in storage.entries(f"{self.root}/{load}")
            }
            return [
                f"{load}/_bucket={bucket}"
                for bucket in get_bucket_ids(num_buckets)
                if f"_bucket={bucket}" in existing_folders
            ]

        commit = self.commit(as_of)
        return self._visible(
            self._combine(commit, list(commit.loads), get_pruned_folders)
        )

    def _combine(
        self,
        commit: Commit,
        loads: Sequence[str],
        get_folders: Callable[[str], list[str]] = lambda load: [load],
    ) -> DataFrame:
        scans = [self._scan(commit, get_folders(load)) for load in loads] or [
            self._scan(commit, [])
        ]
        if len(scans) == 1:
            return scans[0]
        load_dfs = [
            scan.withColumn("_load", F.lit(index)) for index, scan in enumerate(scans)
        ]
        latest_load_df = (
            reduce(DataFrame.union, load_dfs[1:])
            .groupBy(*self.keys)
            .agg(F.max("_load").alias("_last"))
        )
        earlier_df = join_lookup(
            reduce(DataFrame.union, load_dfs[:-1]), latest_load_df, self.keys, "left"
        )
        retained_df = earlier_df.filter(
            F.col("_last").isNull() | (F.col("_last") == F.col("_load"))
        ).drop("_last")
        return retained_df.union(load_dfs[-1]).drop("_load")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("_removed")).drop("_removed")
