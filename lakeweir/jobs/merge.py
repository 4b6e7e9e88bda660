"""Merge batches of sheet rows into keyed tables.

Each merge is idempotent and runs as a single commit that writes only the changed keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.jobs.declared import (
    BATCH_FEED,
    TRANSACTION_FEED,
    Feed,
    get_feed_ledger,
    get_feed_table,
)
from lakeweir.lake import Lake
from lakeweir.models.incremental import IncrementalModel
from lakeweir.operators.keyed import top_row_per_key, semi_join_keys, join_lookup
from lakeweir.operators.versions import (
    get_current_rows,
    delivered_once,
    get_latest_versions,
)
from lakeweir.schemas import (
    OBJECT_VERSION_COLUMNS,
    RECENCY_ORDER,
    SOURCE_ROW_COLUMNS,
    SOURCE_VERSION_COLUMNS,
    TRANSACTION_ID,
)
from lakeweir.scratch import materialize, scratch_scope
from lakeweir.sinks.committed import AppendTable, KeyedTable


@scratch_scope()
def replace_sources(table: KeyedTable, rows: DataFrame) -> None:
    """Replace each source's stored rows with its latest version, in a table keyed by ``source_key``.

    Older versions are ignored and additional rows of the stored version are appended, so load order does not matter.
    """
    if not table.commit().number:
        table.replace(get_current_rows(rows))
        return
    stored = table.read_matching(rows, ["source_key"])
    stored_versions = get_latest_versions(stored).withColumnRenamed(
        "source_modified", "stored_modified"
    )
    versions_to_write = materialize(
        get_latest_versions(rows)
        .join(stored_versions, "source_key", "left")
        .filter(
            F.col("stored_modified").isNull()
            | (F.col("source_modified") >= F.col("stored_modified"))
        )
        .select(*SOURCE_VERSION_COLUMNS)
    )
    combined = rows.unionByName(stored, allowMissingColumns=True)
    table.replace(
        delivered_once(
            join_lookup(
                combined, versions_to_write, SOURCE_VERSION_COLUMNS, "left_semi"
            )
        )
    )


@scratch_scope()
def grow_sources(table: KeyedTable, rows: DataFrame) -> None:
    """Rewrite each source that has new row numbers as the union of its stored and new rows.

    Columns are aligned by name and missing columns are filled with nulls. A source with no stored rows starts empty.
    """
    if not table.commit().number:
        table.replace(rows)
        return
    stored = table.read_matching(rows, ["source_key"])
    new_rows = materialize(
        rows.join(stored, ["source_key", "row_no"], "left_anti").select(rows.columns)
    )
    table.replace(
        semi_join_keys(stored, new_rows, ["source_key"]).unionByName(
            new_rows, allowMissingColumns=True
        )
    )


@scratch_scope()
def upsert_newest(
    table: KeyedTable, rows: DataFrame, quarantine: AppendTable | None = None
) -> None:
    """Upsert the entire latest row for each key and track ``first_seen``. Rows with a null key go to ``quarantine``.

    A stored row is only replaced by a newer one, so late, duplicate and out-of-order loads are safe.
    """
    (key,) = table.keys
    if quarantine is not None:
        quarantine.append_missing(rows.filter(F.col(key).isNull()), SOURCE_ROW_COLUMNS)
    sortable_row = F.struct(
        *RECENCY_ORDER,
        *[name for name in rows.columns if name not in (*RECENCY_ORDER, key)],
    )
    merged = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(sortable_row).alias("newest"),
            F.min("source_modified").alias("first_seen"),
        )
    )
    if table.commit().number:
        stored = table.read_matching(rows, [key]).select(
            key,
            sortable_row.alias("stored"),
            F.col("first_seen").alias("stored_first_seen"),
        )
        needs_update = (F.col("newest") > F.col("stored")) | (
            F.col("first_seen") < F.col("stored_first_seen")
        )
        merged = (
            merged.join(stored, key, "left")
            .filter(F.col("stored").isNull() | needs_update)
            .withColumn("newest", F.greatest("newest", "stored"))
            .withColumn("first_seen", F.least("first_seen", "stored_first_seen"))
        )
    table.replace(merged.select(key, "newest.*", "first_seen"))


class FileCorrectionMerger:
    """Maintains one row per id from files that may be re-uploaded with rows corrected or removed.

    The latest version of every file is kept in a state table, because an id removed from one file falls back to
    an older file that still contains it.
    """

    def __init__(self, lake: Lake, name: str, key: str):
        self.key = key
        self.table = lake.keyed_table(name, [key])
        self.quarantine = lake.quarantine(name)
        self._by_id = IncrementalModel(
            source=lake.keyed_table(f"{name}_files", ["source_key"], area="state"),
            target=self.table,
            prepare=lambda rows: rows.filter(F.col(key).isNotNull()),
            aggregate=lambda rows: top_row_per_key(rows, [key], RECENCY_ORDER),
        )

    def merge(self, rows: DataFrame) -> None:
        """Apply the inserts, updates and deletes implied by a load. Rows with a null id are quarantined."""
        self.quarantine.append_missing(
            rows.filter(F.col(self.key).isNull()), SOURCE_ROW_COLUMNS
        )
        replace_sources(self._by_id.source, rows)
        self._by_id.refresh()

    def actions_since(self, commit_number: int) -> DataFrame:
        """Diff the table against an earlier commit, returning every id in either with its latest row and ``action``."""
        current = self.table.read()
        value_columns = [name for name in current.columns if name != self.key]
        old, new = F.col("old"), F.col("new")
        action = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .when(
                old.dropFields(*SOURCE_ROW_COLUMNS)
                == new.dropFields(*SOURCE_ROW_COLUMNS),
                "unchanged",
            )
            .otherwise("updated")
        )
        return (
            self.table.read(commit_number, if_absent=current.schema)
            .select(self.key, F.struct(*value_columns).alias("old"))
            .join(
                current.select(self.key, F.struct(*value_columns).alias("new")),
                self.key,
                "full",
            )
            .withColumns({"action": action, "shown": F.coalesce(new, old)})
            .select(self.key, "action", "shown.*")
        )


@dataclass(frozen=True)
class MergedTable:
    """A table of a feed's sheet rows with one current row per ``key``, registered in the catalog as ``name``.

    Keys are never deleted unless ``follows_deletes`` is set, which deletes a key once no current file contains it.
    """

    name: str
    feed: Feed
    key: str
    follows_deletes: bool = False

    def merge(self, lake: Lake, rows: DataFrame) -> None:
        if self.follows_deletes:
            FileCorrectionMerger(lake, self.name, self.key).merge(rows)
        else:
            upsert_newest(
                lake.keyed_table(self.name, [self.key]),
                rows,
                lake.quarantine(self.name),
            )
        self.register(lake)

    @scratch_scope()
    def merge_feed(self, lake: Lake) -> None:
        """Merge the versions the feed has loaded since the last merge, reading only the partitions containing them."""
        merge_ledger = lake.state(f"merges/{self.name}")
        versions = materialize(
            merge_ledger.unseen(
                get_feed_ledger(lake, self.feed).read(), OBJECT_VERSION_COLUMNS
            )
        )
        rows = semi_join_keys(
            get_feed_table(lake, self.feed).read_around(versions),
            versions,
            OBJECT_VERSION_COLUMNS,
        )
        sheet_rows = rows.withColumnsRenamed(
            dict(zip(OBJECT_VERSION_COLUMNS, SOURCE_VERSION_COLUMNS))
        )
        self.merge(
            lake,
            sheet_rows.select(
                *SOURCE_VERSION_COLUMNS, "row_no", *self.feed.schema.names
            ),
        )
        merge_ledger.append(versions)

    def register(self, lake: Lake) -> None:
        """Point the catalog view at the latest commit, if there is one."""
        if (table := lake.keyed_table(self.name, [self.key])).commit().number:
            lake.catalog.create_view(self.name, table.as_sql())


MERGED_TRANSACTIONS = MergedTable(
    "merged_transactions", TRANSACTION_FEED, TRANSACTION_ID
)
MERGED_BATCHES = MergedTable("merged_batches", BATCH_FEED, "id", follows_deletes=True)
MERGED_TABLES = {table.name: table for table in (MERGED_TRANSACTIONS, MERGED_BATCHES)}
