"""Load multiple uploads into a single silver table with a declared schema, rather than one table per file name."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from lakeweir import schemas
from lakeweir.functions import keys
from lakeweir.lake import Lake
from lakeweir.schemas import OBJECT_VERSION_COLUMNS, concat_schemas, build_schema
from lakeweir.scratch import scratch_scope
from lakeweir.sinks.catalog import Catalog, quote
from lakeweir.sinks.committed import AppendTable
from lakeweir.sinks.silver import SilverTable
from lakeweir.sources.uploads import (
    READERS,
    Readers,
    select_data_rows,
    decode_uploads,
    read_with_schema,
    get_rejected_versions,
    materialize_decoded,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A feed's target table, schema and upload filters.

    ``name_pattern`` selects uploads whose derived table name fully matches it, and ``name_columns`` names the columns
    for its capture groups. ``required_column`` selects only uploads that contain that column. ``view`` names a view
    that exposes the table in the sheet row format read by the sales models and merge jobs.
    """

    table: str
    schema: StructType
    name_pattern: str | None = None
    name_columns: tuple[str, ...] = ()
    required_column: str | None = None
    view: str | None = None

    def matches(self, key: Column) -> Column:
        return (
            F.lit(True)
            if self.name_pattern is None
            else keys.table_name(key).rlike(self._whole_name())
        )

    def name_parts(self, key: Column) -> list[Column]:
        return [
            F.regexp_extract(keys.table_name(key), self._whole_name(), group).alias(
                name
            )
            for group, name in enumerate(self.name_columns, 1)
        ]

    def create_view(self, catalog: Catalog) -> None:
        if self.view is not None:
            lineage_columns = (
                "object_key AS source_key, last_modified AS source_modified, row_no"
            )
            columns = ", ".join([lineage_columns, *map(quote, self.schema.names)])
            catalog.create_view(
                self.view, f"SELECT {columns} FROM {catalog.full_name(self.table)}"
            )

    def _whole_name(self) -> str:
        return rf"\A(?:{self.name_pattern})\z"


TRANSACTION_FEED = Feed(
    "transaction_files",
    schemas.TRANSACTION_SCHEMA,
    required_column=schemas.TRANSACTION_ID,
    view="transaction_rows",
)
BATCH_FEED = Feed(
    "batch_files",
    schemas.BATCH_SCHEMA,
    name_pattern="lote_([0-9]+)",
    name_columns=("batch_no",),
    view="batch_rows",
)
FEEDS = {feed.table: feed for feed in (TRANSACTION_FEED, BATCH_FEED)}


def get_feed_table(lake: Lake, feed: Feed) -> SilverTable:
    """Return the feed's table, with source version, row number, file name parts and declared columns."""
    lineage_schema = build_schema(
        object_key=StringType(), last_modified=TimestampNTZType(), row_no=LongType()
    )
    name_schema = build_schema(**dict.fromkeys(feed.name_columns, StringType()))
    return SilverTable(
        lake,
        feed.table,
        concat_schemas(lineage_schema, name_schema, feed.schema),
        upload_time="last_modified",
    )


def get_feed_ledger(lake: Lake, feed: Feed) -> AppendTable:
    """Return the ledger of object versions that the feed has processed."""
    return lake.state(f"feeds/{feed.table}")


@scratch_scope()
def load_feed(
    lake: Lake, feed: Feed, objects: DataFrame, readers: Readers = READERS
) -> SilverTable:
    """Append rows from new object versions to the feed's table, and quarantine unreadable versions.

    The ledger is updated last and only missing rows are appended, so an interrupted load is safe to retry.
    """
    key = F.col("object_key")
    table = get_feed_table(lake, feed)
    ledger = get_feed_ledger(lake, feed)
    pending = ledger.unseen(objects.filter(feed.matches(key)), OBJECT_VERSION_COLUMNS)
    quarantine = lake.quarantine(feed.table)
    blocks = decode_uploads(
        pending, readers, quarantine=quarantine.root, required=feed.required_column
    )
    typed_df = read_with_schema(blocks, feed.schema, feed.required_column)
    decoded, (row_count, rejected_count) = materialize_decoded(
        typed_df, F.count("row_no"), F.count("reason")
    )
    logger.info(
        "feed %s read %d new rows and rejected %d uploads",
        feed.table,
        row_count,
        rejected_count,
    )
    table.append_missing(
        select_data_rows(decoded, *feed.name_parts(key)),
        [*OBJECT_VERSION_COLUMNS, "row_no"],
        are_distinct=True,
    )
    feed.create_view(lake.catalog)
    if rejected_count:
        quarantine.append_missing(
            get_rejected_versions(decoded), OBJECT_VERSION_COLUMNS
        )
    ledger.append(decoded.select(*OBJECT_VERSION_COLUMNS).distinct())
    return table
